"""Per-sample prediction models, each evaluated on held-out later years against a baseline."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish import schemas
from brackish.analytics.series import SERIES_KEYS, comparable
from brackish.functions import named_expressions
from brackish.functions.numbers import percentage_or_null
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.operators.samples import BODY_MEASURES
from brackish.runtime import create_local_dataframe, materialise
from brackish.sinks.files import write_parquet
from brackish.vocabulary import (
    DRY_WEIGHT_CODE,
    FAT_CODE,
    IMPACTED_SITES,
    REFERENCE_SITE,
)

FIRST_HELD_OUT_YEAR = 2022

# Ridge penalty as an equivalent sample count, so small training sets shrink towards the baseline.
_FAT_PRIOR_SAMPLES = 100
# Features are log ratios to the geometric mean. Clipping limits the effect of unit errors.
_MAX_TRAIT_DEVIATION = 1.0
_MAX_LEVEL_DEVIATION = 3.0
# Scale down the substance-group features so that they are regularised more strongly.
_GROUP_SCALE = 0.25

_METRICS_SCHEMA = schemas.struct(
    metric=schemas.TEXT,
    held_out_samples=schemas.LONG,
    model=schemas.NUMBER,
    baseline=schemas.NUMBER,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Predictions:
    """Predicted ``rows`` with held-out evaluation metrics for the model and its baseline."""

    rows: DataFrame
    metric: str
    held_out_samples: int
    model: float | None
    baseline: float | None

    def write(self, output_dir: str) -> DataFrame:
        """Write ``predictions`` and held-out ``quality`` metrics, and return the predictions."""
        written_df = write_parquet(self.rows, f"{output_dir}/predictions")
        metrics = self.metric, self.held_out_samples, self.model, self.baseline
        write_parquet(
            create_local_dataframe(written_df.sparkSession, [metrics], _METRICS_SCHEMA),
            f"{output_dir}/quality",
        )
        logger.info(
            "%s on %d held-out samples: %s, against %s for the baseline", *metrics
        )
        return written_df


def impute_fat(
    results: DataFrame, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> Predictions:
    """Predict each sample's fat percentage without using its own fat readings as features.

    The baseline is the geometric mean for the species and organ. A ridge regression corrects it
    using the deviations of the sample's dry weight, size, age and season from that tissue's means.
    """
    feature_exprs = {
        "dry_weight": f"avg(IF(contaminant_code = '{DRY_WEIGHT_CODE}', log_value, NULL))",
        **{
            column: f"avg(IF(contaminant = '{name}', log_value, NULL))"
            for column, name in BODY_MEASURES.items()
        },
        "spring": "avg(sin(2 * pi() * dayofyear(date) / 365))",
        "winter": "avg(cos(2 * pi() * dayofyear(date) / 365))",
    }
    log_value = f"IF(value < double('inf') AND contaminant_code != '{FAT_CODE}', ln(value), NULL)"
    samples = materialise(
        results.where("sample_id IS NOT NULL")
        .withColumn("log_value", F.expr(log_value))
        .groupBy("sample_id")
        .agg(
            *named_expressions(
                art="min(art)",
                organ="min(organ)",
                held_out=f"min(year) >= {first_held_out_year}",
                fat=f"avg(IF(contaminant_code = '{FAT_CODE}', value, NULL))",
                **feature_exprs,
            )
        )
        .withColumn("measured", percentage_or_null("fat"))
        .withColumn("target", F.expr("IF(held_out, NULL, ln(measured))")),
        "samples",
    )
    train_count, global_mean = samples.agg(F.count("target"), F.avg("target")).first()

    mean_exprs = {
        f"typical_{name}": f"avg({name})" for name in ["target", *feature_exprs]
    }
    train_samples = samples.where("target IS NOT NULL")
    tissue_means = materialise(
        train_samples.groupBy("art", "organ").agg(*named_expressions(**mean_exprs)),
        "tissues",
    )
    deviations = [
        _clip_sql(f"{name} - typical_{name}", _MAX_TRAIT_DEVIATION)
        for name in feature_exprs
    ]
    features_df = join_attributes(
        samples, broadcast_if_small(tissue_means), ["art", "organ"]
    ).withColumns(
        {
            "baseline": F.coalesce("typical_target", F.lit(global_mean)),
            "inputs": F.expr(f"array({', '.join(deviations)})"),
        }
    )
    predicted = F.expr("double(NULL)")
    if train_count:
        train_df = features_df.where("target IS NOT NULL").select(
            array_to_vector("inputs").alias("features"),
            *named_expressions(label="target - baseline"),
        )
        regression = LinearRegression(
            regParam=_FAT_PRIOR_SAMPLES / train_count, solver="normal"
        )
        correction = _linear_predictor_sql(regression.fit(train_df), "inputs")
        predicted = F.expr(f"least(exp(baseline + {correction}), 100D)")

    predictions_df = features_df.withColumn("predicted", predicted)
    metrics_df = predictions_df.where("held_out").selectExpr(
        "count(measured)",
        "avg(abs(ln(predicted / measured)))",
        "avg(abs(baseline - ln(measured)))",
    )
    return Predictions(
        predictions_df.select(
            "sample_id", "art", "organ", "held_out", "measured", "predicted"
        ),
        "mean absolute log error",
        *metrics_df.first(),
    )


def classify_impacted(
    measurements: DataFrame, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> Predictions:
    """Score each sample by how closely its concentrations resemble those of an impacted site.

    The baseline is the sample's excess: the mean log ratio of its results to their series'
    geometric means. A logistic regression combines it with the excess of each substance group.
    No site attributes are used as features.
    """
    samples = materialise(
        _build_excess_features(measurements, first_held_out_year), "samples"
    )
    labelled_df = samples.where("label IS NOT NULL")
    class_counts = labelled_df.groupBy("held_out", "label").count().collect()
    train_counts = [row["count"] for row in class_counts if not row.held_out]
    held_out_counts = [row["count"] for row in class_counts if row.held_out]

    log_odds = "excesses[0]"
    if len(train_counts) == 2:
        train_df = labelled_df.where("NOT held_out").withColumn(
            "features", array_to_vector("excesses")
        )
        regression = LogisticRegression(
            regParam=1 / sum(train_counts), standardization=False, tol=1e-4
        )
        log_odds = _linear_predictor_sql(regression.fit(train_df), "excesses")
    scored_df = samples.withColumn("score", F.expr(f"1 / (1 + exp(-{log_odds}))"))

    def area_under_roc(column: str) -> float | None:
        if len(held_out_counts) < 2:
            return None
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=column)
        return evaluator.evaluate(scored_df.where("held_out AND label IS NOT NULL"))

    return Predictions(
        scored_df.select("sample_id", "label", "held_out", "score"),
        "area under the ROC curve",
        sum(held_out_counts),
        area_under_roc("score"),
        area_under_roc("baseline"),
    )


def _linear_predictor_sql(
    model: LinearRegressionModel | LogisticRegressionModel, features_col: str
) -> str:
    """Build SQL for a model's linear predictor over an array column, so scoring needs no UDF."""
    terms = [
        f"{float(weight)!r}D * {features_col}[{i}]"
        for i, weight in enumerate(model.coefficients)
    ]
    return f"({model.intercept!r}D + {' + '.join(terms)})"


def _clip_sql(deviation: str, bound: float) -> str:
    """Build SQL that clips a deviation to ``[-bound, bound]``, treating null as zero."""
    return f"least(greatest(coalesce({deviation}, 0), {-bound!r}D), {bound!r}D)"


def _build_excess_features(
    measurements: DataFrame, first_held_out_year: int
) -> DataFrame:
    comparable_df = comparable(measurements, "sample_id", positive=True)
    agg_exprs = named_expressions(typical="avg(ln(value))", kind="min(substance_group)")
    series_stats = materialise(
        comparable_df.groupBy(*SERIES_KEYS).agg(*agg_exprs), "series"
    )
    groups = sorted(series_stats.agg(F.collect_set("kind")).first()[0])

    excess = F.expr(_clip_sql("ln(value) - typical", _MAX_LEVEL_DEVIATION))
    overall_mean = F.avg(excess)
    group_means = [
        F.avg(F.when(F.col("substance_group") == group, excess)) for group in groups
    ]
    contrasts = [
        F.coalesce(group_mean - overall_mean, F.lit(0.0)) * _GROUP_SCALE
        for group_mean in group_means
    ]
    site = F.col("laboratory")
    label = F.when(site.isin(*IMPACTED_SITES), 1).when(site == REFERENCE_SITE, 0)
    return (
        join_attributes(
            comparable_df, broadcast_if_small(series_stats), SERIES_KEYS, "inner"
        )
        .groupBy("sample_id")
        .agg(
            F.max(label).alias("label"),
            F.array(overall_mean, *contrasts).alias("excesses"),
            *named_expressions(
                held_out=f"min(year) >= {first_held_out_year}",
                baseline="avg(ln(value) - typical)",
            ),
        )
    )
