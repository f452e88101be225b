"""Test schema validation, column selection, reshaping and coordinate reprojection."""

from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructField, StructType

from brackish import schemas
from brackish.operators import columns
from brackish.operators.detection import detected_columns, prune_undetected
from brackish.operators.projection import EPSG_3011, add_lat_lon
from brackish.operators.reshape import union_by_name, unpivot_numbers
from brackish.runtime import create_local_dataframe
from tests.compare import to_sorted_tuples


def numbers(spark, names, *rows):
    return create_local_dataframe(
        spark, rows, schemas.struct(**dict.fromkeys(names, schemas.NUMBER))
    )


def test_require_columns_reports_all_schema_errors(spark):
    required_schema = schemas.struct(a=schemas.TEXT, b=schemas.NUMBER, c=schemas.INT)
    with pytest.raises(
        columns.SchemaError, match="input: a is double, not string; c is missing"
    ):
        columns.require_columns(numbers(spark, "ab"), required_schema, "input")


def test_require_layout_enforces_column_order(spark):
    with pytest.raises(columns.SchemaError, match="the columns are"):
        columns.require_layout(
            numbers(spark, "ab"), numbers(spark, "ba").schema, "input"
        )


def test_conform_fills_drops_orders_casts_and_renames(spark):
    layout = StructType(
        [
            StructField("Lacking", schemas.DATE),
            StructField("B.x", schemas.INT),
            StructField("renamed", schemas.TEXT, metadata={"source": "a"}),
        ]
    )
    conformed_df = columns.conform_to_layout(
        numbers(spark, ["a", "b.x", "extra"], (1.5, 2.0, 3.0)), layout
    )
    assert conformed_df.dtypes == [
        ("Lacking", "date"),
        ("B.x", "int"),
        ("renamed", "string"),
    ]
    assert (
        to_sorted_tuples(conformed_df)
        == to_sorted_tuples(columns.conform_to_layout(conformed_df, layout))
        == [(None, 2, "1.5")]
    )


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aö .`*%/()'", min_size=1), min_size=1, max_size=4, unique=True)
)
def test_conform_is_idempotent_for_any_column_names(spark, names):
    layout = schemas.struct(**dict.fromkeys(names, schemas.TEXT))
    conformed_df = columns.conform_to_layout(numbers(spark, names[:1], (1.0,)), layout)
    assert conformed_df.columns == names
    assert (
        columns.conform_to_layout(conformed_df, layout).collect()
        == conformed_df.collect()
    )
    assert tuple(conformed_df.first()) == ("1.0", *[None] * (len(names) - 1))


def test_strip_prefix_only_strips_at_the_start(spark):
    df = numbers(spark, ["properties.e", "id", "my.properties.n"])
    assert columns.strip_prefix(df, "properties.").columns == [
        "e",
        "id",
        "my.properties.n",
    ]


def test_select_ranges_keeps_first_occurrence_of_each_column(spark):
    df = numbers(spark, "abcde")
    assert columns.select_ranges(
        df, ("c", "d"), ("a", "c"), ("e", "z")
    ).columns == list("cdab")


def test_select_ranges_supports_reversed_ranges(spark):
    assert columns.select_ranges(numbers(spark, "abcde"), ("d", "b")).columns == list(
        "dcb"
    )


def test_structs_flatten_to_dotted_names(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, named_struct('a.b', 2, 'c', named_struct('d', 3)) AS s"
    )
    assert columns.flatten_structs(nested_df).first().asDict() == {
        "id": 1,
        "s.a.b": 2,
        "s.c.d": 3,
    }


def test_prune_undetected_keeps_column_with_single_zero(spark):
    names = ["empty", "below limit", "one zero", "only NaN", "not judged"]
    df = numbers(
        spark, names, (None, -1.0, -1.0, nan, None), (None, None, 0.0, nan, None)
    )
    assert prune_undetected(df, names[:4]).columns == ["one zero", "not judged"]
    assert detected_columns(df.limit(0), names) == []
    assert detected_columns(df, []) == []


def test_unpivot_skips_null_and_nan(spark):
    df = numbers(spark, ["id", "a.b", "c"], (1.0, nan, -inf), (2.0, 0.0, None))
    unpivoted_df = unpivot_numbers(df, ["id"], ["a.b", "c"], "name", "cell")
    assert to_sorted_tuples(unpivoted_df) == [(1.0, "c", -inf), (2.0, "a.b", 0.0)]
    assert unpivot_numbers(df, ["id"], [], "name", "cell").count() == 0


def test_union_by_name_keeps_duplicates_and_fills_missing_columns(spark):
    first_df = numbers(spark, "ab", (1.0, 2.0))
    second_df = numbers(spark, "cb", (3.0, 2.0))
    union_df = union_by_name([first_df, first_df, second_df])
    assert to_sorted_tuples(union_df) == [
        (None, 2.0, 3.0),
        (1.0, 2.0, None),
        (1.0, 2.0, None),
    ]


def test_reprojection_matches_control_points(spark):
    control_points = np.array(
        [
            (500000, 0, 0, 15),
            (500000, 6500000, 58.64029694, 15),
            (356083.438, 6097106.672, 55, 12.75),
            (758410.519, 6548757.206, 59, 19.5),
            (739639.195, 7666089.698, 69, 21),
            (674032, 6580822, 59.33023123, 18.05918974),
        ]
    )
    projected_df = add_lat_lon(numbers(spark, "en", *control_points[:, :2].tolist()))
    np.testing.assert_allclose(
        projected_df.collect(), control_points, rtol=0, atol=2e-8
    )


def test_reprojection_preserves_central_meridian_arc_length(spark):
    flattening = 1 / 298.257222101
    eccentricity_sq = flattening * (2 - flattening)
    latitudes = np.radians(np.linspace(0, 59.3, 200_001))
    curvature_radii = (
        6378137
        * (1 - eccentricity_sq)
        / (1 - eccentricity_sq * np.sin(latitudes) ** 2) ** 1.5
    )
    arc_length = float(np.trapezoid(curvature_radii, latitudes))
    point = add_lat_lon(
        numbers(spark, "en", (150000.0, arc_length)), grid=EPSG_3011
    ).first()
    assert (point.latitude, point.longitude) == pytest.approx((59.3, 18.0), abs=1e-10)


def test_reprojection_returns_null_unless_both_coordinates_are_finite(spark):
    df = numbers(spark, "en", (None, 1.0), (1.0, nan), (inf, 1.0))
    assert (
        to_sorted_tuples(add_lat_lon(df), "latitude", "longitude") == [(None, None)] * 3
    )
