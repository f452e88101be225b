"""Exactly-once ingestion of delivered workbooks into a single sample table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish import schemas
from brackish.functions import named_expressions
from brackish.operators.joins import BROADCAST_BYTES, join_attributes
from brackish.runtime import materialise, estimate_size_bytes, spread
from brackish.sinks.batches import BatchTable
from brackish.sources.sheet_layout import SheetLayout
from brackish.sources.workbooks import (
    check_headings,
    file_digest,
    extract_typed_samples,
    unpack_sheets,
)

_DELIVERY_SCHEMA = schemas.struct(
    schemas.drop_fields(schemas.WORKBOOKS, "file_bytes"), digest=schemas.TEXT
)
_LEDGER_SCHEMA = schemas.struct(
    _DELIVERY_SCHEMA, run_no=schemas.INT, outcome=schemas.TEXT, reason=schemas.TEXT
)


class WorkbookLoader:
    """Loads workbooks into a sample table and tracks the processed ones in a ledger.

    A run appends its samples first and its ledger entries last. Samples are committed only once
    their run is in the ledger. A run that fails in between is rewritten under the same run number.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: SheetLayout, sheet_name: str
    ):
        self.layout = layout
        self.sheet_name = sheet_name
        row_key_schema = schemas.struct(workbook_id=schemas.LONG, sheet_row=schemas.INT)
        self.sample_table = BatchTable(
            spark, f"{folder}/samples", schemas.struct(row_key_schema, layout.schema)
        )
        self.ledger = BatchTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def load(self, workbooks: DataFrame) -> None:
        """Load workbooks not yet in the ledger. Empty runs after the first write nothing."""
        run_no = self.ledger.next_batch(first=1)
        processed = self.ledger.read()
        unpacked = self._unpack_new(workbooks, processed)
        sheet_rows = materialise(check_headings(unpacked, self.layout), "sheets")
        if run_no > 1 and sheet_rows.isEmpty():
            return

        entries = materialise(
            _build_ledger_entries(sheet_rows, processed, run_no), "ledger-entries"
        )
        loaded_ids = entries.where("outcome = 'loaded'").select("workbook_id")
        accepted_rows = join_attributes(sheet_rows, loaded_ids, ["workbook_id"], "semi")
        self.sample_table.write(
            extract_typed_samples(accepted_rows, self.layout), run_no
        )
        self.ledger.write(entries, run_no)

    def samples(self) -> DataFrame:
        """Return the samples from all committed runs."""
        return self.sample_table.read(before=self.ledger.next_batch(first=1))

    def rejected(self) -> DataFrame:
        """Return the rejected workbooks with their rejection reasons."""
        rejected = self.ledger.read().where("outcome = 'rejected'")
        return rejected.select("workbook_id", "file_name", "reason")

    def summary(self) -> DataFrame:
        """Return each processed workbook's run, outcome and row count in the sample table."""
        row_counts = self.samples().groupBy("workbook_id").count()
        return (
            self.ledger.read()
            .join(row_counts, "workbook_id", "left")
            .selectExpr(
                "workbook_id", "run_no", "outcome", "coalesce(count, 0) AS rows_loaded"
            )
        )

    def _unpack_new(self, workbooks: DataFrame, processed: DataFrame) -> DataFrame:
        """Return the sheet rows of new workbooks, comparing only ids to avoid shuffling files.

        Files outside the range of the new ids are not read. If there are too many new ids to
        broadcast, processed files within that range are also unpacked and then filtered out.
        """
        new_ids = workbooks.select("workbook_id").join(processed, "workbook_id", "anti")
        new_ids = materialise(new_ids, "new-workbooks")
        min_id, max_id = new_ids.agg(F.min("workbook_id"), F.max("workbook_id")).first()
        files = spread(workbooks.where(F.col("workbook_id").between(min_id, max_id)))
        can_broadcast = estimate_size_bytes(new_ids) <= BROADCAST_BYTES
        if can_broadcast:
            files = files.join(F.broadcast(new_ids), "workbook_id", "semi")
        files = files.withColumn("digest", file_digest())
        rows = unpack_sheets(files, _DELIVERY_SCHEMA.names, self.sheet_name)
        return (
            rows
            if can_broadcast
            else join_attributes(rows, new_ids, ["workbook_id"], "inner")
        )


def _build_ledger_entries(
    sheet_rows: DataFrame, processed: DataFrame, run_no: int
) -> DataFrame:
    """Build a run's ledger entries. Among duplicate files, only the first received is loaded."""
    deliveries = sheet_rows.where("sheet_row = 1").selectExpr(
        *_DELIVERY_SCHEMA.names, f"{run_no} AS run_no", "nullif(status, 'ok') AS reason"
    )
    originals = (
        deliveries.unionByName(processed.drop("outcome"))
        .groupBy("digest")
        .agg(
            *named_expressions(
                original="min(struct(run_no, received_at, workbook_id)).workbook_id"
            )
        )
    )
    outcome_expr = (
        "CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN original = workbook_id "
    )
    outcome_expr += "THEN 'loaded' ELSE 'duplicate' END"
    return join_attributes(deliveries, originals, ["digest"]).withColumn(
        "outcome", F.expr(outcome_expr)
    )
