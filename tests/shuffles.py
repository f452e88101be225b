"""Count the rows in hash-partitioned shuffles using executed plan metrics."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count hash-shuffled rows that contain ``column`` at any nesting level."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _iter_plan_nodes(execution.executedPlan())
        if node.nodeName() == "Exchange"
        and "hashpart" in node.outputPartitioning().toString()
        and f"{column}:" in node.schema().catalogString()
    )


def track_write_shuffles(monkeypatch: pytest.MonkeyPatch, column: str) -> list[int]:
    """Return a list that records ``count_shuffled_rows`` for each subsequent Parquet write."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        counts.append(count_shuffled_rows(writer._df, column))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return counts


def _iter_plan_nodes(node) -> Iterator:
    yield node
    class_name = node.getClass().getSimpleName()
    if class_name == "AdaptiveSparkPlanExec":
        yield from _iter_plan_nodes(node.executedPlan())
    elif class_name.endswith("QueryStageExec"):
        yield from _iter_plan_nodes(node.plan())
    else:
        for index in range(node.children().size()):
            yield from _iter_plan_nodes(node.children().apply(index))
