"""Incremental tables stored as numbered batches, so that batch writes are idempotent."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from brackish.folders import HadoopPath
from brackish.functions import named_expressions
from brackish.operators.columns import conform_to_layout, require_columns
from brackish.operators.joins import join_attributes
from brackish.operators.sieve import BloomFilter
from brackish.runtime import create_local_dataframe

# Number of directories in one size tier that are compacted into one directory of the next tier.
FAN_IN = 8

_FOLDER_NAME = re.compile(
    r"batch=(?P<batch>\d+)|before=(?P<end>\d+)(?:-from-(?P<start>\d+))?"
)


class _Span(NamedTuple):
    """A directory holding the batches from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    name: str

    @classmethod
    def named(cls, match: re.Match) -> "_Span":
        if match["batch"]:
            return cls(int(match["batch"]), int(match["batch"]) + 1, match[0])
        return cls(int(match["start"] or 0), int(match["end"]), match[0])


class BatchTable:
    """A table with one Parquet directory per batch, committed by Spark's ``_SUCCESS`` marker.

    Readers never see a partial batch, and a restarted job overwrites its previous attempt
    instead of appending to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        rows_per_group: int | None = None,
    ):
        """``rows_per_group`` caps the Parquet row group size to bound reader memory for large rows."""
        self.spark = spark
        self.path = path
        self.schema = schema
        self._options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if rows_per_group is not None:
            self._options["parquet.block.row.count.limit"] = str(rows_per_group)

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return [
            batch_id
            for span in self._spans(None)
            for batch_id in range(span.start, span.end)
        ]

    def next_batch(self, first: int = 0) -> int:
        """Return the id following the last committed batch, or ``first`` if there is none."""
        return max((span.end for span in self._spans(None)), default=first)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as the given batch and read them back."""
        return self._store(rows, f"batch={batch_id}")

    def write_unseen(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        batch_id: int,
        among: Column | None = None,
    ) -> DataFrame:
        """Deduplicate ``rows`` against earlier batches on ``keys``, then write and return them.

        ``among`` is a predicate that all earlier duplicates must satisfy; it enables file
        skipping. The history is then semi-joined to the keys of this batch. A small batch is
        broadcast in that join to avoid shuffling the history.
        """
        if not self._folders(before=batch_id):
            return self.write(rows, batch_id)
        history = self.read(before=batch_id)
        if among is not None:
            history = history.where(among)
        existing_keys = join_attributes(
            history.select(*keys), rows.select(*keys), keys, "semi"
        )
        return self.write(join_attributes(rows, existing_keys, keys, "anti"), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an id below ``before``."""
        return self._combine(self._folders(before))

    def tidy(self, before: int) -> None:
        """Compact the latest directories below batch ``before`` while ``FAN_IN`` share a size tier.

        When called after every batch, this keeps both read amplification (directories opened) and
        write amplification (rewrites per row) logarithmic in the number of batches.
        """
        while len(recent_spans := self._spans(before)[-FAN_IN:]) == FAN_IN:
            oldest, latest = recent_spans[0], recent_spans[-1]
            if oldest.end - oldest.start > latest.end - latest.start:
                return
            merged = self._combine([span.name for span in recent_spans])
            self._store(merged, f"before={latest.end}-from-{oldest.start}")

    def compact(self) -> list[str]:
        """Compact all batches into one directory, except the last, which may still be retried.

        Returns the paths of obsolete directories. The caller is responsible for deleting them.
        """
        last_id = self.next_batch() - 1
        if len(self._folders(before=last_id)) < 2:
            return []
        self._store(self.read(before=last_id), f"before={last_id}")
        active_dirs = self._folders(None)
        stale = (
            span
            for span in self._listed()
            if span.end <= last_id and span.name not in active_dirs
        )
        return [f"{self.path}/{span.name}" for span in stale]

    def _listed(self) -> list[_Span]:
        """List all spans, including uncommitted ones, sorted by start and then widest first."""
        matches = map(_FOLDER_NAME.fullmatch, HadoopPath(self.spark, self.path).names())
        spans = map(_Span.named, filter(None, matches))
        return sorted(spans, key=lambda span: (span.start, -span.end))

    def _spans(self, before: int | None) -> list[_Span]:
        """Return the fewest committed spans covering all batches below ``before``, in batch order."""
        selected, covered_end = [], 0
        for span in self._listed():
            is_eligible = span.start >= covered_end and (
                before is None or span.end <= before
            )
            if (
                is_eligible
                and HadoopPath(self.spark, f"{self.path}/{span.name}/_SUCCESS").exists()
            ):
                selected.append(span)
                covered_end = span.end
        return selected

    def _folders(self, before: int | None) -> list[str]:
        return [span.name for span in self._spans(before)]

    def _combine(self, dir_names: Sequence[str]) -> DataFrame:
        """Read consecutive batch directories as one DataFrame."""
        return self._scan(dir_names)

    def _store(self, rows: DataFrame, dir_name: str) -> DataFrame:
        conformed = conform_to_layout(
            require_columns(rows, self.schema, self.path), self.schema
        )
        conformed.write.options(**self._options).parquet(
            f"{self.path}/{dir_name}", mode="overwrite"
        )
        return self._scan([dir_name])

    def _scan(self, dir_names: Sequence[str]) -> DataFrame:
        if not dir_names:
            return create_local_dataframe(self.spark, [], self.schema)
        paths = [f"{self.path}/{dir_name}" for dir_name in dir_names]
        return self.spark.read.schema(self.schema).parquet(*paths)


class KeyedTable(BatchTable):
    """A merge-on-read batch table with one row per key. Upsert cost is independent of table size.

    ``merge`` reduces rows with the table's schema to one per key. Its result must not depend on
    how the rows were grouped beforehand, as with sums or last-write-wins. An upsert writes only
    its own merged rows; keys updated by later batches are merged at read time.
    With ``later_wins``, a later row always replaces the existing one, which avoids a lookup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        *,
        later_wins: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.merge = merge
        self.later_wins = later_wins

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Merge ``rows`` into the table as the given batch."""
        return self.write(self.merge(rows), batch_id)

    def _combine(self, dir_names: Sequence[str]) -> DataFrame:
        """Return one row per key, reapplying ``merge`` only to keys found in later directories.

        The rest of the oldest directory is not shuffled, even with too many keys to broadcast.
        """
        base = self._scan(dir_names[:1])
        if len(dir_names) < 2:
            return base
        changes = self._scan(dir_names[1:])
        changed_keys = changes.select(*self.keys)
        bloom = BloomFilter(changed_keys)
        candidates = bloom.candidates(base)
        if not self.later_wins:
            changes = changes.unionByName(
                join_attributes(candidates, changed_keys, self.keys, "semi")
            )
        if not self.later_wins or len(dir_names) > 2:
            changes = self.merge(changes)
        unchanged = bloom.others(base).unionByName(
            join_attributes(candidates, changed_keys, self.keys, "anti")
        )
        return unchanged.unionByName(changes)


def create_summing_table(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> KeyedTable:
    """Create a keyed table that merges upserts by summing all non-key columns."""
    value_columns = [name for name in schema.names if name not in keys]

    def sum_by_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *named_expressions(**{name: f"sum({name})" for name in value_columns})
        )

    return KeyedTable(spark, path, schema, keys, sum_by_key)
