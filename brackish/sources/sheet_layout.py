"""Column layout of a wide sheet, as defined by its header row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brackish import schemas
from brackish.operators.columns import SchemaError, resolve_range_indices
from brackish.runtime import create_local_dataframe
from brackish.settings import SheetScope
from brackish.sources.xlsx import MAX_COLUMNS

# One-based positions of the text columns. All other columns are numeric.
TEXT_POSITIONS = (1, 2, 3, 4, 9)

# Maps the headers of sample metadata columns to their stored column names.
SAMPLE_HEADINGS = {
    "Lokal": "lokal",
    "År": "ar",
    "Fångstdatum": "fangstdatum",
    "Antal fiskar i poolat prov": "antal_fiskar",
    "Fetthalt muskel %": "fetthalt_muskel",
}


@dataclass(frozen=True)
class SheetLayout:
    """The stored column ``names`` of a sheet and their ``headings``, both in sheet order."""

    names: tuple[str, ...]
    headings: tuple[str, ...]
    text_positions: tuple[int, ...] = TEXT_POSITIONS

    @classmethod
    def from_table(cls, sheet_headers: DataFrame) -> SheetLayout:
        """Load a layout from a header table. The collect is bounded by the maximum sheet width."""
        columns = sheet_headers.select("col_no", "sheet_column", "heading")
        rows = sorted(columns.head(MAX_COLUMNS + 1))
        if len(rows) > MAX_COLUMNS:
            raise SchemaError(f"a sheet has at most {MAX_COLUMNS} headings")
        return cls(
            tuple(row.sheet_column for row in rows), tuple(row.heading for row in rows)
        )

    @classmethod
    def from_headings(cls, headers: Sequence[str]) -> SheetLayout:
        """Build a layout, naming sample metadata columns by header and the rest by position."""
        unassigned = dict(SAMPLE_HEADINGS)
        names = [
            unassigned.pop(header, f"m{position:03d}")
            for position, header in enumerate(headers, 1)
        ]
        return cls(tuple(names), tuple(headers))

    @property
    def schema(self) -> StructType:
        return schemas.struct(
            **{
                name: (
                    schemas.TEXT if position in self.text_positions else schemas.NUMBER
                )
                for position, name in enumerate(self.names, 1)
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(self.names, range(1, len(self.names) + 1), self.headings)
        return create_local_dataframe(spark, rows, schemas.SHEET_HEADERS)

    def named(self, headers: Sequence[str]) -> list[str]:
        """Return the first matching column name for each header, skipping missing headers."""
        return [
            self.names[self.headings.index(header)]
            for header in headers
            if header in self.headings
        ]

    def analyte_columns(self, scope: SheetScope) -> list[str]:
        """Return the non-excluded columns in the analyte ranges of ``scope``, in sheet order."""
        indices = sorted(resolve_range_indices(self.headings, scope.analyte_ranges))
        excluded = self.named(scope.excluded_headings)
        return [
            self.names[index] for index in indices if self.names[index] not in excluded
        ]

    def missing_headings(self, scope: SheetScope) -> list[str]:
        """Return the headers referenced by ``scope`` that are missing from this sheet."""
        referenced = [header for bounds in scope.analyte_ranges for header in bounds]
        referenced += scope.excluded_headings
        return [
            header
            for header in dict.fromkeys(referenced)
            if header not in self.headings
        ]
