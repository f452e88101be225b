"""Recode column values using a small map literal."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from brackish.functions import ColumnOrName, constant


def recode(
    column: ColumnOrName,
    mapping: Mapping[str, str | None],
    *,
    keep_unknown: bool = False
) -> Column:
    """Map values by exact match. Unmapped values become null unless ``keep_unknown`` is set."""
    mapped = F.try_element_at(constant(dict(mapping), "map<string, string>"), column)
    return F.coalesce(mapped, column) if keep_unknown else mapped
