"""Column expressions for measurement units, censoring and conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from brackish import vocabulary
from brackish.functions import ColumnOrName, as_column
from brackish.functions.numbers import divide
from brackish.functions.recode import recode


def limit_label(qualifier: ColumnOrName) -> Column:
    """Map a qualifier to its limit label. A null qualifier means the result was quantified."""
    censored_label = recode(qualifier, vocabulary.LIMIT_LABELS)
    return F.nvl2(qualifier, censored_label, F.lit(vocabulary.QUANTIFIED_LABEL))


def is_censored(qualifier: ColumnOrName) -> Column:
    """Return whether the qualifier marks the result as below a limit. Never null."""
    return F.isnotnull(recode(qualifier, vocabulary.LIMIT_LABELS))


def header_unit(source_unit: ColumnOrName, basis: ColumnOrName) -> Column:
    """Map a header's unit and weight basis to a label, or null if not equivalent to ng/g."""
    is_ng_g = as_column(source_unit).isin(*vocabulary.HEADING_NG_G_UNITS)
    return F.when(is_ng_g, recode(basis, vocabulary.HEADING_BASES))


def needs_tissue_factor(substance_group: ColumnOrName, organ: ColumnOrName) -> Column:
    """Flag PFAS measured in muscle, which need a factor for comparison in liver. Never null."""
    is_pfas = F.equal_null(substance_group, F.lit(vocabulary.PFAS))
    return is_pfas & F.equal_null(organ, F.lit(vocabulary.MUSCLE))


def needs_lipid_basis(substance_group: ColumnOrName, unit: ColumnOrName) -> Column:
    """Flag lipophilic substances that are still reported on a wet-weight basis."""
    is_lipophilic = as_column(substance_group).isin(*vocabulary.LIPOPHILIC_GROUPS)
    return is_lipophilic & F.equal_null(unit, F.lit(vocabulary.NG_G_WET))


def per_lipid_weight(wet_value: ColumnOrName, fat_percentage: ColumnOrName) -> Column:
    """Convert a concentration from wet to lipid weight. Zero fat gives infinity, or NaN for 0/0."""
    return divide(as_column(wet_value), as_column(fat_percentage) / 100)
