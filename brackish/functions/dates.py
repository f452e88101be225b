"""Column expressions for sampling dates and seasons."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from brackish.functions import ColumnOrName, as_column, constant

# Season start dates as (month, day). Early July has no season.
_SEASON_STARTS = {
    (1, 1): "Winter",
    (3, 1): "Spring",
    (7, 1): None,
    (7, 10): "Spring",
    (7, 16): "Autumn",
}

# Epoch for Excel serial dates. The conversion is only valid from March 1900 (serial 61)
# through the year 9999.
_SERIAL_EPOCH = date(1899, 12, 30)
_FIRST_SERIAL = 61
_LAST_SERIAL = 2958465


def sampling_date(text: ColumnOrName) -> Column:
    """Parse the leading yyyy-MM-dd date in ``text``, ignoring any time or time zone."""
    starts_with_date = F.rlike(text, F.lit(r"^(?!0000)\d{4}-\d\d-\d\d"))
    return F.when(starts_with_date, F.substring(text, 1, 10)).try_cast("date")


def season(day: ColumnOrName, *, fix_early_july: bool = False) -> Column:
    """Map a date to its season: winter through February, spring through July 15, then autumn.

    July 1 to 9 have no season in the published tables, unless ``fix_early_july`` is set.
    """
    season_starts = (
        {**_SEASON_STARTS, (7, 1): "Spring"} if fix_early_july else _SEASON_STARTS
    )
    season_by_day = [
        season_starts[
            max(start for start in season_starts if start <= (month, day_of_month))
        ]
        for month in range(1, 13)
        for day_of_month in range(1, 32)
    ]
    return F.element_at(
        constant(season_by_day), (F.month(day) - 1) * 31 + F.dayofmonth(day)
    )


def pad_two_digits(number: ColumnOrName) -> Column:
    """Format a month or day of the month as a zero-padded, two-digit string."""
    return F.get(constant([f"{n:02d}" for n in range(32)]), number)


def serial_date(days: ColumnOrName) -> Column:
    """Convert an Excel serial number to a date, ignoring the fractional time of day."""
    days = as_column(days)
    whole_days = F.when(days.between(_FIRST_SERIAL, _LAST_SERIAL), days).try_cast("int")
    return F.date_add(F.lit(_SERIAL_EPOCH), whole_days)
