"""Date helpers. The library represents months as `yyyy-MM` strings, which sort chronologically."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    date_format,
    floor,
    format_string,
    length,
    lit,
    replace,
    reverse,
    split,
    substring,
    to_date,
    trim,
    trunc,
    when,
)

MONTH_FORMAT = "yyyy-MM"

# Accepted date formats: d-M-yyyy and d/M/yyyy (one- or two-digit day and month), and yyyy-MM-dd.
_DAY_FIRST_PATTERN = r"^\d\d?([-/])\d\d?\1[1-9]\d\d\d\z"
_YEAR_FIRST_PATTERN = r"^[1-9]\d\d\d-\d\d-\d\d\z"


def parse_day(text: Column) -> Column:
    """Parse a day-first or ISO date, ignoring surrounding spaces. Return null for other input.

    The text is rearranged into ISO order and cast, which is several times faster than parsing
    with a format pattern and does not throw on invalid input.
    """
    trimmed = trim(text)
    parts = split(replace(trimmed, lit("/"), lit("-")), "-")
    iso = when(trimmed.rlike(_DAY_FIRST_PATTERN), array_join(reverse(parts), "-")).when(
        trimmed.rlike(_YEAR_FIRST_PATTERN), trimmed
    )
    return coalesce(_parse_date_fast_path(text), iso.try_cast("date"))


def _parse_date_fast_path(text: Column) -> Column:
    """Parse `dd-MM-yyyy` (about 90% of rows) using byte offsets instead of a regex.

    The checks only reject invalid input that the cast would accept, such as `1T` for a day.
    """
    raw = text.cast("binary")
    day, dashed_month, year = (
        substring(raw, *span) for span in ((1, 2), (3, 4), (7, 4))
    )
    matches_format = (
        (length(raw) == 10)
        & (substring(raw, 3, 1) == b"-")
        & (substring(raw, 6, 1) == b"-")
        & substring(raw, 2, 1).between(b"0", b"9")
        & (year >= b"1000")
    )
    return (
        when(matches_format, concat(year, dashed_month, day))
        .cast("string")
        .try_cast("date")
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def format_month(day: Column | str, pattern: str = MONTH_FORMAT) -> Column:
    """Format a date as a month: `2025-11` by default, `Nov 2025` with the pattern `MMM yyyy`."""
    return date_format(day, pattern)


def parse_month(month: Column | str) -> Column:
    """Parse a `yyyy-MM` string as the first day of that month."""
    return to_date(month)


def month_number(month: Column | str) -> Column:
    """Convert `yyyy-MM` to a month index that is consecutive across year boundaries."""
    return (
        substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int") - 1
    )


def numbered_month(number: Column) -> Column:
    """Convert a month index back to `yyyy-MM`. Inverse of `month_number`."""
    return format_string("%04d-%02d", floor(number / 12), number % 12 + 1)


def arrival_day() -> Column:
    """Return the date on which a feed row was received."""
    return col("received_at").cast("date")
