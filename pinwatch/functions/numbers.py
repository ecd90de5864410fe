"""Numeric parsing, division, rounding and formatting helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    format_number,
    lit,
    rint,
    shiftrightunsigned,
    substring_index,
    when,
    xxhash64,
)

from pinwatch.functions.columns import quoted

# Counts in source files have up to 15 digits and an optional ".0" suffix added by spreadsheets.
_COUNT_PATTERN = r"^\d{1,15}(\.0)?\z"
_DECIMAL_PATTERN = "'^[+-]?([0-9]*)[.]?([0-9]*)(?:[eE]([+-]?[0-9]{1,3}))?$'"


def parse_count(text: Column) -> Column:
    """Parse a count such as `12` or `12.0`, returning null for any other format."""
    return when(
        text.rlike(_COUNT_PATTERN), substring_index(text, ".", 1).cast("bigint")
    )


def parse_whole_number(column: str) -> Column:
    """Parse a 64-bit integer exactly from decimal or scientific notation, or return null.

    `2012.0` and `2.012E3` parse to 2012, while `12.9` and `3.junk` return null.
    """
    text = quoted(column)
    fast_path_sql = f"try_cast(if({text} like '%.0', left({text}, length({text}) - 2), {text}) as bigint)"
    int_part, frac_part, exponent = (
        f"regexp_extract(s, {_DECIMAL_PATTERN}, {group})" for group in (1, 2, 3)
    )
    significant_digits = f"length(trim(trailing '0' from {int_part} || {frac_part}))"
    integer_digits = (
        f"greatest(length({int_part}) + nvl(try_cast({exponent} as int), 0), 0)"
    )
    fallback_sql = f"""if(s rlike {_DECIMAL_PATTERN} and {significant_digits} <= {integer_digits},
        try_cast(try_cast(s as decimal(38, 0)) as bigint), null)"""
    # Wrap the fallback for rare formats in a lambda to keep it out of the per-row generated code.
    return expr(
        f"coalesce({fast_path_sql}, transform(array(trim({text})), s -> {fallback_sql})[0])"
    )


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide by `denominator + 1` so that a month with no activity scores 0."""
    return numerator / (denominator + 1)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without smoothing, returning null unless the denominator is positive."""
    return when(denominator > 0, numerator / denominator)


def clip_upper(value: Column, cap: Column) -> Column:
    """Clip a value to an upper bound. Unlike `least`, this preserves nulls."""
    return when(value > cap, cap).otherwise(value)


def round_even(value: Column, decimals: int) -> Column:
    """Round half to even as NumPy does: scale by a power of ten, round and scale back."""
    return rint(value * 10**decimals) / 10**decimals


def whole_number(value: Column, tolerance: float = 1e-6) -> Column:
    """Round to the nearest integer if it is within `tolerance`, otherwise truncate."""
    nearest = rint(value)
    return (
        when(F.abs(value - nearest) <= tolerance, nearest)
        .otherwise(value)
        .cast("bigint")
    )


def format_thousands(count: Column | str) -> Column:
    """Format an integer with commas as thousands separators."""
    return format_number(count, 0)


def deterministic_uniform(
    key_cols: Sequence[Column | str], seed: Column | int
) -> Column:
    """Hash the row key and seed to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(
        xxhash64(lit(seed).cast("bigint"), *key_cols), 11
    ) / float(2**53)
