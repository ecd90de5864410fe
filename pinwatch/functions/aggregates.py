"""Aggregate expressions whose results do not depend on the order of the rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    get,
    lit,
    min_by,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """The sum of each column, under the column's own name."""
    return [expr(f"sum({name}) as {name}") for name in columns]


def sum_or_zero(value: Column | str) -> Column:
    """A sum that is 0, not null, when there is nothing to add."""
    return zeroifnull(F.sum(value))


def sum_if(condition: Column, value: Column) -> Column:
    """The sum over the rows that meet a condition; 0 without any."""
    return sum_or_zero(when(condition, value))


def arg_max(label: str, value: str) -> Column:
    """The label of the row with the largest value; the smallest label wins a tie."""
    return min_by(label, struct(-col(value), label))


def arg_min(label: str, value: str) -> Column:
    """The label of the row with the smallest value; the smallest label wins a tie."""
    return min_by(label, struct(value, label))


def mean_of_months(value: Column | str) -> Column:
    """The mean of one pincode's non-null monthly values.

    The values are added in ascending order. Equal pincodes therefore get bit-equal means and fall
    on the same side of a cut-off, however the rows were shuffled. The calendar bounds the list.
    """
    values = sort_array(collect_list(value))
    return try_divide(aggregate(values, lit(0.0), lambda a, b: a + b), F.size(values))


def median_of_months(value: Column | str) -> Column:
    """The median of one pincode's non-null monthly values; it shares the mean's list."""
    values = sort_array(collect_list(value))
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
