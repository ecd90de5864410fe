"""General helpers for building columns."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    create_map,
    from_json,
    inline,
    lit,
    struct,
    try_element_at,
)
from pyspark.sql.types import DataType


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def row_sum(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def null_as_false(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return condition.eqNullSafe(True)


def lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up a key in a small dictionary, returning null if it is missing."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), key)


def typed_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a literal of the given type from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(**columns: Column) -> Column:
    """Select expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines a column's expression into every filter that references it. A
    generator acts as an optimization barrier, so the columns are wrapped in a single-row generator.
    """
    return inline(array(struct(*alias_columns(**columns))))


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per record. All records must have the same fields."""
    return inline(array(*[struct(*alias_columns(**record)) for record in records]))
