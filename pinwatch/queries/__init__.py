"""Predefined queries over the feeds. Each is a function that takes `(spark, source)`.

The source is either a data folder containing `<table>.parquet` for the tables in
`pinwatch.schemas.INPUT_TABLES`, or `Inputs` with a saved panel, custom feeds or thresholds. Queries
that write output also take `out_dir`. If it is omitted, they write to a scratch folder under
`spark.checkpoint.dir` that exists for the lifetime of the application.

Each module has a `<module>_sql` counterpart with reference implementations in DuckDB SQL. These
favour clarity over scalability, and the tests compare their results with Spark's.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pinwatch.queries import (
    behaviour,
    charts,
    checks,
    consolidation,
    detection,
    maintenance,
    regions,
    segmentation,
)
from pinwatch.queries.inputs import Inputs, Source

__all__ = ["Inputs", "Query", "Source", "catalogue"]

Query = Callable[[SparkSession, Source], DataFrame]

_QUERY_MODULES = (
    consolidation,
    checks,
    maintenance,
    detection,
    behaviour,
    charts,
    segmentation,
    regions,
)


def catalogue() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
