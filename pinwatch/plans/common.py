"""Shared job helpers for reporting metrics and running independent steps concurrently."""

import json
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Metrics = dict[str, Any]

log = logging.getLogger("pinwatch")


def log_metrics(job: str, **figures: Any) -> Metrics:
    """Log a job's metrics and return them."""
    log.info("%s: %s", job, json.dumps(figures, default=str))
    return figures


def collect_single_row(df: DataFrame) -> Metrics:
    """Collect a single-row DataFrame as a dict."""
    return collect_rows(df)[0]


def collect_rows(df: DataFrame) -> list[Metrics]:
    """Collect rows to the driver as dicts. Use only for bounded results, such as a top ten."""
    return [row.asDict(recursive=True) for row in df.collect()]


def run_concurrently(spark: SparkSession, **steps: Callable[[], Any]) -> dict[str, Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Returns the results keyed by step name. Exceptions are raised only after all steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
