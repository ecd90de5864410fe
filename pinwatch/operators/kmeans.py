"""K-means implemented as grouped aggregations.

MLlib fits one model per run from a single initialization that it chooses itself. An audit needs
the best of many initializations, for several k or hundreds of districts at once, and support for
explicit initial centres. Here the centres of all models are held in a lookup table and updated in
one scan with map-side aggregation. Groups of points are never collected, regardless of size.
"""

import logging
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    desc,
    explode,
    expr,
    lit,
    log1p,
    min_by,
    struct,
    try_divide,
)

from pinwatch.errors import TooFewPointsError
from pinwatch.functions.columns import typed_literal
from pinwatch.functions.numbers import deterministic_uniform
from pinwatch.operators.side_table import LookupTable
from pinwatch.workspace import cached

log = logging.getLogger(__name__)

# A model has converged when the sum of its squared centre shifts is at most this value.
TOLERANCE = 1e-4
MAX_PASSES = 300


def squared_distance(features: Sequence[str], centre: str) -> Column:
    """Return the squared distance to `centre`, a SQL expression for an array of coordinates."""
    terms = (f"pow({name} - {centre}[{i}], 2)" for i, name in enumerate(features))
    return expr(" + ".join(terms))


def centroid_aggregate(features: Sequence[str]) -> Column:
    """Return an aggregate for a group's centroid as an array of coordinates."""
    return expr(f"array({', '.join(f'avg({name})' for name in features)})")


def scatter(features: Sequence[str]) -> Column:
    """Return an aggregate for the sum of squared distances to the group's centroid."""
    return expr(" + ".join(f"var_pop({name})" for name in features)) * count("*")


def assign_nearest_centre(
    points: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Add `cluster` and `sq_distance` given up to `k` `centres`; ties go to the lowest index."""
    distances = array(
        *[squared_distance(features, f"get(centres, {c})") for c in range(k)]
    )
    return points.withColumn("distances", distances).selectExpr(
        "* except (distances)",
        "int(array_position(distances, array_min(distances))) - 1 as cluster",
        "array_min(distances) as sq_distance",
    )


def fit_kmeans(
    points: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    seed: Column | int,
    starts: int,
    by: Sequence[str] = (),
    key: str = "pincode",
) -> LookupTable:
    """Fit one model per group and k, returning the `by` columns, `k` and `centres`.

    Each start is initialized and run to convergence on all points, and the lowest-cost one is kept.
    All starts and models share the same passes. A model is omitted if its group has fewer than k
    distinct points. `points` should be of unit scale; `seed` may differ by group.
    """
    with cached(points.select(*by, key, *features)) as cached_df:
        initial_centres = _init_kmeans_plus_plus(
            cached_df, features, max(k_values), seed, starts, by, key
        )
        # The first k centres are a valid initialization for k, so all values of k can share one.
        initial_df = initial_centres.frame.withColumn(
            "k", explode(lit(list(k_values)))
        ).where("size(centres) >= k")
        model_keys = [*by, "k", "start"]
        models = LookupTable(
            initial_df.selectExpr(
                *model_keys, "slice(centres, 1, k) centres", "true moving"
            )
        )
        converged_dfs = []
        for _ in range(MAX_PASSES):
            updated_df = _run_lloyd_iteration(
                models.onto(cached_df, by).where("moving"),
                model_keys,
                features,
                max(k_values),
            )
            models = LookupTable(updated_df, may_be_large=not models.is_small)
            if not models.any("moving"):
                break
            if not models.all("moving"):
                converged_dfs.append(models.frame.where("not moving"))
        else:
            log.warning(
                "k-means stopped after %d passes with centres still moving", MAX_PASSES
            )
    grouped_models = reduce(DataFrame.union, converged_dfs, models.frame).groupBy(
        *by, "k"
    )
    best_centres = min_by("centres", struct("cost", "start")).alias("centres")
    return LookupTable(grouped_models.agg(best_centres), may_be_large=bool(by))


def _init_kmeans_plus_plus(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    seed: Column | int,
    starts: int,
    by: Sequence[str],
    key: str,
) -> LookupTable:
    """Choose up to `k` distinct `centres` per group and `start` by k-means++, one pass per centre.

    Points are sampled with probability proportional to their squared distance from the nearest
    chosen centre (Arthur and Vassilvitskii, 2007). Selecting the point with the smallest
    exponential variate divided by its weight makes this an aggregation, independent of row order.
    """
    candidates_df = points.withColumn("start", explode(lit(list(range(starts)))))
    weighted_df = candidates_df.withColumn("sq_distance", lit(1.0))
    next_centre = _sql_array(f"min_by({name}, wait)" for name in features)
    for num_chosen in range(k):
        uniform = deterministic_uniform([key, "start", lit(num_chosen)], seed)
        sampling_df = weighted_df.withColumn(
            "wait", try_divide(-log1p(-uniform), "sq_distance")
        )
        chosen_centres = (
            _sql_array(_centre_passthrough_aggregates(centre, features))
            for centre in range(num_chosen)
        )
        centres = f"filter({_sql_array([*chosen_centres, next_centre])}, c -> c[0] is not null) as centres"
        initial_centres = LookupTable(
            sampling_df.groupBy(*by, "start").agg(expr(centres)), bool(by)
        )
        weighted_df = assign_nearest_centre(
            initial_centres.onto(points, by), features, num_chosen + 1
        )
    return initial_centres


def _run_lloyd_iteration(
    joined_df: DataFrame, model_keys: Sequence[str], features: Sequence[str], k: int
) -> DataFrame:
    """Update each model's `centres` to the cluster means; empty clusters keep their centre."""

    def build_centroid_sql(cluster: int) -> str:
        cluster_filter = f"filter (where cluster = {cluster})"
        fallback_centre = _centre_passthrough_aggregates(cluster, features)
        return _sql_array(
            f"nvl(sum({x}) {cluster_filter} / count(*) {cluster_filter}, {c})"
            for x, c in zip(features, fallback_centre)
        )

    previous_centres = _sql_array(
        _sql_array(_centre_passthrough_aggregates(cluster, features))
        for cluster in range(k)
    )
    squared_shifts = (
        "zip_with(flatten(before), flatten(centres), (a, b) -> pow(a - b, 2))"
    )
    return (
        assign_nearest_centre(joined_df, features, k)
        .groupBy(*model_keys)
        .agg(
            expr(f"slice({previous_centres}, 1, k) as before"),
            expr(
                f"slice({_sql_array(map(build_centroid_sql, range(k)))}, 1, k) as centres"
            ),
            expr("sum(sq_distance) as cost"),
        )
        .selectExpr(
            *model_keys,
            "centres",
            "cost",
            f"aggregate({squared_shifts}, 0D, (a, b) -> a + b) > {TOLERANCE} moving",
        )
    )


def _centre_passthrough_aggregates(cluster: int, features: Sequence[str]) -> list[str]:
    """Build scalar aggregates that pass a centre through a groupBy; an array would force a sort."""
    return [f"max(get(centres, {cluster})[{i}])" for i in range(len(features))]


def _sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def farthest_first_kmeans(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    passes: int,
    key: str = "pincode",
) -> DataFrame:
    """Add `cluster` and `sq_distance` using deterministic, reproducible k-means.

    The first centre is the point with the smallest key; each subsequent one is the point farthest
    from those already chosen (Gonzalez, 1985). Lloyd iterations follow, with centres rounded to
    nine decimals so summation order does not affect the result. Only the k centres are collected.
    """
    with cached(points.select(key, *features)) as cached_df:
        centres = _init_farthest_first(cached_df, features, k, key)
        for _ in range(passes):
            clusters = _assign_to_centres(cached_df, features, centres).groupBy(
                "cluster"
            )
            means = dict(clusters.agg(centroid_aggregate(features)).collect())
            updated_centres = [
                (
                    [round(value, 9) for value in means[cluster]]
                    if cluster in means
                    else centre
                )
                for cluster, centre in enumerate(centres)
            ]
            if updated_centres == centres:
                break
            centres = updated_centres
    return _assign_to_centres(points, features, centres)


def _init_farthest_first(
    points: DataFrame, features: Sequence[str], k: int, key: str
) -> list[list[float]]:
    centres: list[list[float]] = []
    candidates_df = points.orderBy(key)
    while len(centres) < k:
        next_centre = candidates_df.select(*features).first()
        if next_centre is None or list(next_centre) in centres:
            raise TooFewPointsError(f"{k} clusters need at least {k} distinct points")
        centres.append(list(next_centre))
        candidates_df = _assign_to_centres(points, features, centres).orderBy(
            desc("sq_distance"), key
        )
    return centres


def _assign_to_centres(
    points: DataFrame, features: Sequence[str], centres: list[list[float]]
) -> DataFrame:
    # explode() keeps the centres from being inlined, so all passes reuse the same generated code.
    centres_col = explode(typed_literal([centres], "array<array<array<double>>>"))
    assigned_df = assign_nearest_centre(
        points.withColumn("centres", centres_col), features, len(centres)
    )
    return assigned_df.drop("centres")
