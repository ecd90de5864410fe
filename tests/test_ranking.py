"""Tests for ranking, top-N selection and sampling."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from pinwatch.operators.ranking import (
    with_running_total,
    sample_per_group,
    top_n,
    with_rank,
)
from tests.builders import frame, tuples


@pytest.fixture
def many_tasks(spark):
    """Return a session with AQE coalescing disabled so small shuffles partition like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_top_n_breaks_ties_by_ascending_pincode(spark):
    tied_df = frame(
        spark, "pincode bigint, x double", [(n, 0.5) for n in range(12, 0, -1)]
    )
    assert tuples(top_n(tied_df, "x"), "rank_no", "pincode") == [
        (n, n) for n in range(1, 11)
    ]


@pytest.mark.parametrize(("lowest", "order"), [(False, [3, 2, 1]), (True, [2, 3, 1])])
def test_top_n_sorts_nulls_last(spark, lowest, order):
    df = frame(spark, "pincode bigint, x double", [(1, None), (2, 0.0), (3, 4.0)])
    ranked_df = top_n(df, "x", lowest=lowest)
    assert tuples(ranked_df, "rank_no", "pincode") == list(enumerate(order, 1))


@pytest.mark.parametrize("size", [0, 3, 3000])
def test_ranks_are_consecutive_across_partitions(many_tasks, size):
    df = many_tasks.range(size).selectExpr("id", "if(id % 3 = 0, 2, id % 50) as score")
    ranked = tuples(with_rank(df, [desc("score"), "id"]), "rank_no", "score", "id")
    assert [rank for rank, _, _ in ranked] == list(range(1, size + 1))
    assert ranked == sorted(ranked, key=lambda row: (-row[1], row[2]))


def test_running_totals_accumulate_across_partitions(many_tasks):
    totals_df = with_running_total(
        many_tasks.range(1000), ["id"], col("id") * 2**32, "total"
    )
    expected = accumulate(n * 2**32 for n in range(1000))
    assert [total for _, total in tuples(totals_df)] == list(expected)


def test_sample_is_uniform_weighted_and_independent_of_row_order(spark):
    df = spark.range(50_030).selectExpr(
        "id", "if(id < 50000, 'large', 'small') as tier"
    )
    sample = tuples(sample_per_group(df, "tier", ["id"], 1000, seed=42))
    large_tier_rows = [row for row in sample if row[1] == "large"]

    assert [row[2:] for row in large_tier_rows] == [
        (rank, 50.0) for rank in range(1, 1001)
    ]
    assert sample[1000:] == [(50_000 + n, "small", n + 1, 1.0) for n in range(30)]
    normalized_ids = np.array([row[0] for row in large_tier_rows]) / 50_000
    assert np.abs(normalized_ids - np.linspace(0, 1, 1000)).max() < 0.06
    shuffled_df = df.repartition(5).sortWithinPartitions(desc("id"))
    assert (
        tuples(sample_per_group(shuffled_df, "tier", ["id"], 1000, seed=42)) == sample
    )
    assert tuples(sample_per_group(df, "tier", ["id"], 1000, seed=43)) != sample
