"""Test histogram-sort sharding: shard balance, row ordering and the query plan."""

import re

import pytest

from pinwatch.llm import queries
from pinwatch.llm.sharding import shard
from tests.builders import tuples
from tests.llm.corpus import (
    make_corpus,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)


def assert_balanced_and_contiguous(sharded_pdf, num_shards, tolerance):
    sizes = (
        sharded_pdf.groupby("shard")["size"]
        .sum()
        .reindex(range(num_shards), fill_value=0)
    )
    mean_size = sharded_pdf["size"].sum() / num_shards
    boundary_errors = sizes.cumsum() - mean_size * (sizes.index + 1)
    assert boundary_errors.abs().max() <= max(
        tolerance * mean_size, sharded_pdf["size"].max() / 2
    )
    for _, slots in sharded_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_sample_corpus_is_balanced_across_all_shards(spark, sample_dir):
    sharded_pdf = queries.sharding(spark, sample_dir).toPandas()
    assert sharded_pdf.shard.nunique() == 24 and sharded_pdf.grown_shard.isna().all()
    assert_balanced_and_contiguous(sharded_pdf, 24, 0.001)


def test_splits_hot_key_and_colocates_small_duplicate_groups(spark):
    texts = (
        ["the same again"] * 1500
        + [make_random_text(3, seed // 3) for seed in range(2400)]
        + ["x" * 200]
    )
    sharded_pdf = shard(make_corpus(spark, enumerate(texts)), 6, tolerance=0).toPandas()
    assert_balanced_and_contiguous(sharded_pdf, 6, 0)
    shards_per_text = sharded_pdf.groupby("text").shard.nunique()
    assert (
        shards_per_text["the same again"] > 1
        and (shards_per_text.drop("the same again") == 1).all()
    )


def test_assignment_ignores_input_layout_and_parallelism_exceeds_shard_count(spark):
    rows = [(i, make_random_text(i % 40, i)) for i in range(600)]
    forward_df, reversed_df = (
        shard(make_corpus(spark, rows[::step], 3 + step), 2) for step in (1, -1)
    )
    assert tuples(forward_df) == tuples(reversed_df)
    assert_balanced_and_contiguous(forward_df.toPandas(), 2, 0.001)
    assert forward_df.selectExpr("spark_partition_id()").distinct().count() == 8


def test_assigns_all_edge_case_rows_and_preserves_other_columns(spark):
    docs_df = with_conflicting_columns(
        make_corpus(spark, make_edge_case_rows()), "key", "Part", "shard", "size"
    )
    sharded_pdf = shard(docs_df, 24).toPandas()
    assert sorted(sharded_pdf["size"]) == sorted(
        len((text or "").encode()) + 8 for _, text in make_edge_case_rows()
    )
    assert (sharded_pdf[["key", "Part", "odd.name"]] == "mine").all(axis=None)
    assert_balanced_and_contiguous(sharded_pdf, 24, 0.001)


def test_empty_corpus_returns_no_rows_and_zero_shards_raises(spark):
    assert shard(make_corpus(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        shard(make_corpus(spark, []), 0)


def test_plan_shuffles_once_without_text_column_or_python_udfs(
    spark, sample_dir, capsys
):
    queries.sharding(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    [exchange_input] = re.findall(r"^\(\d+\) Exchange\n(.*)", plan, re.MULTILINE)
    assert "text#" not in exchange_input and not re.search("Python|Arrow|Pandas", plan)
