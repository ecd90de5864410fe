"""Tests for the pre-join filter used with large key sets."""

import pytest

from pinwatch.operators import key_filter
from tests.builders import tuples


@pytest.mark.parametrize(
    ("max_blocks", "most"), [(key_filter.MAX_BLOCKS, 2400), (1, 20_000)]
)
def test_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_blocks, most
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    df = spark.range(20_000).selectExpr("int(id) as id")
    keys_df = spark.range(0, 20_000, 10)
    candidates, unmatched = map(tuples, key_filter.split_by_keys(df, keys_df, 2000))
    assert sorted(candidates + unmatched) == tuples(df)
    assert set(tuples(keys_df)) <= set(candidates) and len(candidates) <= most
