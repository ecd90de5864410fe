"""Compare exact quantiles with NumPy, lowering limits to exercise the large-data code paths."""

import numpy as np
import pytest

from pinwatch.operators import quantiles, side_table
from pinwatch.operators.quantiles import Quantile, exact_quantiles, with_quantiles
from tests.builders import frame, tuples

LEVELS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 1.0)
QUANTILE_SPECS = {f"q{i}": Quantile("x", level) for i, level in enumerate(LEVELS)}

_rng = np.random.default_rng(3)
DISTRIBUTIONS = {
    "single": np.array([7.0]),
    "constant": np.full(500, 0.1),
    "two_values": np.repeat([1.0, 2.0], 300),
    "signed": _rng.normal(size=1001),
    "heavy_tail": np.exp(_rng.normal(0, 30, size=1000)),
    "huddled": 0.5 + _rng.random(1000) * 1e-12,
    "tiny": _rng.random(700) * 1e-200,
    "hot_value": np.concatenate([np.full(600, 0.5), 0.5 + _rng.normal(0, 1e-4, 1200)]),
}


@pytest.fixture
def tight_brackets(monkeypatch):
    monkeypatch.setattr(quantiles, "BRACKET_VALUES", 10)
    monkeypatch.setattr(quantiles, "FAN_OUT", 16)


def assert_matches_numpy(spark):
    rows = [
        (name, float(value))
        for name, values in DISTRIBUTIONS.items()
        for value in values
    ]
    result_df = exact_quantiles(
        frame(spark, "shape string, x double", rows), QUANTILE_SPECS, ["shape"]
    )
    actual = {row[0]: row[1:] for row in result_df.collect()}
    for name, values in DISTRIBUTIONS.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, LEVELS), rtol=1e-15
        )


def test_grouped_quantiles_match_numpy_for_all_distributions(spark):
    assert_matches_numpy(spark)


def test_quantiles_are_exact_with_bracket_refinement(spark, tight_brackets):
    assert_matches_numpy(spark)


def test_quantiles_are_exact_when_groups_exceed_broadcast_limit(
    spark, tight_brackets, monkeypatch
):
    monkeypatch.setattr(side_table, "BROADCAST_ROWS", 3)
    assert_matches_numpy(spark)


def test_ungrouped_quantiles_are_exact_with_bracket_refinement(spark, tight_brackets):
    values = DISTRIBUTIONS["hot_value"]
    result_df = exact_quantiles(
        frame(spark, "x double", [(float(x),) for x in values]), QUANTILE_SPECS
    )
    np.testing.assert_allclose(
        result_df.first(), np.quantile(values, LEVELS), rtol=1e-15
    )


def test_ignores_null_and_non_finite_values_per_column(spark):
    rows = [
        (1, None, None),
        (2, float("nan"), None),
        (3, float("inf"), None),
        (4, 8.0, None),
    ]
    specs = {name: Quantile(name, 0.25) for name in "abc"}
    result_df = exact_quantiles(
        frame(spark, "a bigint, b double, c double", rows), specs
    )
    assert tuples(result_df) == [(1.75, 8.0, None)]


def test_with_quantiles_preserves_rows_of_all_null_groups(spark):
    df = frame(spark, "g bigint, x double", [(1, 1.0), (1, 2.0), (2, None)])
    result_df = with_quantiles(df, {"median": Quantile("x", 0.5)}, ["g"])
    assert tuples(result_df) == [(1, 1.0, 1.5), (1, 2.0, 1.5), (2, None, None)]


def test_rejects_out_of_range_quantile_level(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(3), {"p90": Quantile("id", 90)})
