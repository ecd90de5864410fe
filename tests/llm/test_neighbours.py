"""Test the Voronoi top-k join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from pinwatch.llm import neighbours, queries
from pinwatch.llm.neighbours import quantize, top_k_join
from tests.builders import tuples
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    int_rows = [(vec_id, [int(x) for x in vector]) for vec_id, vector in rows]
    return spark.createDataFrame(int_rows, "vec_id long, vector array<long>").coalesce(
        2
    )


def brute_force_top_k(query_rows, rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(int(a) * int(b) for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centres = 1000 * np.vstack([np.eye(6), -np.eye(6)])
    return list(enumerate(rng.normal(centres[rng.integers(12, size=count)], 15)))


VECTOR_DATASETS = {
    "clusters": generate_clustered_vectors(900),
    "any_lengths": list(
        enumerate(
            np.random.default_rng(2).normal(size=(600, 6)) * np.arange(600)[:, None]
        )
    ),
    "ties_and_copies": list(
        enumerate(
            [*np.random.default_rng(3).integers(-1, 2, (400, 6)), *[[1] * 6] * 200]
        )
    ),
    "beyond_doubles": [
        (n, [2**29 + n % 7, 2**29 - n % 5, 0, 0, 0, 1]) for n in range(100)
    ],
}


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_top_k_matches_brute_force_across_many_blocks(spark, shape):
    rows = VECTOR_DATASETS[shape]
    top_k_df = top_k_join(
        make_vectors_df(spark, rows[::4]),
        make_vectors_df(spark, rows),
        k=5,
        block_values=6 * 60,
    )
    assert tuples(top_k_df) == brute_force_top_k(rows[::4], rows, 5)


def test_prunes_candidates_that_cannot_be_in_top_k(spark, monkeypatch):
    captured_tiles = []
    original_tiles = neighbours._tiles

    def capture_tiles(*args):
        captured_tiles.extend(original_tiles(*args))
        return captured_tiles

    monkeypatch.setattr(neighbours, "_tiles", capture_tiles)
    vectors_df = make_vectors_df(spark, generate_clustered_vectors(10_000))
    top_k_join(vectors_df, vectors_df, k=3, block_values=6 * 200)
    assert captured_tiles[1].count() < 0.4 * 10_000 * (10_000 / 200)


def test_handles_edge_case_embeddings_and_empty_inputs(spark):
    valid_rows = [
        (0, [0.5, -0.0004]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, 0.0]),
        *[(4, [0.25, 1.0])] * 2,
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors_df = quantize(
        with_conflicting_columns(embeddings_df, "vector", "cell", "score")
    )
    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    assert tuples(top_k_join(vectors_df, vectors_df)) == brute_force_top_k(
        rows[:-1], rows, 10
    )
    assert top_k_join(vectors_df, vectors_df.limit(0)).collect() == []
    assert top_k_join(vectors_df.limit(0), vectors_df).collect() == []


def test_raises_on_int64_score_overflow(spark):
    large_values_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        top_k_join(large_values_df, large_values_df)


def test_search_plan_has_no_cross_join(spark, sample_dir, capsys):
    queries.top_k_search(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert (
        "WindowGroupLimit" in plan
        and "Cartesian" not in plan
        and "NestedLoop" not in plan
    )
