import math

import numpy as np
import pyarrow as pa
import pytest

from samecar.llm import vector_search
from samecar.llm.kernels.sorted_lists import find_best_matches
from tests.llm.support import get_physical_plan, add_conflicting_columns


def vectors(spark, rows):
    columns = [
        pa.array([r[0] for r in rows], pa.int64()),
        pa.array([r[1] for r in rows], pa.list_(pa.float64())),
    ]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def brute_force_top_k(queries, candidates, k):
    def quantized_dot_product(a, b):
        return sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(a, b))

    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-quantized_dot_product(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("block_components", [200, 1 << 20])
def test_search_matches_brute_force(spark, block_components):
    rng = np.random.default_rng(1)
    embeddings = (
        rng.normal(size=(150, 8)).tolist()
        + [[0.5] * 8] * 60
        + [[0.0] * 8, [], [1.0, -2.0]]
    )
    rows = list(zip(rng.permutation(len(embeddings)).tolist(), embeddings))
    queries = rows[::7] + rows[-2:]
    matches_df = vector_search.top_k(
        vectors(spark, queries),
        vectors(spark, rows),
        5,
        block_components=block_components,
    )
    assert sorted(matches_df.collect()) == brute_force_top_k(queries, rows, 5)
    assert "Cartesian" not in get_physical_plan(
        matches_df
    ) and "NestedLoop" not in get_physical_plan(matches_df)


def test_skips_invalid_rows_and_keeps_duplicate_candidates(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-1.0, 0.0])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = add_conflicting_columns(vectors(spark, valid_rows + invalid_rows))
    assert sorted(
        vector_search.top_k(vectors_df, vectors_df, 10).collect()
    ) == brute_force_top_k(dict(valid_rows).items(), valid_rows, 10)


@pytest.mark.parametrize("size", [1e6, 1e9])
def test_large_components_are_scored_exactly(spark, size):
    queries = [(0, [1000.001, 0.003])]
    rows = [(1, [size, 0.001]), (2, [size, 0.002]), (3, [-size, 5.0])]
    matches_df = vector_search.top_k(vectors(spark, queries), vectors(spark, rows), 2)
    assert sorted(matches_df.collect()) == brute_force_top_k(queries, rows, 2)


def test_empty_tables(spark):
    single_row_df = vectors(spark, [(1, [1.0])])
    empty_df = vectors(spark, [])
    for queries_df, candidates_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert vector_search.top_k(queries_df, candidates_df, 3).collect() == []


def test_search_stops_early_when_unseen_candidates_cannot_reach_top_k():
    matrix = np.random.default_rng(2).integers(-5, 6, size=(1000, 6)).astype(float)
    matrix[[10, 20, 30]] = [[-300], [-200], [-100]]
    (result,) = find_best_matches(
        np.array([-1]), np.full((1, 6), -7.0), np.arange(1000), matrix, 3
    )
    assert result.vec_ids.tolist() == [10, 20, 30] and result.depth == 500
