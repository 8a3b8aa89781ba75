"""Test that M-tree search matches brute force and prunes candidates where possible."""

from __future__ import annotations

import math

import numpy as np
import pytest

from termwatch.llm import mtree, vector_search
from termwatch.llm.mtree import MTree
from termwatch.llm.vector_search import VectorIndex, quantize
from tests.colleges import table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import add_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def find_top_k_brute_force(vectors, query, k, excluded_id=None):
    ranked = sorted(
        (-int(v @ query), n) for n, v in enumerate(vectors) if n != excluded_id
    )
    return [(n, -score) for score, n in ranked[:k]]


def search_tree(tree, queries, k, excluded_ids=None):
    matches_by_query = [[] for _ in queries]
    for batch in tree.search(queries, k, excluded_ids):
        for query_index, vec_id, score in zip(
            batch.queries, batch.ids.tolist(), batch.scores.tolist()
        ):
            matches_by_query[query_index].append((vec_id, score))
    return matches_by_query


@pytest.mark.parametrize("cells", [1, 1 << 20])
@pytest.mark.parametrize("page_size", [2, 5, 64])
@pytest.mark.parametrize(("width", "spread"), [(1, 3), (3, 2), (16, 10**6), (4, 10**8)])
def test_tree_search_is_exact_with_ties_duplicates_and_varying_norms(
    monkeypatch, cells, page_size, width, spread
):
    monkeypatch.setattr(mtree, "_CELLS_AT_ONCE", cells)
    rng = np.random.default_rng(width)
    vectors = rng.integers(-spread, spread + 1, (300, width)) * rng.integers(
        0, 9, (300, 1)
    )
    vectors[::3] = vectors[0]
    tree = MTree.bulk_load(np.arange(300), vectors, page_size)
    assert max(len(page.targets) for page in tree.pages) <= page_size
    query_ids = np.arange(0, 300, 7)
    expected = [
        find_top_k_brute_force(vectors, vectors[query_id], 5, query_id)
        for query_id in query_ids
    ]
    assert search_tree(tree, vectors[query_ids], 5, query_ids) == expected


def test_tree_search_returns_all_vectors_when_k_exceeds_size():
    vectors = np.random.default_rng(0).integers(-9, 10, (30, 3))
    tree = MTree.bulk_load(np.arange(30), vectors, 4)
    assert search_tree(tree, vectors, 10**12) == [
        find_top_k_brute_force(vectors, query, 30) for query in vectors
    ]


@pytest.mark.parametrize("every", [97, 1])
def test_tree_search_prunes_most_clustered_vectors(every):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 24))
    points = np.repeat(centroids, 100, axis=0) + rng.normal(size=(4000, 24)) / 30
    vectors = np.floor(
        256 * points / np.linalg.norm(points, axis=1, keepdims=True)
    ).astype(int)
    tree = MTree.bulk_load(np.arange(4000), vectors, 64)
    queries = vectors[::every]
    assert sum(batch.computed for batch in tree.search(queries, 5)) < 400 * len(queries)
    assert search_tree(tree, queries, 5)[::41] == [
        find_top_k_brute_force(vectors, query, 5) for query in queries[::41]
    ]


def test_sharded_block_search_matches_brute_force(spark, scattered):
    vectors = np.random.default_rng(2).integers(-3, 4, (200, 4))
    vectors[::3] = vectors[0]
    rows = [(n, (vector / 256).tolist()) for n, vector in enumerate(vectors)]
    vectors_df = quantize(
        add_conflicting_columns(table(spark, EMBEDDING_SCHEMA, *rows, *rows[:30]))
    )
    index = VectorIndex.build(vectors_df, shard_rows=45, page_size=4)
    expected = [
        (query_id, rank, *match)
        for query_id in range(0, 200, 10)
        for rank, match in enumerate(
            find_top_k_brute_force(vectors, vectors[query_id], 5, query_id), start=1
        )
    ]
    assert (
        collect_sorted_rows(
            index.search(vectors_df.filter("vec_id % 10 = 0"), 5, block_rows=8)
        )
        == expected
    )


def test_shard_count_grows_with_vector_dimension(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_MAX_COMPONENTS", 100)
    embedding_dfs = (
        table(spark, EMBEDDING_SCHEMA, *enumerate([[0.5] * dim] * 50))
        for dim in (2, 20)
    )
    assert [VectorIndex.build(quantize(df)).shards for df in embedding_dfs] == [1, 10]


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    valid_vectors = [[1.0, -0.001], [0.5, 0.5], [9.0], [], []]
    vectors_df = quantize(
        table(
            spark,
            EMBEDDING_SCHEMA,
            *enumerate(valid_vectors + invalid_vectors),
            (None, [1.0, 1.0]),
        )
    )
    score = 256 * 128 - 128
    expected = [(0, 1, 1, score), (1, 1, 0, score), (3, 1, 4, 0), (4, 1, 3, 0)]
    assert (
        collect_sorted_rows(VectorIndex.build(vectors_df).search(vectors_df, 5))
        == expected
    )


def test_bulk_load_raises_if_scores_would_overflow():
    with pytest.raises(OverflowError):
        MTree.bulk_load(np.arange(1), np.array([[2**40]]), 4)
