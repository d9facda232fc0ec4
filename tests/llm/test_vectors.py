"""Test top-k search and embedding deduplication against brute-force pairwise comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import reference_components, table
from wakeline.llm import search
from wakeline.llm.embedding_duplicates import find_embedding_duplicates

INVALID_VECTORS = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]


def make_embeddings_df(spark, vectors, ids=None):
    rows = [
        {"vec_id": vec_id, "embedding": vector, "label": None}
        for vec_id, vector in zip(ids or range(len(vectors)), vectors)
    ]
    return table(spark, "embeddings", rows, clashing=True)


@pytest.mark.parametrize(
    "count, shard_values", [(4, 1000), (600, 1000), (600, 1 << 20)]
)
def test_top_k_search_matches_brute_force(spark, count, shard_values):
    # Coarse values produce many ties, and a third of the rows share the same vector.
    points = np.random.default_rng(1).integers(-3, 4, (count, 6)).astype(
        np.float32
    ) / np.float32(200)
    points[::3], points[1, 3:] = points[0], 0
    vectors = points.tolist()
    vectors[1] = vectors[1][:3]
    embeddings = make_embeddings_df(
        spark, [*vectors, *INVALID_VECTORS, vectors[0]], [*range(count + 4), None]
    )
    embeddings = embeddings.withColumn(
        "embedding", search.quantize(F.col("embedding"), 256)
    )
    top_k_df = search.top_k_search(
        embeddings,
        embeddings.filter("vec_id % 20 <= 1"),
        5,
        shard_values=shard_values,
        leaf_points=4,
    )

    quantized = np.floor(points.astype(float) * 256).astype(int)
    expected = [
        (query, rank, other, -score)
        for query in range(count)
        if query % 20 <= 1
        for rank, (score, other) in enumerate(
            sorted(
                (-quantized[query] @ quantized[other], other)
                for other in range(count)
                if other != query
            )[:5],
            1,
        )
    ]
    assert sorted(map(tuple, top_k_df.collect())) == expected


def test_search_scores_large_values_exactly_or_raises_and_keeps_duplicate_rows(spark):
    def search_top_two(vectors: list, ids: list) -> list[tuple]:
        embeddings = make_embeddings_df(spark, vectors, ids).withColumn(
            "embedding", search.quantize(F.col("embedding"), 256)
        )
        return sorted(
            map(tuple, search.top_k_search(embeddings, embeddings, 2).collect())
        )

    vectors = [[2.0**40, 1.0], [1.0, 3.0], [1.0, 3.0]]
    score = 2**56 + 3 * 2**16
    assert search_top_two(vectors, [1, 2, 2]) == [
        (1, 1, 2, score),
        (1, 2, 2, score),
        (2, 1, 1, score),
        (2, 1, 1, score),
    ]
    with pytest.raises(OverflowError):
        search_top_two([[3e38, 0.0], [2.0, 0.0]], [1, 2])


def test_bounding_boxes_and_score_threshold_prune_most_leaves():
    class LeafAccessCounter(np.ndarray):
        leaves = 0

        def __getitem__(self, index):
            LeafAccessCounter.leaves += np.size(index)
            return np.asarray(self)[index]

    points = np.random.default_rng(2).integers(-1000, 1000, (4096, 3))
    tree = search.build_tree(np.arange(4096), points, 16)
    tree = tree._replace(points=tree.points.view(LeafAccessCounter))
    _, scores = search.search_tree(
        tree, points[:50], np.full(50, -1), np.full(50, -(10**9)), 5
    )
    assert (
        np.array_equal(scores, -np.sort(-points[:50] @ points.T)[:, :5])
        and LeafAccessCounter.leaves < 0.05 * 50 * 256
    )
    LeafAccessCounter.leaves = 0
    search.search_tree(tree, points[:50], np.full(50, -1), np.full(50, 10**9), 5)
    assert LeafAccessCounter.leaves <= 1


@pytest.mark.parametrize("cell_values", [200, 1200, 1 << 20])
def test_link_counts_and_connected_components_match_brute_force(spark, cell_values):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 20))
    points = centres[rng.integers(40, size=420)] + rng.normal(
        size=(420, 20)
    ) * rng.uniform(0.1, 0.5, (420, 1))
    # Include scaled copies of one vector, which no hyperplane can split, plus exact duplicates and a truncated vector.
    points[:130], points[130:150], points[150, 10:] = (
        centres[0] * 2.0 ** np.arange(-65, 65)[:, None],
        points[151],
        0,
    )
    points = points.astype(np.float32)
    vectors = points.tolist()
    vectors[150] = vectors[150][:10]
    degenerate_vectors = [*INVALID_VECTORS, [], [0.0] * 20, [0.0] * 20]
    rows = find_embedding_duplicates(
        make_embeddings_df(spark, vectors + degenerate_vectors),
        block_dimensions=6,
        cell_values=cell_values,
    ).collect()

    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(420, dtype=bool)
    component_ids = reference_components(
        range(420 + len(degenerate_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    link_counts = [*adjacency.sum(axis=1), *[0] * len(degenerate_vectors)]
    expected = [
        (
            vec_id,
            link_counts[vec_id],
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    ]
    assert (
        sorted((row.vec_id, row.n_links, row.component_id, row.kept) for row in rows)
        == expected
    )


def test_duplicate_rows_are_linked_and_null_ids_sort_last(spark):
    rows = find_embedding_duplicates(
        make_embeddings_df(spark, [[1.0, 0.0], [1.0, 0.0], [1.0, 0.1]], [7, 7, None])
    ).collect()
    assert {
        (row.vec_id, row.n_links, row.component_id, row.kept, row["vector"])
        for row in rows
    } == {
        (7, 2, 7, True, "own"),
        (None, 2, 7, False, "own"),
    }
