import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from halfstar.llm import queries
from halfstar.llm.neighbours import TreeSearch, build_vp_tree, find_nearest_neighbours
from tests.llm.support import to_multiset, table

VECTORS_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>"


def brute_force_search(ids, points, query_ids, k=10):
    neighbours = []
    for query_id in query_ids:
        distances = np.sqrt(np.square(points - points[ids == query_id]).sum(1))
        nearest = sorted(
            pair
            for pair in zip(distances.tolist(), ids.tolist())
            if pair[1] != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        ]
    return neighbours


def test_unrelaxed_search_is_exact_across_shards_and_blocks_with_ties(spark):
    points = np.random.default_rng(0).integers(1, 9, (6000, 3)).astype(float)
    points[::3] = 4
    vectors = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    neighbours = find_nearest_neighbours(
        vectors.where("vec_id % 10 = 0"), vectors, relaxation=1, shard_elements=1500
    )
    assert sorted(neighbours.collect()) == brute_force_search(
        np.arange(6000), points, range(0, 6000, 10)
    )


def test_relaxation_reduces_comparisons_within_approximation_bound():
    ids = np.arange(20_000)
    points = np.random.default_rng(1).normal(size=(20_000, 6))
    tree = build_vp_tree(ids, points)
    exact, relaxed = (
        TreeSearch(ids[:200], points[:200], 10, relaxation).run(tree)
        for relaxation in (1, 4)
    )
    assert 2 * relaxed.n_compared < exact.n_compared < 0.3 * 200 * 20_000
    assert (relaxed.distances <= 4 * exact.distances).all()


def test_recall_on_dataset_embeddings(spark, large_dir):
    vectors = pd.read_parquet(f"{large_dir}/embeddings.parquet")
    ids = vectors.vec_id.to_numpy()
    points = np.stack(vectors.embedding).astype(float)
    nearest = brute_force_search(ids, points, ids[ids % 100 == 0])
    expected = {(query_id, vec_id, score) for query_id, _, vec_id, score in nearest}
    actual = queries.embedding_neighbours(spark, large_dir).drop("rank").collect()
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_recall_under_heavy_pruning(spark):
    ids = np.arange(100_000)
    points = np.random.default_rng(2).normal(size=(100_000, 16)).astype(np.float32)
    vectors = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": list(points)})
    )
    expected = set()
    for query_id in ids[::100]:
        nearest = np.argpartition(np.square(points - points[query_id]).sum(1), 11)[:11]
        expected |= {(query_id, vec_id) for vec_id in nearest if vec_id != query_id}
    actual = (
        find_nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)
        .select("query_id", "vec_id")
        .collect()
    )
    recall = len(expected & set(actual)) / len(expected)
    assert len(actual) == len(expected)
    assert recall >= 0.9


def test_ignores_invalid_vectors(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [4.0, 4.0]),
        (11, [9.0, 9.0]),
        (12, [1.0, 0.0, 0.0]),
    ]
    vectors = table(
        spark,
        [*enumerate(invalid_embeddings), (None, [1.0, 1.0]), *valid_rows],
        VECTORS_SCHEMA,
    )
    assert to_multiset(find_nearest_neighbours(vectors, vectors)) == to_multiset(
        [(10, 1, 11, 5.0), (11, 1, 10, 5.0)]
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    neighbours = find_nearest_neighbours(empty_df, empty_df)
    assert neighbours.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert neighbours.collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        find_nearest_neighbours(empty_df, empty_df, relaxation=0.5)
