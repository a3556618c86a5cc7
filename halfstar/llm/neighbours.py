"""Nearest neighbour search by Euclidean distance, using one vantage-point tree per shard of the vectors.

Each (query block, shard) pair is a tile searched in one task of bounded size. Spark merges the per-shard results.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.functions.arrays import to_matrix
from halfstar.llm.staging import store_with_total
from halfstar.operators.ordering import top_k_per_group
from halfstar.operators.reshape import repartition_for_compute
from halfstar.sources.scratch import drop_materialized

_LEAF_SIZE = 64
_MIN_SHARDS = 8
# Caps the size of the query-to-leaf difference array, which is fully materialized if all distances tie.
_BATCH_ELEMENTS = 2**22
# Relative tolerance on every distance bound, well above floating-point rounding error.
_DISTANCE_TOLERANCE = 1e-9
_SENTINEL_ID = np.iinfo(np.int64).max
_N_PROBES = 256
_N_FACTORS = 5
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "factor": pa.float64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(1))


@dataclass(frozen=True)
class _Leaf:
    ids: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class _SplitNode:
    """Internal node: `inside` vectors are at most `radius` from the `vantage` point, `outside` vectors at least `radius`."""

    vantage: np.ndarray
    radius: float
    inside: "_Leaf | _Split"
    outside: "_Leaf | _Split"


def build_vp_tree(ids: np.ndarray, vectors: np.ndarray) -> _Leaf | _SplitNode:
    """Build a tree by recursively splitting the vectors at the median distance from an outlying vantage point.

    Splitting by rank keeps the tree balanced even when vectors are identical.
    """
    if len(ids) <= _LEAF_SIZE:
        return _Leaf(ids, vectors)
    vantage = vectors[_distances(vectors, vectors[0]).argmax()].copy()
    distances = _distances(vectors, vantage)
    near, far = np.array_split(np.argsort(distances, kind="stable"), 2)
    return _SplitNode(
        vantage,
        distances[far[0]],
        build_vp_tree(ids[near], vectors[near]),
        build_vp_tree(ids[far], vectors[far]),
    )


class TreeSearch:
    """Batched search of one tree, tracking each query's current top `k` neighbours in `ids` and `distances`."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._relaxation = relaxation
        self.ids = np.full((len(queries), k), _SENTINEL_ID)
        self.distances = np.full((len(queries), k), np.inf)
        self.n_compared = 0

    def run(self, tree: _Leaf | _SplitNode) -> "TreeSearch":
        """Scan each query's own leaf to get an initial search radius, then scan the other leaves within that radius."""
        all_indices = np.arange(len(self._queries))
        for first_pass in (True, False):
            self._visit(
                tree, all_indices, np.full(len(all_indices), -np.inf), first_pass
            )
        return self

    def _visit(
        self,
        node: _Leaf | _SplitNode,
        active: np.ndarray,
        bounds: np.ndarray,
        first_pass: bool,
    ) -> None:
        """Search the subtree at `node` for the queries indexed by `active`.

        `bounds` are lower bounds on the distance to the node's vectors, or -inf on the path to a query's own leaf.
        """
        should_visit = (
            np.isneginf(bounds)
            if first_pass
            else bounds * self._relaxation <= self.distances[active, -1]
        )
        active = active[should_visit]
        bounds = bounds[should_visit]
        if isinstance(node, _Leaf):
            self._scan(node, active if first_pass else active[np.isfinite(bounds)])
        elif len(active):
            distances = _distances(self._queries[active], node.vantage)
            far_bounds = np.maximum(
                bounds,
                np.abs(distances - node.radius)
                - _DISTANCE_TOLERANCE * (distances + node.radius),
            )
            self._visit(
                node.inside,
                active,
                np.where(distances < node.radius, bounds, far_bounds),
                first_pass,
            )
            self._visit(
                node.outside,
                active,
                np.where(distances < node.radius, far_bounds, bounds),
                first_pass,
            )

    def _scan(self, leaf: _Leaf, active: np.ndarray) -> None:
        """Prefilter the leaf with one matrix product, then compute exact distances only for top-k candidates."""
        self.n_compared += len(active) * len(leaf.ids)
        queries = self._queries[active]
        sq_norms = np.square(queries).sum(1)[:, None] + np.square(leaf.vectors).sum(1)
        is_candidate = sq_norms * (
            1 - _DISTANCE_TOLERANCE
        ) - 2 * queries @ leaf.vectors.T <= np.square(self.distances[active, -1:])
        is_candidate &= self._query_ids[active, None] != leaf.ids
        has_candidates = is_candidate.any(1)
        active = active[has_candidates]
        is_candidate = is_candidate[has_candidates]

        exact_distances = np.full(is_candidate.shape, np.inf)
        rows, columns = np.nonzero(is_candidate)
        exact_distances[is_candidate] = _distances(
            self._queries[active[rows]], leaf.vectors[columns]
        )
        distances = np.hstack([self.distances[active], exact_distances])
        ids = np.hstack(
            [self.ids[active], np.where(is_candidate, leaf.ids, _SENTINEL_ID)]
        )
        top_k = np.lexsort((ids, distances))[:, : self.ids.shape[1]]
        self.ids[active], self.distances[active] = np.take_along_axis(
            ids, top_k, 1
        ), np.take_along_axis(distances, top_k, 1)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & (F.size(F.array_compact("embedding")) == F.size("embedding"))
    )
    valid_df = vectors.where(
        F.col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min("embedding").alias("vector")
    )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    relaxation: float = 4.0,
    shard_elements: int = 2**22,
    min_recall: float = 0.9,
) -> DataFrame:
    """Return each query's `k` nearest vectors, excluding its own id, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns, and `score` is the Euclidean distance. The triangle
    inequality gives a lower bound on the distance to a subtree, which is pruned if the relaxation factor times
    that bound exceeds the k-th best distance. A factor of 1 gives exact results; otherwise each returned distance
    is at most the factor times the true distance at that rank. Each shard and each query block holds at most
    about `shard_elements` vector elements.

    Recall at a given factor depends on the data. The factor starts at `relaxation` and is lowered, down to 1 if
    necessary, until recall on a sample of the queries is at least `min_recall`.

    Ties are broken by the smaller id. Rows are dropped if the id is null, or if the vector is null, empty, all
    zeros or has a null or non-finite element. Duplicate ids keep the smallest vector in array order. Only vectors
    of the same dimension are compared. A query with fewer than `k` candidates returns all of them.
    """
    if relaxation < 1:
        raise ValueError("relaxation must be at least 1.")
    vectors, n_vector_elements = store_with_total(
        _clean_vectors(vectors), F.size("vector")
    )
    queries, n_query_elements = store_with_total(
        _clean_vectors(queries), F.size("vector")
    )
    n_shards = max(_MIN_SHARDS, math.ceil(n_vector_elements / shard_elements))

    def search(
        query_df: DataFrame, n_elements: int, factors: Sequence[float]
    ) -> DataFrame:
        return _search_tiles(
            query_df,
            vectors,
            k,
            factors,
            n_shards,
            max(1, math.ceil(n_elements / shard_elements)),
        )

    if relaxation > 1:
        probes, n_probe_elements = store_with_total(
            queries.orderBy(F.xxhash64("id"), "id").limit(_N_PROBES), F.size("vector")
        )
        factors = [relaxation ** (step / _N_FACTORS) for step in range(_N_FACTORS + 1)]
        relaxation = _select_relaxation_factor(
            search(probes, n_probe_elements, factors).toPandas(), min_recall
        )
        drop_materialized(probes)
    return search(queries, n_query_elements, [relaxation]).drop("factor")


def _select_relaxation_factor(probe_results: pd.DataFrame, min_recall: float) -> float:
    """Return the largest factor whose probe recall is at least three standard errors above `min_recall`, or 1."""
    exact = probe_results[probe_results["factor"] == 1]
    for factor, approximate in reversed(list(probe_results.groupby("factor"))):
        joined = exact.merge(
            approximate, "left", ["query_id", "vec_id"], indicator="side"
        )
        recalls = (joined["side"] == "both").groupby(joined["query_id"]).mean()
        if recalls.mean() - 3 * recalls.sem(ddof=0) >= min_recall:
            return factor
    return 1


def _search_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    factors: Sequence[float],
    n_shards: int,
    n_blocks: int,
) -> DataFrame:
    """Return the top `k` neighbours for each `factor`, shuffling the vectors once and building one tree per tile."""

    def hash_bucket(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def explode_buckets(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def group_by_tile(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        keyed_df = (
            df.withColumn("length", F.size("vector"))
            .withColumn("shard", shard)
            .withColumn("block", block)
        )
        return repartition_for_compute(keyed_df, "length", "shard", "block").groupBy(
            "length", "shard", "block"
        )

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        results = [_NEIGHBOURS_SCHEMA.empty_table()]
        if len(query_table) and len(vector_table):
            tree, (ids, points) = build_vp_tree(
                *_to_sorted_arrays(vector_table)
            ), _to_sorted_arrays(query_table)
            batches = np.array_split(
                np.arange(len(ids)),
                math.ceil(points.size * _LEAF_SIZE / _BATCH_ELEMENTS),
            )
            for batch, factor in itertools.product(batches, factors):
                search = TreeSearch(ids[batch], points[batch], k, factor).run(tree)
                hits = np.nonzero(np.isfinite(search.distances))
                columns = [
                    ids[batch][hits[0]],
                    search.ids[hits],
                    search.distances[hits],
                ]
                results.append(
                    pa.table(
                        [np.full(len(hits[0]), float(factor)), *columns],
                        schema=_NEIGHBOURS_SCHEMA,
                    )
                )
        return pa.concat_tables(results)

    tiles = group_by_tile(
        queries, explode_buckets(n_shards), hash_bucket(n_blocks)
    ).cogroup(group_by_tile(vectors, hash_bucket(n_shards), explode_buckets(n_blocks)))
    candidates = tiles.applyInArrow(search_tile, from_arrow_schema(_NEIGHBOURS_SCHEMA))
    nearest = top_k_per_group(
        candidates, ["factor", "query_id"], ["score", "vec_id"], k
    )
    return nearest.select(
        "factor", "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def _to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors sorted by id, so that a retried task builds the same tree."""
    table = table.sort_by("id")
    return table["id"].to_numpy(), to_matrix(
        table["vector"].combine_chunks(), table["length"][0].as_py()
    ).astype(float)
