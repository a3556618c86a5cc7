"""Jaccard similarity self-join that finds pairs of users who rated largely the same movies.

Similar users must share one of their less popular movies, so prefix filtering limits the search to users who have
the same movie in their prefix. These users are compared within a task using 1-bit MinHash sketches
(Li and König, 2010), and only the few candidate pairs are emitted as rows and verified exactly. Each rating is
shuffled once, unless its movie's raters span multiple blocks.
"""

import functools
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar import settings
from halfstar.functions.arrays import to_matrix, to_vectors
from halfstar.operators.fanout import fan_out
from halfstar.operators.lookup import Dimension, attach, join_dimension_single_pass
from halfstar.operators.reshape import repartition_for_compute
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import USER_MOVIE_KEY

_SKETCH_WORDS = 8
_SKETCH_BITS = 64 * _SKETCH_WORDS
_MAX_USERS_PER_BLOCK = 1024


def find_similar_user_pairs(
    ratings: DataFrame,
    min_jaccard: Fraction = Fraction(1, 2),
    min_movies: int = 10,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Find pairs of users with at least `min_movies` movies each and a Jaccard similarity of at least `min_jaccard`.

    Returns `user_a` < `user_b` with their exact `n_common` and `jaccard`. A pair exactly at the threshold is
    missed with probability at most `miss_rate`; more similar pairs are missed less often.
    """
    user_movies = Dimension.store(
        ratings.select(*USER_MOVIE_KEY).distinct(), *USER_MOVIE_KEY
    )
    # Bucket popularity on a log scale (four levels per doubling), so even heavy users have few distinct levels.
    level = F.floor(4 * F.log2(F.count("*"))).alias("level")
    leveled_df = attach(
        user_movies.frame,
        Dimension.store(user_movies.frame.groupBy("movie_id").agg(level), "movie_id"),
    )
    users = _with_sketches(
        _compute_prefix_filter_limits(leveled_df, min_jaccard, min_movies),
        user_movies.frame,
    )
    prefix_df = attach(leveled_df.filter("level > 0"), users, how="inner").filter(
        "level <= last_level"
    )

    find_pairs = functools.partial(
        _find_candidate_pairs, min_jaccard, max_hamming_distance(min_jaccard, miss_rate)
    )
    candidates = _build_block_pairs(prefix_df).mapInArrow(
        find_pairs, "user_a BIGINT, user_b BIGINT, both_sizes BIGINT"
    )
    user_a_movies = fan_out(
        materialize(candidates.distinct()),
        user_movies.frame.withColumnRenamed("user_id", "user_a"),
        "user_a",
    )
    return (
        join_dimension_single_pass(user_a_movies, user_movies.renamed(user_id="user_b"))
        .groupBy("user_a", "user_b", "both_sizes")
        .agg(F.count("*").alias("n_common"))
        .filter(
            f"n_common * {min_jaccard.denominator} >= (both_sizes - n_common) * {min_jaccard.numerator}"
        )
        .selectExpr(
            "user_a",
            "user_b",
            "n_common",
            "n_common / (both_sizes - n_common) AS jaccard",
        )
    )


def max_hamming_distance(jaccard: Fraction, miss_rate: float) -> int:
    """Return the Hamming distance that sketches with similarity `jaccard` exceed with probability <= `miss_rate`."""
    p_mismatch = float(1 - jaccard) / 2
    tail_prob = 0.0
    for n in range(_SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(_SKETCH_BITS, n)
            * p_mismatch**n
            * (1 - p_mismatch) ** (_SKETCH_BITS - n)
        )
        if tail_prob > miss_rate:
            return n
    return 0


def compute_minhash_sketches(hash_sets: pa.Array) -> pa.Array:
    """Compute a 1-bit MinHash sketch with 512 permutations for each non-empty list of hashes."""
    hashes = hash_sets.flatten().to_numpy().view(np.uint64)
    sizes = hash_sets.value_lengths().to_numpy()
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=_SKETCH_BITS, dtype=np.uint64) | 1
    )
    minima = (
        np.minimum.reduceat(hashes * multiplier, np.cumsum(sizes) - sizes)
        for multiplier in multipliers
    )
    return to_vectors(
        np.packbits(
            np.column_stack([minhash & 2**32 > 0 for minhash in minima]), axis=1
        ).view(np.int64)
    )


def _compute_prefix_filter_limits(
    leveled_df: DataFrame, min_jaccard: Fraction, min_movies: int
) -> Dimension:
    """Compute each user's set `size` and `last_level`, the highest popularity level in their prefix.

    A matching user shares at least `min_overlap` movies, so dropping the `min_overlap - 1` most popular movies
    still leaves the rarest shared one in the prefix.
    """
    num, denom = min_jaccard.as_integer_ratio()
    min_overlap = (
        f"greatest((size * {num} + {denom - 1}) DIV {denom},"
        f" ((size + {min_movies}) * {num} + {num + denom - 1}) DIV {num + denom})"
    )
    by_user = Window.partitionBy("user_id")
    limits = (
        leveled_df.groupBy("user_id", "level")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "size": F.sum("n").over(by_user),
                "upto": F.sum("n").over(by_user.orderBy("level")),
            }
        )
        .filter(f"size >= {min_movies} AND upto > size - {min_overlap}")
        .groupBy("user_id", "size")
        .agg(F.min("level").alias("last_level"))
    )
    return Dimension.store(limits, "user_id")


def _with_sketches(users: Dimension, user_movies: DataFrame) -> Dimension:
    """Add each user's MinHash `sketch`.

    Users with too many movies to collect in one task get a null sketch and are filtered by set size only.
    """
    eligible_users = users.subset(
        F.col("size") <= settings.group_rows(user_movies.sparkSession)
    ).select()
    sets = attach(user_movies, eligible_users, how="inner").groupBy("user_id")
    sets = sets.agg(F.collect_list(F.xxhash64("movie_id")).alias("hashes"))
    sketches = sets.select(
        "user_id",
        F.arrow_udf(compute_minhash_sketches, "ARRAY<BIGINT>")("hashes").alias(
            "sketch"
        ),
    )
    return Dimension.store(users.frame.join(sketches, "user_id", "left"), "user_id")


def _build_block_pairs(prefix_df: DataFrame) -> DataFrame:
    """Group each movie's raters into `left` and `right` blocks to compare.

    Popular movies are split into multiple blocks. `right` is empty when a block is compared with itself.
    """
    block_size = min(_MAX_USERS_PER_BLOCK, settings.group_rows(prefix_df.sparkSession))
    block_counts = prefix_df.groupBy("movie_id").agg(
        F.ceil(F.count("*") / block_size).alias("n_sides")
    )
    replicated = (
        attach(
            prefix_df, Dimension.store(block_counts.filter("n_sides > 1"), "movie_id")
        )
        .fillna({"n_sides": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(user_id), n_sides) AS side",
            "explode(sequence(0, n_sides - 1)) AS partner",
        )
        .selectExpr(
            "*", "least(side, partner) AS low", "greatest(side, partner) AS high"
        )
    )

    def collect_raters(condition: str) -> Column:
        return F.collect_list(
            F.when(F.expr(condition), F.struct("user_id", "size", "sketch"))
        )

    grouped = repartition_for_compute(replicated, "movie_id", "low", "high").groupBy(
        "movie_id", "low", "high"
    )
    return grouped.agg(
        collect_raters("side = low").alias("left"),
        collect_raters("side > low").alias("right"),
    ).filter("size(left) > 0")


def _find_candidate_pairs(
    min_jaccard: Fraction, most_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def unpack_raters(raters: pa.StructArray) -> tuple[np.ndarray, ...]:
        sketches = np.zeros((len(raters), _SKETCH_WORDS), np.uint64)
        has_sketch = raters.field("sketch").is_valid()
        sketches[has_sketch] = to_matrix(
            raters.field("sketch").drop_null(), _SKETCH_WORDS
        )
        return (
            raters.field("user_id").to_numpy(),
            raters.field("size").to_numpy(),
            sketches.T,
            np.array(has_sketch),
        )

    def compare_blocks(left: pa.ListScalar, right: pa.ListScalar) -> np.ndarray:
        left_arrays = unpack_raters(left.values)
        ids, sizes, sketches, has_sketch = zip(
            left_arrays, unpack_raters(right.values) if len(right) else left_arrays
        )
        distances = sum(
            np.bitwise_count(np.bitwise_xor.outer(*words)).astype(np.int16)
            for words in zip(*sketches)
        )
        is_candidate = (distances <= most_bits) | ~np.logical_and.outer(*has_sketch)
        left_idx, right_idx = np.nonzero(
            is_candidate if len(right) else np.triu(is_candidate, 1)
        )
        ids, sizes = (
            np.sort([values[0][left_idx], values[1][right_idx]], axis=0)
            for values in (ids, sizes)
        )
        return np.vstack([ids, sizes.sum(0)])[
            :, sizes[0] * min_jaccard.denominator >= sizes[1] * min_jaccard.numerator
        ]

    for batch in batches:
        for candidates in filter(
            np.size, map(compare_blocks, batch["left"], batch["right"])
        ):
            yield pa.record_batch(
                [*map(np.ascontiguousarray, candidates)],
                ["user_a", "user_b", "both_sizes"],
            )
