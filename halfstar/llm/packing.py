"""Pack documents into training sequences of several allowed lengths while keeping padding low.

Uses best-fit decreasing bin packing with variable capacities. A piece that fits no open sequence starts a new one
at the length with the lowest cost per token. Each sequence is finally shrunk to the cheapest length that fits it.
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.staging import store_with_total
from halfstar.operators.reshape import repartition_for_compute

# Training cost of a sequence, in tokens: a fixed overhead, its length, and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}

# Duplicate rows are shuffled in chunks of this size, so that a heavily duplicated row does not skew one shard.
_COPIES_PER_CHUNK = 256
_LONGEST_FIRST_SORT_KEYS = [
    ("n_tokens", "descending"),
    ("doc_id", "ascending"),
    ("start", "ascending"),
    ("copy", "ascending"),
]
_PLACED_PIECES_SCHEMA = "doc_id LONG, copy LONG, start LONG, n_tokens LONG, sequence_id LONG, capacity LONG, offset LONG"


class Placements(NamedTuple):
    """Each piece's sequence index, the final capacity of that sequence, and the piece's offset within it."""

    sequences: np.ndarray
    capacities: np.ndarray
    offsets: np.ndarray


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> Placements:
    """Assign each piece, in the given order, to the open sequence with the least free space that fits it.

    Ties on cost go to the shorter length, and ties on free space go to the most recently used sequence.
    """
    lengths = sorted(costs)
    initial_capacities = [
        min(lengths[i:], key=lambda length: costs[length] / length)
        for i in range(len(lengths))
    ]
    final_capacities = np.array(
        [min(lengths[i:], key=costs.get) for i in range(len(lengths))]
    )

    free_spaces = []
    sequences_by_space = defaultdict(list)
    loads = []
    sequences, offsets = np.empty((2, len(sizes)), np.int64)
    for piece, size in enumerate(sizes):
        fit_index = bisect.bisect_left(free_spaces, size)
        if fit_index < len(free_spaces):
            free_space = free_spaces[fit_index]
            sequence = sequences_by_space[free_space].pop()
            if not sequences_by_space[free_space]:
                del free_spaces[fit_index]
        else:
            free_space = initial_capacities[bisect.bisect_left(lengths, size)]
            sequence = len(loads)
            loads.append(0)
        sequences[piece], offsets[piece] = sequence, loads[sequence]
        loads[sequence] += size
        if not sequences_by_space[free_space - size]:
            bisect.insort(free_spaces, free_space - size)
        sequences_by_space[free_space - size].append(sequence)
    return Placements(
        sequences, final_capacities[np.searchsorted(lengths, loads)][sequences], offsets
    )


def pack_sequences(
    token_counts: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = 20_000,
) -> DataFrame:
    """Pack all tokens of `token_counts` (`doc_id`, `n_tokens`) into sequences whose lengths are keys of `costs`.

    Returns one row per piece: `n_tokens` tokens of `doc_id`, beginning at `start`, are placed at `offset` in
    `sequence_id`, which has length `capacity`. Only documents over the maximum length are split, into pieces of
    that length plus a remainder. Pieces are hash-partitioned into shards that are packed independently, so
    sequences mix sources at random.

    Rows without a positive token count produce no pieces. A null id is treated like any other. Duplicate rows are
    all packed and numbered by `copy`. The result does not depend on the order or partitioning of the input.
    """
    max_length = max(costs)
    docs = token_counts.select(
        F.col("doc_id").cast("long"), F.col("n_tokens").cast("long").alias("total")
    )
    n_pieces = F.greatest(F.ceil(F.col("total") / max_length), F.lit(0)) * F.col(
        "count"
    )
    docs, n_pieces = store_with_total(docs.groupBy("doc_id", "total").count(), n_pieces)
    n_shards = max(1, math.ceil(n_pieces / pieces_per_shard))
    chunks = (
        docs.filter("total > 0")
        .withColumn("start", F.expr(f"explode(sequence(0L, total - 1, {max_length}))"))
        .withColumn(
            "copy", F.expr(f"explode(sequence(0L, count - 1, {_COPIES_PER_CHUNK}))")
        )
        .select(
            "doc_id",
            "copy",
            "start",
            F.expr(f"least({max_length}, total - start)").alias("n_tokens"),
            F.expr(f"least({_COPIES_PER_CHUNK}, count - copy)").alias("n_copies"),
            F.pmod(
                F.xxhash64("doc_id", "total", "copy", "start"), F.lit(n_shards)
            ).alias("shard"),
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_LONGEST_FIRST_SORT_KEYS)
        chunk_ids = np.repeat(np.arange(len(shard)), shard["n_copies"])
        pieces = shard.take(chunk_ids)
        placements = pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
        return pa.table(
            {
                "doc_id": pieces["doc_id"],
                "copy": pieces["copy"].to_numpy()
                + np.arange(len(chunk_ids))
                - np.searchsorted(chunk_ids, chunk_ids),
                "start": pieces["start"],
                "n_tokens": pieces["n_tokens"],
                "sequence_id": placements.sequences * n_shards
                + shard["shard"][0].as_py(),
                "capacity": placements.capacities,
                "offset": placements.offsets,
            }
        )

    return (
        repartition_for_compute(chunks, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACED_PIECES_SCHEMA)
    )
