"""A byte-level language model using logistic context mixing (Mahoney, "Adaptive weighing of context models", 2005).

Each bit of a text is predicted from several contexts, which are hashed into one table of bit counts. A mixer sums
their log-odds using weights selected by gates, and an adaptive probability map (APM) refines the result.

A prediction depends only on a byte n-gram (*gram*): a byte and the few preceding it. Spark therefore counts grams
across the corpus first, and all bit-level work is done once per distinct gram, weighted by its count.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.arrays import to_matrix, to_vectors
from halfstar.llm.batches import Kernel, to_struct_array, count_keys
from halfstar.llm.staging import store_with_total
from halfstar.llm.words import splitmix64
from halfstar.sources.scratch import drop_materialized

# Whitespace is normalized to spaces, which frees two byte values for start-of-text padding and the end-of-text marker.
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_PAD, _END, _BLANK = b"\t\n "
_WINDOW_BYTES = 8
_PIECE_BYTES = 2**20

# Each hash table slot has four bytes: the total count, a hash checksum, and the counts of zeros and ones.
# Counts are quantized to levels, which are exact up to 63 and within 6% up to 2^36.
_N_BLOCKS = 251
_COUNT_BY_LEVEL = np.append(np.arange(64), np.geomspace(64, 2**36, 192)).astype(
    np.float32
)
_BIT_PREFIX_HASHES = splitmix64(np.arange(256, dtype=np.uint64)).astype(np.uint32)
_PRIOR_COUNT = 0.4

_CONFIDENCE_BY_LEVEL = np.log2(1 + _COUNT_BY_LEVEL).astype(np.int32).clip(max=11)
_N_CONFIDENCE_BINS = 12
_N_KNOTS = 25
_GRAMS_PER_STEP = 256
_GRAMS_PER_CHUNK = 2048
_CACHE_BITS = 21


@dataclass(frozen=True)
class ContextMixer:
    """Model hyperparameters. Each of the `contexts` lists the preceding bytes it uses by their distance, from 1 to 6.

    The hash table has 251 * 2^`block_bits` four-byte slots, regardless of corpus size. On a collision, the more
    frequent context keeps the slot and the other is treated as unseen. `n_shards` mixers are trained online in
    parallel using AdaGrad with learning rate `rate`, and are averaged after each of `n_epochs` passes over all grams.
    """

    contexts: tuple[tuple[int, ...], ...] = (
        (),
        (1,),
        (1, 2),
        (2, 3),
        (1, 2, 3),
        (1, 2, 3, 4),
    )
    block_bits: int = 15
    n_shards: int = 16
    n_epochs: int = 2
    rate: float = 0.03

    def __post_init__(self) -> None:
        if not all(
            1 <= distance <= 6 for context in self.contexts for distance in context
        ):
            raise ValueError("A context sees bytes at distances from 1 to 6.")

    @property
    def history(self) -> int:
        """The number of bytes in a gram that precede the predicted byte."""
        return max(max(context, default=0) for context in self.contexts)

    @property
    def masks(self) -> list[int]:
        """The bitmasks that select each context's bytes from a gram."""
        return [
            sum(0xFF << 8 * distance for distance in context)
            for context in self.contexts
        ]

    @property
    def n_gates(self) -> int:
        """The number of weights per context: one per confidence bin, plus one per (confidence bin, word length) pair."""
        return _N_CONFIDENCE_BINS * (self.history + 2)

    def first_weights(self) -> np.ndarray:
        """Return the initial weights: a mixer that averages its inputs, followed by an identity APM."""
        n_inputs = len(self.contexts)
        return np.float32([0.5 / n_inputs, 0]).repeat(
            [n_inputs * self.n_gates, 256 * _N_KNOTS]
        )


@dataclass(frozen=True)
class ByteModel:
    """A fitted model: its `mixer`, and the broadcast `table` and `weights`."""

    mixer: ContextMixer
    table: Broadcast
    weights: Broadcast

    def make_kernel(self) -> Kernel:
        """Create a scoring kernel for `map_texts`. See `make_code_length_kernel`."""
        return make_code_length_kernel(self.mixer, self.table.value, self.weights.value)


def fit_byte_model(docs: DataFrame, mixer: ContextMixer = ContextMixer()) -> ByteModel:
    """Fit a model on every byte of `text`, normalized as in `extract_byte_grams`. Null texts are treated as empty.

    Duplicate rows are counted each time. With empty input, every byte costs eight bits. The model does not depend
    on row order or partitioning.
    """
    sc = docs.sparkSession.sparkContext
    gram_counts = count_keys(
        docs,
        lambda texts: (grams for grams, _ in extract_byte_grams(texts, mixer.history)),
    )
    grams, n_grams = store_with_total(gram_counts.toDF("gram", "n"))
    table = sc.broadcast(_build_count_table(grams, mixer))
    weights = mixer.first_weights()
    if n_grams:
        samples = _shard_training_grams(grams, mixer.n_shards)
        for _ in range(mixer.n_epochs):
            train_fn = functools.partial(_train_shard, mixer, table, weights)
            shard_weights = samples.mapInArrow(
                train_fn, "weights ARRAY<FLOAT>"
            ).toArrow()["weights"]
            weights = to_matrix(shard_weights.combine_chunks(), len(weights)).mean(0)
    drop_materialized(grams)
    return ByteModel(mixer, table, sc.broadcast(weights))


def extract_byte_grams(
    texts: pa.Array, history: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of grams, each with the number of its grams that belong to each text.

    There is one gram per byte: an integer whose higher bytes hold the `history` preceding bytes. Texts are
    normalized by lowercasing A-Z, trimming and collapsing whitespace, and appending an end marker.
    """
    padding = bytes([_PAD] * (_WINDOW_BYTES - 1))
    end_marker = bytes([_END])
    normalized = (
        padding + text.translate(_NORMALIZATION_TABLE).strip() + end_marker
        for text in texts.cast(pa.binary()).to_pylist()
    )
    data = np.frombuffer(b"".join(normalized), np.uint8)
    data = data[np.append(True, (data[1:] != _BLANK) | (data[:-1] != _BLANK))]
    end_offsets = (
        np.flatnonzero(data == _END) + 1 - len(padding) * np.arange(1, len(texts) + 1)
    )
    windows = np.ndarray(len(data) - len(padding), ">i8", data, strides=(1,))
    n_emitted = 0
    for start in range(0, len(windows), _PIECE_BYTES):
        grams = windows[start : start + _PIECE_BYTES] & 256 ** (history + 1) - 1
        grams = grams[data[start + len(padding) :][:_PIECE_BYTES] != _PAD]
        yield grams, np.diff(
            end_offsets.clip(n_emitted, n_emitted + len(grams)), prepend=n_emitted
        )
        n_emitted += len(grams)


def _build_count_table(grams: DataFrame, mixer: ContextMixer) -> np.ndarray:
    """Build the hash table of bit counts. All slots of a context are in one block, so tasks build blocks independently."""
    n_slots = 2**mixer.block_bits

    def build_block(
        block_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(n_slots, np.uint32)
        for batch in batches:
            next_bytes = batch["followers"].flatten()
            contexts = (
                batch["context"]
                .to_numpy()
                .repeat(batch["followers"].value_lengths().to_numpy())
            )
            prefixes, bits = _expand_bits(next_bytes.field("byte").to_numpy())
            hashes, inverse = np.unique(
                _hash_contexts(contexts, prefixes).ravel(), return_inverse=True
            )
            counts = np.bincount(
                2 * inverse + bits.ravel(),
                np.tile(next_bytes.field("n"), 8),
                2 * len(hashes),
            )
            zeros, ones = counts[::2], counts[1::2]
            entries = (
                _quantize_counts(zeros + ones) << 24
                | (hashes & 0xFF) << 16
                | _quantize_counts(zeros) << 8
                | _quantize_counts(ones)
            )
            np.maximum.at(slots, hashes >> 32 - mixer.block_bits, entries)
        yield pa.record_batch({"block": list(block_key), "slots": [slots.tobytes()]})

    context_keys = F.array(
        *(
            F.col("gram").bitwiseAND(mask) + context_id
            for context_id, mask in enumerate(mixer.masks)
        )
    )
    blocks = (
        grams.select(
            F.explode(context_keys).alias("context"),
            F.col("gram").bitwiseAND(0xFF).alias("byte"),
            "n",
        )
        .groupBy("context", "byte")
        .agg(F.sum("n").alias("n"))
        .groupBy("context")
        .agg(F.collect_list(F.struct("byte", "n")).alias("followers"))
        .withColumn("block", F.col("context") % _N_BLOCKS)
        .groupBy("block")
        .applyInArrow(build_block, "block LONG, slots BINARY")
    )
    table = np.zeros((_N_BLOCKS, n_slots), np.uint32)
    for block, slots in blocks.collect():
        table[block] = np.frombuffer(slots, np.uint32)
    return table.ravel()


def _expand_bits(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit prefixes (with a leading 1) and the bits of each gram's last byte, one row per bit position."""
    prefix_with_bit = (grams & 0xFF | 0x100).astype(np.int32) >> np.arange(
        7, -1, -1, dtype=np.int32
    )[:, None]
    return prefix_with_bit >> 1, prefix_with_bit & 1


def _hash_contexts(contexts: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each context combined with the bit prefix of the current byte."""
    hashes = (
        splitmix64(contexts.view(np.uint64)).astype(np.uint32)
        ^ _BIT_PREFIX_HASHES[prefixes]
    ) * np.uint32(0x9E3779B1)
    return hashes ^ hashes >> 9


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        (_COUNT_BY_LEVEL[:-1] + _COUNT_BY_LEVEL[1:]) / 2, counts
    ).astype(np.uint32)


class _Layer(NamedTuple):
    """A layer's forward pass: `log_odds` of a 1 per bit, from `inputs` times the weights at `places`, summed over axis 0."""

    places: np.ndarray
    inputs: np.ndarray
    log_odds: np.ndarray


def _predict(
    mixer: ContextMixer,
    table: np.ndarray,
    weights: np.ndarray,
    grams: np.ndarray,
    left_out: int = 0,
) -> tuple[np.ndarray, _Layer, _Layer]:
    """Return the grams' bits and the mixer and APM layers, excluding `left_out` of each gram's own occurrences."""
    prefixes, bits = _expand_bits(grams)
    context_ids = np.arange(len(mixer.contexts), dtype=np.int32)[:, None, None]
    contexts = (grams & np.array(mixer.masks)[:, None, None]) + context_ids
    hashes = _hash_contexts(contexts, prefixes)
    slots = table[
        (contexts % _N_BLOCKS << mixer.block_bits) + (hashes >> 32 - mixer.block_bits)
    ]
    slots *= (slots >> 16 ^ hashes) & 0xFF == 0
    ones = np.maximum(_COUNT_BY_LEVEL[slots & 0xFF] - np.float32(left_out * bits), 0)
    zeros = np.maximum(
        _COUNT_BY_LEVEL[slots >> 8 & 0xFF] - np.float32(left_out * (1 - bits)), 0
    )
    context_log_odds = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))

    # One gate is each context's own confidence. The other combines the last context's confidence with the word length so far.
    confidence = _CONFIDENCE_BY_LEVEL[np.maximum(slots >> 24, left_out) - left_out]
    history_bytes = grams >> 8 * np.arange(1, mixer.history + 1)[:, None] & 0xFF
    shared_gate = confidence[-1] + _N_CONFIDENCE_BINS * (
        1 + np.cumprod(history_bytes > _BLANK, 0).sum(0, dtype=np.int32)
    )
    indices = np.concatenate(
        [context_ids * mixer.n_gates + gate for gate in (confidence, shared_gate)]
    )
    inputs = np.concatenate([context_log_odds, context_log_odds])
    mixer_layer = _Layer(indices, inputs, (weights[indices] * inputs).sum(0))

    fraction, knot = np.modf(
        (mixer_layer.log_odds + _N_KNOTS // 2).clip(0, _N_KNOTS - 1.001)
    )
    knot = (
        len(context_ids) * mixer.n_gates + prefixes * _N_KNOTS + knot.astype(np.int32)
    )
    indices = np.stack([knot, knot + 1])
    interp_coeffs = np.stack([1 - fraction, fraction])
    return (
        bits,
        mixer_layer,
        _Layer(
            indices,
            interp_coeffs,
            mixer_layer.log_odds + (weights[indices] * interp_coeffs).sum(0),
        ),
    )


def _shard_training_grams(grams: DataFrame, n_shards: int) -> DataFrame:
    """Shard (`gram`, `weight`) samples in hash order. Frequent grams are split into several samples to keep updates even."""
    weight = F.col("n") / grams.agg(F.sum("n") / F.count("*")).first()[0]
    n_samples = F.least(F.ceil(weight), F.lit(4096))
    samples = grams.select(
        "gram",
        (weight / n_samples).alias("weight"),
        F.explode(F.sequence(F.lit(1), n_samples)),
    )
    shuffle_key = F.xxhash64("gram", "col")
    sharded = samples.repartitionById(
        n_shards, F.pmod(shuffle_key, F.lit(n_shards)).cast("int")
    )
    return sharded.sortWithinPartitions(shuffle_key).select("gram", "weight")


def _train_shard(
    mixer: ContextMixer,
    table: Broadcast,
    start: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one epoch of minibatch AdaGrad from the `start` weights, using leave-one-out counts for each gram."""
    weights = start.copy()
    squared_grad_sum = np.ones(len(start))
    for minibatch in _iter_minibatches(batches):
        bits, *layers = _predict(
            mixer, table.value, weights, minibatch["gram"].to_numpy(), left_out=1
        )
        for indices, inputs, log_odds in layers:
            errors = (bits - 0.5 - 0.5 * np.tanh(0.5 * log_odds)) * minibatch[
                "weight"
            ].to_numpy()
            gradient = np.bincount(
                indices.ravel(), (inputs * errors).ravel(), len(weights)
            )
            squared_grad_sum += gradient**2
            weights += mixer.rate * gradient / np.sqrt(squared_grad_sum)
    yield pa.record_batch({"weights": to_vectors(weights[None])})


def _iter_minibatches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield fixed-size minibatches regardless of Spark's batch boundaries. The last one may be smaller."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        minibatches = [
            rows.slice(start, _GRAMS_PER_STEP)
            for start in range(0, len(rows), _GRAMS_PER_STEP)
        ]
        yield from minibatches[:-1]
        remainder = minibatches[-1:]
    yield from remainder


def make_code_length_kernel(
    mixer: ContextMixer, table: np.ndarray, weights: np.ndarray
) -> Kernel:
    """Create a kernel that returns each text's normalized length `n_bytes` and its code length in `bits`.

    See `extract_byte_grams` for the normalization. The model is frozen, so texts are scored independently.
    The costs of recent grams are cached.
    """
    cached_grams = np.full(2**_CACHE_BITS, -1)
    cached_costs = np.zeros(2**_CACHE_BITS, np.float32)

    def compute_costs(grams: np.ndarray) -> np.ndarray:
        bits, _, apm_layer = _predict(mixer, table, weights, grams)
        error_log_odds = np.where(bits, -apm_layer.log_odds, apm_layer.log_odds)
        return sum(
            np.maximum(error_log_odds, 0) + np.log1p(np.exp(-np.abs(error_log_odds)))
        ) / np.float32(np.log(2))

    def get_or_compute_costs(grams: np.ndarray) -> np.ndarray:
        slots = (
            grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        costs = cached_costs[slots]
        misses = np.flatnonzero(cached_grams[slots] != grams)
        new_grams, inverse = np.unique(grams[misses], return_inverse=True)
        new_costs = np.concatenate(
            [
                *map(
                    compute_costs,
                    np.array_split(new_grams, 1 + len(new_grams) // _GRAMS_PER_CHUNK),
                )
            ]
        )
        costs[misses] = new_costs[inverse]
        cached_grams[slots[misses]] = grams[misses]
        inserted = misses[cached_grams[slots[misses]] == grams[misses]]
        cached_costs[slots[inserted]] = costs[inserted]
        return costs

    def kernel(texts: pa.Array) -> pa.Array:
        n_bytes = np.zeros(len(texts), np.int64)
        bits = np.zeros(len(texts))
        for grams, counts in extract_byte_grams(texts, mixer.history):
            start_offsets = (np.cumsum(counts) - counts)[counts > 0]
            bits[counts > 0] += np.add.reduceat(
                get_or_compute_costs(grams), start_offsets, dtype=np.float64
            )
            n_bytes += counts
        return to_struct_array(n_bytes=n_bytes, bits=bits)

    return kernel
