"""Exact counts of the frequent phrases in a corpus, using Rabin-Karp fingerprints (Karp and Rabin, 1987).

1. Materialize the texts once as blocks of dictionary-encoded words.
2. For each phrase length, fingerprint every n-gram in a block using prefix hashes. Each block emits one entry per
   distinct n-gram: its fingerprint, its count and a pointer to an occurrence. A shuffle then sums the counts.
3. Cogroup the pointers of frequent fingerprints with their blocks to look up the phrase text.
4. Aggregate the counts again by phrase text.

Occurrences are compared word by word within a block, and by text across blocks. A hash collision can therefore
only cause an unnecessary lookup of a rare phrase; it never changes a count.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from halfstar.functions.arrays import rechunk_batches
from halfstar.llm.batches import (
    to_list_array,
    sanitize_text,
    warm_up_allocator,
    slice_batch,
    group_texts_by_language,
)
from halfstar.llm.language import UNDETERMINED
from halfstar.llm.staging import Sieve, bloom_might_contain, store, store_with_total
from halfstar.llm.words import NON_WHITESPACE, Words, build_byte_classes, splitmix64
from halfstar.operators.reshape import union_all
from halfstar.sources.scratch import drop_materialized

# Byte classes for words and for the delimiters that end a phrase.
_WORDS_AND_BREAKS = build_byte_classes(
    rb"[^.,;:!?\x20\x09-\x0D]", rb"[.,;:!?\x0A-\x0D]"
)
_WORDS_PER_BLOCK = 2**20
_WORDS_PER_RANGE = 2**20
_HASH_BASE = 0x2545F4914F6CDD1D
_ENTRIES_SCHEMA = "range INT, block LONG, fingerprints ARRAY<INT>, counts ARRAY<INT>, starts ARRAY<INT>"
_PHRASE_TEXTS_SCHEMA = (
    "range INT, lang STRING, n_words INT, phrases STRING, counts ARRAY<INT>"
)
_PHRASES_SCHEMA = "lang STRING, phrase STRING, n_words INT, count LONG"


@dataclass(frozen=True)
class PhraseCounts:
    """Materialized frequent `phrases` (`lang`, `phrase`, `n_words`, `count`) and word `totals` (`lang`, `n`)."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame, min_count: int, max_words: int, fingerprint_bits: int = 64
) -> PhraseCounts:
    """Count, per `lang`, the total words and each phrase of up to `max_words` words occurring at least `min_count` times.

    ASCII letters are lowercased. Phrases never cross a line break or any of `.,;:!?`, and words are also split on
    spaces and tabs. Overlapping occurrences and duplicate rows are all counted. A null `lang` is treated as `und`
    and a null text as empty. Long texts are split across blocks. Results do not depend on `fingerprint_bits`.
    """
    texts = docs.select(
        sanitize_text(F.coalesce("lang", F.lit(UNDETERMINED))).alias("lang"),
        sanitize_text("text").alias("text"),
    )
    blocks = texts.mapInArrow(
        functools.partial(_encode_blocks, max_words),
        "lang STRING, n_words LONG, words BINARY",
    )
    blocks = blocks.withColumns(
        {"block": F.monotonically_increasing_id(), "seed": F.xxhash64("lang")}
    )
    blocks, n_words = store_with_total(blocks, F.col("n_words"))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = n_partitions * (1 + n_words // (n_partitions * _WORDS_PER_RANGE))

    def group_by_range(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_partitions, "range").groupBy("range")

    pointers, bloom_filter = [], None
    for length in range(1, max_words + 1):
        if pointers:
            frequent_fingerprints = pointers[-1].select(
                F.explode("fingerprints").alias("fingerprint")
            )
            bloom_filter = docs.sparkSession.sparkContext.broadcast(
                Sieve.of(frequent_fingerprints, "fingerprint").to_array()
            )
        entries_df = blocks.mapInArrow(
            functools.partial(
                _partition_entries, length, fingerprint_bits, bloom_filter, n_ranges
            ),
            _ENTRIES_SCHEMA,
        )
        frequent_df = group_by_range(entries_df).applyInArrow(
            lambda entries: _filter_frequent_entries(entries, min_count),
            _ENTRIES_SCHEMA,
        )
        pointers.append(store(frequent_df.withColumn("length", F.lit(length))))

    cogrouped = blocks.groupBy("block").cogroup(
        union_all(pointers).drop("fingerprints").groupBy("block")
    )
    phrase_texts = group_by_range(
        cogrouped.applyInArrow(_resolve_phrase_texts, _PHRASE_TEXTS_SCHEMA)
    )
    phrases = store(
        phrase_texts.applyInArrow(
            lambda entries: _count_frequent_phrases(entries, min_count), _PHRASES_SCHEMA
        )
    )
    phrase_counts = PhraseCounts(
        phrases, store(blocks.groupBy("lang").agg(F.sum("n_words").alias("n")))
    )
    drop_materialized(blocks, *pointers)
    return phrase_counts


def split_words_with_max_length(
    texts: pa.Array, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of `word` and `room`, the maximum length of a phrase to count starting at that word."""
    for batch_slice in slice_batch(texts):
        for piece in Words.in_pieces(
            texts[batch_slice], _WORDS_AND_BREAKS, max_words - 1
        ):
            positions = np.arange(len(piece))
            is_word = (
                np.frombuffer(_WORDS_AND_BREAKS, np.uint8)[
                    piece.letters[piece.offsets[:-1]]
                ]
                == 1
            )
            next_break = np.minimum.accumulate(
                np.where(is_word, len(piece), positions)[::-1]
            )[::-1]
            max_lengths = (
                np.minimum(next_break - positions, piece.remaining)
                .clip(max=np.uint8(max_words))
                .astype(np.uint8)
            )
            max_lengths[piece.own.stop :] = 0
            yield pa.record_batch(
                {"word": piece.spellings, "room": max_lengths}
            ).filter(is_word)


def _encode_blocks(
    max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of about a million `words` in one language, as compressed, dictionary-encoded Arrow IPC."""
    for lang, texts in group_texts_by_language(batches):
        for chunk in rechunk_batches(
            split_words_with_max_length(texts, max_words), _WORDS_PER_BLOCK
        ):
            words, max_lengths = (column.combine_chunks() for column in chunk.columns)
            block = pa.record_batch(
                {"word": words.dictionary_encode(), "room": max_lengths}
            )
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write_batch(block)
            row = {
                "lang": lang,
                "n_words": np.count_nonzero(max_lengths),
                "words": sink.getvalue().to_pybytes(),
            }
            yield pa.RecordBatch.from_pylist([row])


def _decode_block(encoded: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        encoded.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def compute_ngram_fingerprints(
    word_hashes: np.ndarray, lengths: list[int]
) -> Iterator[np.ndarray]:
    """Yield, for each length, the polynomial hashes modulo 2^64 of all n-grams, computed from prefix hash differences."""
    powers, inverses = (
        np.full(len(word_hashes), pow(_HASH_BASE, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefixes = np.append(np.uint64(0), np.cumsum(word_hashes * powers))
    for length in lengths:
        differences = prefixes[length:] - prefixes[:-length]
        yield differences * inverses[: len(differences)]


def _count_block_ngrams(
    block: pa.RecordBatch, seed: int, length: int, bits: int, shorter: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted fingerprints, counts and start positions of a block's distinct n-grams.

    `shorter` is a Bloom filter of the frequent (n-1)-grams. An n-gram can be frequent only if both of its
    (n-1)-grams pass that filter, so all others are skipped.
    """
    word_ids = block["word"].indices.to_numpy()
    word_hashes = Words.split(
        block["word"].dictionary, NON_WHITESPACE
    ).hashes + np.uint64(seed % 2**64)
    rolling_hashes = compute_ngram_fingerprints(
        word_hashes[word_ids], [length, length - 1]
    )
    mixed_hashes = (
        splitmix64(values >> np.uint64(64 - bits)) for values in rolling_hashes
    )
    fingerprints, starts = next(mixed_hashes), np.flatnonzero(
        block["room"].to_numpy() >= length
    )
    if shorter is not None:
        maybe_frequent = bloom_might_contain(shorter, next(mixed_hashes).view(np.int64))
        starts = starts[maybe_frequent[starts] & maybe_frequent[starts + 1]]

    starts = starts[np.argsort(fingerprints[starts])]
    word_changed = (
        np.diff(word_ids[starts + offset], prepend=-1) != 0 for offset in range(length)
    )
    group_starts = np.flatnonzero(functools.reduce(np.logical_or, word_changed))
    return (
        fingerprints[starts[group_starts]],
        np.diff(group_starts, append=len(starts)),
        starts[group_starts],
    )


def _partition_entries(
    length: int,
    bits: int,
    shorter: Broadcast | None,
    n_ranges: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row of n-gram entries per block and fingerprint range.

    The upper 32 bits of a fingerprint select its range, and only the lower 32 bits are shuffled.
    """
    warm_up_allocator()
    for batch in batches:
        for block, seed, words in zip(
            batch["block"], batch["seed"].to_pylist(), batch["words"]
        ):
            entries = _count_block_ngrams(
                _decode_block(words), seed, length, bits, shorter and shorter.value
            )
            ranges, sizes = np.unique(
                (entries[0] >> 32) * n_ranges >> 32, return_counts=True
            )
            list_columns = [
                to_list_array(values.astype(np.int32), sizes) for values in entries
            ]
            yield _to_entry_batch(
                ranges.astype(np.int32), pa.repeat(block, len(ranges)), *list_columns
            )


def _to_entry_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), ["range", "block", "fingerprints", "counts", "starts"]
    )


def _filter_frequent_entries(entries: pa.Table, min_count: int) -> pa.Table:
    """Filter one range to the counts and pointers of frequent fingerprints, and deduplicate those fingerprints."""
    ranges, blocks, *list_columns = (
        column.combine_chunks() for column in entries.columns
    )
    fingerprints, counts, starts = (
        values.flatten().to_numpy() for values in list_columns
    )
    order = np.argsort(fingerprints)
    row_ids = list_columns[0].value_parent_indices().to_numpy()
    group_starts = np.flatnonzero(np.diff(fingerprints[order], prepend=2**32))
    is_frequent = (
        np.add.reduceat(counts[order], group_starts, dtype=np.int64) >= min_count
    )
    frequent_idx = np.sort(
        order[is_frequent.repeat(np.diff(group_starts, append=len(order)))]
    )
    distinct_idx = np.sort(order[group_starts[is_frequent]])
    n_frequent, n_distinct = (
        np.bincount(row_ids[idx], minlength=len(entries))
        for idx in (frequent_idx, distinct_idx)
    )
    list_columns = (
        to_list_array(fingerprints[distinct_idx], n_distinct),
        to_list_array(counts[frequent_idx], n_frequent),
        to_list_array(starts[frequent_idx], n_frequent),
    )
    return pa.table(
        _to_entry_batch(ranges, blocks, *list_columns).filter(n_frequent > 0)
    )


def _resolve_phrase_texts(block: pa.Table, pointers: pa.Table) -> pa.Table:
    """Replace the start positions of one block's pointers with newline-delimited phrase texts."""
    starts = pointers["starts"].combine_chunks()
    words = _decode_block(block["words"][0])["word"]
    lengths = pointers["length"].to_numpy().repeat(starts.value_lengths())
    positions = np.arange(lengths.sum()) + np.repeat(
        starts.flatten().to_numpy() + lengths - np.cumsum(lengths), lengths
    )
    phrases = compute.binary_join(
        to_list_array(words.take(positions).cast(pa.string()), lengths), " "
    )
    return pa.table(
        {
            "range": pointers["range"],
            "lang": pa.repeat(block["lang"][0], len(pointers)),
            "n_words": pointers["length"],
            "phrases": compute.binary_join(
                to_list_array(phrases, starts.value_lengths()), "\n"
            ),
            "counts": pointers["counts"],
        }
    )


def _count_frequent_phrases(phrase_texts: pa.Table, min_count: int) -> pa.Table:
    """Re-aggregate one range by phrase text to resolve fingerprint collisions, and keep the frequent phrases."""
    counts = phrase_texts["counts"].combine_chunks()
    entries = (
        phrase_texts.select(["lang", "n_words"])
        .take(counts.value_parent_indices())
        .append_column(
            "phrase",
            compute.list_flatten(compute.split_pattern(phrase_texts["phrases"], "\n")),
        )
        .append_column("count", counts.flatten())
    )
    totals = entries.group_by(
        ["lang", "phrase", "n_words"], use_threads=False
    ).aggregate([("count", "sum")])
    return totals.filter(totals["count_sum"].to_numpy() >= min_count).rename_columns(
        {"count_sum": "count"}
    )
