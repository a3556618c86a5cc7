"""Detect benchmark contamination in training documents using winnowing.

The minimum k-gram hash in each sliding window of words is kept as its fingerprint (Schleimer,
Wilkerson and Aiken, 2003). Identical windows have identical fingerprints, so joining the corpus and
the benchmark on fingerprints has no false negatives. Each candidate match is then expanded to the
windows that selected it, these are verified word for word, and overlapping windows are merged into spans.
"""

import functools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.batches import to_list_array, map_texts, to_struct_array
from halfstar.llm.documents import nest_rows, text_key
from halfstar.llm.staging import Sieve, bloom_might_contain, store
from halfstar.llm.words import LETTERS_AND_DIGITS, Words
from halfstar.sources.scratch import drop_materialized

FingerprintFilter = Callable[[np.ndarray, np.ndarray, int], np.ndarray]

WINDOW_WORDS = 10

_GRAM_WORDS = 6
_WINNOWED_SCHEMA = "n_words LONG, prints ARRAY<STRUCT<fingerprint: LONG, width: LONG, start: LONG, words: ARRAY<STRING>>>"


def winnow(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints of all `width`-word windows, with the first and last window that selected each."""
    gram_words = min(_GRAM_WORDS, width)
    gram_hashes = min_hashes = words.gram_hashes(range(gram_words)).view(np.int64)
    for offset in range(1, width - gram_words + 1):
        min_hashes = np.minimum(min_hashes, np.roll(gram_hashes, -offset))
    is_window = words.remaining >= width
    is_window[words.own.stop :] = False
    same_as_next = (
        (words.remaining > width)
        & np.roll(is_window, -1)
        & (min_hashes == np.roll(min_hashes, -1))
    )
    run_starts = np.flatnonzero(is_window & ~np.roll(same_as_next, 1))
    return min_hashes[run_starts], run_starts, np.flatnonzero(is_window & ~same_as_next)


def winnow_texts(
    widths: Sequence[int], wanted: FingerprintFilter, texts: pa.Array
) -> pa.Array:
    """Return each text's word count and fingerprints, with the `words` covered by each fingerprint's windows.

    `wanted` takes the fingerprints, the word counts known so far for their texts, and the window width, and returns
    a mask of the fingerprints to keep.
    """
    n_words, n_fingerprints, results = 0, 0, []
    for words in Words.in_pieces(texts, LETTERS_AND_DIGITS, max(widths, default=1) - 1):
        positions = words.positions
        selected = [np.empty((4, 0), np.int64)]
        for width in widths:
            hashes, starts, last_starts = winnow(words, width)
            mask = wanted(hashes, positions[starts] + words.remaining[starts], width)
            selected.append(
                np.stack(
                    [
                        starts[mask],
                        last_starts[mask] + width,
                        hashes[mask],
                        np.full(mask.sum(), width),
                    ]
                )
            )
        selected = np.hstack(selected)
        starts, ends, hashes, window_widths = selected[
            :, np.argsort(selected[0], kind="stable")
        ]
        lengths = ends - starts
        word_indexes = np.arange(lengths.sum()) + np.repeat(
            ends - np.cumsum(lengths), lengths
        )
        passages = to_list_array(
            words.spellings.take(word_indexes).cast(pa.string()), lengths
        )
        results.append(
            to_struct_array(
                fingerprint=hashes,
                width=window_widths,
                start=positions[starts],
                words=passages,
            )
        )
        n_words += words.own_counts
        n_fingerprints += np.bincount(words.owners[starts], minlength=len(texts))
    return to_struct_array(
        n_words=n_words, prints=to_list_array(pa.concat_arrays(results), n_fingerprints)
    )


def _winnow_column(widths: Sequence[int], wanted: FingerprintFilter) -> Column:
    return map_texts(
        "text",
        lambda: functools.partial(winnow_texts, widths, wanted),
        _WINNOWED_SCHEMA,
    ).alias("winnowed")


def _explode_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per `window` of words that selected it, with that window's `start`."""
    shifted = fingerprints.withColumn(
        "shift", F.expr("explode(sequence(0, size(words) - width))")
    )
    window = F.expr("array_join(slice(words, shift + 1, width), ' ')")
    return shifted.withColumns(
        {"window": window, "start": F.expr("start + shift")}
    ).drop("words", "shift")


def _find_shared_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's word count, each distinct text's matching windows, and each window's benchmark items."""
    winnowed = _winnow_column(
        range(1, window_words + 1),
        lambda _, n, width: np.minimum(n, window_words) == width,
    )
    item_fingerprints = benchmark.select("item_id", winnowed).select(
        "item_id", F.inline("winnowed.prints")
    )
    items = store(
        _explode_windows(item_fingerprints)
        .select("fingerprint", "width", "window", "item_id")
        .distinct()
    )
    widths = [row.width for row in items.select("width").distinct().collect()]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        Sieve.of(items, "fingerprint").to_array()
    )

    candidates = _winnow_column(
        widths, lambda hashes, *_: bloom_might_contain(bloom_filter.value, hashes)
    )
    scanned = store(
        docs.select("doc_id", text_key(), candidates).select(
            "doc_id", "text_key", "winnowed.*"
        )
    )
    fingerprints = (
        scanned.filter("size(prints) > 0")
        .dropDuplicates(["text_key"])
        .select("text_key", F.inline("prints"))
    )
    hits = fingerprints.join(items, ["fingerprint", "width"], "semi")
    shared_windows = store(
        _explode_windows(hits).join(items, "window", "semi").drop("fingerprint")
    )
    return scanned, shared_windows, items


def _merge_spans(shared_windows: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent shared windows into maximal `spans` of words."""
    window_spec = Window.partitionBy("text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        shared_windows.select("text_key", "start", F.expr("start + width").alias("end"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy("text_key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("text_key")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Compute each row's overlap with `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit`, `spans` and `item_ids`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. Every word inside an
    occurrence of a window counts as a hit. Spans are zero-based word offsets with an exclusive `end`.

    Texts and items that are null or contain no words never match. Item ids are deduplicated and sorted;
    an item with a null id produces hits but is not listed. An empty benchmark produces no hits.
    Long texts are processed in chunks, so only the memory used for hits grows with text length.
    """
    scanned, shared_windows, items = _find_shared_windows(docs, benchmark, window_words)
    matched_items = (
        shared_windows.select("text_key", "window").distinct().join(items, "window")
    )
    item_ids = matched_items.groupBy("text_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    overlaps = store(_merge_spans(shared_windows).join(item_ids, "text_key"))
    drop_materialized(shared_windows, items)
    return scanned.join(overlaps, "text_key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which `benchmark_overlap` finds a hit. Null and empty texts are kept."""
    scanned, shared_windows, items = _find_shared_windows(docs, benchmark, window_words)
    contaminated = store(shared_windows.select("text_key").distinct())
    drop_materialized(scanned, shared_windows, items)
    return (
        nest_rows(docs)
        .join(contaminated, F.col("document.text_key") == F.col("text_key"), "anti")
        .select("row.*")
    )
