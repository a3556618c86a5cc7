import re
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm import words
from halfstar.llm.batches import map_texts, slice_batch, count_keys
from halfstar.llm.staging import Sieve, bloom_might_contain
from halfstar.llm.words import (
    NON_WHITESPACE,
    LETTERS_AND_DIGITS,
    WORDS_AND_PUNCTUATION,
    Words,
)

SPLITTERS_BY_PATTERN = {
    r"[^\x20\x09-\x0D]+": NON_WHITESPACE,
    r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+": LETTERS_AND_DIGITS,
    r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|[!-/:-`{-~]+": WORDS_AND_PUNCTUATION,
}


@pytest.mark.parametrize("pattern", SPLITTERS_BY_PATTERN)
@settings(max_examples=150)
@given(
    texts=st.lists(
        st.text("abAB1É😀 \t\n\x00\xa0._", max_size=25), min_size=1, max_size=5
    )
)
def test_split_matches_regex_and_hashes_are_equal_iff_bigrams_are_equal(pattern, texts):
    expected = [re.findall(pattern, text.encode().lower().decode()) for text in texts]
    actual = Words.split(
        pa.array(["unused", *texts])[1:], SPLITTERS_BY_PATTERN[pattern]
    )
    assert actual.spellings.to_pylist() == [word for text in expected for word in text]
    assert actual.positions.tolist() == [
        position for text in expected for position in range(len(text))
    ]

    bigrams = [
        tuple(text[position : position + 2])
        for text in expected
        for position in range(len(text))
    ]
    hashes = actual.gram_hashes((0, 1)).tolist()
    assert len(set(bigrams)) == len(set(hashes)) == len(set(zip(bigrams, hashes)))


@pytest.mark.parametrize(
    "classes",
    SPLITTERS_BY_PATTERN.values(),
    ids=["whitespace", "letters", "punctuation"],
)
@settings(max_examples=150)
@given(
    texts=st.lists(st.text("abB1É😀  \n.", max_size=60), min_size=1, max_size=3),
    piece_bytes=st.integers(1, 12),
)
def test_ngrams_are_independent_of_chunk_size(classes, texts, piece_bytes):
    def to_word_records(chunk):
        return list(
            zip(
                chunk.owners,
                chunk.positions,
                chunk.gram_hashes((0, 1, 3)),
                chunk.spellings,
            )
        )[chunk.own]

    unchunked = Words.split(pa.array(texts), classes)
    expected = to_word_records(unchunked)
    with mock.patch.object(words, "_PIECE_BYTES", piece_bytes):
        chunks = list(Words.in_pieces(pa.array(texts), classes, reach=3))
        assert [word for chunk in chunks for word in to_word_records(chunk)] == expected
    assert (
        sum(chunk.own_counts for chunk in chunks).tolist() == unchunked.counts.tolist()
    )


def test_count_keys_aggregates_across_tasks(spark):
    texts = ["a" * (i % 7) for i in range(100)] + [None]
    docs = spark.createDataFrame([(text,) for text in texts], "text STRING")
    length_counts = count_keys(
        docs, lambda batch: [np.array([len(text) for text in batch.to_pylist()])]
    )
    assert dict(length_counts.collect()) == Counter(len(text or "") for text in texts)


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["", "a" * 400_000, "b" * 2_000_000, "", "c"])
    assert [
        (batch_slice.start, batch_slice.stop) for batch_slice in slice_batch(texts)
    ] == [(0, 3), (3, 5)]


def test_map_texts_treats_null_as_empty_and_replaces_invalid_utf8(spark):
    # The bytes are deliberately corrupted for the test.
    texts = spark.sql(
        "SELECT string(bytes) AS text FROM VALUES (X'61FF62'), (NULL) AS rows(bytes)"
    )
    assert texts.select(
        map_texts("text", lambda: pa.Array.to_pylist, "STRING")
    ).collect() == [("a�b",), ("",)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    bloom_filter = Sieve.of(keys.filter("id < 500"), "key")
    matched_ids = {row.id for row in bloom_filter.sift(keys, "key").collect()}
    assert set(range(500)) <= matched_ids and len(matched_ids) < 510
    assert (
        set(
            np.flatnonzero(
                bloom_might_contain(
                    bloom_filter.to_array(), keys.toArrow()["key"].to_numpy()
                )
            )
        )
        == matched_ids
    )
