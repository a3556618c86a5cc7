import base64
import random

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm import queries, token_trees
from halfstar.llm.secrets import build_redaction_edits
from halfstar.llm.token_trees import (
    TokenTree,
    count_tokens_after_edits,
    index_texts,
    read_index,
)
from halfstar.llm.tokenizer import TokenCounter, broadcast_vocabulary, read_ranks
from tests.llm.support import to_multiset, random_text, table, load_reference_encoding

EDITED_DOCS_SCHEMA = "doc_id LONG, text STRING, edits ARRAY<STRUCT<start: INT, end: INT, replacement: STRING>>"
FRAGMENTS = [*"the ing ' ll s 12 é 日本 😀 <|endoftext|>".split(), *"  \n\t\xa0\x1c"]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_ranks())


@pytest.fixture(scope="module")
def count():
    encoding = load_reference_encoding()
    return lambda text: len(encoding.encode_ordinary(text))


def reference_apply_edits(text, edits):
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return text


@settings(max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_segmented_count_matches_full_text_encoding(counter, count, texts):
    assert counter.count(pa.array(texts)).tolist() == [count(text) for text in texts]


def test_counts_text_with_over_a_million_spaces(counter):
    assert counter.count(pa.array([" " * 1_200_000 + "x"])).tolist() == [1_200_000]


@pytest.mark.parametrize("segments_per_leaf", [1, 3, 32])
def test_token_tree_matches_reference_after_random_edits(
    counter, count, monkeypatch, segments_per_leaf
):
    monkeypatch.setattr(token_trees, "_SEGMENTS_PER_LEAF", segments_per_leaf)
    rng = random.Random(segments_per_leaf)

    def sample_fragments(*lengths):
        return "".join(rng.choices(FRAGMENTS, k=rng.choice(lengths)))

    for _ in range(40):
        text = sample_fragments(0, 5, 400)
        tree = TokenTree.of_segments(counter.segments(pa.array([text])).sizes)
        for _ in range(8):
            starts = sorted(rng.choices(range(len(text) + 1), k=rng.randrange(6)))
            limits = [*starts[1:], len(text)]
            ends = [
                min(start + rng.choice([0, 1, 2, 500]), limit)
                for start, limit in zip(starts, limits)
            ]
            edits = [
                (start, end, sample_fragments(0, 0, 1, 2, 500))
                for start, end in zip(starts, ends)
            ]
            expected = reference_apply_edits(text, edits)
            text, _ = tree.edit(
                text,
                [dict(zip(("start", "end", "replacement"), edit)) for edit in edits],
                counter,
            )
            assert (text, tree.n_tokens) == (expected, count(expected))


def test_redacted_token_counts_are_exact_and_incremental(spark, medium_dir, count):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "text", build_redaction_edits("text")
    )
    expected = [
        (i, count(text), count(reference_apply_edits(text, edits)), len(edits))
        for i, text, edits in docs.collect()
    ]
    actual = queries.redacted_token_counts(spark, medium_dir).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(expected)
    n_chars = pd.read_parquet(f"{medium_dir}/documents.parquet").text.str.len().sum()
    assert 0 < sum(row.n_chars_encoded for row in actual) < 0.01 * n_chars


def test_counts_tokens_for_edge_case_rows_and_edits(spark, count):
    long_text = random_text(50_000, seed=1)
    cases = [
        (1, None, None, ""),
        (2, None, [(0, 0, "new text")], "new text"),
        (None, "", [], ""),
        (
            3,
            "one two three",
            [(8, 99, None), (-5, 3, "1"), None, (None, 2, "x")],
            "1 two ",
        ),
        (
            3,
            "one two three",
            [(0, 7, "a"), (4, 9, "b"), (13, 13, "c"), (13, 13, "d")],
            "abhreecd",
        ),
        *[(4, "the same", [(3, 1, "y")], "they same")] * 2,
        (
            5,
            long_text,
            [(200_000, 200_001, " ")],
            reference_apply_edits(long_text, [(200_000, 200_001, " ")]),
        ),
    ]
    docs = table(spark, (case[:3] for case in cases), EDITED_DOCS_SCHEMA)
    vocabulary = broadcast_vocabulary(spark)
    counts_df = count_tokens_after_edits(
        docs, index_texts(docs, vocabulary), vocabulary
    )
    expected = (
        (i, count(text or ""), count(new_text), new_text if edits else None)
        for i, text, edits, new_text in cases
    )
    assert to_multiset(
        counts_df.select("doc_id", "n_tokens_before", "n_tokens", "text")
    ) == to_multiset(expected)
    assert counts_df.agg(F.max("n_chars_encoded")).first()[0] < 1000

    edited_df = counts_df.where("doc_id = 2")
    reedited_df = edited_df.withColumn(
        "edits",
        F.expr("array(named_struct('start', 0, 'end', 3, 'replacement', 'a newer'))"),
    )
    assert count_tokens_after_edits(
        reedited_df, edited_df, vocabulary
    ).first().n_tokens == count("a newer text")


def test_unindexed_text_is_indexed_before_applying_edits(spark, count):
    empty_df = table(spark, [], EDITED_DOCS_SCHEMA)
    vocabulary = broadcast_vocabulary(spark)
    index = index_texts(empty_df, vocabulary)
    assert count_tokens_after_edits(empty_df, index, vocabulary).collect() == []
    unindexed_df = table(spark, [(1, "a", [(0, 1, "b and c")])], EDITED_DOCS_SCHEMA)
    assert count_tokens_after_edits(unindexed_df, index, vocabulary).first()[1:3] == (
        count("a"),
        count("b and c"),
    )


def test_incremental_run_encodes_only_new_texts(spark, tmp_path, count):
    def run_token_counts(subdir, texts, vocabulary_path=None):
        table(spark, enumerate(texts)).write.parquet(
            str(tmp_path / subdir / "documents.parquet")
        )
        counts_df = queries.redacted_token_counts(
            spark, str(tmp_path / subdir), vocabulary_path, str(tmp_path / "index")
        )
        return [row.n_tokens_before for row in sorted(counts_df.collect())]

    # The password is a dummy test value.
    first_batch = ["some plain words", "my password=opensesame here"]
    assert run_token_counts("first", first_batch) == [*map(count, first_batch)]

    # A single-byte vocabulary makes re-encoding detectable: any re-encoded text has one token per byte.
    byte_vocabulary_path = tmp_path / "bytes.tiktoken"
    byte_vocabulary_path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
        )
    )
    second_batch = ["some plain words", "my [REDACTED] here", "a new text"]
    assert run_token_counts("second", second_batch, str(byte_vocabulary_path)) == [
        *map(count, second_batch[:2]),
        len(second_batch[2]),
    ]
    assert read_index(spark, str(tmp_path / "index")).count() == 4
