import math
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from halfstar.llm import queries
from halfstar.llm.context_mixing import (
    ContextMixer,
    make_code_length_kernel,
    fit_byte_model,
)
from halfstar.llm.documents import in_fold, read
from halfstar.llm.likelihood import count_tokens, look_up_words, score_texts
from tests.llm.support import (
    parametrize_huge_text,
    make_huge_text,
    table,
    run_with_memory_check,
)
from tests.support import session_options

SINGLE_EPOCH_MIXER = ContextMixer(n_shards=2, n_epochs=1)
# The contexts in these texts have no hash collisions, so a model trained on them has exact counts.
TRAINING_TEXTS = [
    "The cat sat on\tthe mat",
    "the  RAT sat",
    "the  RAT sat",
    "Übel übel\x0bthe",
    None,
    "",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \r\n",
    "the mat",
    "THE\n\nmat ",
    "a dog sat",
    "ÜBEL Übel",
    "the cat " * 150_000,
]


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def expected_base_metrics(text, counts):
    tokens = reference_tokenize(text)
    denominator = counts.total() + len(counts) + 1
    score = math.fsum(math.log10((counts[token] + 1) / denominator) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(score, rel=1e-10),
    )


def iter_bit_contexts(text):
    """Yield (previous four bytes with the most recent first, bit prefix of the current byte, bit) for each bit."""
    normalized = b"\t" * 4 + b" ".join(reference_tokenize(text)[:-1]) + b"\n"
    for position in range(4, len(normalized)):
        bits = f"1{normalized[position]:08b}"
        yield from (
            (normalized[position - 4 : position][::-1], int(bits[:n], 2), int(bits[n]))
            for n in range(1, 9)
        )


def reference_code_length(text, training_texts, mixer, weights):
    """Compute the code length bit by bit, using a dictionary of exact counts."""

    def get_context_keys(history, bit_prefix):
        return [
            (context, bytes(history[distance - 1] for distance in context), bit_prefix)
            for context in mixer.contexts
        ]

    counts = defaultdict(lambda: [0, 0])
    total_bits = 0.0
    for history, bit_prefix, bit in (
        event for example in training_texts for event in iter_bit_contexts(example)
    ):
        for key in get_context_keys(history, bit_prefix):
            counts[key][bit] += 1
    gated_weights = weights[: -256 * 25].reshape(len(mixer.contexts), -1, 12)
    knots = weights[-256 * 25 :].reshape(256, 25)
    for history, bit_prefix, bit in iter_bit_contexts(text):
        bit_counts = [counts[key] for key in get_context_keys(history, bit_prefix)]
        count_levels = [int(math.log2(1 + sum(pair))) for pair in bit_counts]
        word_length = next(
            (offset for offset, byte in enumerate(history) if byte <= 32), 4
        )
        logit = sum(
            (
                context_weights[0, level]
                + context_weights[1 + word_length, count_levels[-1]]
            )
            * math.log((ones + 0.4) / (zeros + 0.4))
            for context_weights, level, (zeros, ones) in zip(
                gated_weights, count_levels, bit_counts
            )
        )
        prob_one = 1 / (
            1 + math.exp(-logit - np.interp(logit, range(-12, 13), knots[bit_prefix]))
        )
        total_bits -= math.log2(prob_one if bit else 1 - prob_one)
    return total_bits


@pytest.fixture(scope="module")
def taught(spark):
    docs = table(spark, enumerate(TRAINING_TEXTS))
    return fit_byte_model(docs, SINGLE_EPOCH_MIXER), count_tokens(docs)


@pytest.fixture(scope="module")
def corpus_model(spark, medium_dir):
    return fit_byte_model(
        read(spark, medium_dir).where(~in_fold(2, 7)), SINGLE_EPOCH_MIXER
    )


def bits_per_byte(kernel, texts):
    code_lengths = kernel(pa.array(texts))
    return (
        code_lengths.field("bits").to_numpy().sum()
        / code_lengths.field("n_bytes").to_numpy().sum()
    )


def test_report_has_exact_counts_and_no_held_out_leakage(spark, small_dir, tmp_path):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet").set_index("doc_id")
    held_out = pd.Series(
        {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in docs.index}
    )
    counts = Counter(
        token for text in docs.text[~held_out] for token in reference_tokenize(text)
    )
    report = (
        queries.text_likelihoods(spark, small_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert report.held_out.equals(held_out.sort_index()) and set(
        report.train_tokens
    ) == {counts.total()}
    for row in report.itertuples():
        assert (row.n_tokens, row.n_known, row.base_score) == expected_base_metrics(
            docs.text[row.Index], counts
        )

    docs.assign(text=docs.text.mask(held_out, "other"))[::-1].reset_index().to_parquet(
        tmp_path / "documents.parquet"
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": 5,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 777,
    }
    with session_options(spark, conf_overrides):
        rerun_report = (
            queries.text_likelihoods(spark, str(tmp_path))
            .toPandas()
            .set_index("doc_id")
            .sort_index()
        )
    assert rerun_report.score[~held_out].equals(report.score[~held_out])


def test_code_lengths_match_reference_implementation(taught):
    model = taught[0]
    texts = [*TRAINING_TEXTS[:4], *EDGE_CASE_TEXTS[1:7]]
    weights = (
        np.random.default_rng(0)
        .normal(0.1, 0.2, len(model.weights.value))
        .astype(np.float32)
    )
    kernel = make_code_length_kernel(model.mixer, model.table.value, weights)
    expected = [
        reference_code_length(text, TRAINING_TEXTS, model.mixer, weights)
        for text in texts
    ]
    uncached, cached = (
        kernel(pa.array(texts)).field("bits").to_pylist() for _ in range(2)
    )
    assert uncached == cached == pytest.approx(expected, rel=1e-4)


def test_trained_mixer_beats_baselines_and_penalizes_junk_text(
    corpus_model, spark, medium_dir
):
    texts = read(spark, medium_dir).where(in_fold(2, 7)).toPandas().text.tolist()
    mixer = corpus_model.mixer
    kernel = corpus_model.make_kernel()
    trained_bpb = bits_per_byte(kernel, texts)
    uniform_weights = mixer.first_weights()
    single_context_weights = [
        np.float32(0.5) * (np.arange(len(uniform_weights)) // mixer.n_gates == n)
        for n in range(len(mixer.contexts))
    ]
    for weights in (uniform_weights, *single_context_weights):
        assert trained_bpb < bits_per_byte(
            make_code_length_kernel(mixer, corpus_model.table.value, weights), texts
        )
    corpus_bytes = " ".join(texts).lower().encode()
    assert trained_bpb < 8 * len(zlib.compress(corpus_bytes, 9)) / len(corpus_bytes)
    # Both junk inputs (reversed text and random characters) are synthetic.
    noise = "".join(random.Random(0).choices(string.printable, k=5000))
    assert (
        1.5 * trained_bpb
        < bits_per_byte(kernel, [text[::-1] for text in texts])
        < bits_per_byte(kernel, [noise])
    )


@pytest.mark.parametrize("broadcast_words", [0, 2, 100])
def test_edge_case_scores_match_for_broadcast_and_joined_words(
    spark, taught, broadcast_words
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, EDGE_CASE_TEXTS[5]),
    ]
    scored = score_texts(table(spark, rows), *taught, broadcast_words).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    scores = {}
    for row in scored:
        assert (row.n_tokens, row.n_known, row.base_score) == expected_base_metrics(
            dict(rows)[row.doc_id], counts
        )
        assert (
            row.score == pytest.approx(-row.bits_per_byte * row.n_bytes * math.log10(2))
            and row.score < 0
        )
        scores[row.doc_id] = row.score, row.n_bytes
    assert (
        scores[0] == scores[1] == scores[2]
        and scores[3] == scores[4]
        and scores[5] == scores[None]
    )
    assert [scores[doc_id][1] for doc_id in (0, 4, 7)] == [1, 8, 1_200_000]


def test_model_fit_on_empty_table_scores_eight_bits_per_byte(spark):
    empty_df = table(spark, [])
    model = fit_byte_model(empty_df)
    counts = count_tokens(empty_df)
    assert score_texts(empty_df, model, counts).collect() == []
    (row,) = score_texts(table(spark, [(1, "two words")]), model, counts).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.bits_per_byte) == (
        3,
        0,
        0,
        pytest.approx(8),
    )


@parametrize_huge_text
def test_scores_entire_huge_text_in_bounded_memory(taught, kind):
    text, (model, counts) = make_huge_text(kind), taught
    (code_length,) = run_with_memory_check(model.make_kernel(), text).to_pylist()
    assert code_length["n_bytes"] == len(text.strip().encode()) + 1
    top_words = counts.commonest(100)
    (n_words,) = (
        run_with_memory_check(lambda texts: look_up_words(texts, *top_words), text)
        .field("n_words")
        .to_pylist()
    )
    assert n_words == len(text.split())


def test_code_length_is_additive_across_chunks(taught):
    texts = pa.array(["the cat " * n for n in (1, 2, 400_000)])
    bits_once, bits_twice, bits_many = (
        taught[0].make_kernel()(texts).field("bits").to_pylist()
    )
    assert bits_many == pytest.approx(
        bits_once + 399_999 * (bits_twice - bits_once), rel=1e-9
    )


def test_rejects_context_beyond_max_history():
    with pytest.raises(ValueError, match="distances"):
        ContextMixer(contexts=((1, 7),))
