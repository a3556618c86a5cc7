import math
import zlib
from collections import Counter
from dataclasses import replace

import pandas as pd
import pyarrow as pa
import pytest

from halfstar.llm import language, queries
from halfstar.llm.language import fit_language_model, filter_by_language
from tests.llm.support import (
    parametrize_huge_text,
    to_multiset,
    make_huge_text,
    random_text,
    collect_retained_docs,
    table,
    run_with_memory_check,
)
from tests.support import get_physical_plan

DOCS_SCHEMA = "doc_id LONG, text STRING, lang STRING"
TRAINING_ROWS = [
    (1, "the thin thing then", "en"),
    (2, "Мама мыла раму", "ru"),
    (2, "Мама мыла раму", "ru"),
]
EDGE_CASE_ROWS = [
    (3, None, "en"),
    (4, "", None),
    (5, "12 + ½ = ?", None),
    (None, "МЫЛА РАМУ!", None),
]


def predict_languages(spark, model, texts):
    return [
        row[1:]
        for row in sorted(model.identify(table(spark, enumerate(texts))).collect())
    ]


def test_identifies_language_of_held_out_docs(spark, medium_dir):
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    predictions = (
        queries.language_predictions(spark, medium_dir)
        .toPandas()
        .merge(docs, validate="one_to_one")
    )
    assert len(predictions) == len(docs) and predictions.score.between(0, 1).all()
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_score_matches_naive_bayes_posterior(spark):
    def get_ngrams(text):
        padded = f" {text}   "
        return [
            padded[start : start + n]
            for start in range(len(text) + 1)
            for n in range(1, 5)
        ]

    def joint_likelihood(training_texts, text):
        counts = Counter(
            ngram for example in training_texts for ngram in get_ngrams(example)
        )
        return len(training_texts) * math.prod(
            (counts[ngram] + 0.5) / (counts.total() + 2**15)
            for ngram in get_ngrams(text)
        )

    model = fit_language_model(
        table(spark, [(1, "abab", "x"), (2, "ba c", "x"), (3, "abc", "y")], DOCS_SCHEMA)
    )
    x = joint_likelihood(["abab", "ba c"], "bc")
    y = joint_likelihood(["abc"], "bc")
    assert predict_languages(spark, model, ["b", "BC.", "a"])[1] == (
        "xy"[y > x],
        pytest.approx(max(x, y) / (x + y), 1e-4),
    )


def test_handles_edge_case_texts(spark):
    model = fit_language_model(
        table(spark, TRAINING_ROWS + EDGE_CASE_ROWS, DOCS_SCHEMA)
    )
    predictions = predict_languages(
        spark,
        model,
        [*(row[1] for row in EDGE_CASE_ROWS), "мама " * 50_000 + "thing " * 200_000],
    )
    assert predictions == [("und", 0.0)] * 3 + [("ru", pytest.approx(1)), ("en", 1.0)]


def test_tie_is_broken_alphabetically_and_filtered_out(spark):
    docs = table(spark, [(1, "same", "sv"), (2, "same", "da")], DOCS_SCHEMA)
    model = fit_language_model(docs)
    for model_variant in (model, replace(model, block_languages=1)):
        assert predict_languages(spark, model_variant, ["same"]) == [("da", 0.5)]
    assert filter_by_language(docs, model).isEmpty()


def test_filter_keeps_identified_docs_in_requested_languages(spark):
    docs = table(spark, TRAINING_ROWS + EDGE_CASE_ROWS, DOCS_SCHEMA)
    model = fit_language_model(docs)
    identified = [row[:2] for row in (*TRAINING_ROWS, EDGE_CASE_ROWS[3])]
    assert collect_retained_docs(filter_by_language(docs, model), docs) == to_multiset(
        identified
    )
    russian_docs = filter_by_language(docs, model, languages=["ru"])
    assert collect_retained_docs(russian_docs, docs) == to_multiset(
        identified[1:]
    ) and {row.lang for row in russian_docs.collect()} == {"ru"}
    assert (
        get_physical_plan(filter_by_language(docs, model)).count("ArrowEvalPython") == 1
    )


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], DOCS_SCHEMA))
    assert predict_languages(spark, model, ["text"]) == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []


def test_learns_300_languages_with_scores_independent_of_block_size(spark):
    model = fit_language_model(
        table(
            spark,
            ((i, random_text(60, seed=i), f"l{i}") for i in range(300)),
            DOCS_SCHEMA,
        )
    )
    texts = [
        *(random_text(12, seed=i) for i in range(300)),
        None,
        "a",
        "some other words",
    ]
    multi_block, single_block = (
        predict_languages(spark, replace(model, block_languages=n), texts)
        for n in (128, 300)
    )
    assert [lang for lang, _ in multi_block[:301]] == [
        *(f"l{i}" for i in range(300)),
        "und",
    ]
    assert (
        multi_block == [(lang, pytest.approx(score)) for lang, score in single_block]
        and multi_block[301][1] < 0.5
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    docs["text"] = docs.text.str[:12]
    docs.to_parquet(tmp_path / "documents.parquet")
    baseline = queries.language_predictions(spark, str(tmp_path)).collect()
    docs.loc[
        docs.doc_id.isin([row.doc_id for row in baseline if row.held_out]), "lang"
    ] = "xx"
    (tmp_path / "relabelled").mkdir()
    docs[::-1].to_parquet(tmp_path / "relabelled/documents.parquet", index=False)
    assert to_multiset(
        queries.language_predictions(spark, str(tmp_path / "relabelled"))
    ) == to_multiset(baseline)


@pytest.fixture(scope="module")
def block(spark):
    return next(fit_language_model(table(spark, TRAINING_ROWS, DOCS_SCHEMA)).blocks())


@pytest.mark.parametrize("piece_characters", [1, 3, 7])
def test_predictions_are_independent_of_chunk_size(
    block, monkeypatch, piece_characters
):
    texts = pa.array(["The thing,  then", "", "МАМА 😀 мыла", "1 2", "thin"])
    unchunked = block.likeliest(texts).to_pylist()
    monkeypatch.setattr(language, "_PIECE_CHARACTERS", piece_characters)
    assert block.likeliest(texts).to_pylist() == [*map(pytest.approx, unchunked)]


@parametrize_huge_text
def test_identifies_huge_text_in_bounded_memory(block, kind):
    (prediction,) = run_with_memory_check(
        block.likeliest, make_huge_text(kind)
    ).to_pylist()
    assert prediction["lang"] in block.languages and prediction["log_joint"] < -(10**8)
