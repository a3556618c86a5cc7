import pandas as pd
import pytest

import corpus_pipeline
from halfstar.llm import queries
from halfstar.llm.documents import read
from halfstar.llm.near_dedup import find_near_duplicates
from halfstar.llm.staging import store
from tests.llm.support import (
    to_multiset,
    random_text,
    collect_retained_docs,
    table,
    load_reference_encoding,
)

DOCS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    footer = random_text(20, seed=1)
    article = random_text(200, seed=2)
    question = random_text(12, seed=3)
    pd.DataFrame({"item_id": [1], "text": [question]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    clean = [
        (1, f"{article}\n{footer}"),
        (None, random_text(50, seed=4)),
        (2, random_text(30_000, seed=5)),
    ]
    unknown_language = [(3, None), (4, ""), (5, "123 456")]
    duplicate = (6, clean[0][1])
    with_footer = (7, f"own words\n{footer}.")
    without_footer = (7, "own words")
    rewrapped = (
        8,
        "\n".join(
            " ".join(article.split()[start : start + 20]) for start in range(0, 200, 20)
        ),
    )
    contaminated = (9, f"{random_text(40, seed=6)} {question}")
    lines = [random_text(20, seed) for seed in range(10, 31)]
    clean.append((10, "\n".join(lines[:20])))
    one_line_changed = (11, "\n".join([*lines[:9], lines[20], *lines[10:20]]))
    changed_line = (11, lines[20])
    expected = [
        [
            *clean,
            clean[2],
            duplicate,
            with_footer,
            rewrapped,
            contaminated,
            one_line_changed,
        ],
        [*clean, without_footer, rewrapped, contaminated, changed_line],
        [*clean, without_footer, contaminated],
        [*clean, without_footer],
    ]

    rows = [
        (i, text, None if i == 7 else "xx", None, None)
        for i, text in expected[0] + unknown_language
    ]
    docs = table(spark, rows, DOCS_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for (_, stage), expected_docs in zip(corpus_pipeline.STAGES, expected):
        input_docs = docs
        docs = store(stage(spark, docs, str(tmp_path)))
        assert collect_retained_docs(docs, input_docs) == to_multiset(expected_docs)
    assert docs.where("lang IS NULL OR NOT n_chars <=> length(text)").isEmpty()

    packed_df = corpus_pipeline.pack(spark, docs, str(tmp_path))
    encoding = load_reference_encoding()
    n_tokens = [
        (doc_id, len(encoding.encode_ordinary(text))) for doc_id, text in expected[-1]
    ]
    assert to_multiset(packed_df.groupBy("doc_id").sum("n_tokens")) == to_multiset(
        n_tokens
    )


def test_pipeline_drops_duplicate_and_contaminated_docs_and_retains_most_others(
    spark, small_dir
):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet").sort_values("doc_id")
    is_packed = docs.doc_id.isin(
        corpus_pipeline.run(spark, small_dir).toPandas().doc_id
    )
    contaminated_ids = (
        queries.contamination_report(spark, small_dir)
        .where("contaminated")
        .toPandas()
        .doc_id
    )
    duplicate_ids = (
        find_near_duplicates(read(spark, small_dir))
        .where("doc_id != component_id")
        .toPandas()
        .doc_id
    )
    assert len(duplicate_ids) > docs.text.duplicated().sum() > 0
    should_drop = docs.doc_id.isin(duplicate_ids) | docs.doc_id.isin(contaminated_ids)
    assert not is_packed[should_drop].any()
    assert is_packed[~should_drop].mean() > 0.9


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    spark.createDataFrame([], DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "item_id LONG, text STRING").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packs_only_requested_languages(spark, tmp_path):
    rows = [
        (1, "the thin thing then", "en", None, None),
        (2, "Мама мыла раму", "ru", None, None),
    ]
    spark.createDataFrame(rows, DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pd.DataFrame({"item_id": [1], "text": ["a question"]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.run(spark, str(tmp_path), languages=["ru"]).collect()
    ] == [2]


def test_missing_vocabulary_raises_before_reading_input(spark, monkeypatch, tmp_path):
    monkeypatch.delenv("TOKENIZER_DIR")
    for path in (None, str(tmp_path / "absent.tiktoken")):
        with pytest.raises(FileNotFoundError, match="set TOKENIZER_DIR"):
            corpus_pipeline.run(spark, str(tmp_path), vocabulary_path=path)
