"""Pipeline that turns raw documents into packed training sequences using the `halfstar.llm` operators.

Each stage takes (spark, docs, sf_dir). All but the last return the retained rows with their input
columns. See the operators' docstrings for edge cases; empty input produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.decontamination import drop_contaminated
from halfstar.llm.documents import read
from halfstar.llm.language import fit_language_model, filter_by_language
from halfstar.llm.line_dedup import drop_repeated_lines, get_original_texts
from halfstar.llm.near_dedup import drop_near_duplicates
from halfstar.llm.packing import pack_sequences
from halfstar.llm.staging import store
from halfstar.llm.tokenizer import (
    broadcast_vocabulary,
    token_count,
    resolve_vocabulary_path,
)
from halfstar.sources.scratch import drop_materialized


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep texts confidently classified as one of `languages` (default: any language in the `lang` column).

    Null texts and texts without letters are dropped. Rows with a null `lang` are classified like any other and
    assigned the detected language. If `lang` is null in every row, no language can be identified.
    """
    return filter_by_language(docs, fit_language_model(docs), languages=languages)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar lines and recompute `n_chars`. Documents left blank are dropped."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster at 80% five-word shingle similarity. Documents without words are kept.

    Line deduplication reduces a near-duplicate to the few lines that differ, so documents are compared on both
    their current text and their original text in `documents`.
    """
    return drop_near_duplicates(
        docs, earlier=get_original_texts(docs, read(spark, sf_dir))
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with the benchmark, or contain an entire shorter item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Pack all tokens into training sequences, one row per document segment. Null and empty texts yield no rows."""
    n_tokens = token_count("text", broadcast_vocabulary(spark, vocabulary_path))
    return pack_sequences(docs.select("doc_id", n_tokens.alias("n_tokens")))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    languages: Sequence[str] | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage to read.

    If `languages` is given, only texts in those languages are kept. A missing vocabulary fails before any stage runs.
    """
    stage_options = {
        identify_language: {"languages": languages},
        pack: {"vocabulary_path": resolve_vocabulary_path(vocabulary_path)},
    }
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir, **stage_options.get(stage, {})))
        drop_materialized(previous_docs)
    return docs
