"""Corpus-wide removal of exact and near-duplicate lines.

Lines are compared by their character shingle sets. MinHash banding generates candidates, exact Jaccard
similarity verifies them, and one line per connected component is kept. The default method runs no Python on
the executors; `NumpyLineMinHash` uses less CPU time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.documents import nest_rows, document_key, text_key
from halfstar.llm.line_minhash import LineMinHash
from halfstar.llm.linking import find_candidate_families, link_families
from halfstar.llm.staging import Sieve, evaluate_once, store
from halfstar.sources.scratch import drop_materialized


def dedup_lines(docs: DataFrame, method: LineMinHash = LineMinHash()) -> DataFrame:
    """Return each row's `doc_id`, its `text` without duplicate lines, and the zero-based `removed_lines` indices.

    Texts are split on line feeds and lines are trimmed before comparison. Lines containing only ASCII whitespace
    are always kept. Each component of identical or similar lines keeps its first occurrence, ordered by document
    id (nulls last), text hash and line number. Among rows with the same id and text, only one keeps its lines.
    A null text stays null, and a text with every line removed becomes empty.
    Comparing a candidate line uses about 100 bytes per character.
    """
    rows = _join_duplicate_lines(docs.select("doc_id", "text"), method).withColumn(
        "copy", F.expr("explode(sequence(1, n))")
    )
    non_blank_indices = F.transform(
        F.split("row.text", "\n"),
        lambda line, index: F.when(_is_non_blank(line), index),
    )
    removed = F.coalesce(
        F.when(F.col("copy") > 1, F.array_compact(non_blank_indices)), "removed"
    )
    rows = rows.withColumn("removed", removed)
    return rows.select(
        "row.doc_id",
        _deduplicated_text().alias("text"),
        F.col("removed").alias("removed_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, method: LineMinHash = LineMinHash()
) -> DataFrame:
    """Deduplicate the lines of `text` as in `dedup_lines`, and drop rows that become blank as a result.

    Among rows with the same id and text, at most one is kept.
    """
    deduplicated_row = F.col("row").withField("text", _deduplicated_text())

    def should_keep(row: Column) -> Column:
        return (F.size("removed") == 0) | _is_non_blank(row.text)

    # Filter inside an array, because a `where` would make Catalyst evaluate the deduplicated text twice.
    return _join_duplicate_lines(docs, method).select(
        F.inline(F.filter(F.array(deduplicated_row), should_keep))
    )


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the `text_key` of each text changed by `drop_repeated_lines`, with its `text` from `originals`.

    Each line is unique after deduplication, so any line of a text identifies its source row, even with duplicate
    or null ids. Texts with no source row in `originals` are omitted.
    """
    min_line_ids = store(
        _explode_lines(docs).groupBy("place.document").agg(F.min("id").alias("id"))
    )
    source_lines = (
        Sieve.of(min_line_ids, "id")
        .sift(_explode_lines(originals), "id")
        .select("id", "place.document.*")
        .alias("old")
    )
    key_mapping = store(
        min_line_ids.select("id", "document.*")
        .alias("new")
        .join(source_lines, F.expr("new.id = old.id AND new.doc_id <=> old.doc_id"))
        .groupBy("new.text_key")
        .agg(F.min("old.text_key").alias("origin"))
        .filter("text_key != origin")
    )
    texts = Sieve.of(key_mapping, "origin").sift(
        originals.select(text_key().alias("origin"), "text"), "origin"
    )
    original_texts = store(
        texts.dropDuplicates(["origin"])
        .join(key_mapping, "origin")
        .select("text_key", "text")
    )
    drop_materialized(min_line_ids, key_mapping)
    return original_texts


def _is_non_blank(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\n\v\f\r")) != ""


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its `id`, `text` and location `place` (`document`, `line_no`)."""
    keyed = docs.select(document_key(text_key()), "text")
    lines = keyed.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    trimmed = lines.filter(_is_non_blank(F.col("text"))).withColumn(
        "text", F.trim("text")
    )
    return trimmed.select(
        text_key().alias("id"), "text", F.struct("document", "line_no").alias("place")
    )


def _find_duplicate_lines(docs: DataFrame, method: LineMinHash) -> DataFrame:
    """Return the line numbers to drop (`removed`) for each `document` that has any.

    Scans the corpus twice: once to compute signatures, and once to fetch the few exact duplicates and candidates.
    """
    signatures = method.signatures(_explode_lines(docs))
    candidates = method.candidates(signatures)
    families = find_candidate_families(candidates)
    candidate_ids = (
        signatures.filter("is_repeated").select("id").union(families.select("id"))
    )
    occurrences = store(Sieve.of(candidate_ids, "id").sift(_explode_lines(docs), "id"))
    drop_materialized(signatures, candidates)

    labelled = occurrences.join(
        link_families(families, occurrences, method.similarity), "id", "left"
    )
    locations = store(
        labelled.select("place", F.coalesce("component", "id").alias("component"))
    )
    first_occurrences = store(
        locations.groupBy("component").agg(F.min("place").alias("keeper"))
    )
    duplicates = (
        locations.join(first_occurrences, "component")
        .filter("place != keeper")
        .select("place.*")
    )
    # `collect_set` sorts rows by the grouping key, which is much faster with a leading numeric column than a struct.
    by_document = duplicates.groupBy(
        F.col("document.text_key").alias("text_key"), "document"
    )
    duplicate_lines = store(
        by_document.agg(F.sort_array(F.collect_set("line_no")).alias("removed")).drop(
            "text_key"
        )
    )
    drop_materialized(families, occurrences, locations, first_occurrences)
    return duplicate_lines


def _join_duplicate_lines(docs: DataFrame, method: LineMinHash) -> DataFrame:
    """Return one `row` per document key, with its row count `n` and the line numbers to drop (`removed`)."""
    duplicate_lines = _find_duplicate_lines(docs, method)
    # The join only reuses the aggregation's shuffle if the key type exactly matches the materialized key's.
    documents = nest_rows(docs).groupBy(
        F.col("document")
        .cast(duplicate_lines.schema["document"].dataType)
        .alias("document")
    )
    rows = documents.agg(F.any_value("row").alias("row"), F.count("*").alias("n")).join(
        duplicate_lines, "document", "left"
    )
    return rows.withColumn("removed", F.coalesce("removed", F.array()))


def _deduplicated_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")

    return F.when(F.size("removed") == 0, F.col("row.text")).otherwise(
        evaluate_once(F.split("row.text", "\n"), join_remaining_lines)
    )
