"""Jobs that run each operator on a data directory with its production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.collocations import mine_collocations
from halfstar.llm.context_mixing import fit_byte_model
from halfstar.llm.conversation_trie import build_prefix_trie
from halfstar.llm.decontamination import benchmark_overlap
from halfstar.llm.documents import in_fold, read
from halfstar.llm.ftrl import TextClassifier
from halfstar.llm.language import fit_language_model
from halfstar.llm.likelihood import count_tokens, score_texts
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.line_minhash import LineMinHash
from halfstar.llm.near_dedup import TensoredMinHash, find_near_duplicates
from halfstar.llm.neighbours import find_nearest_neighbours
from halfstar.llm.packing import pack_sequences
from halfstar.llm.quality import fit_quality_classifier
from halfstar.llm.secrets import PATTERN_RULES, build_redaction_edits, find_secret_spans
from halfstar.llm.staging import store
from halfstar.llm.token_trees import (
    count_tokens_after_edits,
    append_to_index,
    index_texts,
    read_index,
)
from halfstar.llm.tokenizer import broadcast_vocabulary, token_count
from halfstar.llm.toxicity import fit_toxicity_classifier


def deduplicated_lines(
    spark: SparkSession, data_dir: str, method: LineMinHash = LineMinHash()
) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read(spark, data_dir), method).withColumn(
        "n_removed", F.size("removed_lines")
    )


def score_documents(
    docs: DataFrame, classifier: TextClassifier, held_out: Column, threshold: float
) -> DataFrame:
    """Return each document's `score` and a `predicted` label that is 1 if the score is at least `threshold`."""
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A third of the labels are held out for evaluation."""
    docs = read(spark, data_dir)
    held_out = in_fold(1, 3)
    classifier = fit_quality_classifier(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    return score_documents(docs, classifier, held_out, 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, flagged at 0.3 or above. A quarter of the labels are held out."""
    docs = read(spark, data_dir)
    held_out = in_fold(2, 4)
    classifier = fit_toxicity_classifier(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    return score_documents(docs, classifier, held_out, 0.3)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents and holding out the rest for evaluation."""
    docs = read(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = fit_language_model(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select("row.doc_id", "*").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors)


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return the placement of each document's tokens in training sequences of 512 to 8,192 tokens."""
    n_tokens = token_count("text", broadcast_vocabulary(spark, vocabulary_path)).alias(
        "n_tokens"
    )
    return pack_sequences(read(spark, data_dir).select("doc_id", n_tokens))


def redacted_token_counts(
    spark: SparkSession,
    data_dir: str,
    vocabulary_path: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Return each document's token count before and after redacting secrets, re-encoding only the edited regions.

    If `index_dir` is set, the token trees of all original and redacted texts are persisted there, so later runs
    do not encode those texts again.
    """
    docs = read(spark, data_dir)
    vocabulary = broadcast_vocabulary(spark, vocabulary_path)
    docs_with_edits = docs.select(
        "doc_id", "text", build_redaction_edits("text").alias("edits")
    )
    if index_dir is None:
        return count_tokens_after_edits(docs_with_edits, None, vocabulary).drop(
            "text", "text_key", "tree"
        )
    index = index_texts(docs, vocabulary, read_index(spark, index_dir))
    token_counts = store(
        count_tokens_after_edits(docs_with_edits, index, vocabulary).drop("text")
    )
    append_to_index(index_dir, index.union(token_counts.select("text_key", "tree")))
    return token_counts.drop("text_key", "tree")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity of three-word shingles, flagging each representative as `kept`."""
    groups = find_near_duplicates(
        read(spark, data_dir), TensoredMinHash(shingle_words=3, threshold=0.85)
    )
    return groups.withColumn("kept", F.expr("doc_id <=> component_id"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the `PATTERN_RULES` matches."""
    pattern_kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    scanned = read(spark, data_dir).select(
        "doc_id", find_secret_spans("text").alias("found")
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from the benchmark, with a digest of the matching item ids."""
    overlap = benchmark_overlap(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a context-mixing model and a token-count model.

    One seventh of the documents are held out when training both models.
    """
    docs = read(spark, data_dir)
    held_out = in_fold(2, 7)
    counts = count_tokens(docs.filter(~held_out))
    return score_texts(docs, fit_byte_model(docs.filter(~held_out)), counts).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(counts.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def shared_prefixes(
    spark: SparkSession, data_dir: str, forks: DataFrame | None = None
) -> DataFrame:
    """Return each conversation prefix, after applying `forks`, with the number of words saved by sharing it."""
    return build_prefix_trie(read(spark, data_dir, "conversations"), forks).report()


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words, among those occurring at least 30 times."""
    return mine_collocations(read(spark, data_dir))
