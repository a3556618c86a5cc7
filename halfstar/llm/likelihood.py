"""Score text likelihood under a corpus with a context-mixing model and an add-one smoothed unigram baseline."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    Kernel,
    to_list_array,
    map_texts,
    to_struct_array,
    count_keys,
)
from halfstar.llm.context_mixing import ByteModel
from halfstar.llm.documents import text_key
from halfstar.llm.staging import store, store_with_total
from halfstar.llm.words import NON_WHITESPACE, Words

_TEXT_METRICS_SCHEMA = """tokens STRUCT<n_words: LONG, n_known: LONG, log_counts: DOUBLE, others: ARRAY<LONG>>,
    code STRUCT<n_bytes: LONG, bits: DOUBLE>"""


@dataclass(frozen=True)
class TokenCounts:
    """Materialized counts of `words` by hash (`key`, `n`), plus the number of end, total and distinct tokens."""

    words: DataFrame
    n_ends: int
    n_tokens: int
    n_distinct: int

    def commonest(self, max_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted hashes and counts of up to `max_words` most frequent words, in whole log2(count) buckets."""
        count_bucket = F.floor(F.log2("n"))
        histogram = (
            self.words.groupBy(count_bucket.alias("doubling"))
            .count()
            .toPandas()
            .sort_values("doubling")[::-1]
        )
        top_buckets = histogram.doubling[
            histogram["count"].cumsum() <= max_words
        ].tolist()
        top_words = (
            self.words.where(count_bucket.isin(top_buckets)).toArrow().sort_by("key")
        )
        return top_words["key"].to_numpy(), top_words["n"].to_numpy()


def count_tokens(docs: DataFrame) -> TokenCounts:
    """Count the tokens in `text`: ASCII-lowercased words, plus one end token per row, even if the text is null."""
    word_counts = count_keys(
        docs,
        lambda batch: (
            chunk.hashes.view(np.int64)
            for chunk in Words.in_pieces(batch, NON_WHITESPACE)
        ),
    )
    (words, n_words), n_ends = store_with_total(word_counts, F.col("n")), docs.count()
    return TokenCounts(words, n_ends, n_words + n_ends, words.count() + (n_ends > 0))


def look_up_words(texts: pa.Array, keys: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Look up each text's words in the sorted `keys`.

    Returns `n_words`, the number of matches (`n_known`), their sum of log10(count + 1) (`log_counts`), and the
    unmatched hashes (`others`) per text.
    """
    n_words = 0
    n_known = 0
    log_counts = 0.0
    unmatched = []
    for words in Words.in_pieces(texts, NON_WHITESPACE):
        hashes, inverse = np.unique(words.hashes.view(np.int64), return_inverse=True)
        indices = np.searchsorted(keys, hashes)
        matched_counts = np.zeros(len(hashes))
        in_bounds = indices < len(keys)
        matched_counts[in_bounds] = counts[indices[in_bounds]] * (
            keys[indices[in_bounds]] == hashes[in_bounds]
        )
        is_known = matched_counts[inverse] > 0
        n_words += words.counts
        n_known += np.bincount(words.owners[is_known], minlength=len(texts))
        log_counts += np.bincount(
            words.owners, np.log10(matched_counts + 1)[inverse], len(texts)
        )
        unmatched.append(hashes[inverse[~is_known]])
    unmatched = to_list_array(np.concatenate(unmatched), n_words - n_known)
    return to_struct_array(
        n_words=n_words, n_known=n_known, log_counts=log_counts, others=unmatched
    )


def score_texts(
    docs: DataFrame, model: ByteModel, counts: TokenCounts, broadcast_words: int = 2**20
) -> DataFrame:
    """Return each row's `doc_id` and the likelihood scores of its full text.

    `score` is the log10 probability under `model`, and `bits_per_byte` is the equivalent code length divided by
    `n_bytes`. `base_score` sums log10((c + 1) / (N + V + 1)) over the `n_tokens` tokens, where c is the token's
    count, N the total token count and V the vocabulary size. `n_known` is the number of in-vocabulary tokens.

    Up to `broadcast_words` of the most frequent words are broadcast to avoid shuffling hot keys, and the rest are
    looked up with a join; the result is the same either way. A null or empty text is scored as a single end token.
    Identical texts get identical scores regardless of id. Long texts are processed in chunks and use 8 bytes per
    joined word.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        counts.commonest(broadcast_words)
    )

    def make_kernel() -> Kernel:
        code_length_kernel = model.make_kernel()
        return lambda texts: to_struct_array(
            tokens=look_up_words(texts, *broadcast_counts.value),
            code=code_length_kernel(texts),
        )

    metrics = docs.select(
        "doc_id",
        text_key(),
        map_texts("text", make_kernel, _TEXT_METRICS_SCHEMA).alias("measures"),
    )
    metrics = store(
        metrics.select("doc_id", "text_key", "measures.tokens.*", "measures.code.*")
    )
    rare_word_stats = (
        metrics.where("size(others) > 0")
        .dropDuplicates(["text_key"])
        .select("text_key", F.explode("others").alias("key"))
        .join(counts.words, "key")
        .groupBy("text_key")
        .agg(
            F.count("*").alias("n_joined"),
            F.sum(F.log10(F.col("n") + 1)).alias("log_joined"),
        )
    )
    n_tokens = F.col("n_words") + 1
    log_counts = (
        F.col("log_counts") + F.zeroifnull("log_joined") + math.log10(counts.n_ends + 1)
    )
    return metrics.join(store(rare_word_stats), "text_key", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + F.zeroifnull("n_joined") + int(counts.n_ends > 0)).alias(
            "n_known"
        ),
        (
            log_counts - n_tokens * math.log10(counts.n_tokens + counts.n_distinct + 1)
        ).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        "n_bytes",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )
