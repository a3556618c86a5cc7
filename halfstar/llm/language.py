"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    map_texts,
    sanitize_text,
    slice_batch,
    to_struct_array,
    group_texts_by_language,
)
from halfstar.llm.staging import store
from halfstar.sources.scratch import drop_materialized

UNDETERMINED = "und"

_MAX_GRAM_LENGTH = 4
_BUCKET_BITS = 16
_DOC_COUNT_BUCKET = 2**_BUCKET_BITS
_PIECE_CHARACTERS = 2**19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The padding spaces around a text are encoded as control characters, so that they also delimit the texts in a batch.
_OPENING, _CLOSING, _BLANK = b"\x01\x00 "
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _BLANK for byte in range(256)
)


def hash_char_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk, yield the n-gram buckets (a row per n, a column per character) and each text's column count.

    Runs of ASCII digits, punctuation and whitespace collapse to a single space. Each text is right-padded so that
    none of its n-grams extends into the next text. N-grams that start in that padding go to a reserved bucket.
    """
    prefix = bytes([_OPENING])
    suffix = bytes([_CLOSING] * _MAX_GRAM_LENGTH)
    lowered = compute.utf8_lower(texts).cast(pa.binary()).to_pylist()
    data = b"".join(
        prefix + text.translate(_ASCII_NON_LETTERS_TO_SPACE).strip() + suffix
        for text in lowered
    )
    is_space = np.frombuffer(data, np.uint8) == _BLANK
    normalised = str(
        np.frombuffer(data, np.uint8)[~(is_space & np.roll(is_space, 1))], "utf-8"
    )

    text_starts = []
    for offset in range(0, len(normalised), _PIECE_CHARACTERS):
        chars = np.frombuffer(
            normalised[offset : offset + _PIECE_CHARACTERS + _MAX_GRAM_LENGTH].encode(
                "utf-32-le"
            ),
            "<u4",
        )
        chunk = chars[:_PIECE_CHARACTERS]
        space_padded = np.maximum(chars, _BLANK)
        buckets = np.empty((_MAX_GRAM_LENGTH, len(chunk)), np.int64)
        hashes = np.zeros(len(chunk), np.uint64)
        for shift in range(_MAX_GRAM_LENGTH):
            hashes = (
                hashes + np.roll(space_padded, -shift)[: len(chunk)]
            ) * _HASH_MULTIPLIER
            buckets[shift] = hashes >> np.uint64(64 - _BUCKET_BITS)
        buckets[:, np.flatnonzero(chunk == _CLOSING)] = _DOC_COUNT_BUCKET
        text_starts.extend(offset + np.flatnonzero(chunk == _OPENING))
        bounds = np.pad(
            text_starts,
            (0, len(texts) + 1 - len(text_starts)),
            constant_values=offset + len(chunk),
        )
        yield buckets, np.diff(bounds.clip(min=offset))


class LanguageBlock(NamedTuple):
    """An alphabetically sorted block of `languages`, each with a log prior and a row of log-probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def likeliest(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely `lang` (null if the text has no letters), its `log_joint`, and `mass`.

        `mass` is the sum of the joint probabilities of all languages in the block, divided by the largest one.
        """
        log_joint = self.log_priors[:, None].repeat(len(texts), 1)
        for buckets, sizes in hash_char_ngrams(texts):
            offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
            char_scores = (row.take(buckets).sum(0) for row in self.log_probabilities)
            log_joint[:, sizes > 0] += [
                np.add.reduceat(scores, offsets, dtype=np.float64)
                for scores in char_scores
            ]
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        lang = pa.array(self.languages).take(
            pa.array(log_joint.argmax(0), mask=~has_letter)
        )
        return to_struct_array(
            lang=lang,
            log_joint=log_joint.max(0),
            mass=np.exp(log_joint - log_joint.max(0)).sum(0),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model backed by materialised n-gram `counts` (`lang`, `bucket`, `n`) for any number of languages.

    The reserved bucket holds each language's document count. Languages take 256 KB each and are broadcast and scored
    `block_languages` at a time. Rows are materialised between blocks, so that no task holds two blocks in memory.
    Results do not depend on the block size.
    """

    counts: DataFrame
    smoothing: float
    block_languages: int = 128

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each input `row` as a struct, with its whole text's predicted language `lang_pred` and `score`.

        The score is that language's probability, and ties are broken alphabetically. A text that is null or has no
        letters gets `und` with score 0, as does every text if the model is empty. Long texts are processed in chunks.
        """
        null_prediction = F.lit(None).cast(
            "STRUCT<lang: STRING, log_joint: DOUBLE, mass: DOUBLE>"
        )
        scored = docs.select(F.struct("*").alias("row"), null_prediction.alias("best"))
        checkpoints = []
        for block_index, block in enumerate(self.blocks()):
            if block_index:
                scored = store(scored)
                drop_materialized(*checkpoints)
                checkpoints = [scored]
            scored = scored.withColumn(
                "new", self._likeliest(block, "row.text")
            ).select("row", _merge_predictions())
        lang_pred = F.coalesce("best.lang", F.lit(UNDETERMINED)).alias("lang_pred")
        return scored.select(
            "row", lang_pred, F.expr("if(best.lang IS NULL, 0, 1 / best.mass) AS score")
        )

    def blocks(self) -> Iterator[LanguageBlock]:
        """Yield the model parameters, one block of languages at a time."""
        remaining = doc_counts = self.counts.filter(
            F.col("bucket") == _DOC_COUNT_BUCKET
        ).select("lang", "n")
        while docs_per_lang := dict(
            remaining.orderBy("lang").take(self.block_languages)
        ):
            languages = list(docs_per_lang)
            lang_index = (
                F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
            )
            entries = (
                self.counts.filter(F.col("lang").isin(languages))
                .select(lang_index, "bucket", "n")
                .toArrow()
            )
            counts = np.full(
                (len(languages), _DOC_COUNT_BUCKET + 1), float(self.smoothing)
            )
            counts[entries[0].to_numpy(), entries["bucket"].to_numpy()] += entries[
                "n"
            ].to_numpy()
            log_probabilities = np.log(
                counts / counts[:, :-1].sum(1, keepdims=True)
            ).astype(np.float32)
            log_probabilities[:, _DOC_COUNT_BUCKET] = 0
            yield LanguageBlock(
                languages, np.log(list(docs_per_lang.values())), log_probabilities
            )
            remaining = doc_counts.filter(F.col("lang") > languages[-1])

    def _likeliest(self, block: LanguageBlock, text: str) -> Column:
        broadcast_block = self.counts.sparkSession.sparkContext.broadcast(tuple(block))
        result_schema = "lang STRING, log_joint DOUBLE, mass DOUBLE"
        return map_texts(
            text, lambda: LanguageBlock(*broadcast_block.value).likeliest, result_schema
        )


def _merge_predictions() -> Column:
    """Merge the `best` and `new` predictions, keeping the more likely language and combining their `mass`."""

    def merge_mass(winner: str, loser: str) -> Column:
        total_mass = F.expr(
            f"{winner}.mass + zeroifnull({loser}.mass * exp({loser}.log_joint - {winner}.log_joint))"
        )
        return F.col(winner).withField("mass", total_mass)

    keep_best = F.expr("best.log_joint >= new.log_joint")
    return (
        F.when(keep_best, merge_mass("best", "new"))
        .otherwise(merge_mass("new", "best"))
        .alias("best")
    )


def fit_language_model(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit a model by counting the 1- to 4-grams of rows with non-null `text` and `lang`. Duplicate rows all count."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in group_texts_by_language(batches):
            chunks = (
                buckets.ravel()
                for row_slice in slice_batch(texts)
                for buckets, _ in hash_char_ngrams(texts[row_slice])
            )
            counts = sum(
                map(
                    functools.partial(np.bincount, minlength=_DOC_COUNT_BUCKET + 1),
                    chunks,
                )
            )
            counts[_DOC_COUNT_BUCKET] = len(texts)
            buckets = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )

    labelled = docs.filter("text IS NOT NULL AND lang IS NOT NULL")
    labelled = labelled.select(
        sanitize_text("lang").alias("lang"), sanitize_text("text").alias("text")
    )
    counts = labelled.mapInArrow(
        count_ngrams, "lang STRING, bucket INT, n LONG"
    ).groupBy("lang", "bucket")
    return LanguageModel(store(counts.agg(F.sum("n").alias("n"))), smoothing)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` (default: any in the model) with at least `min_score`.

    Texts that are null, empty or have no letters are always dropped. A null `lang` is filled with the prediction.
    """
    row = F.col("row")
    should_keep = (F.col("score") >= min_score) & (F.col("score") > 0)
    if languages is not None:
        should_keep &= F.col("lang_pred").isin(list(languages))
    if "lang" in docs.columns:
        row = row.withField("lang", F.coalesce("row.lang", "lang_pred"))
    # Filter with `inline`, because a `where` would make Catalyst run language identification twice per text.
    return model.identify(docs).select(F.inline(F.when(should_keep, F.array(row))))
