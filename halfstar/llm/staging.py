"""Utilities that reduce disk usage and shuffle size in multi-stage corpus jobs."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.sources.scratch import materialize, materialize_observing

_BLOOM_FILTER_WORDS = 2**18


def store(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in the shared checkpoint directory and release its shuffle files."""
    return materialize(frame)


def store_with_total(
    frame: DataFrame, amount: Column | int = 1
) -> tuple[DataFrame, int]:
    """Materialize `frame` like `store` and also return the sum of `amount` (the row count by default)."""
    materialized_df, metrics = materialize_observing(
        frame, total=F.sum(F.lit(amount).cast("long"))
    )
    return materialized_df, metrics["total"] or 0


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without Spark re-evaluating or copying `value` for each element `func` iterates over."""
    return F.transform(F.array(value), func)[0]


@dataclass(frozen=True)
class Sieve:
    """A 2^24-bit Bloom filter that pre-filters the large side of a join before the shuffle.

    Its size is fixed, so it can always be broadcast. It has no false negatives but can have
    false positives, so the actual join is still required.
    """

    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, key: str) -> "Sieve":
        """Build a Bloom filter from a column of 64-bit hashes."""
        return cls(
            keys_df.groupBy(_word_index(key).alias("sieve_word")).agg(
                F.bit_or(_bit_mask(key)).alias("sieve_bits")
            )
        )

    def sift(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose `key` might be in the filter."""
        is_match = (_word_index(key) == F.col("sieve_word")) & (
            _bit_mask(key).bitwiseAND(F.col("sieve_bits")) != 0
        )
        return df.join(F.broadcast(self.words), is_match).drop(*self.words.columns)

    def flag(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean column `output_col` indicating whether each row's `key` might be in the filter."""
        joined_df = df.join(
            F.broadcast(self.words), _word_index(key) == F.col("sieve_word"), "left"
        )
        return joined_df.select(
            *df.columns,
            (_bit_mask(key).bitwiseAND(F.zeroifnull("sieve_bits")) != 0).alias(
                output_col
            ),
        )

    def to_array(self) -> np.ndarray:
        """Collect the filter as a bit array for `bloom_might_contain`."""
        words = self.words.toArrow()
        bits = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
        bits[words["sieve_word"].to_numpy()] = words["sieve_bits"].to_numpy()
        return bits


def bloom_might_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the signed 64-bit `hashes` that might be in the Bloom filter."""
    return (bits[(hashes >> 6) & (_BLOOM_FILTER_WORDS - 1)] >> (hashes & 63)) & 1 == 1


def _word_index(key: str) -> Column:
    return F.shiftright(key, 6).bitwiseAND(_BLOOM_FILTER_WORDS - 1)


def _bit_mask(key: str) -> Column:
    return F.expr(f"shiftleft(1L, int({key} & 63))")
