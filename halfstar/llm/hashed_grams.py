"""Vectorise texts as sparse rows of hashed word n-grams in a fixed-size feature space."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.llm.words import WORDS_AND_PUNCTUATION, Words

BIAS = 0


class SparseRows(NamedTuple):
    """A CSR sparse matrix with one row per text. Row `i` has the entries from `bounds[i]` to `bounds[i + 1]`."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`. Rows must not be empty."""
        return np.add.reduceat(
            weights[self.features] * self.values, self.bounds[:-1], dtype=np.float64
        )


@dataclass(frozen=True)
class HashedGrams:
    """A hashing vectoriser. Each of `grams` is a tuple of word offsets: (0, 1) is a bigram, (0, 2) a skip-gram.

    Runs of punctuation count as words. Each n-gram sets one of 2^`bits` columns to 1. With `as_shares`, an n-gram
    seen n times has the value 1 + ln n (sublinear term frequency) and the row is L2-normalised. Column 0 is the bias.
    If `within` is given, only n-grams in those columns are kept, and the next bits of their hashes select new columns.
    """

    grams: tuple[tuple[int, ...], ...]
    as_shares: bool
    bits: int = 20
    within: np.ndarray | None = None

    def of(self, texts: pa.Array) -> SparseRows:
        """Vectorise whole texts, with memory bounded by the column count. A text without words has only the bias."""
        row_keys = np.arange(len(texts) + 1) << self.bits
        chunks = map(
            self._cells,
            Words.in_pieces(texts, WORDS_AND_PUNCTUATION, max(map(max, self.grams))),
        )
        cells, counts = np.unique(
            np.append(next(chunks), row_keys[:-1] + BIAS), return_counts=True
        )
        for chunk in chunks:
            last_start = np.searchsorted(cells, row_keys[-2])
            totals = np.bincount(chunk - row_keys[-2], minlength=2**self.bits)
            totals[cells[last_start:] - row_keys[-2]] += counts[last_start:]
            columns = np.flatnonzero(totals)
            cells = np.append(cells[:last_start], row_keys[-2] + columns)
            counts = np.append(counts[:last_start], totals[columns])

        bounds = np.searchsorted(cells, row_keys)
        values = np.ones(len(cells), np.float32)
        if self.as_shares:
            values += np.log(counts, dtype=np.float32)
            values /= np.repeat(
                np.sqrt(np.add.reduceat(values * values, bounds[:-1])), np.diff(bounds)
            )
            values[bounds[:-1]] = 1
        return SparseRows(bounds, cells & (2**self.bits - 1), values)

    def _cells(self, words: Words) -> np.ndarray:
        """Return a packed key per n-gram, with the row index in the high bits and the column index in the low bits."""
        hashes = np.concatenate(
            [words.gram_hashes(offsets)[words.own] for offsets in self.grams]
        ).view(np.int64)
        row_keys = np.tile(words.owners[words.own] << self.bits, len(self.grams))
        if self.within is not None:
            is_selected = np.isin(self._columns(hashes), self.within, kind="table")
            row_keys = row_keys[is_selected]
            hashes = hashes[is_selected] >> self.bits
        return row_keys + self._columns(hashes)

    def _columns(self, hashes: np.ndarray) -> np.ndarray:
        return np.maximum(hashes & (2**self.bits - 1), BIAS + 1)
