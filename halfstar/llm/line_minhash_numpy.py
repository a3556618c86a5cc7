"""NumPy implementation of `LineMinHash` that avoids Spark's per-shingle copy when hashing."""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.arrays import rechunk_batches, to_vectors
from halfstar.llm.batches import apply_to_texts, to_list_array, map_texts
from halfstar.llm.line_minhash import (
    BAND_SKETCH_BITS,
    SKETCH_BITS,
    SLOT_BITS,
    LineMinHash,
)
from halfstar.llm.staging import Sieve, store
from halfstar.llm.words import splitmix64

_HASHES_PER_RANGE = 2**20
_PIECE_CHARACTERS = 2**19
_DENSIFIED_OFFSET = np.uint64(2**63)


class NumpyLineMinHash(LineMinHash):
    """A `LineMinHash` with the same shingles, bands and threshold that uses less CPU but needs Python on executors."""

    def shingles(self, line: str) -> Column:
        """Return an array of the line's distinct shingle hashes."""
        n_chars = self.shingle_chars

        def kernel(lines: pa.Array) -> pa.Array:
            hashes, sizes = _deduplicate_per_group(
                *_hash_shingles(lines.to_pylist(), n_chars)
            )
            return to_list_array(hashes.view(np.int64), sizes)

        return apply_to_texts(line, kernel, "ARRAY<LONG>")

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Materialize `is_repeated` and the LSH `buckets` for each distinct line in `lines` (`id`, `text`)."""
        kernel = functools.partial(
            compute_band_hashes, n_chars=self.shingle_chars, n_bands=self.n_bands
        )
        banded = lines.select(
            "id", map_texts("text", lambda: kernel, "ARRAY<LONG>").alias("buckets")
        )
        return store(
            banded.groupBy("id", "buckets").agg((F.count("*") > 1).alias("is_repeated"))
        )

    def bucket_rows(self, signatures: DataFrame) -> DataFrame:
        """Return `id`, `sketch` and `bucket` rows for buckets shared by multiple lines, plus a few false positives."""
        duplicate_hashes = find_duplicate_hashes(
            signatures.select("buckets"), signatures.count(), self.n_bands
        )
        return store(
            Sieve.of(duplicate_hashes, "hash").sift(
                super().bucket_rows(signatures), "bucket"
            )
        )


def find_duplicate_hashes(
    hash_lists: DataFrame, n_lists: int, length: int
) -> DataFrame:
    """Return each `hash` that occurs more than once in a single column of `n_lists` arrays of size `length`.

    Nearly all hashes are unique, so they are shuffled as one array per hash range instead of one row each.
    Each chunk emits a hash at most twice, so a frequent hash does not skew its range.
    """
    n_tasks = int(hash_lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(n_lists * length // _HASHES_PER_RANGE, n_tasks)

    def partition_by_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, _HASHES_PER_RANGE // length):
            hashes, counts = np.unique(
                chunk[0].combine_chunks().flatten().to_numpy(), return_counts=True
            )
            hashes = hashes.repeat(np.minimum(counts, 2))
            ranges, sizes = np.unique(
                (hashes >> 32) * n_ranges >> 32, return_counts=True
            )
            yield pa.record_batch(
                {
                    "range": ranges.astype(np.int32),
                    "hashes": to_list_array(hashes, sizes),
                }
            )

    def find_duplicates(group: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            group["hashes"].combine_chunks().flatten().to_numpy(), return_counts=True
        )
        return pa.table({"hash": hashes[counts > 1]})

    ranges = (
        hash_lists.mapInArrow(partition_by_range, "range INT, hashes ARRAY<LONG>")
        .repartitionById(n_tasks, "range")
        .groupBy("range")
    )
    return ranges.applyInArrow(find_duplicates, "hash LONG")


def _hash_shingles(lines: list[str], n_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all lines, and the shingle count of each line."""
    padded = [line.ljust(n_chars, "\n") for line in lines]
    hashes, width = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), 1
    while width < n_chars:
        step = min(width, n_chars - width)
        combined = hashes[:-step] * (
            splitmix64(np.array([width], np.uint64)) | np.uint64(1)
        )
        combined += hashes[step:]
        hashes, width = combined, width + step
    bounds = itertools.pairwise(itertools.accumulate(map(len, padded), initial=0))
    hashes_per_line = [hashes[start : end - width + 1] for start, end in bounds]
    return splitmix64(np.concatenate(hashes_per_line)), np.array(
        [len(shingles) for shingles in hashes_per_line]
    )


def compute_band_hashes(lines: pa.Array, n_chars: int, n_bands: int) -> pa.Array:
    """Return the band hashes of each line's signature. Only the last line can be long, so it is hashed in chunks."""
    (*short_lines, last_line), n_slots = lines.to_pylist(), n_bands << SLOT_BITS
    starts = range(0, max(len(last_line) - n_chars, 0) + 1, _PIECE_CHARACTERS)
    chunks = (
        last_line[start : start + _PIECE_CHARACTERS + n_chars - 1] for start in starts
    )
    minima = _compute_signatures([*short_lines, next(chunks)], n_chars, n_slots)
    for chunk in chunks:
        minima[-1:] = np.minimum(
            minima[-1:], _compute_signatures([chunk], n_chars, n_slots)
        )
    slots = splitmix64(minima).reshape(len(lines), n_bands, -1)
    sketches = (
        slots
        >> 64 - SKETCH_BITS
        << np.arange(0, BAND_SKETCH_BITS, SKETCH_BITS, np.uint64)
    ).sum(2)
    return to_vectors((slots.sum(2) << BAND_SKETCH_BITS | sketches).view(np.int64))


def _compute_signatures(lines: list[str], n_chars: int, n_slots: int) -> np.ndarray:
    """Return the minimum hash per slot. Each empty slot is filled from its own permutation, whose values rank last."""
    hashes, sizes = _hash_shingles(lines, n_chars)
    flat_indices = np.repeat(np.arange(len(lines)) * n_slots, sizes)
    flat_indices += hashes.astype(np.uint16) // np.uint16(-(-(2**16) // n_slots))
    minima = np.full((len(lines), n_slots), _DENSIFIED_OFFSET)
    np.minimum.at(minima.ravel(), flat_indices, hashes >> 1)

    line_offsets = np.cumsum(sizes) - sizes
    for slot, multiplier in enumerate(
        splitmix64(np.arange(n_slots, dtype=np.uint64)) | np.uint64(1)
    ):
        unfilled_rows = np.flatnonzero(minima[:, slot] == _DENSIFIED_OFFSET)
        lengths = sizes[unfilled_rows]
        starts = np.cumsum(lengths) - lengths
        row_hashes = hashes[
            np.arange(lengths.sum())
            + np.repeat(line_offsets[unfilled_rows] - starts, lengths)
        ]
        minima[unfilled_rows, slot] = (
            _DENSIFIED_OFFSET
            | np.minimum.reduceat(row_hashes * multiplier, starts) >> 1
        )
    return minima


def _deduplicate_per_group(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and distinct count of each consecutive non-empty group. Sorts the groups in place."""
    bounds = np.append(0, np.cumsum(sizes))
    for start, end in itertools.pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_new = np.append(True, hashes[1:] != hashes[:-1])
    is_new[bounds[:-1]] = True
    return hashes[is_new], np.add.reduceat(is_new, bounds[:-1], dtype=np.int64)
