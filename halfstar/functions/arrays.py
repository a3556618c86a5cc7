"""Working on Arrow batches with NumPy inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.ListArray, length: int) -> np.ndarray:
    """One matrix row per vector. All vectors are non-null and `length` long."""
    return (
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), length)
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """One vector per matrix row."""
    n_rows, length = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * length, matrix.ravel()
    )


def assign_group_ids(
    rows: pa.Table, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's group, numbered from 0 without gaps, and each group's first row. Null is a value."""
    codes = np.zeros(rows.num_rows, np.int64)
    for key in keys:
        encoded = rows[key].combine_chunks().dictionary_encode(null_encoding="encode")
        codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
    _, firsts, numbers = np.unique(codes, return_index=True, return_inverse=True)
    return numbers, firsts


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int, sorted_by: str | None = None
) -> Iterator[pa.Table]:
    """Regroup batches into tables of about `n_rows`, never parting rows that are equal in `sorted_by`."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) < n_rows:
            continue
        rows = pa.Table.from_batches(pending)
        end = (
            len(rows)
            if sorted_by is None
            else np.searchsorted(rows[sorted_by], rows[sorted_by][-1].as_py())
        )
        if end:
            yield rows.slice(0, end)
            pending = rows.slice(end).to_batches()
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)
