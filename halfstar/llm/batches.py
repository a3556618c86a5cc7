"""Run NumPy kernels over texts inside Spark tasks, in cache-sized slices of whole texts."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.compute import binary_length
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from halfstar.functions.arrays import rechunk_batches

Kernel = Callable[[pa.Array], pa.Array | np.ndarray | Sequence]

_SLICE_BYTES = 2**19
_MALLOC_WARMUP_BYTES = 30 * 2**20
_KEY_BUFFER_SIZE = 2**22


def sanitize_text(text: Column | str) -> Column:
    """Make the text decodable in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def slice_batch(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about 512 KiB. An oversized text ends its slice and is left to the kernel to split."""
    lengths = binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // _SLICE_BYTES, prepend=-1)
    )
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(texts)]))


def warm_up_allocator() -> None:
    """Allocate and free a large block so that glibc reuses memory across slices instead of page-faulting it in again."""
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


def map_texts(
    text: Column | str, make_kernel: Callable[[], Kernel], result_type: str
) -> Column:
    """Compute a column by applying a kernel to the sanitized texts. The kernel is created once per task."""
    spark_type = DataType.fromDDL(result_type)

    @F.arrow_udf(spark_type)
    def kernel_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        return (_apply_kernel_in_slices(kernel, texts, spark_type) for texts in batches)

    return kernel_udf(sanitize_text(text))


def apply_to_texts(text: Column | str, kernel: Kernel, result_type: str) -> Column:
    """Like `map_texts`, for a kernel that needs no setup. Multiple such columns share one Python worker and its memory."""
    spark_type = DataType.fromDDL(result_type)

    @F.arrow_udf(spark_type)
    def kernel_udf(texts: pa.Array) -> pa.Array:
        return _apply_kernel_in_slices(kernel, texts, spark_type)

    return kernel_udf(sanitize_text(text))


def _apply_kernel_in_slices(
    kernel: Kernel, texts: pa.Array, spark_type: DataType
) -> pa.Array:
    warm_up_allocator()
    arrow_type = to_arrow_type(spark_type)
    results = [
        pa.array(kernel(texts[row_slice]), arrow_type)
        for row_slice in slice_batch(texts)
    ]
    return pa.chunked_array(results, arrow_type).combine_chunks()


def group_texts_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.Array]]:
    """Group each batch by `lang` and yield each language with its `text` values."""
    warm_up_allocator()
    for batch in batches:
        grouped = pa.table(
            {"lang": batch["lang"], "row": np.arange(len(batch))}
        ).group_by("lang", use_threads=False)
        for lang, row_indices in zip(*grouped.aggregate([("row", "list")]).columns):
            yield lang, batch["text"].take(row_indices.values)


def count_keys(
    docs: DataFrame, extract_keys: Callable[[pa.Array], Iterable[np.ndarray]]
) -> DataFrame:
    """Return each 64-bit `key` that `extract_keys` yields for slices of the sanitized texts, with its count `n`.

    Tasks pre-aggregate the counts before returning rows to Spark, which cuts conversion and shuffle for frequent keys.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warm_up_allocator()
        key_arrays = (
            keys
            for batch in batches
            for row_slice in slice_batch(batch[0])
            for keys in extract_keys(batch[0][row_slice])
        )
        count_batches = (
            pa.record_batch(list(np.unique(keys, return_counts=True)), ["key", "n"])
            for keys in key_arrays
        )
        for chunk in rechunk_batches(count_batches, _KEY_BUFFER_SIZE):
            yield from chunk.group_by("key", use_threads=False).aggregate(
                [("n", "sum")]
            ).to_batches()

    partial_counts = docs.select(sanitize_text("text")).mapInArrow(
        count_partition, "key LONG, n_sum LONG"
    )
    return partial_counts.groupBy("key").agg(F.sum("n_sum").alias("n"))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine the equal-length `fields` into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
