"""Storage for one vector per id, packed into binary blocks of many thousands to avoid per-row read overhead."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from halfstar import settings
from halfstar.functions.arrays import rechunk_batches, to_matrix, to_vectors
from halfstar.sources.scratch import materialize

# Bucket reserved for the null id, which is encoded as 0.
_NULL_BUCKET = 2**31 - 1
_VECTORS_PER_BLOCK = 2**16
_BLOCK_SCHEMA = "shelf INT, packed_ids BINARY, packed_vectors BINARY"
# A block is several megabytes, so limit Parquet pages and Arrow batches by size rather than by row count.
LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**22),
}


def bucket_for_key(key: str, n_buckets: int) -> Column:
    """Return the hash bucket of the `key` column. All ids in a block belong to the same bucket."""
    bucket = F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(n_buckets)).cast("int")
    return F.when(F.col(key).isNull(), _NULL_BUCKET).otherwise(bucket)


def unpack_block(
    packed_ids: pa.BinaryScalar, packed_vectors: pa.BinaryScalar
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into its ids, in ascending order, and a matrix with one row per id."""
    ids = np.frombuffer(packed_ids.as_buffer(), np.int64)
    return ids, np.frombuffer(packed_vectors.as_buffer()).reshape(len(ids), -1)


@dataclass(frozen=True)
class PackedVectors:
    """Vectors materialized as binary blocks.

    `parcels` has one row per block, with columns `shelf` (the hash bucket), `packed_ids` and `packed_vectors`.
    `totals` holds any aggregate metrics observed on the source rows.
    """

    parcels: DataFrame
    totals: dict[str, Any]

    @classmethod
    def store(
        cls, df: DataFrame, key: str, vector: str, n_buckets: int, **totals: Column
    ) -> PackedVectors:
        """Pack and materialize `df` without a shuffle. Blocks fill up if each partition holds a single bucket."""
        observation = Observation()
        if totals:
            df = df.observe(
                observation, *(total.alias(name) for name, total in totals.items())
            )
        bucketed = df.select(
            bucket_for_key(key, n_buckets).alias("shelf"),
            F.expr(f"coalesce({key}, 0L) AS id"),
            F.col(vector).alias("vector"),
        )
        with settings.with_default_options(df.sparkSession, LARGE_ROW_OPTIONS):
            blocks = materialize(bucketed.mapInArrow(_pack, _BLOCK_SCHEMA))
        return cls(blocks, observation.get if totals else {})

    def rows(self, key: str, vector: str) -> DataFrame:
        """Unpack the blocks into one row per id, using `key` and `vector` as the column names."""
        return self.parcels.mapInArrow(_unpack, "id BIGINT, vector ARRAY<DOUBLE>").toDF(
            key, vector
        )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, _VECTORS_PER_BLOCK):
        buckets = chunk["shelf"].to_numpy()
        ids = chunk["id"].to_numpy()
        vectors = to_matrix(chunk["vector"].combine_chunks(), len(chunk["vector"][0]))
        order = np.lexsort((ids, buckets))
        for block_idx in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
            packed = {
                "packed_ids": [ids[block_idx].tobytes()],
                "packed_vectors": [vectors[block_idx].tobytes()],
            }
            yield pa.record_batch({"shelf": buckets[block_idx[:1]], **packed})


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bucket, *block in zip(*batch.columns):
            ids, vectors = unpack_block(*block)
            is_null = np.full(len(ids), bucket.as_py() == _NULL_BUCKET)
            yield pa.record_batch(
                {"id": pa.array(ids, mask=is_null), "vector": to_vectors(vectors)}
            )
