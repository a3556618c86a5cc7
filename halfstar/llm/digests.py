"""Streaming digests of id lists that may be too large to collect into a single array."""

import hashlib
import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.llm.staging import store
from halfstar.sources.scratch import drop_materialized

_CHUNK_BITS = 10
_GROUPS_PER_BATCH = 10_000


def compute_id_digests(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Group by `keys` and return the hex `sha256` of the non-null `id_col` values, ascending and comma-separated.

    Ids are sorted and serialised in parallel, in chunks. Only streaming a group's chunks into the hash is sequential.
    """
    chunk_id = F.shiftright(F.monotonically_increasing_id(), _CHUNK_BITS)
    ordered = store(
        df.select(*keys, id_col).orderBy(*keys, id_col).withColumn("chunk", chunk_id)
    )
    ids_csv = F.array_join(
        F.sort_array(F.collect_list(id_col)).cast("array<string>"), ","
    ).alias("printed")
    chunks = (
        ordered.groupBy(*keys, "chunk")
        .agg(ids_csv)
        .repartition(*keys)
        .sortWithinPartitions(*keys, "chunk")
    )
    schema = df.select(*keys, F.lit("").alias("sha256")).schema
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for group_key, group_chunks in itertools.groupby(
            rows, lambda row: {key: row[key] for key in keys}
        ):
            digest = hashlib.sha256(next(group_chunks)["printed"].encode())
            for chunk in group_chunks:
                digest.update(f",{chunk['printed']}".encode())
            yield group_key | {"sha256": digest.hexdigest()}

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in itertools.batched(iter_digests(batches), _GROUPS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(groups, arrow_schema)

    hashed = store(chunks.mapInArrow(hash_groups, schema))
    drop_materialized(ordered)
    return hashed
