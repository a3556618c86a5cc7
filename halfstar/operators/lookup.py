"""Skew-aware many-to-one joins against dimension tables.

Catalogs and fitted effects grow with the data, and a single movie or user can account for a large share
of all ratings. The size of every dimension table is therefore measured. Small tables are broadcast. Large
ones use a shuffle join in which skewed keys are salted across several tasks.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from halfstar import settings
from halfstar.operators.reshape import repartition_for_compute
from halfstar.sources.scratch import materialize_observing

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
# The table of salt counts is broadcast up to this size, even if the session's broadcast threshold is lower.
_BYTES_PER_SALT = 64 * 2**20
# Skew detection samples about this many rows from a key that is at the group size limit.
_SAMPLED_ROWS_PER_GROUP = 500
_SUMMARIZED_ROWS_PER_TASK = 500_000
# A task's memory budget for partial aggregates is this times the session's group row limit (512 MB by default).
_AGG_BYTES_PER_GROUP_ROW = 2048


@dataclass(frozen=True)
class Dimension:
    """A materialized lookup table with at most one row per key, together with its size statistics."""

    frame: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    variable_bytes: int = 0
    has_null_key: bool = False
    totals: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def store(cls, frame: DataFrame, *keys: str, **totals: Column) -> Dimension:
        """Materialize `frame`, collecting its size statistics and any extra `totals` during the write."""
        size_aggs = _size_aggregates(frame, keys)
        stored_df, metrics = materialize_observing(frame, **size_aggs, **totals)
        return cls(
            stored_df,
            keys,
            *(metrics[name] for name in size_aggs),
            {name: metrics[name] for name in totals},
        )

    @classmethod
    def measure(cls, frame: DataFrame, *keys: str) -> Dimension:
        """Collect size statistics for a DataFrame that is a plain scan, and so not worth materializing."""
        return cls(
            frame, keys, *frame.agg(*_size_aggregates(frame, keys).values()).first()
        )

    def select(self, *columns: Column | str) -> Dimension:
        """Select the keys and `columns`. New columns may be numeric, but not strings or arrays."""
        return replace(self, frame=self.frame.select(*self.keys, *columns))

    def subset(
        self, condition: Column, *keys: str, n_rows: int | None = None
    ) -> Dimension:
        """Filter by `condition`. If given, `keys` must uniquely identify the remaining rows.

        Pass `n_rows` if the filtered row count is known; otherwise the full table's size is assumed.
        """
        keys = keys or self.keys
        frame = self.frame.filter(condition).drop(
            *(key for key in self.keys if key not in keys)
        )
        return replace(
            self,
            frame=frame,
            keys=keys,
            n_rows=self.n_rows if n_rows is None else n_rows,
        )

    def keyed_by(self, *keys: str) -> Dimension:
        """Return the same table with different join keys, which must be unique and non-null."""
        return replace(self, keys=keys, has_null_key=False)

    def renamed(self, **renames: str) -> Dimension:
        """Rename columns, including keys, given as `old="new"`."""
        keys = tuple(renames.get(key, key) for key in self.keys)
        return replace(self, frame=self.frame.withColumnsRenamed(renames), keys=keys)

    @property
    def n_bytes(self) -> int:
        """Estimated in-memory size of the table."""
        return (
            self.n_rows * (_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(self.frame.columns))
            + self.variable_bytes
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.n_bytes <= settings.get_broadcast_bytes(self.frame.sparkSession)


def _variable_bytes_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression for the bytes that a value takes beyond its fixed-width slot."""
    if isinstance(dtype, StringType):
        return f"coalesce(octet_length({expr}), 0L)"
    if isinstance(dtype, StructType):
        field_sizes = (
            _variable_bytes_sql(f"{expr}.`{subfield.name}`", subfield.dataType)
            for subfield in dtype
        )
        return f"{_FIELD_BYTES * len(dtype)}L + {' + '.join(field_sizes)}"
    if isinstance(dtype, ArrayType):
        element_size = _variable_bytes_sql("item", dtype.elementType)
        summed_size = f"aggregate({expr}, 0L, (total, item) -> total + {element_size})"
        payload_size = (
            summed_size
            if "item" in element_size
            else f"({element_size}) * array_size({expr})"
        )
        return f"coalesce({_FIELD_BYTES}L * array_size({expr}) + {payload_size}, 0L)"
    return "0L"


def _size_aggregates(frame: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    bytes_sql = " + ".join(
        _variable_bytes_sql(f"`{column.name}`", column.dataType)
        for column in frame.schema
    )
    null_key_sql = " OR ".join(f"`{key}` IS NULL" for key in keys)
    return {
        "n_rows": F.expr("count(*)"),
        "variable_bytes": F.expr(f"coalesce(sum({bytes_sql}), 0L)"),
        "has_null_key": F.expr(f"count_if({null_key_sql}) > 0"),
    }


def attach(
    df: DataFrame,
    *dimensions: Dimension,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each dimension to `df` using null-safe key equality.

    Unmatched rows get nulls (`how="left"`), are dropped ("inner") or are the only rows returned ("anti").
    Skewed keys are detected in `df`, or in `like` if given: a cheaper DataFrame with a similar key distribution.
    """
    skew_source_df = df if like is None else like
    broadcastable = [dimension.fits_broadcast for dimension in dimensions]
    if how == "left" and broadcastable != sorted(broadcastable):
        columns = df.columns + [
            name
            for table in dimensions
            for name in table.frame.drop(*table.keys).columns
        ]
        if len(set(columns)) == len(columns) and all(
            set(table.keys) <= set(df.columns) for table in dimensions
        ):
            # The joins are independent, so run the broadcast joins last to keep their columns out of the shuffles.
            return attach(
                df,
                *sorted(dimensions, key=lambda table: table.fits_broadcast),
                like=like,
            ).select(*columns)
    for (use_broadcast, keys), tables in itertools.groupby(
        dimensions, lambda dim: (dim.fits_broadcast, dim.keys)
    ):
        if use_broadcast:
            for table in tables:
                df = _join(df, F.broadcast(table.frame), keys, table.has_null_key, how)
        else:
            first, *rest = tables
            df = _join_salted(
                df, first, find_skewed_keys(skew_source_df, *keys), how, *rest
            )
    return df


def join_dimension_single_pass(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Inner join like `attach`, for a DataFrame that is too expensive to scan for skewed keys first.

    If the table is too large to broadcast, adaptive query execution (AQE) handles the skew at runtime.
    """
    lookup_df = (
        F.broadcast(dimension.frame) if dimension.fits_broadcast else dimension.frame
    )
    return _join(df, lookup_df, dimension.keys, dimension.has_null_key, "inner")


class RepeatedLookup:
    """`attach` for iterative fits that join the same materialized, distinct rows to a new table each iteration.

    If a table is too large to broadcast, the rows are repartitioned by its keys once and cached, so later
    iterations shuffle only the table. Partitions lost with an executor are recomputed from the materialized
    rows, and the cache is unpersisted when the `with` block exits.
    """

    def __init__(self, df: DataFrame) -> None:
        self._rows = df
        self._layouts: dict[tuple[str, ...], tuple[Dimension, DataFrame]] = {}
        self._laying_out = threading.Lock()

    def __enter__(self) -> RepeatedLookup:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for _, cached_df in self._layouts.values():
            cached_df.unpersist()

    def attach(self, dimension: Dimension, how: str = "left") -> DataFrame:
        """Join `dimension` to the rows."""
        if dimension.fits_broadcast:
            return attach(self._rows, dimension, how=how)
        keys = (*dimension.keys, "_salt")
        with self._laying_out:
            if keys not in self._layouts:
                skewed_keys = find_skewed_keys(self._rows, *dimension.keys)
                salted_df = with_salt(
                    self._rows, skewed_keys, by=F.xxhash64(*self._rows.columns)
                )
                df = repartition_for_compute(salted_df, *keys).sortWithinPartitions(
                    *keys
                )
                self._layouts[keys] = skewed_keys, df.persist(StorageLevel.DISK_ONLY)
                # Populate the cache now; Spark only uses its partitioning once it is materialized.
                df.count()
        skewed_keys, df = self._layouts[keys]
        return _join(
            df,
            explode_salts(dimension.frame, skewed_keys),
            keys,
            dimension.has_null_key,
            how,
        ).drop("_salt")

    def attach_for_sums(self, dimension: Dimension) -> DataFrame:
        """Join like `attach`, in preparation for summing the table's columns by a different key.

        Each task shuffles one partial aggregate per distinct key, which in small partitions is nearly one per row.
        A shuffle join's output is therefore coalesced as far as the core count and aggregation memory allow.
        """
        joined_df = self.attach(dimension)
        spark = self._rows.sparkSession
        if dimension.fits_broadcast:
            return joined_df
        max_agg_bytes = self._n_rows * dimension.n_bytes / max(dimension.n_rows, 1)
        n_partitions = math.ceil(
            max_agg_bytes / (_AGG_BYTES_PER_GROUP_ROW * settings.group_rows(spark))
        )
        return joined_df.coalesce(
            max(n_partitions, spark.sparkContext.defaultParallelism)
        )

    @functools.cached_property
    def _n_rows(self) -> int:
        return self._rows.count()

    def attach_and_gather(
        self, dimension: Dimension, key: str, skewed_keys: Dimension
    ) -> DataFrame:
        """Inner join `dimension` and apply `repartition_with_salt` on a different `key`.

        If the table is broadcast, the rows are repartitioned and cached once, before the join, so the table's
        columns are never shuffled.
        """
        if not dimension.fits_broadcast:
            return repartition_with_salt(
                self.attach(dimension, how="inner"), key, skewed_keys
            )
        with self._laying_out:
            if (key,) not in self._layouts:
                cached_df = repartition_with_salt(self._rows, key, skewed_keys).persist(
                    StorageLevel.DISK_ONLY
                )
                # Populate the cache now; Spark only uses its partitioning once it is materialized.
                cached_df.count()
                self._layouts[key,] = skewed_keys, cached_df
        return attach(self._layouts[key,][1], dimension, how="inner")


def repartition_with_salt(
    df: DataFrame, key: str, skewed_keys: Dimension | None = None
) -> DataFrame:
    """Repartition by `key` ahead of a wide aggregation, salting skewed keys across several partitions.

    In a large table, a partition holds about one row for most keys, so map-side aggregation of dozens of
    columns would reduce nothing and shuffle all those columns for every row. Pass `skewed_keys` to reuse
    an existing `find_skewed_keys` result.
    """
    skewed_keys = skewed_keys or find_skewed_keys(df, key)
    if skewed_keys.n_rows == 0:
        return repartition_for_compute(df, key)
    return repartition_for_compute(with_salt(df, skewed_keys), key, "_salt").drop(
        "_salt"
    )


def aggregate_by_key(
    df: DataFrame,
    key: str,
    agg_func: Callable[[DataFrame], DataFrame],
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply `agg_func`, a high-cardinality aggregation (nearly one group per row) whose grouping includes `key`.

    Its hash tables would grow with the partition size, so `df` is first repartitioned by `key`, with the partition
    count scaled to the row count. Only rows with skewed keys are pre-aggregated map-side. See `attach` for `like`.
    """
    skew_source_df = df if like is None else like
    n_partitions = math.ceil(skew_source_df.count() / _SUMMARIZED_ROWS_PER_TASK)
    n_partitions = max(
        n_partitions, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    skewed_keys = find_skewed_keys(skew_source_df, key).select()
    if skewed_keys.n_rows == 0:
        return agg_func(df.repartition(n_partitions, key))
    keys_df = F.broadcast(skewed_keys.frame)
    non_skewed_df, skewed_df = (
        _join(df, keys_df, [key], skewed_keys.has_null_key, how)
        for how in ("anti", "semi")
    )
    return agg_func(non_skewed_df.repartition(n_partitions, key)).unionByName(
        agg_func(skewed_df)
    )


def find_skewed_keys(df: DataFrame, *keys: str) -> Dimension:
    """Find the keys with too many rows for one task, and the number of salt buckets (`_salts`) each needs.

    Counts are estimated from a sample and only affect partitioning. If the result is too large to
    broadcast, the per-task row limit is doubled until few enough keys need salting.
    """
    max_rows = settings.group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_GROUP / max_rows)
    grouped_sample = df.select(*keys).sample(fraction, seed=0).groupBy(*keys)
    while True:
        salt_counts = grouped_sample.agg(
            F.ceil(F.count("*") / (fraction * max_rows)).cast("int").alias("_salts")
        )
        skewed_keys = Dimension.store(salt_counts.filter("_salts > 1"), *keys)
        if skewed_keys.fits_broadcast or skewed_keys.n_bytes <= _BYTES_PER_SALT:
            return skewed_keys
        max_rows *= 2


def with_salt(
    df: DataFrame, skewed_keys: Dimension, by: Column | None = None
) -> DataFrame:
    """Add a `_salt` column: `by` modulo the key's salt count for skewed keys, and 0 for other keys.

    `by` defaults to the partition ID. Unlike a row hash, it also spreads duplicate rows.
    Unlike a random number, it is stable across task retries.
    """
    return _add_salt_column(
        df,
        skewed_keys,
        F.pmod(F.spark_partition_id() if by is None else by, "_salts").cast("int"),
    )


def explode_salts(df: DataFrame, skewed_keys: Dimension) -> DataFrame:
    """Replicate each row for every `_salt` value of its key, for joining to a DataFrame salted by `with_salt`."""
    return _add_salt_column(df, skewed_keys, F.expr("explode(sequence(0, _salts - 1))"))


def _add_salt_column(df: DataFrame, skewed_keys: Dimension, salt: Column) -> DataFrame:
    salt_counts = F.broadcast(skewed_keys.frame.dropDuplicates(list(skewed_keys.keys)))
    joined_df = _join(
        df, salt_counts, skewed_keys.keys, skewed_keys.has_null_key, "left"
    ).fillna({"_salts": 1})
    return joined_df.withColumn("_salt", salt).drop("_salts")


def _join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], null_safe: bool, how: str
) -> DataFrame:
    aliases = {key: f"_table_{key}" for key in keys}
    eq_operator = "<=>" if null_safe else "="
    conditions = [
        F.expr(f"`{key}` {eq_operator} `{alias}`") for key, alias in aliases.items()
    ]
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases),
        functools.reduce(operator.and_, conditions),
        how,
    )
    return joined_df.drop(*aliases.values())


def _join_salted(
    df: DataFrame,
    dimension: Dimension,
    skewed_keys: Dimension,
    how: str,
    *rest: Dimension,
) -> DataFrame:
    """Join `dimension` and the `rest`, which share its keys, with one shuffle of `df`, salting skewed keys.

    `dropDuplicates` removes no rows here. It tells Catalyst that the keys are unique, so that a
    downstream query which uses none of the added columns can eliminate the join and its shuffle.
    """
    keys = (
        [*skewed_keys.keys, "_salt"] if skewed_keys.n_rows else list(skewed_keys.keys)
    )
    joined_df = with_salt(df, skewed_keys) if skewed_keys.n_rows else df
    for table in (dimension, *rest):
        lookup_df = (
            explode_salts(table.frame, skewed_keys)
            if skewed_keys.n_rows
            else table.frame
        )
        joined_df = _join(
            joined_df, lookup_df.dropDuplicates(keys), keys, table.has_null_key, how
        )
    return joined_df.drop("_salt") if skewed_keys.n_rows else joined_df
