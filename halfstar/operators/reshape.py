"""Helpers for creating, combining, exploding and repartitioning DataFrames."""

import functools
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_variants(variants: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression for `select` that expands each input row into one row per variant.

    A variant maps column names to columns or literals. All variants must have the same names and types.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame of literals, such as report labels, without using a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_variants(rows))


def create_single_row_table(spark: SparkSession, **values: Any) -> DataFrame:
    """Create a single-row DataFrame of literals, for storing a job's metrics alongside its tables."""
    return create_literal_table(spark, [values])


def create_param_grid(spark: SparkSession, **param_values: Iterable[Any]) -> DataFrame:
    """Create the Cartesian product of small lists of parameter values, with one column per parameter."""
    grid = spark.range(1, numPartitions=1)
    for name, values in param_values.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.select(*param_values)


def explode_sides() -> Column:
    """Return a generator expression that expands a rating into (`side`, `id`) rows for its movie and its user."""
    return explode_variants(
        {"side": side, "id": F.col(f"{side}_id")} for side in ("movie", "user")
    )


def repartition_for_compute(
    df: DataFrame, *keys: str, multiplier: int = 1
) -> DataFrame:
    """Repartition by `keys` before a compute-intensive step.

    Without an explicit partition count, Spark would coalesce partitions by size and leave most cores idle.
    `multiplier` scales the number of shuffle partitions; raise it when there are only a few expensive keys, so
    they are less likely to hash to the same partition.
    """
    return df.repartition(
        multiplier * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *keys,
    )
