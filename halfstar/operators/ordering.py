"""Global row numbers and running totals, computed without a single-partition sort."""

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar import settings
from halfstar.functions.errors import min_by_error
from halfstar.sources.scratch import materialize, materialize_observing

SortOrder = Sequence[Column | str]

_MAX_COLLECTED_VALUES = 1000


def with_running_total(
    df: DataFrame, order_by: SortOrder, weight: Column, output_col: str
) -> DataFrame:
    """Add `output_col`: the cumulative sum of the integer `weight`, up to and including the current row.

    The table is range-partitioned by `order_by`, which must be a total order (no ties). Each partition is summed
    independently and offset by the total of the preceding ones, so only one number per partition is collected.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = itertools.accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        output_col, offset + F.sum(weight).over(window)
    ).drop("_range")


def with_position(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based row number. `order_by` must be a total order (no ties)."""
    return with_running_total(df, order_by, F.lit(1), output_col)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their `position`.

    Spark limits every input partition to `k` rows per group before the shuffle, so a skewed group does
    not overload one task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def top_k_overall(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first `k` rows of the table, with their `position`. The window runs over only those `k` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def flag_best(grid: DataFrame, error_col: str, *param_cols: str) -> DataFrame:
    """Add `is_best` to a parameter grid: true for the lowest non-null error, with ties going to the smallest values.

    The grid is processed in a single partition, so its size must not depend on the data.
    """
    best = min_by_error(error_col, *param_cols).over(Window.partitionBy())
    is_best = F.struct(*(best[name].alias(name) for name in param_cols)) == F.struct(
        *param_cols
    )
    return grid.withColumn("is_best", is_best)


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[Fraction],
    weight: Column | int = 1,
) -> list[float]:
    """Return linearly interpolated quantiles of a non-null column, counting each row `weight` times.

    Quantiles are computed from the count of each distinct value. For a low-cardinality column such as a
    rating, the counts are collected to the driver. Otherwise, the cumulative counts are computed on the
    cluster. Returns an empty list if `df` is empty.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(
        F.sum(F.lit(weight)).alias("n")
    )
    limit = min(_MAX_COLLECTED_VALUES, settings.group_rows(df.sparkSession))
    head_rows = counts.orderBy("value").limit(limit + 1).collect()
    if not head_rows:
        return []

    if len(head_rows) <= limit:
        n_rows = sum(row.n for row in head_rows)
        cum_counts = list(
            zip(
                (row.value for row in head_rows),
                itertools.accumulate(row.n for row in head_rows),
            )
        )
    else:
        counts, metrics = materialize_observing(counts, n_rows=F.sum("n"))
        n_rows = metrics["n_rows"]
        ranks = F.lit(
            [
                round_func(q * (n_rows - 1))
                for q in probabilities
                for round_func in (math.floor, math.ceil)
            ]
        )
        contains_rank = F.exists(
            ranks, lambda rank: rank.between(F.expr("upto - n"), F.expr("upto - 1"))
        )
        cumulative_df = with_running_total(counts, ["value"], F.col("n"), "upto")
        cum_counts = sorted(
            cumulative_df.filter(contains_rank).select("value", "upto").collect()
        )

    def interpolate(rank: Fraction) -> float:
        lower = next(
            value for value, cum_count in cum_counts if cum_count > math.floor(rank)
        )
        upper = next(
            value for value, cum_count in cum_counts if cum_count > math.ceil(rank)
        )
        return lower + (upper - lower) * float(rank % 1)

    return [interpolate(q * (n_rows - 1)) for q in probabilities]
