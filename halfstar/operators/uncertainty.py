"""Confidence intervals and significance tests for RMSE and for differences in RMSE.

Errors are correlated within a user, so users rather than rows are treated as the independent sampling units.
"""

import itertools
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.reshape import explode_variants

_MAX_POISSON_WEIGHT = 12
# Half-width of a 95% confidence interval, in standard errors.
_CRITICAL_VALUE = 1.96


def _poisson_weight(*seeds: Column | str) -> Column:
    """Return a deterministic Poisson(1) weight, approximating a unit's count when sampling with replacement."""
    uniform = F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)
    cdf = itertools.accumulate(
        math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON_WEIGHT)
    )
    weight = F.when(uniform < next(cdf), 0)
    for k, threshold in enumerate(cdf, start=1):
        weight = weight.when(uniform < threshold, k)
    return weight.otherwise(_MAX_POISSON_WEIGHT)


def bootstrap_rmse_interval(
    scored: DataFrame, n_resamples: int = 400, confidence: float = 0.95, seed: int = 1
) -> DataFrame:
    """Compute the RMSE of the `residual` column with a Poisson bootstrap confidence interval.

    Returns one row with `n`, `rmse`, `std_error`, `ci_low` and `ci_high`. Each user is weighted independently
    in each resample, so every resample is a weighted sum of the per-user totals.
    """
    per_user = scored.groupBy("user_id").agg(
        F.count("*").alias("n"), F.expr("sum(residual * residual) AS squares")
    )
    is_original = F.col("resample") == 0
    resamples = (
        per_user.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples)))
        )
        .withColumn(
            "copies",
            F.when(is_original, 1).otherwise(
                _poisson_weight(F.lit(seed), "user_id", "resample")
            ),
        )
        .groupBy("resample")
        .agg(
            F.expr("sum(copies * n) AS n"),
            F.expr("sqrt(try_divide(sum(copies * squares), sum(copies * n))) AS rmse"),
        )
    )
    bootstrap_rmse = F.when(~is_original, F.col("rmse"))
    return resamples.agg(
        F.coalesce(F.max(F.when(is_original, F.col("n"))), F.lit(0)).alias("n"),
        F.max(F.when(is_original, F.col("rmse"))).alias("rmse"),
        F.stddev(bootstrap_rmse).alias("std_error"),
        F.percentile(bootstrap_rmse, (1 - confidence) / 2).alias("ci_low"),
        F.percentile(bootstrap_rmse, (1 + confidence) / 2).alias("ci_high"),
    )


def compute_paired_rmse_gains(
    scored: DataFrame, comparisons: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Run a paired test of the RMSE improvement for each (old, new) pair of predictions.

    Returns one row per `comparison` with the new `rmse`, the `gain`, its `std_error`, and whether the gain is
    statistically significant (`is_real`). Both predictions are evaluated on the same rows, so most of the noise
    in their errors cancels.
    """
    errors = explode_variants(
        {
            "comparison": name,
            "old": F.col("rating") - old_pred,
            "new": F.col("rating") - new_pred,
        }
        for name, (old_pred, new_pred) in comparisons.items()
    )
    return (
        scored.select("user_id", errors)
        .groupBy("comparison", "user_id")
        .agg(
            F.expr("double(count(*)) AS n"),
            F.expr("sum(old * old) AS old"),
            F.expr("sum(new * new) AS new"),
        )
        .withColumn("saved", F.expr("old - new"))
        .groupBy("comparison")
        .agg(
            F.sum("n").alias("n"),
            F.expr("sqrt(sum(old) / sum(n)) AS old_rmse"),
            F.expr("sqrt(sum(new) / sum(n)) AS rmse"),
            F.expr("sum(saved) / sum(n) AS mean_saved"),
            F.expr("sum(saved * saved) AS saved_saved"),
            F.expr("sum(saved * n) AS saved_n"),
            F.expr("sum(n * n) AS n_n"),
        )
        # Expanded form of the sum over users of (saved - n * mean_saved)^2.
        .withColumn(
            "scatter",
            F.expr(
                "saved_saved - 2 * mean_saved * saved_n + mean_saved * mean_saved * n_n"
            ),
        )
        .selectExpr(
            "comparison",
            "rmse",
            "old_rmse - rmse AS gain",
            "try_divide(sqrt(greatest(scatter, 0)), n * (old_rmse + rmse)) AS std_error",
        )
        .withColumn("is_real", F.col("gain") > _CRITICAL_VALUE * F.col("std_error"))
    )
