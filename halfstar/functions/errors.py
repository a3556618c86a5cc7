"""Prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Acceptance threshold for a model's holdout RMSE.
TARGET_RMSE = 0.8649


def root_mean_square(value: Column) -> Column:
    """Return the root mean square aggregate of the non-null values, or null if there are none."""
    return F.sqrt(F.avg(value * value))


def rmse(prediction: Column, rating: str = "rating") -> Column:
    """Return the root mean squared error aggregate over rows with a non-null prediction."""
    return root_mean_square(F.col(rating) - prediction)


def mae(prediction: Column, rating: str = "rating") -> Column:
    """Return the mean absolute error aggregate over rows with a non-null prediction."""
    return F.avg(F.abs(F.col(rating) - prediction))


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimal places so that floating-point summation order cannot break a tie."""
    # Several times faster than `round`, which converts to a decimal internally.
    return F.rint((F.col(value) if isinstance(value, str) else value) * 1e9) / 1e9


def min_by_error(error: str, *param_cols: str) -> Column:
    """Aggregate to a struct with the `param_cols` and `error` of the row with the lowest non-null error.

    Errors that differ only by floating-point noise are tied, and the smallest `param_cols` values break the tie.
    """
    candidate = F.struct(F.round(error, 12).alias("_compared"), *param_cols, error)
    return F.min(F.when(F.col(error).isNotNull(), candidate))
