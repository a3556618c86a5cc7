"""Constants and column expressions for the rating scale: 0.5 to 5 stars in half-star steps."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
WHOLE_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)
HALF_STARS = (0.5, 1.5, 2.5, 3.5, 4.5)


def is_finite_rating(rating: str = "rating") -> Column:
    """Check whether the rating is finite. Spark orders NaN above infinity, so the range check excludes it."""
    return (F.col(rating) > -math.inf) & (F.col(rating) < math.inf)


def finite_rating(rating: str = "rating") -> Column:
    """Replace non-finite ratings with null so that aggregates skip them."""
    return F.when(is_finite_rating(rating), F.col(rating))


def nan_to_null(rating: str = "rating") -> Column:
    """Replace NaN ratings with null so that missing values have a single representation."""
    return F.nanvl(rating, F.lit(None).cast("double"))


def classify_rating(rating: str = "rating") -> Column:
    """Classify the rating as 'whole', 'half', 'missing' (null or NaN) or 'off_scale'."""
    return (
        F.when(nan_to_null(rating).isNull(), "missing")
        .when(F.col(rating).isin(*WHOLE_STARS), "whole")
        .when(F.col(rating).isin(*HALF_STARS), "half")
        .otherwise("off_scale")
    )


def clip_to_scale(prediction: Column) -> Column:
    """Clip a prediction to the rating scale, preserving nulls."""
    return (
        F.when(prediction < MIN_RATING, MIN_RATING)
        .when(prediction > MAX_RATING, MAX_RATING)
        .otherwise(prediction)
    )
