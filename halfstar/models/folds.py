"""Cross-validation and backtesting of the movie and user effect model.

Both fit one model per held-out fold. The fits are computed together so that they share passes over the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.functions.vectors import elementwise
from halfstar.models.effects import DEFAULT_LAM
from halfstar.models.residuals import aggregate_residuals
from halfstar.operators.lookup import (
    Dimension,
    attach,
    find_skewed_keys,
    repartition_with_salt,
)
from halfstar.operators.reshape import repartition_for_compute
from halfstar.operators.sampling import pair_fold
from halfstar.sources.scratch import materialize


def cross_validate(
    ratings_df: DataFrame, n_folds: int, lam_grid: Sequence[float]
) -> DataFrame:
    """Run k-fold cross-validation for each lam in `lam_grid`, using the same lam for both effects.

    Returns `n` and `squared_error` for each `lam` and `fold` that has both training and test rows.
    """
    folds_df = ratings_df.select(
        "user_id", "movie_id", "rating", pair_fold(n_folds).alias("fold")
    )
    out_of_fold_sums_df = folds_df.groupBy("movie_id").agg(
        elementwise("count_if(fold != {i})", n_folds).alias("counts"),
        elementwise("sum(if(fold != {i}, rating, 0))", n_folds).alias("sums"),
    )
    train_means = elementwise("try_divide(sum(sums[{i}]), sum(counts[{i}]))", n_folds)
    movie_dim, skewed_users = run_concurrently(
        ratings_df.sparkSession,
        lambda: Dimension.store(out_of_fold_sums_df, "movie_id", means=train_means),
        lambda: find_skewed_keys(ratings_df, "user_id"),
    )
    train_mean = F.lit(list(movie_dim.totals["means"])).cast("array<double>")[
        F.col("fit")
    ]

    def explode_by_fit(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn(
            "fit", F.explode(F.lit(list(range(n_folds))))
        ).filter(train_mean.isNotNull())
        return exploded_df.withColumns(
            {
                "is_training": F.expr("fold != fit"),
                "deviation": F.col("rating") - train_mean,
                "movie_n": F.expr("counts[fit]"),
                "movie_total": F.expr("sums[fit]") - F.expr("counts[fit]") * train_mean,
            }
        )

    lam_pairs = [(lam, lam) for lam in lam_grid]
    return (
        aggregate_residuals(
            attach(folds_df, movie_dim),
            skewed_users,
            ["fit", "is_training"],
            lam_pairs,
            explode_by_fit,
        )
        .filter("NOT is_training")
        .select(
            "fit",
            "n",
            F.inline(F.arrays_zip(F.lit(list(lam_grid)).alias("lam"), "squares")),
        )
        .groupBy("lam", F.col("fit").alias("fold"))
        .agg(F.sum("n").alias("n"), F.sum("squares").alias("squared_error"))
    )


def backtest(
    ratings_df: DataFrame, period: Column, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Run an expanding-window backtest, predicting each period (an integer such as the year) from all earlier ones.

    Returns one row per `held_out` period except the first: `n_train`, `n_test`, `n_cold` (rows with an
    unseen user or movie), `rmse`, and `rmse_mean_only` for the mean-only baseline.

    User effects are never joined back to the ratings. For n held-out rows whose residuals sum to s, an
    effect b changes the squared error by n*b*b - 2*b*s, which can be computed from per-user aggregates.
    Each rating is shuffled by user as a single row, with only the movie effects needed for that user.
    """
    period_ratings_df = ratings_df.select(
        "user_id", "movie_id", "rating", period.alias("period")
    )
    movie_sums_df = period_ratings_df.groupBy("movie_id", "period").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    user_periods_df = period_ratings_df.groupBy("user_id").agg(
        F.collect_set("period").alias("periods")
    )
    movie_periods_dim, user_periods_dim, skewed_users = run_concurrently(
        ratings_df.sparkSession,
        lambda: Dimension.store(
            movie_sums_df, "movie_id", "period", periods=F.collect_set("period")
        ),
        lambda: Dimension.store(user_periods_df, "user_id"),
        lambda: find_skewed_keys(period_ratings_df, "user_id"),
    )
    periods_desc = F.lit(
        sorted(movie_periods_dim.totals["periods"], reverse=True)
    ).cast("array<int>")
    movie_dim, train_stats_df = _fit_expanding_windows(
        movie_periods_dim.frame, periods_desc, lam
    )

    def get_movie_effect(held_out: Column) -> Column:
        return F.get(
            "effects", F.array_position(periods_desc, held_out).cast("int") - 1
        )

    # A user's history is needed only for the periods in which that user has test rows.
    enriched_df = (
        attach(period_ratings_df, user_periods_dim, movie_dim)
        .withColumn("held_out", F.expr("filter(periods, later -> later >= period)"))
        .select(
            "user_id",
            "rating",
            "period",
            "held_out",
            F.transform("held_out", get_movie_effect).alias("movie_effect"),
        )
    )
    exploded_df = repartition_with_salt(
        enriched_df, "user_id", skewed_users
    ).selectExpr(
        "user_id", "rating", "period", "inline(arrays_zip(held_out, movie_effect))"
    )
    residual = F.expr("rating - mean - coalesce(movie_effect, 0D)")
    user_stats_df = (
        exploded_df.join(F.broadcast(train_stats_df), "held_out")
        .withColumns({"residual": residual, "tested": F.expr("period = held_out")})
        .groupBy("held_out", "n_train", "user_id")
        .agg(
            F.expr("count_if(NOT tested) AS n_fitted"),
            F.expr("count_if(tested) AS n_test"),
            F.expr("count_if(tested AND movie_effect IS NULL) AS n_cold_movie"),
            F.expr("sum(if(tested, 0, residual)) AS fitted_total"),
            F.expr("sum(if(tested, residual, 0)) AS total"),
            F.expr("sum(if(tested, residual * residual, 0)) AS squares"),
            F.expr(
                "sum(if(tested, (rating - mean) * (rating - mean), 0)) AS squares_of_mean"
            ),
        )
        .withColumn(
            "effect",
            F.col("fitted_total") / F.greatest(F.col("n_fitted") + lam, F.lit(1)),
        )
    )
    return user_stats_df.groupBy("held_out", "n_train").agg(
        F.sum("n_test").alias("n_test"),
        F.expr("sum(if(n_fitted > 0, n_cold_movie, n_test)) AS n_cold"),
        F.expr(
            "sqrt(greatest(sum(squares + effect * (n_test * effect - 2 * total)), 0) / sum(n_test)) AS rmse"
        ),
        F.expr("sqrt(sum(squares_of_mean) / sum(n_test)) AS rmse_mean_only"),
    )


def _fit_expanding_windows(
    movie_periods_df: DataFrame, periods: Column, lam: float
) -> tuple[Dimension, DataFrame]:
    """Return each movie's `effects` per training window, latest first, and `n_train` and `mean` per `held_out` period.

    A movie's array ends at the earliest held-out period whose training window contains one of its ratings.
    """

    def sum_prior_periods(sums_df: DataFrame, *keys: str) -> DataFrame:
        prior_df = sums_df.withColumn("held_out", F.explode(periods)).filter(
            "period < held_out"
        )
        return prior_df.groupBy(*keys, "held_out").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )

    train_stats_df = materialize(
        sum_prior_periods(movie_periods_df).selectExpr(
            "held_out", "n AS n_train", "total / n AS mean"
        )
    )
    effect = (F.expr("total - n * mean") / (F.col("n") + lam)).alias("effect")
    effects = F.sort_array(F.collect_list(F.struct("held_out", effect)), asc=False)[
        "effect"
    ]
    window_sums_df = sum_prior_periods(
        repartition_for_compute(movie_periods_df, "movie_id"), "movie_id"
    ).join(F.broadcast(train_stats_df), "held_out")
    return (
        Dimension.store(
            window_sums_df.groupBy("movie_id").agg(effects.alias("effects")), "movie_id"
        ),
        train_stats_df,
    )
