"""Jobs that evaluate the effect models and analyze their errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import map_concurrently
from halfstar.functions.errors import round_for_comparison, mae, rmse
from halfstar.functions.stars import clip_to_scale
from halfstar.functions.times import epoch_to_local_date, week_start
from halfstar.models.effects import ALL_TERMS, DEFAULT_LAM, fit_effects
from halfstar.models.folds import backtest
from halfstar.models.leaderboard import REGULARIZED_METHODS, UNREGULARIZED_METHODS
from halfstar.operators.enrich import with_title_and_genres
from halfstar.operators.ordering import top_k_overall
from halfstar.operators.reshape import explode_variants, union_all
from halfstar.operators.uncertainty import (
    compute_paired_rmse_gains,
    bootstrap_rmse_interval,
)
from halfstar.plans.inputs import read_train_and_probe, with_effect_terms
from halfstar.sources.tables import RATING_COLUMNS, read_valid_ratings, read_table


def untuned_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of the six untuned models on the training set and on the same holdout rows.

    All six share one unregularized fit: five use its first 0 to 4 effects, and the sixth shrinks its movie effect.
    """
    train, probe = with_effect_terms(
        spark, data_dir, *read_train_and_probe(spark, data_dir)
    )
    model = fit_effects(train, ALL_TERMS, lam=0)
    shrinkage = F.col("movie_id_n") / (F.col("movie_id_n") + DEFAULT_LAM)
    predictions = {
        method: model.prediction(n_effects=n_effects)
        for n_effects, method in UNREGULARIZED_METHODS.items()
    }
    predictions[REGULARIZED_METHODS[1]] = (
        model.mean_column + F.col("movie_id_effect") * shrinkage
    )

    is_probe = F.col("is_probe")
    combined = union_all(
        [
            train.withColumn("is_probe", F.lit(False)),
            probe.withColumn("is_probe", F.lit(True)),
        ]
    )
    metrics = explode_variants(
        {
            "step": step,
            "method": method,
            "train_rmse": rmse(F.when(~is_probe, prediction)),
            "n_probe": F.count_if(is_probe),
            "probe_rmse": rmse(F.when(is_probe, prediction)),
        }
        for step, (method, prediction) in enumerate(predictions.items(), start=1)
    )
    return model.with_effects(combined).filter(model.n_unseen() == 0).select(metrics)


def unseen_key_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holdout error under each policy for handling keys not seen in training.

    'strict' returns null metrics if any key is unseen, 'drop' excludes those rows, and 'zero' uses an effect of 0.
    """
    train, probe = with_effect_terms(
        spark, data_dir, *read_train_and_probe(spark, data_dir)
    )
    model = fit_effects(train, ALL_TERMS)
    n_unseen = F.count_if(model.n_unseen() > 0)
    policies = {
        "strict": (model.prediction("null"), n_unseen == 0),
        "drop": (model.prediction("null"), F.lit(True)),
        "zero": (model.prediction("zero"), F.lit(True)),
    }
    metrics = explode_variants(
        {
            "policy": policy,
            "n_rows": F.count("*"),
            "n_unseen": n_unseen,
            "rmse": F.when(should_report, rmse(prediction)),
            "mae": F.when(should_report, mae(prediction)),
        }
        for policy, (prediction, should_report) in policies.items()
    )
    return model.with_effects(probe).select(metrics)


def _floor_power_of_two(count_col: str) -> Column:
    return F.expr(f"coalesce(shiftleft(1L, length(bin({count_col})) - 1), 0L)")


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holdout RMSE by number of training ratings per movie or user, with and without regularization."""
    train, probe = read_train_and_probe(spark, data_dir)
    baseline, unregularized = map_concurrently(
        spark, lambda lam: fit_effects(train, lam=lam), (DEFAULT_LAM, 0)
    )
    support_buckets = explode_variants(
        {"side": side, "min_support": _floor_power_of_two(f"{side}_id_n")}
        for side in ("movie", "user")
    )
    return (
        baseline.with_effects(unregularized.predict(probe, "unshrunk"))
        .select(
            "rating", "unshrunk", baseline.prediction().alias("pred"), support_buckets
        )
        .groupBy("side", "min_support")
        .agg(
            F.count("*").alias("n"),
            rmse(F.col("pred")).alias("rmse"),
            rmse(F.col("unshrunk")).alias("rmse_unshrunk"),
        )
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and actual ratings per half-star bin, with the RMSE before and after clipping."""
    train, probe = with_effect_terms(
        spark, data_dir, *read_train_and_probe(spark, data_dir)
    )
    pred = F.col("pred")
    return (
        fit_effects(train, ALL_TERMS)
        .predict(probe)
        .groupBy((F.floor(round_for_comparison(pred) * 2) / 2).alias("bin_start"))
        .agg(
            F.count("*").alias("n"),
            F.avg(pred).alias("mean_pred"),
            F.avg("rating").alias("mean_rating"),
            rmse(pred).alias("rmse"),
            rmse(clip_to_scale(pred)).alias("rmse_clipped"),
        )
    )


def largest_errors(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the `k` baseline holdout predictions with the largest absolute error, with movie and user effects."""
    train, probe = read_train_and_probe(spark, data_dir)
    baseline = fit_effects(train)
    scored = baseline.with_effects(probe).select(
        *RATING_COLUMNS,
        baseline.prediction().alias("pred"),
        F.expr("coalesce(movie_id_effect, 0D) AS movie_effect"),
        F.expr("coalesce(user_id_effect, 0D) AS user_effect"),
        round_for_comparison(F.abs(F.col("rating") - baseline.prediction())).alias(
            "miss"
        ),
    )
    top_errors = top_k_overall(
        scored,
        [F.desc("miss"), "user_id", "movie_id", F.asc_nulls_last("ts_epoch"), "rating"],
        k,
    )
    enriched = with_title_and_genres(top_errors, read_table(spark, data_dir, "movies"))
    return enriched.select(
        "position", *RATING_COLUMNS, "title", "pred", "movie_effect", "user_effect"
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest yearly refitting, evaluating each year with a model trained on all earlier years."""
    timestamped_ratings = read_valid_ratings(spark, data_dir).filter("ts_epoch > 0")
    return backtest(
        timestamped_ratings, F.year(epoch_to_local_date())
    ).withColumnRenamed("held_out", "test_year")


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the baseline's holdout RMSE, to test its gap to the target."""
    train, probe = read_train_and_probe(spark, data_dir)
    return bootstrap_rmse_interval(fit_effects(train).with_residual(probe))


def effect_gain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each additional effect significantly reduces the holdout RMSE.

    Returns one row per `term` of the four-effect model: the `rmse` after adding it, its `gain` over the previous
    model, and the gain's `std_error`. `is_real` is true if the gain's 95% confidence interval is above zero.
    """
    train, probe = with_effect_terms(
        spark, data_dir, *read_train_and_probe(spark, data_dir)
    )
    model = fit_effects(train, ALL_TERMS)
    comparisons = {
        term: (model.prediction(n_effects=index), model.prediction(n_effects=index + 1))
        for index, term in enumerate(ALL_TERMS)
    }
    return compute_paired_rmse_gains(
        model.with_effects(probe), comparisons
    ).withColumnRenamed("comparison", "term")


def weekly_rating_drift(
    spark: SparkSession, data_dir: str, window_radius: int = 4
) -> DataFrame:
    """Compute the weekly rating drift after removing movie and user effects.

    `effect` is the week's regularized mean residual. `smoothed` is the mean residual over a centered
    window with `window_radius` weeks on each side.
    """
    train = read_valid_ratings(spark, data_dir)
    weekly_residuals = (
        fit_effects(train)
        .with_residual(train)
        .groupBy(week_start().alias("week"))
        .agg(F.count("*").alias("n_week"), F.sum("residual").alias("total"))
        .filter("week IS NOT NULL")
    )
    return (
        weekly_residuals.withColumn(
            "lag", F.explode(F.sequence(F.lit(-window_radius), F.lit(window_radius)))
        )
        .groupBy(F.expr("date_add(week, 7 * lag) AS week_start"))
        .agg(
            F.expr("max(if(lag = 0, n_week, NULL)) AS n"),
            F.expr(
                f"max(if(lag = 0, total / (n_week + {DEFAULT_LAM}D), NULL)) AS effect"
            ),
            F.expr("sum(total) / sum(n_week) AS smoothed"),
        )
        .filter("n IS NOT NULL")
    )
