"""Jobs for tuning the regularization strength (lambda), ordering the effects and selecting features."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import map_concurrently
from halfstar.functions.errors import rmse
from halfstar.functions.titles import release_year, suffix_year
from halfstar.models.effects import ALL_TERMS, fit_effects
from halfstar.models.folds import cross_validate
from halfstar.models.leaderboard import regularized_method_name
from halfstar.models.orders import evaluate_effect_orders
from halfstar.models.screening import screen_features, standard_features
from halfstar.models.sweep import LAM_GRID, Sweep, evaluate_lam_pairs, sweep
from halfstar.operators.enrich import (
    release_years,
    with_catalog_columns,
    with_year_and_month,
)
from halfstar.operators.ordering import flag_best
from halfstar.operators.reshape import create_param_grid, union_all
from halfstar.plans.inputs import read_train_and_probe, with_effect_terms
from halfstar.sources.tables import read_valid_ratings, read_table

_TUNED_EFFECT_COUNTS = [2, 3, 4]


def _sweep_with_probe(spark: SparkSession, data_dir: str) -> Sweep:
    train, probe = with_effect_terms(
        spark, data_dir, *read_train_and_probe(spark, data_dir)
    )
    return sweep(train, probe=probe)


def _pivot_train_probe_errors(errors: DataFrame) -> DataFrame:
    """Pivot to train and probe RMSE per model and lambda. Probe RMSE excludes rows that are cold-start for any model."""
    rmse_columns = (
        F.max(F.when(F.col("part") == split, F.col("known_rmse"))).alias(
            f"{split}_rmse"
        )
        for split in ("train", "probe")
    )
    return errors.groupBy("n_effects", "lam").agg(*rmse_columns)


def lambda_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout RMSE at each of the 41 lambda values for each regularized model."""
    curves = _pivot_train_probe_errors(
        _sweep_with_probe(spark, data_dir).errors.filter("searching")
    )
    param_grid = create_param_grid(spark, n_effects=_TUNED_EFFECT_COUNTS, lam=LAM_GRID)
    return param_grid.join(curves, param_grid.columns, "left").select(
        regularized_method_name(), "lam", "train_rmse", "probe_rmse"
    )


def tuned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's lambda by training RMSE and by holdout RMSE, and report the errors of both choices.

    Training error always favors weak regularization, so the two choices usually differ.
    """
    sweep_result = _sweep_with_probe(spark, data_dir)
    param_grid = create_param_grid(
        spark, n_effects=_TUNED_EFFECT_COUNTS, part=["train", "probe"]
    )
    return (
        param_grid.join(
            sweep_result.best_lams("known_rmse"), param_grid.columns, "left"
        )
        .join(
            _pivot_train_probe_errors(sweep_result.errors.filter("NOT searching")),
            ["n_effects", "lam"],
            "left",
        )
        .select(
            regularized_method_name(),
            F.col("part").alias("chosen_on"),
            "lam",
            "train_rmse",
            "probe_rmse",
        )
    )


def lambda_cross_validation(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Select lambda for the movie and user model by k-fold cross-validation, without using the holdout set."""
    fold_errors = cross_validate(read_valid_ratings(spark, data_dir), n_folds, LAM_GRID)
    curve = fold_errors.groupBy("lam").agg(
        F.expr("sqrt(sum(squared_error) / sum(n)) AS cv_rmse"),
        F.expr("sqrt(min(squared_error / n)) AS min_fold_rmse"),
        F.expr("sqrt(max(squared_error / n)) AS max_fold_rmse"),
    )
    return flag_best(
        create_param_grid(spark, lam=LAM_GRID).join(curve, "lam", "left"),
        "cv_rmse",
        "lam",
    )


def separate_lambda_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search separate movie and user lambdas to check whether a shared lambda reduces accuracy."""
    lam_pairs = list(itertools.product(range(11), repeat=2))
    errors = evaluate_lam_pairs(*read_train_and_probe(spark, data_dir), lam_pairs)
    return flag_best(errors, "probe_rmse", "lam_movie", "lam_user")


def effect_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE across all fitting orders of the four effects."""
    return evaluate_effect_orders(
        *with_effect_terms(spark, data_dir, *read_train_and_probe(spark, data_dir))
    )


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each candidate feature improves the movie and user baseline."""
    train, probe = read_train_and_probe(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    enriched_splits = (
        with_catalog_columns(df, movies, "genres", release_year().alias("released"))
        for df in (train, probe)
    )
    return screen_features(fit_effects(train), *enriched_splits, standard_features())


def year_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two rules for parsing the release year from a title: first four digits, or parenthesized suffix.

    Returns one row per `year_rule`, with its distinct year count `n_years` and the four-effect model's `probe_rmse`.
    """
    movies = read_table(spark, data_dir, "movies")
    rules = {"first_digits": release_year(), "suffix": suffix_year()}

    def evaluate_rule(rule: str) -> DataFrame:
        years = release_years(movies, rules[rule])
        train, probe = (
            with_year_and_month(df, years)
            for df in read_train_and_probe(spark, data_dir)
        )
        model = fit_effects(train, ALL_TERMS)
        return model.with_effects(probe).agg(
            F.lit(rule).alias("year_rule"),
            F.lit(model.effects["released"].n_rows).cast("bigint").alias("n_years"),
            rmse(model.prediction()).alias("probe_rmse"),
        )

    return union_all(map_concurrently(spark, evaluate_rule, rules))
