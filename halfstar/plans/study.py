"""End-to-end study: profile the development set, compare the models and validate the final model."""

import functools
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.functions.errors import TARGET_RMSE, min_by_error, rmse
from halfstar.models.effects import ALL_TERMS, fit_effects
from halfstar.models.leaderboard import compare_models
from halfstar.models.sweep import sweep
from halfstar.operators.enrich import enrich
from halfstar.operators.holdout import (
    Shares,
    Splits,
    draw_splits,
    split_off_validation,
    three_way_split,
)
from halfstar.operators.profile import count_by_columns, summary_stats_from_counts
from halfstar.operators.reshape import union_all
from halfstar.plans.ingest import split_archive
from halfstar.plans.inputs import with_effect_terms
from halfstar.plans.splits import write_split_sizes
from halfstar.sources.releases import Release, publish
from halfstar.sources.scratch import materialize_observing
from halfstar.sources.tables import RATING_COLUMNS, read_valid_ratings, read_table

_PROFILE_COLUMNS = ("movie_id", "user_id", "rating", "released", "month")
_SELECTION_SCHEMA = "n_effects INT, lam DOUBLE, test_rmse DOUBLE, validation_rmse DOUBLE, goal_met BOOLEAN"


def _write_data_profile(
    development: DataFrame, titles: DataFrame, release: Release
) -> DataFrame:
    """Write summary statistics and one count table per profiled column; return the counts with their shares."""
    counts, metrics = materialize_observing(
        count_by_columns(development, _PROFILE_COLUMNS),
        n=F.sum(F.when(F.col("section") == "month", F.col("n"))),
    )
    counts = counts.withColumn("share", F.col("n") / F.lit(metrics["n"]))
    tables = {
        name: counts.filter(F.col("section") == name).select(name, "n", "share")
        for name in _PROFILE_COLUMNS
    }
    tables["movie_id"] = tables["movie_id"].join(titles, "movie_id", "left")
    tables = {
        name: table.orderBy(F.desc("n"), F.asc_nulls_last(name))
        for name, table in tables.items()
    }
    tables["headline"] = summary_stats_from_counts(counts).withColumns(
        {
            "n_columns": F.lit(len(development.columns)),
            "columns": F.lit(development.columns),
        }
    )
    written_tables = release.write_all(
        {f"exploration/{name}": table for name, table in tables.items()}
    )
    total = written_tables["exploration/headline"].selectExpr(
        "'total' AS section", "n_rows AS n", "try_divide(n_rows, n_rows) AS share"
    )
    return union_all([counts, total])


def _build_lambda_grid(max_lam: float, lam_step: float) -> list[float]:
    return [
        step * lam_step
        for step in range(Fraction(str(max_lam)) // Fraction(str(lam_step)) + 1)
    ]


def _write_model_comparison(
    splits: Splits, lam_grid: Sequence[float], release: Release
) -> DataFrame:
    """Write the `leaderboard`, the `tuning_curves` and the final `model`; return the leaderboard."""
    comparison = compare_models(splits, lam_grid)
    leaderboard, *_ = run_concurrently(
        release.spark,
        lambda: release.write("leaderboard", comparison.leaderboard),
        lambda: release.write("tuning_curves", comparison.curves),
        lambda: comparison.fit_final_model().save(release),
    )
    return leaderboard.orderBy("step")


def _publish_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    build_splits: Callable[[], Splits],
    lam_grid: Sequence[float],
) -> DataFrame:
    splits, sizes = Splits.store(spark, build_splits)
    splits = Splits(*with_effect_terms(spark, data_dir, *splits))
    with publish(spark, output_dir) as release:
        _, leaderboard = run_concurrently(
            spark,
            lambda: write_split_sizes(sizes, release),
            lambda: _write_model_comparison(splits, lam_grid, release),
        )
    return leaderboard


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    validation_share: float = 0.1,
) -> DataFrame:
    """Count the development ratings in total and per movie, user, rating value, release year and month.

    Validation rows are excluded so that they cannot influence model design. Given the same seed and
    `validation_share`, the validation set matches that of `model_leaderboard`.
    Publishes each section, sorted by descending count, and the summary statistics under `exploration/`.
    """
    movies = read_table(spark, data_dir, "movies")
    development, _ = split_off_validation(
        read_valid_ratings(spark, data_dir), seed, Fraction(str(validation_share))
    )
    enriched = enrich(development.select(*RATING_COLUMNS), movies)
    with publish(spark, output_dir) as release:
        return _write_data_profile(
            enriched, movies.select("movie_id", "title"), release
        )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    validation_share: float = 0.1,
    test_share: float = 0.2,
    max_lam: float = 10.0,
    lam_step: float = 0.25,
) -> DataFrame:
    """Split the ratings into train, test and validation, fit and tune the nine models, and report their RMSE.

    Steps 1 to 9 are evaluated on the test set; step 10 evaluates the ninth model on the validation set. Publishes
    `split_sizes`, `tuning_curves`, the `leaderboard` and the ninth `model`, fitted on the training set only.
    `test_share` is a fraction of the non-validation rows, and lambda is searched from 0 to `max_lam`.
    """
    shares = Shares.of(validation_share, test_share)
    build_splits = functools.partial(
        three_way_split, read_valid_ratings(spark, data_dir), "copy", seed, shares
    )
    return _publish_leaderboard(
        spark, data_dir, output_dir, build_splits, _build_lambda_grid(max_lam, lam_step)
    )


def leak_free_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    validation_share: float = 0.1,
    test_share: float = 0.2,
    max_lam: float = 10.0,
    lam_step: float = 0.25,
) -> DataFrame:
    """Run the `model_leaderboard` comparison with cold-start holdout rows moved to training instead of copied.

    Copying leaks holdout rows into training, which understates the error most for the unregularized models.
    """
    shares = Shares.of(validation_share, test_share)
    build_splits = functools.partial(
        three_way_split, read_valid_ratings(spark, data_dir), "move", seed, shares
    )
    return _publish_leaderboard(
        spark, data_dir, output_dir, build_splits, _build_lambda_grid(max_lam, lam_step)
    )


def archive_to_final_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    validation_share: float = 0.1,
    test_share: float = 0.2,
    max_lam: float = 10.0,
    lam_step: float = 0.25,
) -> DataFrame:
    """Run the full study from the raw text files and evaluate the final model against the target RMSE.

    Publishes a single release with all outputs of `archive_to_splits`, `exploration_report` and
    `model_leaderboard`, plus the returned `final_score`. Takes the same options as `model_leaderboard`.
    """
    with publish(spark, output_dir) as release:
        splits = split_archive(
            data_dir, release, seed, Shares.of(validation_share, test_share)
        )
        development = (
            splits.train.filter("NOT leaked").unionByName(splits.test).drop("leaked")
        )
        titles = (
            release.read("movies")
            .groupBy("movie_id")
            .agg(F.min("title").alias("title"))
        )
        _, leaderboard = run_concurrently(
            spark,
            lambda: _write_data_profile(development, titles, release),
            lambda: _write_model_comparison(
                splits, _build_lambda_grid(max_lam, lam_step), release
            ),
        )
        score = leaderboard.selectExpr(
            "max(if(step = 9, lam, NULL)) AS lam",
            "max(if(step = 9, rmse, NULL)) AS test_rmse",
            "max(if(step = 10, rmse, NULL)) AS validation_rmse",
        )
        return release.write(
            "final_score",
            score.withColumn("goal_met", F.col("validation_rmse") <= TARGET_RMSE),
        )


def select_and_refit_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the effects and lambda on the test set, refit on train plus test, and evaluate once on validation.

    No rows are moved or copied between splits, so both errors are measured on unseen ratings.
    Returns an empty DataFrame if there are too few ratings to fit and test a model.
    """

    def build_splits() -> Splits:
        # Materialize the splits with their year and month so that later passes avoid joining the catalog again.
        enriched_splits = with_effect_terms(
            spark, data_dir, *draw_splits(read_valid_ratings(spark, data_dir))
        )
        return Splits(*(df.select(*ALL_TERMS, "rating") for df in enriched_splits))

    (train, test, validation), _ = Splits.store(spark, build_splits)
    sweep_result = sweep(train, test=test)
    movie_only_errors = sweep_result.simple_errors("test", sweep_result.grid).filter(
        "n_effects = 1"
    )
    candidates = union_all(
        [
            movie_only_errors,
            sweep_result.errors.filter("part = 'test' AND NOT searching"),
        ]
    )
    best = candidates.agg(min_by_error("rmse", "n_effects", "lam")).first()[0]
    if best is None:
        return spark.createDataFrame([], _SELECTION_SCHEMA)

    model = fit_effects(train.unionByName(test), ALL_TERMS[: best.n_effects], best.lam)
    validation_rmse = rmse(model.prediction())
    return model.with_effects(validation).agg(
        F.lit(best.n_effects).alias("n_effects"),
        F.lit(best.lam).alias("lam"),
        F.lit(best.rmse).alias("test_rmse"),
        validation_rmse.alias("validation_rmse"),
        (validation_rmse <= TARGET_RMSE).alias("goal_met"),
    )
