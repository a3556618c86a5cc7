"""Jobs that fit an effect model and report on it or save it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.functions.errors import round_for_comparison
from halfstar.functions.stars import finite_rating
from halfstar.models.effects import ALL_TERMS, DEFAULT_LAM, EffectModel, fit_effects
from halfstar.models.joint import fit_jointly
from halfstar.models.leaderboard import REGULARIZED_METHODS, get_training_curves
from halfstar.models.sweep import sweep
from halfstar.operators.enrich import with_title_and_genres
from halfstar.operators.ordering import top_k_per_group
from halfstar.operators.reshape import explode_variants
from halfstar.plans.inputs import read_train_and_probe, with_effect_terms
from halfstar.sources.releases import Release, get_current_release, publish
from halfstar.sources.tables import RATING_COLUMNS, read_valid_ratings, read_table


def unshrunk_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unregularized movie, user, release year and month effects, each on the residuals of the previous ones."""
    (train,) = with_effect_terms(spark, data_dir, read_valid_ratings(spark, data_dir))
    return fit_effects(train, ALL_TERMS, lam=0).to_table()


def movie_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and its effect before and after regularization."""
    raw_effects = (
        fit_effects(read_valid_ratings(spark, data_dir), ["movie_id"], lam=0)
        .effects["movie_id"]
        .frame
    )
    shrunk_effect = F.col("effect") * F.col("n") / (F.col("n") + DEFAULT_LAM)
    return raw_effects.select(
        "movie_id",
        "n",
        F.sqrt("n").alias("sqrt_n"),
        F.col("effect").alias("raw_effect"),
        shrunk_effect.alias("shrunk_effect"),
    )


def best_and_worst_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top and bottom `k` movies by raw and by regularized effect.

    Movies with few ratings tend to dominate only the raw rankings.
    """
    ranking_variants = explode_variants(
        {
            "lam": lam,
            "side": side,
            "effect": F.col(effect_col),
            "distance": sign * round_for_comparison(effect_col),
        }
        for lam, effect_col in ((0, "raw_effect"), (int(DEFAULT_LAM), "shrunk_effect"))
        for side, sign in (("best", 1), ("worst", -1))
    )
    movie_effects = movie_shrinkage(spark, data_dir).select(
        "movie_id", "n", ranking_variants
    )
    ranked = top_k_per_group(
        movie_effects, ["lam", "side"], [F.desc("distance"), "movie_id"], k
    )
    enriched = with_title_and_genres(ranked, read_table(spark, data_dir, "movies"))
    return enriched.select(
        "lam", "side", "position", "movie_id", "title", "n", "effect"
    )


def _fit_and_write_final_model(
    data_dir: str, train: DataFrame, release: Release
) -> EffectModel:
    """Tune the four-effect model on training error, save it to `release`, and return the reloaded model."""
    sweep_result = sweep(train)
    best_lam = sweep_result.lams_by_training_error()[len(ALL_TERMS)]
    tuning_curve = get_training_curves(sweep_result).filter(
        F.col("method") == REGULARIZED_METHODS[len(ALL_TERMS)]
    )
    report = read_table(release.spark, data_dir, "ratings").agg(
        F.count("*").alias("n_rows"),
        F.count_if(finite_rating().isNull()).alias("n_missing_rating"),
    )
    run_concurrently(
        release.spark,
        lambda: sweep_result.model(best_lam).save(release),
        lambda: release.write_all({"tuning_curve": tuning_curve, "fit_report": report}),
    )
    return EffectModel.load(release)


def final_model_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the regularization of the movie, user, release year and month model, then refit and save it.

    Publishes the `model`, its `tuning_curve` and a `fit_report` that counts the excluded rows.
    Returns the model as a single table.
    """
    (train,) = with_effect_terms(spark, data_dir, read_valid_ratings(spark, data_dir))
    with publish(spark, output_dir) as release:
        model = _fit_and_write_final_model(data_dir, train, release)
    return model.to_table().withColumn("lam", F.lit(model.lam))


def final_model_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the holdout ratings with the saved, tuned four-effect model.

    `model_dir` is the output directory of `final_model_fit` or of a leaderboard job. If omitted, the model
    is fitted and saved first. `pred` is null for rows with a key not seen in training. Publishes the
    `predictions` and a `scoring_report` that counts the unscored rows.
    """
    train, probe = with_effect_terms(
        spark, data_dir, *read_train_and_probe(spark, data_dir)
    )
    with publish(spark, output_dir) as release:
        if model_dir is None:
            model = _fit_and_write_final_model(data_dir, train, release)
        else:
            model = EffectModel.load(get_current_release(spark, model_dir))
        predictions = release.write(
            "predictions",
            model.predict(probe, unseen="null").select(*RATING_COLUMNS, "pred"),
        )
        report = predictions.selectExpr(
            "count(*) AS n_rows", "count_if(pred IS NULL) AS n_unscored"
        )
        release.write("scoring_report", report)
    return predictions


def joint_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user effects jointly until convergence, regularizing only the movie effects."""
    return (
        fit_jointly(read_valid_ratings(spark, data_dir))
        .to_table("id", "bigint")
        .filter("term != 'mean'")
    )
