"""Retrain the deployed model on new data and promote the candidate only if it has a lower RMSE."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import map_concurrently
from halfstar.functions.errors import rmse
from halfstar.models.deployment import Deployment
from halfstar.operators.reshape import create_literal_table, union_all
from halfstar.sources.releases import (
    Release,
    get_current_release,
    publish,
    publish_once,
)
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import RATING_COLUMNS, read_valid_ratings, read_table

# A smaller RMSE improvement could be floating-point noise from the summation order.
MIN_GAIN = 1e-9


def _read_combined_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived ratings with the deduplicated feed events. Only feed rows have an `event_id`."""
    events = (
        read_valid_ratings(spark, data_dir, "rating_feed")
        .select(*RATING_COLUMNS, "event_id")
        .distinct()
    )
    return union_all([read_valid_ratings(spark, data_dir), events])


def _read_updated_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with each movie's latest edit applied as a full-row upsert."""
    latest_edit = F.max(F.struct("edited_at", "edit_id", "title", "genres")).alias(
        "latest"
    )
    edited_movies = (
        read_table(spark, data_dir, "movie_edits").groupBy("movie_id").agg(latest_edit)
    )
    unedited_movies = read_table(spark, data_dir, "movies").join(
        edited_movies, "movie_id", "anti"
    )
    return unedited_movies.unionByName(
        edited_movies.select("movie_id", "latest.title", "latest.genres")
    )


def _evaluate_deployment(deployment: Deployment, probe: DataFrame) -> Row:
    model = deployment.model
    metrics = F.count_if(model.n_unseen() > 0).alias("n_unseen"), rmse(
        model.prediction()
    ).alias("rmse")
    return deployment.with_effects(probe).agg(*metrics).first()


def retrain_and_promote_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    min_gain: float = MIN_GAIN,
) -> DataFrame:
    """Retrain the tuned four-effect model with the feed and catalog edits, and promote it if it improves RMSE.

    The deployed model is loaded from `model_dir`, the output of an earlier retraining run, or is fitted on
    the archive if `model_dir` is not given. The candidate is promoted if its probe RMSE is lower by more than
    `min_gain`, and never if either RMSE is null. Three directories are published, each atomically:

    - `output_dir/deployed`: the deployed model, saved by the first run before any new data is read;
    - `output_dir/candidate`: the combined `ratings`, the edited `movies` and the model fitted on them;
    - `output_dir`: the active model, for `Deployment.load`. Holds the deployed model at first, then the
      selected model and the `decision` table, which has one row per model and is returned.

    A rerun rebuilds the inputs and compares against the same deployed model, so no event is double-counted.
    """
    output_dir = output_dir or new_scratch_path(spark)

    def save_deployed_model(release: Release) -> None:
        if model_dir is None:
            Deployment.tune(
                read_valid_ratings(spark, data_dir),
                read_table(spark, data_dir, "movies"),
            ).save(release)
        else:
            Deployment.load(get_current_release(spark, model_dir)).save(release)

    deployed = Deployment.load(
        publish_once(spark, f"{output_dir}/deployed", save_deployed_model)
    )
    publish_once(spark, output_dir, deployed.save)

    with publish(spark, f"{output_dir}/candidate") as release:
        inputs = {
            "ratings": _read_combined_ratings(spark, data_dir),
            "movies": _read_updated_catalog(spark, data_dir),
        }
        Deployment.tune(**release.write_all(inputs)).save(release)
    deployments = {"deployed": deployed, "candidate": Deployment.load(release)}

    probe = read_valid_ratings(spark, data_dir, "probe_ratings")
    old_metrics, new_metrics = map_concurrently(
        spark,
        lambda deployment: _evaluate_deployment(deployment, probe),
        deployments.values(),
    )
    should_promote = (
        None not in (old_metrics.rmse, new_metrics.rmse)
        and old_metrics.rmse - new_metrics.rmse > min_gain
    )
    selected_name = "candidate" if should_promote else "deployed"
    decision_rows = (
        {
            "model": name,
            "n_train": F.lit(deployment.model.n_rows).cast("bigint"),
            "lam": deployment.model.lam,
            "n_unseen": F.lit(metrics.n_unseen).cast("bigint"),
            "probe_rmse": F.lit(metrics.rmse).cast("double"),
            "in_use": name == selected_name,
        }
        for (name, deployment), metrics in zip(
            deployments.items(), (old_metrics, new_metrics)
        )
    )
    with publish(spark, output_dir) as release:
        deployments[selected_name].save(release)
        return release.write("decision", create_literal_table(spark, decision_rows))
