"""Streaming jobs that monitor new ratings for model drift, cold-start IDs and trending movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.errors import TARGET_RMSE
from halfstar.functions.times import DAY, epoch_to_local_date, epoch_to_timestamp
from halfstar.models.effects import EffectModel, fit_effects
from halfstar.operators.enrich import with_title_and_genres
from halfstar.operators.lookup import attach
from halfstar.operators.ordering import top_k_per_group
from halfstar.operators.reshape import explode_sides
from halfstar.sources.releases import Release, get_current_release, is_published
from halfstar.sources.scratch import materialize, new_scratch_path
from halfstar.sources.tables import read_valid_ratings, read_table
from halfstar.streaming.feed import (
    load_or_fit_deployed_model,
    stream_deduplicated_events,
)
from halfstar.streaming.sinks import (
    KeyedTable,
    foreach_update_batch,
    publish_batches,
    run_streams,
)

TREND_WINDOW_DAYS = 7
TREND_TOP_K = 10


def _aggregate_daily_errors(events_df: DataFrame, baseline: EffectModel) -> DataFrame:
    residual = F.col("rating") - baseline.prediction()
    delay_micros = F.try_subtract(
        F.unix_micros("received_at"), F.unix_micros(epoch_to_timestamp())
    )
    return (
        baseline.with_effects(events_df)
        .groupBy(epoch_to_local_date().alias("rating_date"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(baseline.n_unseen() > 0).alias("n_cold"),
            F.count_if(delay_micros > DAY * 10**6).alias("n_late"),
            F.sum(residual).alias("errors"),
            F.sum(residual * residual).alias("squares"),
        )
    )


def stream_daily_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the deployed baseline's daily error on new ratings against the target RMSE.

    Days are based on event time, so a late event updates the day on which the rating was given. Each micro-batch
    is merged into the `daily_sums` table and publishes `daily_errors`, which is returned.
    """
    output_dir = output_dir or new_scratch_path(spark)
    baseline = load_or_fit_deployed_model(
        spark, output_dir, lambda: fit_effects(read_valid_ratings(spark, data_dir))
    )

    def update_daily_errors(batch_df: DataFrame, release: Release) -> None:
        sums_df = _aggregate_daily_errors(batch_df, baseline)
        if is_published(spark, output_dir):
            sums_df = sums_df.unionByName(
                get_current_release(spark, output_dir).read("daily_sums")
            )
        sums_df = release.write(
            "daily_sums", sums_df.groupBy("rating_date").sum().toDF(*sums_df.columns)
        )
        errors_df = sums_df.selectExpr(
            "* EXCEPT (errors, squares)",
            "errors / n AS mean_error",
            "sqrt(squares / n) AS rmse",
        )
        release.write(
            "daily_errors",
            errors_df.withColumn("above_goal", F.col("rmse") > TARGET_RMSE),
        )

    run_streams(
        spark,
        publish_batches(
            stream_deduplicated_events(spark, data_dir), output_dir, update_daily_errors
        ),
        every=every,
    )
    return get_current_release(spark, output_dir).read("daily_errors")


def cold_start_ids_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of `stream_cold_start_watch`, keyed by `id` and `side`."""
    return KeyedTable(spark, f"{output_dir}/cold_ids", ("id", "side"))


def stream_cold_start_watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track users and movies in new ratings that the model has not seen, to help decide when to refit.

    Events are aggregated per ID before the join with the model, so even a hot key is looked up as a single row.
    """
    output_dir = output_dir or new_scratch_path(spark)
    baseline = load_or_fit_deployed_model(
        spark, output_dir, lambda: fit_effects(read_valid_ratings(spark, data_dir))
    )
    table = cold_start_ids_table(spark, output_dir)

    def upsert_cold_start_ids(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)

        def find_unseen_ids(side: str) -> DataFrame:
            known_ids = (
                baseline.effects[f"{side}_id"].select().renamed(**{f"{side}_id": "id"})
            )
            return attach(batch_df.filter(F.col("side") == side), known_ids, how="anti")

        table.update(find_unseen_ids("user").union(find_unseen_ids("movie")), batch_id)

    events_by_id = (
        stream_deduplicated_events(spark, data_dir)
        .select("rating", "ts_epoch", explode_sides())
        .groupBy("side", "id")
    )
    activity_df = events_by_id.agg(
        F.count("*").alias("n_events"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts_epoch").alias("first_ts"),
        F.max("ts_epoch").alias("last_ts"),
    )
    run_streams(
        spark,
        foreach_update_batch(
            activity_df, output_dir, "cold_ids", upsert_cold_start_ids
        ),
        every=every,
    )
    return table.read().select(*activity_df.columns)


def _trend_candidates_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/contenders", ("window_start", "movie_id"))


def _top_movies_per_window(counts_df: DataFrame) -> DataFrame:
    return top_k_per_group(
        counts_df, ["window_start"], [F.desc("n"), "movie_id"], TREND_TOP_K
    )


def read_current_trends(
    spark: SparkSession, output_dir: str, movies_df: DataFrame
) -> DataFrame:
    """Read the rankings maintained by `stream_trending_movies`, joined with titles from `movies_df`."""
    ranked_df = with_title_and_genres(
        _top_movies_per_window(_trend_candidates_table(spark, output_dir).read()),
        movies_df,
    )
    return ranked_df.select(
        "window_start", "position", "movie_id", "title", "n", "mean_rating"
    )


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ten most rated movies in each seven-day sliding window as ratings arrive.

    Counts only increase, so a movie can enter the top ten only in a micro-batch that changes its count.
    Each micro-batch therefore upserts only the top ten per window among the counts it changed.
    """
    output_dir = output_dir or new_scratch_path(spark)
    counts_df = (
        stream_deduplicated_events(spark, data_dir)
        .filter("ts_epoch > 0")
        .withColumn("days_back", F.explode(F.lit(list(range(TREND_WINDOW_DAYS)))))
        .groupBy(
            F.date_sub(epoch_to_local_date(), "days_back").alias("window_start"),
            "movie_id",
        )
        .agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))
    )

    def upsert_candidates(batch_df: DataFrame, batch_id: int) -> None:
        _trend_candidates_table(spark, output_dir).update(
            _top_movies_per_window(batch_df).drop("position"), batch_id
        )

    run_streams(
        spark,
        foreach_update_batch(counts_df, output_dir, "trends", upsert_candidates),
        every=every,
    )
    return read_current_trends(spark, output_dir, read_table(spark, data_dir, "movies"))
