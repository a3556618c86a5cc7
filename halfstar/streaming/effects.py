"""Incremental updates of movie and user effects from the rating feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.effects import (
    DEFAULT_LAM,
    fit_effects,
    get_global_mean,
    shrunk_effect,
    store_group_sums,
)
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import read_valid_ratings
from halfstar.streaming.feed import (
    stream_raw_rating_events,
    load_or_fit_deployed_model,
    stream_deduplicated_events,
)
from halfstar.streaming.sinks import (
    AppendOnlyTable,
    KeyedTable,
    foreach_update_batch,
    run_streams,
)
from halfstar.streaming.standing import compute_latest_rating_deltas


def _movie_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/movie_effects", ("movie_id",))


def read_movie_effects(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of `stream_movie_effects`: `movie_id`, `n`, `mean_rating` and `effect`."""
    movie_sums = store_group_sums(
        _movie_totals_table(spark, output_dir).read(), "movie_id"
    )
    effect = shrunk_effect(get_global_mean(movie_sums), DEFAULT_LAM)
    return movie_sums.frame.select(
        "movie_id", "n", F.expr("total / n AS mean_rating"), effect.alias("effect")
    )


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each movie's rating count, mean and regularized effect as new ratings arrive.

    Any rating shifts the global mean and therefore every effect. The table thus stores each movie's count
    and sum, each micro-batch upserts only the changed rows, and `read_movie_effects` derives the effects.
    """
    output_dir = output_dir or new_scratch_path(spark)
    events_by_movie = stream_deduplicated_events(spark, data_dir).groupBy("movie_id")
    totals_df = events_by_movie.agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    writer = foreach_update_batch(
        totals_df,
        output_dir,
        "movie_effects",
        _movie_totals_table(spark, output_dir).update,
    )
    run_streams(spark, writer, every=every)
    return read_movie_effects(spark, output_dir)


def _user_deltas_table(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, output_dir, "user_effects", "user_id BIGINT, n BIGINT, total DOUBLE"
    )


def read_user_effects(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of `stream_user_effects`: `user_id`, `n_movies` and `effect`."""
    deltas_by_user = _user_deltas_table(spark, output_dir).read().groupBy("user_id")
    return deltas_by_user.agg(
        F.sum("n").alias("n_movies"),
        (F.sum("total") / (F.sum("n") + DEFAULT_LAM)).alias("effect"),
    )


def stream_user_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update user effects from new ratings, using fixed movie effects fitted on the historical ratings.

    Only a user's latest rating of a movie counts. The state store holds that rating per (user, movie) pair, which
    spreads a skewed user across partitions and yields a delta for each change. Each micro-batch appends its deltas,
    summed per user, without reading or writing other pairs or users. `read_user_effects` derives the effects.
    """
    output_dir = output_dir or new_scratch_path(spark)
    movie_model = load_or_fit_deployed_model(
        spark,
        output_dir,
        lambda: fit_effects(read_valid_ratings(spark, data_dir), ["movie_id"]),
    )

    def aggregate_user_deltas(batch_df: DataFrame) -> DataFrame:
        residual_sum = F.sum(
            F.col("stars") - F.col("n") * movie_model.prediction()
        ).alias("total")
        return (
            movie_model.with_effects(batch_df)
            .groupBy("user_id")
            .agg(F.sum("n").alias("n"), residual_sum)
        )

    deltas_df = compute_latest_rating_deltas(stream_raw_rating_events(spark, data_dir))
    run_streams(
        spark,
        _user_deltas_table(spark, output_dir).fed_by(deltas_df, aggregate_user_deltas),
        every=every,
    )
    return read_user_effects(spark, output_dir)
