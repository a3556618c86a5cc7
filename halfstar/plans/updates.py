"""Jobs that incrementally update stored tables and models in batches.

Each job initializes from the archive if `output_dir` is new, and otherwise resumes from the stored state.
Applying a batch is idempotent, so an interrupted job can safely be rerun.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.times import epoch_to_local_date
from halfstar.functions.titles import release_year
from halfstar.models.effects import EffectModel
from halfstar.models.incremental import refresh_model, initialize_model
from halfstar.operators.upsert import UpsertTable
from halfstar.sources.releases import get_current_release, is_published
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import USER_MOVIE_KEY, read_valid_ratings, read_table


def iter_monthly_batches(events: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per UTC month of `received_at`, oldest first, using range filters that can be pushed down."""
    epoch_seconds = events.select(F.unix_seconds("received_at").alias("seconds"))
    months = (
        epoch_seconds.select(F.trunc(epoch_to_local_date("seconds"), "month"))
        .distinct()
        .collect()
    )
    for (month_start,) in sorted(months):
        next_month_start = (month_start + timedelta(days=31)).replace(day=1)
        yield events.filter(
            f"received_at >= TIMESTAMP '{month_start} 00:00:00Z' AND received_at < TIMESTAMP '{next_month_start} 00:00:00Z'"
        )


def _to_versioned_ratings(ratings: DataFrame) -> DataFrame:
    """Build the `latest` struct that orders a user-movie pair's ratings by timestamp, event ID, then rating.

    Nulls, such as the `event_id` of archived rows, sort first.
    """
    latest = F.struct("ts_epoch", "event_id", "rating").alias("latest")
    return ratings.select(
        *USER_MOVIE_KEY, latest, F.col("event_id").isNull().alias("in_archive")
    )


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed in monthly batches into a stored table of the latest rating per user and movie.

    Returns the table. `status` indicates whether the feed 'inserted', 'updated' or 'kept' each rating.
    """
    table = UpsertTable(spark, output_dir or new_scratch_path(spark), USER_MOVIE_KEY)
    if not table.exists():
        table.merge(
            _to_versioned_ratings(
                read_valid_ratings(spark, data_dir).withColumn(
                    "event_id", F.lit(None).cast("bigint")
                )
            )
        )
    for batch in iter_monthly_batches(
        read_valid_ratings(spark, data_dir, "rating_feed")
    ):
        table.merge(_to_versioned_ratings(batch))

    is_from_feed = F.col("latest.event_id").isNotNull()
    status = (
        F.when(~is_from_feed, "kept")
        .when(F.col("in_archive"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(
        *USER_MOVIE_KEY, "latest.rating", "latest.ts_epoch", status.alias("status")
    )


def upsert_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert edits into the stored catalog; a movie's latest edit replaces its entire record.

    Returns the catalog with each movie's `status` relative to its original record. `year_changed` flags
    movies whose parsed release year has changed, since their year effect is stale.
    """
    table = UpsertTable(spark, output_dir or new_scratch_path(spark), ("movie_id",))
    entry = F.struct("title", "genres")
    latest = F.struct("edited_at", "edit_id", entry.alias("entry")).alias("latest")
    if not table.exists():
        null_edit_columns = {
            "edited_at": F.lit(None).cast("timestamp_ltz"),
            "edit_id": F.lit(None).cast("bigint"),
        }
        movies = read_table(spark, data_dir, "movies").withColumns(null_edit_columns)
        table.merge(movies.select("movie_id", latest, entry.alias("original")))
    table.merge(read_table(spark, data_dir, "movie_edits").select("movie_id", latest))

    has_original = F.col("original").isNotNull()
    status = (
        F.when(~has_original, "inserted")
        .when(entry == F.col("original"), "unchanged")
        .otherwise("updated")
    )
    return (
        table.read()
        .select("movie_id", "latest.entry.*", "original")
        .select(
            "movie_id",
            "title",
            "genres",
            release_year().alias("released"),
            status.alias("status"),
            (
                has_original
                & ~release_year().eqNullSafe(release_year("original.title"))
            ).alias("year_changed"),
        )
    )


def incremental_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update a stored movie and user model with each monthly feed batch, matching a full refit.

    Every batch with new events publishes a `model`. Returns the latest model as a table.
    """
    model_dir = output_dir or new_scratch_path(spark)
    if not is_published(spark, model_dir):
        initialize_model(read_valid_ratings(spark, data_dir), model_dir)
    for batch in iter_monthly_batches(
        read_valid_ratings(spark, data_dir, "rating_feed")
    ):
        refresh_model(batch, model_dir)
    return EffectModel.load(get_current_release(spark, model_dir)).to_table(
        "id", "bigint"
    )
