"""Jobs that profile the ratings dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions.stars import finite_rating, nan_to_null, classify_rating
from halfstar.functions.times import month_name
from halfstar.functions.titles import parse_genres, release_year
from halfstar.operators.enrich import with_catalog_columns, with_title_and_genres
from halfstar.operators.lookup import aggregate_by_key
from halfstar.operators.ordering import top_k_overall, with_position
from halfstar.operators.profile import (
    compute_cube_counts,
    compute_summary_stats,
    compute_long_tail_bands,
    mean_rating,
)
from halfstar.operators.reshape import explode_variants
from halfstar.plans.inputs import with_effect_terms
from halfstar.sources.scratch import materialize_observing
from halfstar.sources.tables import RATING_COLUMNS, read_valid_ratings, read_table

# 10,000 possible four-digit years, plus null.
_MAX_DISTINCT_YEARS = 10_001


def ratings_preview(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Return the first `n` ratings with titles and genres, ordered deterministically by user, movie and time."""
    ratings = read_table(spark, data_dir, "ratings").withColumn("rating", nan_to_null())
    sort_order = [
        F.asc_nulls_last(column)
        for column in ("user_id", "movie_id", "ts_epoch", "rating")
    ]
    enriched = with_title_and_genres(
        top_k_overall(ratings, sort_order, n), read_table(spark, data_dir, "movies")
    )
    return enriched.select("position", *RATING_COLUMNS, "title", "genres")


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics: row count, 0- and 3-star counts, 5-star share, distinct ids and density."""
    return compute_summary_stats(read_table(spark, data_dir, "ratings"))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every rated movie by its row count."""
    counts = (
        read_table(spark, data_dir, "ratings")
        .groupBy("movie_id")
        .agg(F.count("*").alias("n"), mean_rating())
    )
    ranked = with_position(counts, [F.desc("n"), "movie_id"])
    enriched = ranked.join(read_table(spark, data_dir, "movies"), "movie_id", "left")
    return enriched.select("movie_id", "title", "n", "mean_rating", "position")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per rating value, ranked by frequency and classified to compare whole and half stars."""
    counts, metrics = materialize_observing(
        read_table(spark, data_dir, "ratings")
        .groupBy(finite_rating().alias("rating"))
        .agg(F.count("*").alias("n")),
        n=F.sum("n"),
    )
    shares = counts.select(
        "rating",
        classify_rating().alias("kind"),
        "n",
        (F.col("n") / F.lit(metrics["n"])).alias("share"),
    )
    return with_position(shares, [F.desc("n"), F.asc_nulls_last("rating")])


def ratings_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and rated movies per release year. Ratings are pre-aggregated per movie before the join."""
    per_movie = (
        read_table(spark, data_dir, "ratings")
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n"),
            F.count(finite_rating()).alias("n_rated"),
            F.sum(finite_rating()).alias("total"),
        )
    )
    per_year = (
        per_movie.join(read_table(spark, data_dir, "movies"), "movie_id", "left")
        .groupBy(release_year().alias("released"))
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count("*").alias("n_movies"),
            F.try_divide(F.sum("total"), F.sum("n_rated")).alias("mean_rating"),
        )
    )
    ranked = top_k_overall(
        per_year,
        [F.desc("n_ratings"), F.asc_nulls_last("released")],
        _MAX_DISTINCT_YEARS,
    )
    return ranked.withColumn("position", F.col("position").cast("bigint"))


def ratings_by_month(
    spark: SparkSession,
    data_dir: str,
    time_zones: Sequence[str] = ("UTC", "America/New_York"),
) -> DataFrame:
    """Count ratings per calendar month across all years, for each time zone."""
    months = explode_variants(
        {"time_zone": zone, "month": month_name(time_zone=zone)} for zone in time_zones
    )
    rank_window = Window.partitionBy("time_zone").orderBy(
        F.desc("n"), F.asc_nulls_last("month")
    )
    return (
        read_table(spark, data_dir, "ratings")
        .select("rating", months)
        .groupBy("time_zone", "month")
        .agg(F.count("*").alias("n"), mean_rating())
        .withColumn("position", F.row_number().over(rank_window))
    )


def _aggregate_activity(
    ratings: DataFrame, entity: str, other_entity: str
) -> DataFrame:
    return ratings.groupBy(f"{entity}_id").agg(
        F.count("*").alias("n"),
        F.count_distinct(f"{other_entity}_id").alias(f"n_{other_entity}s"),
        mean_rating(),
        F.min("ts_epoch").alias("first_ts"),
        F.max("ts_epoch").alias("last_ts"),
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, distinct movie count, mean rating, and first and last timestamps."""
    return _aggregate_activity(read_table(spark, data_dir, "ratings"), "user", "movie")


def movie_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count, distinct user count, mean rating, and first and last timestamps."""
    return _aggregate_activity(read_table(spark, data_dir, "ratings"), "movie", "user")


def activity_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure activity skew as the cumulative share of ratings by percentile of movies and of users."""
    return compute_long_tail_bands(read_table(spark, data_dir, "ratings"))


def rating_cross_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct users over a cube of release year, month and rating, including all subtotals."""
    (ratings,) = with_effect_terms(spark, data_dir, read_valid_ratings(spark, data_dir))
    return compute_cube_counts(ratings, ("released", "month", "rating"))


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating, movie and user counts and the rating mean and standard deviation per genre.

    A rating counts towards every genre of its movie.
    """
    ratings = read_valid_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    enriched = with_catalog_columns(ratings, movies, parse_genres().alias("genres"))
    rating_stats = (
        enriched.withColumn("genre", F.explode_outer("genres"))
        .groupBy("genre")
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg("rating").alias("mean_rating"),
            F.stddev_samp("rating").alias("sd_rating"),
        )
    )

    def get_distinct_user_genres(df: DataFrame) -> DataFrame:
        return df.select(
            "user_id", F.explode_outer("genres").alias("seen_genre")
        ).distinct()

    user_genres = aggregate_by_key(
        enriched, "user_id", get_distinct_user_genres, like=ratings
    )
    user_counts = user_genres.groupBy("seen_genre").agg(F.count("*").alias("n_users"))
    movie_counts = (
        ratings.select("movie_id")
        .distinct()
        .join(movies, "movie_id", "left")
        .select(F.explode_outer(parse_genres()).alias("listed_genre"))
        .groupBy("listed_genre")
        .agg(F.count("*").alias("n_movies"))
    )
    profile = rating_stats.join(movie_counts, F.expr("genre <=> listed_genre")).join(
        user_counts, F.expr("genre <=> seen_genre")
    )
    return profile.select(
        "genre", "n_ratings", "n_movies", "n_users", "mean_rating", "sd_rating"
    )
