"""Jobs that ingest raw text files into typed, enriched and split tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import map_concurrently
from halfstar.functions.stars import is_finite_rating
from halfstar.functions.titles import release_year
from halfstar.operators.enrich import enrich, with_time_columns
from halfstar.operators.fanout import fan_out
from halfstar.operators.holdout import Shares, Splits, three_way_split
from halfstar.operators.reshape import union_all
from halfstar.plans.splits import write_splits
from halfstar.sources.releases import Release, publish
from halfstar.sources.tables import RATING_COLUMNS, read_table
from halfstar.sources.text import (
    parse_valid_ratings,
    resolve_text_path,
    parse_catalog_lines,
    parse_rating_lines,
    read_lines,
    get_rejected_lines,
)


def _ingest_ratings(data_dir: str, release: Release) -> DataFrame:
    """Write the `ratings`, `quarantine` and `line_report` tables and return the raw input lines."""
    spark = release.spark
    lines = read_lines(spark, resolve_text_path(spark, data_dir, "rating_lines"))
    tables = release.write_all(
        {"ratings": parse_valid_ratings(lines), "quarantine": get_rejected_lines(lines)}
    )
    by_reason = union_all(tables.values()).groupBy("reject_reason")
    release.write(
        "line_report",
        by_reason.agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_finite_rating()).alias("n_usable"),
        ),
    )
    return lines


def _ingest_catalog(data_dir: str, release: Release) -> DataFrame:
    """Write the `movies` and `catalog_report` tables and return the movies."""
    spark = release.spark
    lines = read_lines(spark, resolve_text_path(spark, data_dir, "movie_lines"))
    movies = release.write("movies", parse_catalog_lines(lines))
    report = (
        movies.groupBy("movie_id")
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS n_lines",
            "coalesce(sum(count) FILTER (WHERE movie_id IS NULL), 0) AS n_unreadable_ids",
            "count_if(movie_id IS NOT NULL AND count > 1) AS n_repeated_ids",
        )
    )
    release.write("catalog_report", report)
    return movies


def load_rating_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the rating text files into a typed table, quarantining malformed lines.

    Publishes `ratings`, a `quarantine` table of rejected lines with their reasons, and a `line_report`
    that counts both. Returns every line with its parsed values or its `reject_reason`.
    """
    with publish(spark, output_dir) as release:
        return parse_rating_lines(_ingest_ratings(data_dir, release))


def load_movie_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the catalog text files into id, title and genres, one row per line.

    Publishes and returns `movies`. Also publishes a `catalog_report` that counts malformed and duplicate ids.
    """
    with publish(spark, output_dir) as release:
        return _ingest_catalog(data_dir, release)


def enrich_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each rating with its title, genres, release year, timestamp and month for analysis.

    All rows are kept; values missing from the catalog or the rating log are null. Publishes `enriched_ratings`.
    """
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    with publish(spark, output_dir) as release:
        return release.write("enriched_ratings", enrich(ratings, movies))


def split_archive(
    data_dir: str, release: Release, seed: int = 1, shares: Shares = Shares()
) -> Splits:
    """Ingest both text inputs into `release` and write an enriched three-way split of the valid ratings.

    The raw catalog may contain duplicate ids, in which case the movie's ratings appear once per catalog entry.
    """
    map_concurrently(
        release.spark,
        lambda ingest: ingest(data_dir, release),
        [_ingest_ratings, _ingest_catalog],
    )
    ratings = release.read("ratings").filter(is_finite_rating())
    movies = release.read("movies").filter("movie_id IS NOT NULL")
    catalog = movies.withColumns(
        {"released": release_year(), "listing": F.monotonically_increasing_id()}
    )
    enriched = fan_out(ratings, catalog, "movie_id", how="left")
    splits = three_way_split(enriched.drop("listing"), seed=seed, shares=shares)
    return write_splits(Splits(*map(with_time_columns, splits)), release)


def archive_to_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build enriched `train`, `test` and `validation` tables from the raw text files.

    The splits hold about 72, 18 and 10 percent of the ratings. Every user and movie in test or validation
    also appears in train. Also publishes the ingested tables and `split_sizes`. Returns the union of the splits.
    """
    with publish(spark, output_dir) as release:
        return (
            split_archive(data_dir, release)
            .labelled()
            .select("split", *RATING_COLUMNS, "title")
        )
