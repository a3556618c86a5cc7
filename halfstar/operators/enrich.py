"""Enrich ratings with movie catalog attributes and time-derived columns."""

from pyspark.sql import Column, DataFrame

from halfstar.functions.stars import nan_to_null
from halfstar.functions.times import epoch_to_timestamp, month_name
from halfstar.functions.titles import release_year
from halfstar.operators.lookup import Dimension, attach
from halfstar.sources.scratch import materialize


def with_catalog_columns(
    rows: DataFrame, movies: DataFrame, *columns: Column | str
) -> DataFrame:
    """Left join `columns` from `movies`, computed once per movie. Unmatched rows get nulls."""
    return attach(
        rows, Dimension.measure(movies.select("movie_id", *columns), "movie_id")
    )


def with_title_and_genres(report: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `title` and `genres` to a small report, using a semi join to filter the catalog as it is scanned."""
    report = materialize(report)
    return report.join(movies.join(report, "movie_id", "left_semi"), "movie_id", "left")


def release_years(movies: DataFrame, year_expr: Column | None = None) -> Dimension:
    """Return each movie's `released` year, parsed from its title by `year_expr` (default: `release_year`)."""
    year_expr = release_year() if year_expr is None else year_expr
    return Dimension.measure(
        movies.select("movie_id", year_expr.alias("released")), "movie_id"
    )


def with_year_and_month(rows: DataFrame, years: Dimension) -> DataFrame:
    """Add the two calendar terms of the effect models: `released` and the UTC `month` name."""
    return attach(rows, years).withColumn("month", month_name())


def with_time_columns(rows: DataFrame) -> DataFrame:
    """Add the `rated_at` timestamp and its UTC `month`, and convert NaN ratings to null."""
    return rows.withColumns(
        {
            "rating": nan_to_null(),
            "rated_at": epoch_to_timestamp(),
            "month": month_name(),
        }
    )


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build the analysis table: each rating with its `title`, `genres`, `released`, `rated_at` and `month`."""
    return with_time_columns(
        with_catalog_columns(
            ratings, movies, "title", "genres", release_year().alias("released")
        )
    )
