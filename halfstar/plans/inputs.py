"""Shared helpers for reading and preparing job inputs."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.enrich import release_years, with_year_and_month
from halfstar.sources.tables import read_valid_ratings, read_table


def read_train_and_probe(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the training and probe (holdout) sets, keeping only finite ratings."""
    return read_valid_ratings(spark, data_dir), read_valid_ratings(
        spark, data_dir, "probe_ratings"
    )


def with_effect_terms(
    spark: SparkSession, data_dir: str, *frames: DataFrame
) -> list[DataFrame]:
    """Add the release year and month columns required by the four-effect models to each DataFrame."""
    years = release_years(read_table(spark, data_dir, "movies"))
    return [with_year_and_month(df, years) for df in frames]
