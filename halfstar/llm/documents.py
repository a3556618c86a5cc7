"""Helpers for reading the corpus tables and joining results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read all columns of the `documents`, `labels`, `benchmark` or `embeddings` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_key() -> Column:
    """Return a 64-bit hash of the text for use as a join key, so that exact duplicates are processed only once."""
    return F.xxhash64("text").alias("text_key")


def document_key(text_hash: Column) -> Column:
    """Return the composite key that identifies documents and sorts them by id (nulls last), then by text key.

    The struct is never null, and Spark treats null fields as equal, so it needs no null-safe join.
    """
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", text_hash.alias("text_key")
    ).alias("document")


def nest_rows(docs: DataFrame) -> DataFrame:
    """Return the `document` key and a `row` struct of all input columns, which avoids column name collisions."""
    return docs.select(document_key(text_key()), F.struct("*").alias("row"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo `n_folds`, equals `fold`. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
