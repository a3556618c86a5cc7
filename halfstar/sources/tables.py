"""Input table schemas and readers. Each table is a file or directory named `NAME.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.stars import is_finite_rating

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts_epoch")
USER_MOVIE_KEY = ("user_id", "movie_id")

_RATING_FIELDS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts_epoch BIGINT"
_MOVIE_FIELDS = "movie_id BIGINT, title STRING, genres STRING"
SCHEMAS = {
    "ratings": _RATING_FIELDS,
    "probe_ratings": _RATING_FIELDS,
    "rating_feed": f"event_id BIGINT, {_RATING_FIELDS}, received_at TIMESTAMP_LTZ",
    "movies": _MOVIE_FIELDS,
    "movie_edits": f"edit_id BIGINT, {_MOVIE_FIELDS}, edited_at TIMESTAMP_LTZ",
    "score_requests": "request_id BIGINT, user_id BIGINT, movie_id BIGINT, ts_epoch BIGINT",
    "rating_lines": "line_no BIGINT, line STRING",
    "movie_lines": "line_no BIGINT, line STRING",
}

# Input size limit per micro-batch. A larger backlog is spread over subsequent batches.
_BYTES_PER_BATCH = 8 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_valid_ratings(
    spark: SparkSession, data_dir: str, name: str = "ratings"
) -> DataFrame:
    """Read a ratings table, keeping only the rows that models can use: those with a finite rating."""
    return read_table(spark, data_dir, name).filter(is_finite_rating())


def stream_files(
    spark: SparkSession, path: str, file_format: str, schema: str
) -> DataFrame:
    """Read a file, or the files arriving in a directory, as a stream, regardless of file age."""
    parent, _, name = path.rpartition("/")
    reader = spark.readStream.format(file_format).schema(schema)
    # The file source requires a directory or a glob; the braces form a glob, so a single file works too.
    return reader.options(
        maxBytesPerTrigger=_BYTES_PER_BATCH, maxFileAge="36500d"
    ).load(f"{parent}/{{{name}}}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, in arrival order."""
    return stream_files(spark, f"{data_dir}/{name}.parquet", "parquet", SCHEMAS[name])
