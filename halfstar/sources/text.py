"""Readers and parsers for '::'-delimited rating logs and movie catalogs.

    user::movie::rating::seconds
    movie::title::genres

The format has no header and no quoting. Lines are read as text and split with column expressions, because
the CSV reader would interpret quotes, drop blank lines and not report why a line is malformed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources import files
from halfstar.sources.releases import Release, publish_once
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import read_table, stream_files

SEPARATOR = "::"
LINE_SCHEMA = "line STRING"

_ID_PATTERN = "[0-9]{1,18}"
_MISSING_VALUE_PATTERN = "|NA"
# The fields of a rating line, in order, as (name, data type, validation regex).
_RATING_FIELDS = (
    ("user_id", "bigint", _ID_PATTERN),
    ("movie_id", "bigint", _ID_PATTERN),
    ("rating", "double", rf"-?[0-9]+(?:\.[0-9]+)?|{_MISSING_VALUE_PATTERN}"),
    ("ts_epoch", "bigint", f"[0-9]{{1,10}}|{_MISSING_VALUE_PATTERN}"),
)
_ARCHIVE_FILE_NAMES = {"rating_lines": "ratings.dat", "movie_lines": "movies.dat"}


def resolve_text_path(
    spark: SparkSession, data_dir: str, name: str, unpack_dir: str | None = None
) -> str:
    """Return the path of the text input `name`.

    Look for `NAME.txt`, then for the file's standard name in a rating archive; either may be a file or a directory.
    If neither exists, unpack the text from the table `NAME.parquet`, which has one row per line. The text is
    written to scratch storage by default. If `unpack_dir` is given, it is written there only once, so that a
    restarted stream sees the same files.
    """
    for path in (f"{data_dir}/{name}.txt", f"{data_dir}/{_ARCHIVE_FILE_NAMES[name]}"):
        if files.exists(spark, path):
            return path

    def unpack(release: Release) -> None:
        read_table(spark, data_dir, name).select("line").write.text(release.path(name))

    return publish_once(spark, unpack_dir or new_scratch_path(spark), unpack).path(name)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files at `path` as one row per line, including blank lines."""
    return spark.read.schema(LINE_SCHEMA).text(path)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of the UTF-8 files arriving at `path`."""
    return stream_files(spark, path, "text", LINE_SCHEMA)


def _matches_fully(text_col: Column, pattern: str) -> Column:
    return text_col.rlike(rf"\A(?:{pattern})\z")


def _is_rating_line() -> Column:
    return _matches_fully(
        F.col("line"),
        SEPARATOR.join(f" *+(?:{pattern}) *+" for _, _, pattern in _RATING_FIELDS),
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("fields", F.split("line", SEPARATOR))


def _get_field(index: int) -> Column:
    return F.trim(F.get("fields", index))


def _typed_field_columns() -> dict[str, Column]:
    return {
        name: _get_field(index).try_cast(dtype)
        for index, (name, dtype, _) in enumerate(_RATING_FIELDS)
    }


def _reject_reason() -> Column:
    reason = F.when(F.size("fields") != len(_RATING_FIELDS), "field_count")
    for index, (name, _, pattern) in enumerate(_RATING_FIELDS):
        reason = reason.when(~_matches_fully(_get_field(index), pattern), name)
    return reason


def parse_valid_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse each well-formed `line` into four typed columns.

    Spaces around a field are trimmed, and an empty or 'NA' rating or timestamp is parsed as null.
    """
    typed_cols = (col.alias(name) for name, col in _typed_field_columns().items())
    return _with_fields(lines_df.filter(_is_rating_line())).select(*typed_cols)


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return each malformed `line` with its `reject_reason`: 'field_count' or the first invalid field's name."""
    return _with_fields(lines_df.filter(~_is_rating_line())).select(
        "line", _reject_reason().alias("reject_reason")
    )


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Return every `line` with either its four parsed values or its `reject_reason`; the other columns are null."""
    validated_df = _with_fields(lines_df).withColumn(
        "reject_reason", F.when(~_is_rating_line(), _reject_reason())
    )
    typed_cols = (
        F.when(F.col("reject_reason").isNull(), col).alias(name)
        for name, col in _typed_field_columns().items()
    )
    return validated_df.select("line", *typed_cols, "reject_reason")


def parse_catalog_lines(lines_df: DataFrame) -> DataFrame:
    """Split each `line` on its first two separators into `movie_id`, `title` and `genres`.

    No line is rejected: an invalid ID becomes null, missing fields become empty strings, and extra
    separators remain in `genres`.
    """
    fields = F.split("line", SEPARATOR, 3)
    raw_id = F.trim(F.get(fields, 0))
    return lines_df.select(
        F.when(_matches_fully(raw_id, _ID_PATTERN), raw_id.try_cast("bigint")).alias(
            "movie_id"
        ),
        F.coalesce(F.get(fields, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(fields, 2), F.lit("")).alias("genres"),
    )
