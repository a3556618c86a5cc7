"""Streaming ingestion of rating text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.times import epoch_to_local_date
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.text import (
    parse_valid_ratings,
    resolve_text_path,
    get_rejected_lines,
    stream_lines,
)
from halfstar.streaming.sinks import append_to_table, read_appended, run_streams


def stream_rating_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest rating text files as they arrive, processing each line exactly once across restarts.

    Valid lines are appended to the `ratings` table, which is returned. Malformed lines go to `quarantine`.
    """
    output_dir = output_dir or new_scratch_path(spark)
    input_path = resolve_text_path(
        spark, data_dir, "rating_lines", unpack_dir=f"{output_dir}/unpacked"
    )
    lines_df = stream_lines(spark, input_path)
    valid_df = parse_valid_ratings(lines_df).withColumn(
        "rating_year", F.year(epoch_to_local_date())
    )
    writers = append_to_table(valid_df, output_dir, "ratings"), append_to_table(
        get_rejected_lines(lines_df), output_dir, "quarantine"
    )
    run_streams(spark, *writers, every=every)
    return read_appended(spark, output_dir, "ratings", valid_df.schema)
