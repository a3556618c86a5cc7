"""Streaming sinks and a query runner. Every sink produces the same table after a restart."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from halfstar import settings
from halfstar.operators.lookup import Dimension, attach
from halfstar.operators.upsert import UpsertTable
from halfstar.sources import files
from halfstar.sources.releases import (
    Release,
    get_current_release,
    is_published,
    publish,
    list_published_releases,
)
from halfstar.sources.scratch import materialize, scratch_scope

# Duplicate and late events can arrive at any time, so state is never evicted and must be stored off-heap.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]
ReleaseWriter = Callable[[DataFrame, Release], None]


def _create_stream_writer(
    stream_df: DataFrame, output_dir: str, name: str, output_mode: str
) -> DataStreamWriter:
    return stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/_checkpoints/{name}"
    )


def _with_scratch_cleanup(handler: BatchHandler) -> BatchHandler:
    """Wrap `handler` to drop its intermediate tables after each micro-batch, since a stream may run for months."""

    def handle_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return handle_in_scope


def append_to_table(
    stream_df: DataFrame, output_dir: str, name: str
) -> DataStreamWriter:
    """Append each row exactly once to the Parquet table `name`. Read it back with `read_appended`."""
    return (
        _create_stream_writer(stream_df, output_dir, name, "append")
        .format("parquet")
        .option("path", f"{output_dir}/{name}")
    )


def read_appended(
    spark: SparkSession, output_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Return the rows of all committed micro-batches, or an empty DataFrame if there are none yet."""
    path = f"{output_dir}/{name}"
    return spark.read.schema(schema).parquet(
        *([path] if files.exists(spark, path) else [])
    )


def foreach_update_batch(
    aggregates_df: DataFrame, output_dir: str, name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Call `handler` with each micro-batch's updated groups and its batch ID."""
    return _create_stream_writer(
        aggregates_df, output_dir, name, "update"
    ).foreachBatch(_with_scratch_cleanup(handler))


def _publish_batch_once(
    batch_df: DataFrame,
    batch_id: int,
    output_dir: str,
    write_release: ReleaseWriter,
    replaces: bool,
) -> None:
    spark = batch_df.sparkSession
    marker = f"_BATCH_{batch_id}"
    if not (
        is_published(spark, output_dir)
        and get_current_release(spark, output_dir).has(marker)
    ):
        with publish(spark, output_dir, replaces) as release:
            write_release(batch_df, release)
            files.create_marker(spark, release.path(marker))


def publish_batches(
    stream_df: DataFrame,
    output_dir: str,
    write_release: ReleaseWriter,
    replaces: bool = True,
) -> DataStreamWriter:
    """Publish each micro-batch as a new release in `output_dir`, exactly once even after a crash.

    `write_release` receives a materialized batch, so it can detect the batch's hot keys before any lookup join.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch even if it is already published, so that Spark rebuilds its state.
        _publish_batch_once(
            materialize(batch_df), batch_id, output_dir, write_release, replaces
        )

    return _create_stream_writer(
        stream_df, output_dir, "releases", "append"
    ).foreachBatch(_with_scratch_cleanup(process_batch))


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table `name`, stored as one release per micro-batch in `output_dir`."""

    spark: SparkSession
    output_dir: str
    name: str
    schema: str

    def fed_by(
        self, stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        """Apply `transform` to each micro-batch and append the result."""

        def append_batch(batch_df: DataFrame, release: Release) -> None:
            release.write(self.name, transform(batch_df))

        return publish_batches(stream_df, self.output_dir, append_batch, replaces=False)

    def fed_by_matches(
        self,
        stream_df: DataFrame,
        keys: Sequence[str],
        find_matches: Callable[[DataFrame, DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataStreamWriter:
        """Call `find_matches` with each micro-batch's new rows and all earlier rows, then `transform` and append.

        Input rows are deduplicated on `keys` across batches and stored alongside this table as `arrivals`.
        """
        arrivals = AppendOnlyTable(
            self.spark,
            self.output_dir,
            "arrivals",
            stream_df.schema.toNullable().toDDL(),
        )

        def append_batch(batch_df: DataFrame, release: Release) -> None:
            history_df = arrivals.read()
            batch_dim = Dimension.store(batch_df.dropDuplicates(list(keys)), *keys)
            duplicate_keys_df = attach(
                history_df.select(*keys), batch_dim.select(), how="inner"
            )
            new_df = release.write(
                arrivals.name,
                attach(
                    batch_dim.frame,
                    Dimension.store(duplicate_keys_df, *keys),
                    how="anti",
                ),
            )
            release.write(
                self.name, transform(materialize(find_matches(new_df, history_df)))
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            _publish_batch_once(
                batch_df, batch_id, self.output_dir, append_batch, replaces=False
            )

        return _create_stream_writer(
            stream_df, self.output_dir, "releases", "append"
        ).foreachBatch(_with_scratch_cleanup(process_batch))

    def read(self) -> DataFrame:
        """Return the rows of all committed micro-batches, or an empty DataFrame if there are none yet."""
        paths = (
            release.path(self.name)
            for release in list_published_releases(self.spark, self.output_dir)
        )
        return self.spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class KeyedTable:
    """A streaming upsert table in which each key holds the values from the last micro-batch that updated it.

    Writes are idempotent, and their size is proportional to the number of changed rows.
    """

    spark: SparkSession
    folder: str
    keys: tuple[str, ...]

    def update(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed rows, using `batch_id` as their version."""
        version = F.lit(batch_id).cast("bigint").alias("batch_id")
        latest = F.struct(version, *changes_df.drop(*self.keys).columns).alias("latest")
        self._stored.merge(changes_df.select(*self.keys, latest))

    def read(self) -> DataFrame:
        """Return the latest values for each key."""
        return self._stored.read().select(*self.keys, "latest.*").drop("batch_id")

    @property
    def _stored(self) -> UpsertTable:
        return UpsertTable(self.spark, self.folder, self.keys)


def run_streams(
    spark: SparkSession, *writers: DataStreamWriter, every: str | None = None
) -> None:
    """Start the streaming queries, process all available data and return.

    With a trigger interval such as `every="1 minute"`, keep running until any query stops or fails.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    queries = []
    try:
        with settings.with_default_options(spark, STATE_STORE_OPTIONS):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        should_stop = all if every is None else any
        while not should_stop([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
