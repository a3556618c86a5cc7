"""A merge-on-read table that supports batch upserts and keeps the latest value for each key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.lookup import Dimension, attach
from halfstar.operators.reshape import union_all
from halfstar.sources import files
from halfstar.sources.releases import is_published, iter_releases_newest_first, publish

_MAX_CHANGE_SETS = 32
_PART_BYTES = 128 * 2**20


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, holding the maximum value seen for each non-key column. Keys must not be null.

    For last-write-wins semantics, make a column a struct whose first field is its version. Taking the
    maximum makes merges idempotent and independent of batch order.

    The cost of a merge is proportional to the batch size. Each merge publishes `changes`, which are applied
    to the latest `base` at read time. When the change sets become too numerous or larger than the base, they
    are compacted into a new base. A large base is hash-partitioned on the first key column, so that lookups
    of a few keys can prune partitions.
    """

    spark: SparkSession
    folder: str
    keys: tuple[str, ...]

    def exists(self) -> bool:
        """Return whether any batch has been merged yet."""
        return is_published(self.spark, self.folder)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch into the table. The first batch defines the schema; later batches may omit columns."""
        if self.exists():
            with publish(self.spark, self.folder, replaces=False) as release:
                release.write(
                    "changes",
                    union_all(
                        [self._without_rows(self._layers()[0]), self._greatest(batch)]
                    ),
                )
        else:
            with publish(self.spark, self.folder) as release:
                release.write("base", self._greatest(batch))

        base_path, change_paths = self._layers()
        base_bytes = self._bytes(base_path)
        is_partitioned = bool(self._parts(base_path))
        exceeds_size_limit = self._bytes(*change_paths) > base_bytes or (
            base_bytes >= _PART_BYTES and not is_partitioned
        )
        if exceeds_size_limit or len(change_paths) >= _MAX_CHANGE_SETS:
            self.compact()

    def compact(self) -> None:
        """Compact the base and its change sets into a new base. Earlier releases are no longer read afterwards."""
        base_path, change_paths = self._layers()
        n_partitions = (
            1 << (self._bytes(base_path, *change_paths) // _PART_BYTES).bit_length()
        )
        df = self.read()
        with publish(self.spark, self.folder) as release:
            if n_partitions == 1:
                release.write("base", df)
            else:
                partitioned_df = df.withColumn("_part", self._part(n_partitions)).hint(
                    "rebalance", "_part"
                )
                partitioned_df.write.partitionBy("_part").parquet(release.path("base"))

    def read(self, only: Dimension | None = None) -> DataFrame:
        """Read the table as of the last completed merge, optionally filtered to the leading key values in `only`."""
        base_path, change_paths = self._layers()
        empty_df = self._without_rows(base_path)
        paths, partitions = [base_path], self._parts(base_path)
        if only and partitions:
            required_partitions = (
                only.frame.select(self._part(1 << max(partitions).bit_length() - 1))
                .distinct()
                .collect()
            )
            paths = [
                f"{base_path}/_part={partition}"
                for (partition,) in required_partitions
                if partition in partitions
            ]

        def scan(*paths: str) -> DataFrame:
            df = (
                self.spark.read.schema(empty_df.schema)
                .parquet(*paths)
                .select(*empty_df.columns)
            )
            return attach(df, only, how="inner") if only else df

        if not change_paths:
            return scan(*paths)
        joined = (
            scan(*paths)
            .alias("old")
            .join(
                self._greatest(scan(*change_paths)).alias("new"),
                list(self.keys),
                "full",
            )
        )
        values = (
            F.greatest(f"old.{name}", f"new.{name}").alias(name)
            for name in empty_df.drop(*self.keys).columns
        )
        return joined.select(*self.keys, *values)

    def _part(self, n_partitions: int) -> Column:
        """Return the partition id. Ids start at `n_partitions`, a power of two, so any id implies the count."""
        return n_partitions + F.pmod(F.xxhash64(self.keys[0]), F.lit(n_partitions))

    def _parts(self, base_path: str) -> set[int]:
        return {
            int(name.partition("=")[2])
            for name in files.list_child_names(self.spark, base_path)
            if "=" in name
        }

    def _without_rows(self, base_path: str) -> DataFrame:
        partitions = self._parts(base_path)
        return self.spark.read.parquet(
            f"{base_path}/_part={min(partitions)}" if partitions else base_path
        ).limit(0)

    def _bytes(self, *paths: str) -> int:
        return sum(files.get_total_bytes(self.spark, path) for path in paths)

    def _layers(self) -> tuple[str, list[str]]:
        """Return the path of the latest base and the paths of the change sets published since."""
        change_paths = []
        for release in iter_releases_newest_first(self.spark, self.folder):
            if release.has("base"):
                return release.path("base"), change_paths
            change_paths.append(release.path("changes"))
        raise FileNotFoundError(f"Nothing has been merged into {self.folder}")

    def _greatest(self, df: DataFrame) -> DataFrame:
        values = [
            F.max(column).alias(column)
            for column in df.columns
            if column not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*values)
