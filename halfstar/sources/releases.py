"""Versioned job outputs that are published atomically.

Each run writes its Parquet tables to a new numbered directory, then commits it with a marker file:

    output_dir/release-000002/train/...
    output_dir/release-000002/_PUBLISHED

Readers use the latest published release. A rerun therefore replaces all of a job's tables at once,
an interrupted run leaves the previous release in use, and no existing file is overwritten.
Only one job at a time may write to an output directory.

When `spark.halfstar.keptReleases` is set, an application deletes the older releases that it published
itself, which bounds the storage of a long-running stream. Releases from previous runs are never deleted.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar import settings
from halfstar.concurrency import map_concurrently
from halfstar.sources import files
from halfstar.sources.scratch import new_scratch_path

_PUBLISHED_MARKER = "_PUBLISHED"
# Cleanup callbacks for this application's releases, grouped by output directory and then by version, oldest first.
_cleanups_by_output: defaultdict[str, list[list[Callable[[], None]]]] = defaultdict(
    list
)


@dataclass(frozen=True)
class Release:
    """The tables written by a single job run."""

    spark: SparkSession
    output_dir: str
    number: int

    def path(self, name: str) -> str:
        """Return the path of the table `name`."""
        return f"{self.output_dir}/release-{self.number:06d}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the release contains `name`."""
        return files.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the table `name`."""
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads it back."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, dfs_by_name: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames that read them back, keyed by name."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, dfs_by_name[name]), dfs_by_name
        )
        return dict(zip(dfs_by_name, written_dfs))


def _list_all_releases(spark: SparkSession, output_dir: str) -> list[Release]:
    matches = (
        re.fullmatch(r"release-(\d+)", name)
        for name in files.list_child_names(spark, output_dir)
    )
    numbers = sorted(int(match[1]) for match in matches if match)
    return [Release(spark, output_dir, number) for number in numbers]


def iter_releases_newest_first(
    spark: SparkSession, output_dir: str
) -> Iterator[Release]:
    """Iterate over the published releases in `output_dir`, newest first, checking their markers lazily."""
    return (
        release
        for release in reversed(_list_all_releases(spark, output_dir))
        if release.has(_PUBLISHED_MARKER)
    )


def list_published_releases(spark: SparkSession, output_dir: str) -> list[Release]:
    """List all published releases in `output_dir`, oldest first."""
    return list(iter_releases_newest_first(spark, output_dir))[::-1]


def is_published(spark: SparkSession, output_dir: str) -> bool:
    """Return whether `output_dir` contains a published release."""
    return any(iter_releases_newest_first(spark, output_dir))


def get_current_release(spark: SparkSession, output_dir: str) -> Release:
    """Return the latest published release in `output_dir`."""
    release = next(iter_releases_newest_first(spark, output_dir), None)
    if release is None:
        raise FileNotFoundError(f"Nothing has been published in {output_dir}")
    return release


@contextmanager
def publish(
    spark: SparkSession, output_dir: str | None, replaces: bool = True
) -> Iterator[Release]:
    """Open the next release and commit it as the current one if the block exits without an error.

    If `output_dir` is not given, the release is written to scratch storage. An incremental release
    (`replaces=False`) only adds to its predecessors and is retained for as long as they are.
    """
    output_dir = output_dir or new_scratch_path(spark)
    existing_releases = _list_all_releases(spark, output_dir)
    release = Release(
        spark, output_dir, existing_releases[-1].number + 1 if existing_releases else 1
    )
    cleanup = files.reserve_path(spark, release.path(""))
    yield release
    files.create_marker(spark, release.path(_PUBLISHED_MARKER))
    if max_versions := settings.get_retained_releases(spark):
        cleanups_by_version = _cleanups_by_output[output_dir]
        if not existing_releases:
            cleanups_by_version.clear()
        if replaces or not cleanups_by_version:
            cleanups_by_version.append([])
        cleanups_by_version[-1].append(cleanup)
        while len(cleanups_by_version) > max_versions:
            for delete_expired in cleanups_by_version.pop(0):
                delete_expired()


def publish_once(
    spark: SparkSession, output_dir: str, write_fn: Callable[[Release], object]
) -> Release:
    """Return the current release in `output_dir`, first publishing one with `write_fn` if none exists."""
    if not is_published(spark, output_dir):
        with publish(spark, output_dir) as release:
            write_fn(release)
    return get_current_release(spark, output_dir)
