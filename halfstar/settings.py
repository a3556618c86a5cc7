"""Tuning limits, read from the session config so they can be set per cluster like any Spark option.

They control how work is partitioned and how long outputs are retained. They never affect results.
"""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.halfstar.broadcastBytes"
GROUP_ROWS = "spark.halfstar.groupRows"
RETAINED_RELEASES = "spark.halfstar.keptReleases"

# For small rows sent to Python. With any lower limit, Spark checks the batch size after every row, which is slow.
UNLIMITED_ARROW_BATCH_OPTIONS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}

_option_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_option_ref_counts_lock = threading.Lock()


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured in-memory size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def group_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(GROUP_ROWS, "250000"))


def get_retained_releases(spark: SparkSession) -> int:
    """Return how many of its own published versions an application retains per output; 0 retains all."""
    return int(spark.conf.get(RETAINED_RELEASES, "0"))


@contextmanager
def with_default_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given Spark options, skipping any that the session already sets.

    Blocks may overlap across threads. Options are reference counted and stay set until the last block using them exits.
    """
    with _option_ref_counts_lock:
        applied_keys = [
            key
            for key in options
            if _option_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            if not _option_ref_counts[spark, key]:
                spark.conf.set(key, options[key])
            _option_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _option_ref_counts_lock:
            for key in applied_keys:
                _option_ref_counts[spark, key] -= 1
                if not _option_ref_counts[spark, key]:
                    del _option_ref_counts[spark, key]
                    spark.conf.unset(key)
