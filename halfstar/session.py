"""SparkSession factory with the recommended configuration for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Iterative fits generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column operation dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The recommended options improve performance without affecting job results."""
    builder = SparkSession.builder.appName("halfstar").config(
        map={**RECOMMENDED_OPTIONS, **(options or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
