"""SparkSession setup with configuration tuned for the playlens jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Splits skewed join partitions even if that introduces an extra shuffle downstream.
SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    SKEW_JOIN_CONF: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, stages are short and fixed overhead dominates. Use small memory pages, a non-concurrent
# garbage collector, and caches large enough to reuse compiled code across jobs.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def get_session(
    cores: int | None = None,
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, in local mode if ``cores`` is given and otherwise on the ``spark-submit`` master."""
    conf = dict(SETTINGS)
    if cores is not None:
        conf |= LOCAL_SETTINGS | {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
        }
    return (
        SparkSession.builder.appName("playlens")
        .config(map=conf | dict(settings or {}))
        .getOrCreate()
    )


def enable_skew_join_optimization(spark: SparkSession) -> SparkSession:
    """Force skew join optimization on an externally created session, unless the option is already set."""
    if spark.conf.get(SKEW_JOIN_CONF, None) is None:
        spark.conf.set(SKEW_JOIN_CONF, "true")
    return spark
