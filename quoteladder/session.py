"""SparkSession setup for command-line jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share many stages; with the default of 100, most would be evicted and recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to ``spark-submit``.

    The library does not depend on these settings: it works with any session that has adaptive
    query execution enabled, which is Spark's default.
    """
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**SETTINGS, **(settings or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
