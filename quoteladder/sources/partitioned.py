"""Write Parquet partitioned by a column, using concurrent writers to avoid a sort."""

import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Each open file buffers one row group, so these two settings bound the memory used per task.
MAX_OPEN_FILES = 32
ROW_GROUP_BYTES = 16 << 20

_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def write_partitioned(
    df: DataFrame, path: str, column: str, mode: str = "error"
) -> None:
    """Write rows to their ``column=value`` partitions in a single pass.

    By default a task keeps one file open, so it first sorts all its rows and spills them unencoded.
    Here a task only sorts its remaining rows once it reaches ``MAX_OPEN_FILES`` partition values.
    """
    session = _clone_session_with_concurrent_writers(df.sparkSession)
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        view_df = session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        writer = view_df.write.mode(mode).option("parquet.block.size", ROW_GROUP_BYTES)
        writer.parquet(path, partitionBy=column)
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _clone_session_with_concurrent_writers(spark: SparkSession) -> SparkSession:
    """Clone the session, since changing its config in place would break other threads' writes."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {
        _CONCURRENT_WRITERS_CONF: str(MAX_OPEN_FILES),
        **spark.conf.getAll,
    }.items():
        if inherited_conf.get(key) != value:
            # Application-wide configs can't be set at runtime, but already apply to the clone.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session
