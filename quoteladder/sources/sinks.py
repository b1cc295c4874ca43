"""Write result tables for downstream tools and read them back losslessly."""

import logging
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteladder.sources import csv_files, folders
from quoteladder.sources.schemas import empty_table

_log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv", "avro")

# Overwriting a table removes this marker first and writes it last.
_SUCCESS_MARKER = "_SUCCESS"

# Spark 4 ships this class with its core; only the short name needs the external Avro module.
_AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    _write_success_marker(df.sparkSession, path)
    _log.info("stored %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, column: str, values: Sequence[int]
) -> None:
    """Overwrite the given partitions of a Parquet table, leaving the others unchanged.

    Dynamic partition overwrite skips partitions that receive no rows, so those are cleared here.
    """
    observation = Observation()
    observed = df.observe(observation, F.collect_set(column).alias("written"))
    writer = observed.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, partitionBy=column)
    for value in set(values) - set(observation.get["written"]):
        if folders.exists(df.sparkSession, stale_path := f"{path}/{column}={value}"):
            store(df.drop(column).limit(0), stale_path)
    _write_success_marker(df.sparkSession, path)


def read_committed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, raising ``OSError`` if a failed write left it incomplete."""
    _require_success_marker(spark, path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like ``read_committed``, but return an empty DataFrame if the path does not exist."""
    if not folders.exists(spark, path):
        return empty_table(spark, schema)
    return read_committed(spark, path, schema)


def export(
    df: DataFrame, path: str, formats: Sequence[str], *, single_csv: bool = True
) -> dict[str, str]:
    """Overwrite the table in each format and return the output paths keyed by format.

    Parquet or Avro goes to ``path``, and CSV to ``path`` plus '_csv'. The table is computed only
    once: CSV is copied from the other format if there is one. CSV defaults to a single file, as
    plotting tools expect; pass ``single_csv=False`` if the table is too large for one task.
    """
    if not formats or set(formats) - set(FORMATS):
        raise ValueError(f"formats must be among {FORMATS}, not {formats!r}")
    if {"parquet", "avro"} <= set(formats):
        raise ValueError("Parquet and Avro can't share one path")
    output_paths = {}
    if "parquet" in formats:
        df, output_paths["parquet"] = store(df, path), path
    if "avro" in formats:
        df, output_paths["avro"] = _write_avro(df, path), path
    if "csv" in formats:
        output_paths["csv"] = csv_path(path)
        # Unlike coalesce(1), repartition(1) preserves upstream parallelism.
        csv_df = df.repartition(1) if single_csv else df
        csv_df.write.mode("overwrite").options(**csv_files.DIALECT).csv(
            output_paths["csv"]
        )
        _write_success_marker(df.sparkSession, output_paths["csv"])
    _log.info("exported %s", output_paths)
    return output_paths


def csv_path(path: str) -> str:
    """Return the CSV export directory for a table path."""
    return f"{path.rstrip('/')}_csv"


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read a table from one of the paths that ``export`` returned."""
    _require_success_marker(spark, path)
    if file_format == "csv":
        return csv_files.read_csv(spark, path, schema)
    reader = spark.read.schema(schema)
    return reader.format(_AVRO_FORMAT if file_format == "avro" else file_format).load(
        path
    )


def _write_avro(df: DataFrame, path: str) -> DataFrame:
    try:
        df.write.mode("overwrite").format(_AVRO_FORMAT).option(
            "compression", "snappy"
        ).save(path)
    except PySparkException as error:
        if "Failed to find" in str(error):
            raise RuntimeError("this Spark installation can't write Avro") from error
        raise
    _write_success_marker(df.sparkSession, path)
    return read_export(df.sparkSession, path, "avro", df.schema)


def _write_success_marker(spark: SparkSession, path: str) -> None:
    """Write the success marker if missing, as Spark omits it with some configs and write modes."""
    if not folders.exists(spark, marker := f"{path}/{_SUCCESS_MARKER}"):
        folders.touch(spark, marker)


def _require_success_marker(spark: SparkSession, path: str) -> None:
    if not folders.exists(spark, f"{path}/{_SUCCESS_MARKER}") and folders.is_folder(
        spark, path
    ):
        raise OSError(
            f"{path} has no {_SUCCESS_MARKER} marker; run the job that writes it again"
        )
