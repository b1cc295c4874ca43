"""Parquet archives partitioned into ``yyyy/MM`` folders, so jobs read only the months they need."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteladder.functions.dates import parse_strict_date
from quoteladder.operators.joins import skew_join
from quoteladder.sources import folders, schemas
from quoteladder.sources.partitioned import write_partitioned
from quoteladder.sources.stores import BatchLog

QUARANTINE = "quarantine"
_MONTH_GLOB = "[0-9][0-9]"
_YEAR_GLOB = "[0-9][0-9][0-9][0-9]"


class Archive:
    """A month-partitioned table under ``root``, with a quarantine partition for undated rows."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, key: str, day: Column
    ):
        self._spark = spark
        self._root = root.rstrip("/")
        self._schema = schema
        self._key = key
        self._day = day

    @classmethod
    def of_quotes(cls, spark: SparkSession, root: str) -> "Archive":
        """Return the raw quote archive, partitioned by scrape month."""
        return cls(
            spark, root, schemas.RAW_QUOTES, "quote_id", parse_strict_date("quote_date")
        )

    @classmethod
    def of_clicks(cls, spark: SparkSession, root: str) -> "Archive":
        """Return the click log archive, partitioned by click month."""
        return cls(spark, root, schemas.CLICK_LOG, "log_id", F.to_date("clicked_at"))

    def load(self, rows: DataFrame, *, replace_months: bool = False) -> list[str]:
        """Append rows not yet archived, and return the names of the partitions the input covers.

        Loading is idempotent: existing rows are kept, so a table can be reloaded as it grows. With
        ``replace_months``, the months present in the input are overwritten instead; the quarantine
        is never overwritten. Rows are partitioned in one pass, however many months they span.
        """
        labelled = self._labelled(rows)
        staging_dir = folders.ManagedFolder(
            self._spark, f"{self._root}/incoming-{uuid.uuid4().hex}"
        )
        try:
            write_partitioned(labelled, f"{staging_dir.path}/rows", "filed_as")
            partitions = folders.glob_paths(
                self._spark, f"{staging_dir.path}/rows/filed_as=*"
            )
            return [
                self._publish(partition, rows.schema, replace_months)
                for partition in partitions
            ]
        finally:
            staging_dir.remove()

    def add(self, batch_id: str, rows: DataFrame) -> list[str]:
        """Append a whole batch without reading or deduplicating against existing rows.

        Each ``batch_id`` is written only once. Retrying after a failure writes what is missing.
        """
        labelled = self._labelled(rows)
        path = f"{self._root}/deliveries"
        BatchLog(self._spark, path, labelled.schema, "filed_as").append(
            batch_id, labelled
        )
        partitions = folders.glob_paths(
            self._spark, f"{path}/batch={batch_id}/filed_as=*"
        )
        for partition in partitions:
            for file in folders.glob_paths(self._spark, f"{partition}/*.parquet"):
                target = f"{self._root}/{_folder_name(partition)}{file.removeprefix(partition)}"
                folders.move(self._spark, file, target)
        return [_folder_name(partition) for partition in partitions]

    def read_month(self, month: date) -> DataFrame:
        """Read the monthly partition containing the given date."""
        return self._read(f"{month.year:04d}/{month.month:02d}")

    def read_year(self, year: int) -> DataFrame:
        """Read all monthly partitions of a year."""
        return self._read(f"{year:04d}/{_MONTH_GLOB}")

    def read_all(self) -> DataFrame:
        """Read all partitions, including the quarantine, with the partition name as ``folder``."""
        paths = self._paths(f"{_YEAR_GLOB}/{_MONTH_GLOB}") + self._paths(QUARANTINE)
        file = F.col("_metadata.file_path") if paths else F.lit("")
        folder = F.regexp_extract(
            file, f"/({_YEAR_GLOB}/{_MONTH_GLOB}|{QUARANTINE})/[^/]+$", 1
        )
        return self._read_paths(paths).withColumn("folder", folder)

    def _labelled(self, rows: DataFrame) -> DataFrame:
        schemas.require_schema(rows, self._schema)
        month = F.date_format(self._day, "yyyy-MM")
        return rows.withColumn("filed_as", F.coalesce(month, F.lit(QUARANTINE)))

    def _publish(
        self, partition_path: str, schema: StructType, replace_months: bool
    ) -> str:
        name = _folder_name(partition_path)
        target = f"{self._root}/{name}"
        reader = self._spark.read.schema(schema)
        if not folders.exists(self._spark, target):
            folders.move(self._spark, partition_path, target)
        elif replace_months and name != QUARANTINE:
            reader.parquet(partition_path).write.mode("overwrite").parquet(target)
        else:
            incoming_df = reader.parquet(partition_path)
            existing_df = skew_join(
                reader.parquet(target),
                incoming_df.select(self._key),
                [self._key],
                "semi",
            )
            incoming_df.exceptAll(existing_df).write.mode("append").parquet(target)
        return name

    def _paths(self, pattern: str) -> list[str]:
        if not folders.exists(self._spark, self._root):
            raise FileNotFoundError(f"there is no archive at {self._root}")
        return folders.glob_paths(self._spark, f"{self._root}/{pattern}")

    def _read(self, pattern: str) -> DataFrame:
        return self._read_paths(self._paths(pattern))

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return schemas.empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)


def quote_inventory(archive: Archive, year: int) -> DataFrame:
    """Count rows, quotes and tiers per archive partition, and flag the partitions in ``year``."""
    return (
        archive.read_all()
        .groupBy("folder")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("quote_id").alias("n_quotes"),
            F.count_if(F.isnull("tiers")).alias("n_null_ladders"),
            F.sum(F.coalesce(F.array_size("tiers"), F.lit(0))).alias("n_tiers"),
        )
        .withColumn("in_year", F.col("folder").startswith(f"{year:04d}/"))
    )


def _folder_name(partition_path: str) -> str:
    return partition_path.rpartition("=")[2].replace("-", "/")
