"""Shared streaming infrastructure: file source, query startup and exactly-once batch processing."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quoteladder.operators.staging import scratch_scope
from quoteladder.sources.tables import INPUT_TABLES

_log = logging.getLogger(__name__)


def read_file_stream(
    spark: SparkSession, source_dir: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files from ``source_dir`` and its subdirectories."""
    reader = spark.readStream.schema(INPUT_TABLES[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint under one folder.

    On restart, Spark replays the unfinished batch with the same batch ID and rows. Writes must be
    idempotent, so that a retry doesn't change anything the first attempt committed.
    """

    # Names of the input tables, in the order their streams are passed to ``start``.
    inputs: tuple[str, ...] = ("raw_quotes",)

    def __init__(self, path: str):
        self._name = f"{type(self).__name__} at {path}"
        self._checkpoint = f"{path}/checkpoint"

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger every ``interval``, e.g. '5 minutes'; if omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.prepare(*streams).writeStream.queryName(self._name)
        writer = writer.option("checkpointLocation", self._checkpoint).trigger(
            **trigger
        )
        return writer.foreachBatch(self._process_in_scope).start()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def process(self, rows: DataFrame, batch: int) -> None:
        """Merge one micro-batch of prepared rows into the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result for all completed batches."""

    def _process_in_scope(self, rows: DataFrame, batch: int) -> None:
        with scratch_scope():
            self.process(rows, batch)
        _log.info("%s finished batch %d", self._name, batch)
