"""Backfill a streaming job from stored tables, replaying rows in their original arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteladder.operators.concurrency import run_concurrently
from quoteladder.operators.staging import create_scratch_folder
from quoteladder.sources import folders
from quoteladder.sources.partitioned import write_partitioned
from quoteladder.sources.tables import read_table
from quoteladder.streaming.jobs import StreamJob, read_file_stream

_ARRIVAL_TIME_COLUMNS = {
    "raw_quotes": "loaded_at",
    "click_log": "loaded_at",
    "price_requests": "requested_at",
}


def replay(
    spark: SparkSession, job: StreamJob, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a data folder through the job in batches of equal date ranges, and return its result.

    The job stops after processing each batch, so it resumes from its checkpoint each time.
    """
    staging_dir = create_scratch_folder(spark, "pending")
    source_dir = create_scratch_folder(spark, "inbox")

    def write_batches(name: str) -> None:
        table = read_table(spark, data_dir, name)
        day = F.unix_date(F.to_date(_ARRIVAL_TIME_COLUMNS[name]))
        first_day, last_day = (
            value or 0 for value in table.agg(F.min(day), F.max(day)).first()
        )
        batch_id = F.floor((day - first_day) * num_batches / (last_day - first_day + 1))
        write_partitioned(
            table.withColumn("batch", batch_id), f"{staging_dir}/{name}", "batch"
        )

    run_concurrently(spark, *(partial(write_batches, name) for name in job.inputs))
    for name in job.inputs:
        folders.create(spark, f"{source_dir}/{name}")
    streams = [
        read_file_stream(spark, f"{source_dir}/{name}", name) for name in job.inputs
    ]
    for batch_id in range(num_batches):
        for name in job.inputs:
            if folders.exists(
                spark, batch_dir := f"{staging_dir}/{name}/batch={batch_id}"
            ):
                folders.move(spark, batch_dir, f"{source_dir}/{name}/batch-{batch_id}")
        job.start(*streams).awaitTermination()
    return job.read()
