"""Test helper that uses small tables to detect whether a job would spill at scale."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SPILL_THRESHOLD_KEY = "spark.shuffle.spill.numElementsForceSpillThreshold"


@contextmanager
def sorting_at_most(spark: SparkSession, rows: int) -> Iterator[None]:
    """Fail if any task in the block sorts more than ``rows`` rows. Requires a local session."""
    jvm_context = spark._jsc.sc()
    spark_package = spark._jvm.org.apache.spark
    conf = spark_package.SparkEnv.get().conf()
    listener = spark_package.SpillListener()
    jvm_context.listenerBus().waitUntilEmpty()
    jvm_context.addSparkListener(listener)
    conf.set(_SPILL_THRESHOLD_KEY, str(rows))
    try:
        yield
        jvm_context.listenerBus().waitUntilEmpty()
        assert listener.numSpilledStages() == 0, f"a task sorted over {rows} rows"
    finally:
        conf.remove(_SPILL_THRESHOLD_KEY)
        jvm_context.removeSparkListener(listener)
