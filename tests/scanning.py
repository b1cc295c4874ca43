"""Test helper for counting the rows a job scans from a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class RowCounter:
    """Count rows read from instrumented DataFrames, including repeated scans."""

    def __init__(self, spark: SparkSession):
        self._rows = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._rows.value

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` instrumented to count its rows before any downstream filter."""
        accumulator = self._rows

        def count_row() -> bool:
            accumulator.add(1)
            return True

        return df.filter(
            F.udf(count_row, "boolean", useArrow=False).asNondeterministic()()
        )
