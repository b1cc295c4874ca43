"""Tests that a CSV file is read in parallel, even when records cross input split boundaries."""

import pytest
from pyspark.sql import functions as F

from quoteladder.sources import sinks
from tests.building import create_df

# Synthetic edge-case strings.
SINGLE_LINE_VALUES = [None, "", " a ", '"', 'a, "b"', "cr\ronly", "cr\r", "#x", "b\\"]
SPECIAL_UNICODE_VALUES = ["\ufeffÉ", "a\uffffb"] * 20
MULTILINE_VALUES = [
    "\n",
    '"\n"',
    "cr\r\nlf",
    "first,number,last\n" * 60,
    'a\n\n"b",1,c\n',
]


@pytest.mark.parametrize("single_csv", [True, False])
@pytest.mark.parametrize(
    "texts",
    [[], SPECIAL_UNICODE_VALUES, MULTILINE_VALUES],
    ids=["plain", "marked", "broken"],
)
def test_csv_read_is_split_across_tasks(spark, tmp_path, texts, single_csv):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    rows = [
        (text, i, text) for i, text in enumerate((texts + SINGLE_LINE_VALUES * 8) * 5)
    ]
    source_df = create_df(
        session, "first string, number bigint, last string", rows
    ).repartition(2)
    export_paths = sinks.export(
        source_df, str(tmp_path / "table"), ["csv"], single_csv=single_csv
    )
    actual_df = sinks.read_export(session, export_paths["csv"], "csv", source_df.schema)
    assert actual_df.schema == source_df.schema
    actual_rows = actual_df.withColumn("task", F.spark_partition_id()).collect()
    assert [row[:3] for row in sorted(actual_rows, key=lambda row: row.number)] == rows
    assert len({row.task for row in actual_rows}) > 3
