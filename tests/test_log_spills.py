"""Tests that batches are appended to a partitioned log without sorting."""

from quoteladder.sources.stores import BatchLog
from tests.spilling import sorting_at_most


def test_append_partitions_batch_without_sorting(spark, tmp_path):
    batch_df = spark.range(0, 300, 1, 1).selectExpr(
        "id AS quote_id", "int(id % 3) AS round"
    )
    log = BatchLog(spark, str(tmp_path), batch_df.schema, "round")
    with sorting_at_most(spark, 50):
        assert sorted(log.append(0, batch_df).collect()) == batch_df.collect()
    assert log.partitions() == {"0", "1", "2"}


def test_append_leaves_session_conf_unchanged_during_write(
    spark, tmp_path, monkeypatch
):
    batch_df = spark.range(3).selectExpr("id AS quote_id", "int(id) AS round")
    initial_conf = spark.conf.getAll
    observed_confs = []
    original_write = type(batch_df.write).parquet

    def write_spy(*args, **kwargs):
        observed_confs.append(spark.conf.getAll)
        original_write(*args, **kwargs)

    monkeypatch.setattr(type(batch_df.write), "parquet", write_spy)
    BatchLog(spark, str(tmp_path), batch_df.schema, "round").append(0, batch_df)
    assert observed_confs == [initial_conf]
