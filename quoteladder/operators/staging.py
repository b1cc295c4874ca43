"""Staging of intermediate results as Parquet tables in the cluster's shared checkpoint folder.

A staged table is computed once, survives executor loss, truncates the lineage of iterative jobs
and gives Spark accurate size statistics for deciding whether to broadcast it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quoteladder.sources.folders import ManagedFolder

_scratch_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_staged_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def stage(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a scratch table and return a DataFrame that reads it."""
    folder = _create_folder(df.sparkSession, "stage")
    df.write.parquet(path := f"{folder.path}/rows")
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _staged_folders[staged_df] = folder
    return staged_df


def drop_staged(*staged_dfs: DataFrame) -> None:
    """Delete the tables backing DataFrames returned by ``stage``. They must no longer be in use."""
    for df in staged_dfs:
        _staged_folders.pop(df).remove()


def stage_measured(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage the DataFrame and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return stage(df.observe(observation, *metric_cols)), observation.get


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage the DataFrame and count its rows in the same pass."""
    staged_df, metrics = stage_measured(df, rows=F.count("*"))
    return staged_df, metrics["rows"]


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder scoped to the active ``scratch_scope``, or else to the application."""
    return _create_folder(spark, purpose).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    Streaming jobs and repeated loads would otherwise accumulate them. DataFrames staged inside the
    block can't be used after it exits.
    """
    folders: list[ManagedFolder] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def _create_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    folder = ManagedFolder(
        spark, f"{_get_scratch_root(spark)}/quoteladder-{purpose}-{uuid.uuid4().hex}"
    )
    if (scope_folders := _scratch_folders.get()) is not None:
        scope_folders.append(folder)
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"
