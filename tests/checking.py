"""Helpers for comparing Spark results with DuckDB reference results or expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.sources.tables import INPUT_TABLES
from quoteladder.statements import build_statement


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference SQL statement in DuckDB against a data directory."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(build_statement(name)))


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, name: str, data_dir: str | Path
) -> None:
    """Assert that columns, types and rows match the reference SQL result, ignoring order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_reference_sql(name, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(
        _to_tuples(actual), _to_tuples(expected.select(actual.column_names))
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def with_read_counter(df: DataFrame, column: str) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator counting evaluations of ``column`` across jobs."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def count_read(value):
        read_count.add(1)
        return value

    counting_udf = F.udf(count_read, df.schema[column].dataType).asNondeterministic()
    return df.withColumn(column, counting_udf(column)), read_count


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: str(field.type).removeprefix("large_") for field in table.schema
    }


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-11)
    return ours == theirs
