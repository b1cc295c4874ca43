"""Test data builders. All names, numbers and URLs are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quoteladder.sources.tables import INPUT_TABLES

Row = dict[str, Any]
Tier = tuple[int | None, float | None] | None


def make_price_tiers(*tiers: Tier) -> list[Row | None]:
    """Build price tiers from (quantity, price) pairs."""
    return [tier and {"quantity": tier[0], "price": tier[1]} for tier in tiers]


def make_quote(quote_id: int, price: float | None = 1.0, **overrides: Any) -> Row:
    """Build a raw quote whose default values pass all validation checks."""
    return {
        "quote_id": quote_id,
        "loaded_at": datetime(2024, 5, 20, 12),
        "quote_date": "2024-05-20",
        "part_no": "AB-1",
        "quoted_part_no": "AB-1",
        "manufacturer": "Acme",
        "distributor": "Alpha",
        "stock_indicator": "Americas",
        "min_quantity": 1,
        "package_multiple": 1,
        "stock": 500,
        "buy_url": "https://shop.example/1",
        "tiers": make_price_tiers((1, price)),
        **overrides,
    }


def make_click(log_id: int, **overrides: Any) -> Row:
    """Build a click log row for the default website and month."""
    return {
        "log_id": log_id,
        "clicked_at": datetime(2024, 5, 20, 12),
        "loaded_at": datetime(2024, 5, 20, 14),
        "website": "site_a",
        "part_no": "AB-1",
        "manufacturer": "Acme",
        "part_class": "Passives",
        "part_category": "Resistors",
        "n_clicks": 1,
        **overrides,
    }


def make_price_request(request_id: int, quantity: int | None, **overrides: Any) -> Row:
    """Build a price request for the same part as the default quote."""
    return {
        "request_id": request_id,
        "list_id": 1,
        "requested_at": datetime(2024, 5, 15, 9),
        "part_no": "AB-1",
        "manufacturer": None,
        "quantity": quantity,
        **overrides,
    }


def table(spark: SparkSession, name: str, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), INPUT_TABLES[name])


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from tuples and a DDL schema."""
    schema = spark.createDataFrame([], schema_ddl).schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_parquet_file(path: Path, name: str, rows: Iterable[Row]) -> None:
    """Write rows to a Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def write_tables(data_dir: Path, **tables: Iterable[Row]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for name in INPUT_TABLES:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def _to_arrow_table(name: str, rows: Iterable[Row]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))
