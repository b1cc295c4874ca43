"""Column-level DataFrame operators that require no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def suffix_non_key_columns(
    df: DataFrame, keys: Sequence[str], suffix: str
) -> DataFrame:
    """Append ``_suffix`` to the name of every non-key column."""
    return df.toDF(
        *(name if name in keys else f"{name}_{suffix}" for name in df.columns)
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    After ``withColumns``, Spark inlines an expression into every filter that references its column.
    Passing the values through a single-row generator blocks this predicate pushdown.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.withColumn("_row", values).selectExpr(
        "* EXCEPT (_row)", "inline(array(_row))"
    )
