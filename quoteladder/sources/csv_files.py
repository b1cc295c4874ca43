"""Parallel reader for exported CSV files, with support for multiline records."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quoteladder.operators.joins import skew_join

# RFC 4180 quoting with no whitespace trimming. Null is an empty field; an empty string is "".
DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quote characters come in pairs, so a line with an odd count starts or ends a multiline record.
_TOGGLES_QUOTING_SQL = (
    """(octet_length(value) - octet_length(replace(value, '"', ''))) % 2"""
)

# In line-by-line parsing, a BOM is dropped at the start of a task and U+FFFF ends the record.
_BYTE_ORDER_MARK, _LINE_END = "\ufeff", "\uffff"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``DIALECT`` CSV files in parallel splits; Spark's ``multiLine`` uses one task per file.

    The files are scanned eagerly to check for multiline records.
    """
    # Spark would also read "" as null unless nullValue is a sentinel that never occurs in the data.
    options = {**DIALECT, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    lines = spark.read.text(path, lineSep=DIALECT["lineSep"]).selectExpr(
        *("value", f"{_TOGGLES_QUOTING_SQL} AS border"),
        *("_metadata.file_path AS file", "_metadata.file_block_start AS block"),
    )
    if not lines.filter(
        (lines.border == 1) | lines.value.startswith(_BYTE_ORDER_MARK)
    ).count():
        return spark.read.schema(schema).options(**options).csv(path)
    return _parse_records(_assemble_records(lines), schema, options)


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into records using a running count of quote toggles, dropping headers."""
    by_block = lines.groupBy("file", "block").agg(F.sum("border").alias("borders"))
    prior_toggles = F.sum("borders").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("borders")
    blocks = by_block.select("file", "block", prior_toggles.alias("earlier"))

    block_window = Window.partitionBy("block", "file").orderBy("line")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    numbered = (
        lines.withColumn("line", F.monotonically_increasing_id())
        .repartition(2 * lines.rdd.getNumPartitions(), "block", "file")
        .withColumns(
            {
                "place": F.row_number().over(block_window),
                "own": F.sum("border").over(running_window),
            }
        )
        .filter("block > 0 OR place > 1")
    )
    with_toggles = skew_join(numbered, F.broadcast(blocks), ["file", "block"])
    with_toggles = with_toggles.withColumn("before", F.expr("earlier + own - border"))
    is_single_line = F.expr("border = 0 AND before % 2 = 0")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "place", "value")))
    multiline_records = (
        with_toggles.filter(~is_single_line)
        .groupBy("file", F.expr("before DIV 2"))
        .agg(F.array_join(sorted_lines["value"], DIALECT["lineSep"]).alias("value"))
    )
    return (
        with_toggles.filter(is_single_line)
        .filter("value <> ''")
        .select("value")
        .union(multiline_records.select("value"))
    )


def _parse_records(
    records: DataFrame, schema: StructType, options: dict[str, str | bool]
) -> DataFrame:
    placeholders = [
        (F.lit(char), F.lit(uuid.uuid4().hex)) for char in (_BYTE_ORDER_MARK, _LINE_END)
    ]
    record = F.col("value")
    string_cols = {
        field.name: F.col(f"`{field.name}`")
        for field in schema
        if isinstance(field.dataType, StringType)
    }
    for character, placeholder in placeholders:
        record = F.replace(record, character, placeholder)
        string_cols = {
            name: F.replace(col, placeholder, character)
            for name, col in string_cols.items()
        }
    row = F.from_csv(record, schema.toDDL(), options)
    return records.select(F.inline(F.array(row))).withColumns(string_cols)
