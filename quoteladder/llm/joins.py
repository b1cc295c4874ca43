"""Helpers for joining narrow result tables to documents whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.llm.batches import sanitize_text
from quoteladder.operators.staging import stage_and_count

# With a few numeric columns per row, this limit keeps the broadcast hash table well under 100 MB.
BROADCAST_ROWS = 500_000


def stage_lookup_table(lookup_df: DataFrame) -> DataFrame:
    """Stage a table of a few fixed-width columns, and broadcast it if within ``BROADCAST_ROWS``.

    Broadcasting avoids shuffling the document texts. Larger tables fall back to a shuffle join.
    """
    staged_df, row_count = stage_and_count(lookup_df)
    return F.broadcast(staged_df) if row_count <= BROADCAST_ROWS else staged_df


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit hash of the text. Null hashes to the same value as the empty string."""
    return F.unhex(F.substring(F.sha2(sanitize_text(text), 256), 1, 32))


def pack_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside its join ``key`` to avoid name collisions."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))
