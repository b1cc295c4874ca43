"""Test document builders. All words, texts and corruptions are synthetic."""

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteladder.llm.corpus import TOKENIZER_FILE
from tests.building import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"

# Column names used internally by the operators, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "at",
        "size",
        "draw",
        "digest",
        "node",
        "bytes",
        "count",
        "gram",
        "bucket",
    ),
    *(
        "vector",
        "place",
        "block",
        "point",
        "score",
        "moment",
        "calls",
        "before",
        "target",
    ),
    *(
        "quality",
        "toxicity",
        "identified",
        "token_ids",
        "decoded",
        "position",
        "a.b",
        "c d",
    ),
)


def tokenizer_path() -> Path:
    """Return the path to the byte-level BPE tokenizer used in tests."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def words(
    random: Random, count: int, syllables: str = "ta re mi so la ne ku vo"
) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    choices = syllables.split()
    return [
        "".join(random.choices(choices, k=random.randint(1, 4))) for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    """Generate a text of ``count`` random words."""
    return " ".join(words(random, count))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of English documents from one source, with IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls, empty and very long texts, a duplicate row and a duplicate ID."""
    random = Random(99)
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \n\t", "en", None),
        (None, prose(random, 30), "en", "web"),
        (None, None, None, None),
        *[(9004, prose(random, 40), "en", "web")] * 2,
        (9004, prose(random, 40), "en", "web"),
        (9005, prose(random, 150_000), "en", "web"),
        (9006, "x" * 100_000, "en", "web"),
        (9007, "nul\x00 \u00a0 在庫 𝒵 “quoted” …", "xx", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` as maps, a type that can't be hashed, sorted or grouped."""
    value = F.create_map(F.lit("extra"), F.lit(1))
    return df.select("*", *(value.alias(name) for name in CONFLICTING_COLUMNS))
