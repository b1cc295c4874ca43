"""Extract the main text of web pages by classifying their text blocks with a decision tree.

The features are the word count and link density of each block and its two neighbours, plus signals
from the surrounding markup. Block order is preserved. Pages are processed independently, without a
shuffle, so duplicate rows give identical results. A null, empty or boilerplate-only page gives ''.
"""

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.llm.batches import lengths_to_offsets, sanitize_text, transform_column
from quoteladder.llm.decision_tree import DecisionTree
from quoteladder.llm.html_blocks import FEATURES, Page
from quoteladder.llm.page_layouts import generate_example_blocks

MIN_SAMPLES_LEAF = 12


def fit_block_tree(
    labelled_df: DataFrame | None = None, max_rows: int = 100_000
) -> DecisionTree:
    """Train the block classifier on labelled blocks, defaulting to built-in synthetic examples.

    ``labelled_df`` holds rows from ``extract_text_blocks`` with a ``label`` (1 for main text).
    If it has more than ``max_rows`` complete rows, a reproducible sample is used.
    """
    if labelled_df is None:
        return DecisionTree.fit(*generate_example_blocks(), MIN_SAMPLES_LEAF)
    numeric_df = labelled_df.select(
        *(F.col(name).cast("double") for name in (*FEATURES, "label"))
    )
    sample = numeric_df.dropna().orderBy(F.rand(0)).limit(max_rows).toArrow()
    matrix = np.column_stack([column.to_numpy() for column in sample.columns])
    return DecisionTree.fit(matrix[:, :-1], matrix[:, -1], MIN_SAMPLES_LEAF)


def extract_main_text(pages: DataFrame, tree: DecisionTree) -> DataFrame:
    """Add a ``text`` column with the main-text blocks of ``html``, joined by single spaces."""
    text = transform_column(
        sanitize_text("html"), partial(_extract_main_text_batch, tree), "string"
    )
    return pages.withColumn("text", text)


def extract_text_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per block with its page_id, index, text and features, ready for labelling."""
    fields = ", ".join(f"{name}: double" for name in FEATURES)
    blocks = transform_column(
        sanitize_text("html"),
        _extract_blocks_batch,
        f"array<struct<text: string, {fields}>>",
    )
    exploded = pages.select("page_id", F.posexplode(blocks).alias("block", "found"))
    return exploded.select("page_id", "block", "found.*")


def _extract_main_text_batch(tree: DecisionTree, markups: pa.Array) -> pa.Array:
    texts, features, offsets = _parse_pages(markups)
    predictions = np.split(tree.predict(features), offsets[1:-1])
    return pa.array(
        [" ".join(compress(*page)) for page in zip(texts, predictions)], pa.string()
    )


def _extract_blocks_batch(markups: pa.Array) -> pa.Array:
    texts, features, offsets = _parse_pages(markups)
    flat_texts = pa.array([text for page in texts for text in page], pa.string())
    blocks = pa.StructArray.from_arrays([flat_texts, *features.T], ["text", *FEATURES])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), blocks)


def _parse_pages(markups: pa.Array) -> tuple[list[list[str]], np.ndarray, np.ndarray]:
    """Return the block texts per page, the block feature matrix and each page's row offsets."""
    pages = [Page(markup) for markup in markups.to_pylist()]
    texts = [[block.text for block in page.blocks] for page in pages]
    features = [page.features() for page in pages]
    return texts, np.concatenate(features), lengths_to_offsets(list(map(len, features)))
