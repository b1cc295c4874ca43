"""Join documents to their labels and draw a size-limited sample for classifier training."""

import math
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.llm.batches import sanitize_text
from quoteladder.llm.joins import stage_lookup_table
from quoteladder.operators.staging import stage

# Hold out one text in five for calibration, provided both splits get enough examples per class.
VALIDATION_INTERVAL = 5
MIN_EXAMPLES_PER_SPLIT = 3


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: total rows and bytes (half per class), and bytes per text."""

    rows: int = 6_000
    text_bytes: int = 16 << 20
    longest_text: int = 1 << 20


@dataclass(frozen=True)
class Sample:
    """Deduplicated, untruncated texts in hash (``draw``) order, with pre-sampling class counts."""

    rows: DataFrame
    is_drawn: Column
    labels: np.ndarray
    draws: np.ndarray
    available: tuple[int, int]

    def fetch(self, expr: Column) -> pa.Array:
        """Evaluate an expression on each ``text`` in Spark and collect only the results."""
        table = self.rows.select("draw", "label", expr.alias("value")).toArrow()
        sort_indices = pc.sort_indices(
            table, [("draw", "ascending"), ("label", "ascending")]
        )
        return table["value"].combine_chunks().take(sort_indices)

    @property
    def has_both_classes(self) -> bool:
        """Whether the sample contains both positive and negative examples."""
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def log_odds(self) -> float:
        """The smoothed log odds of label 1 among all labelled texts."""
        return math.log((self.available[1] + 1) / (self.available[0] + 1))

    @property
    def shift(self) -> float:
        """The logit offset that restores the class prior after balanced sampling."""
        n_positive = int(self.labels.sum())
        return self.log_odds - math.log(
            (n_positive + 1) / (len(self.labels) - n_positive + 1)
        )

    def split(self) -> tuple[np.ndarray, np.ndarray]:
        """Return training and validation indices. A sample too small to split is used for both."""
        is_validation = self.draws % VALIDATION_INTERVAL == 0
        if (
            np.bincount(2 * is_validation + (self.labels == 1), minlength=4).min()
            < MIN_EXAMPLES_PER_SPLIT
        ):
            return (np.arange(len(self.labels)),) * 2
        return np.flatnonzero(~is_validation), np.flatnonzero(is_validation)

    def is_unseen(self) -> Column:
        """Return a predicate for labelled texts that are unsampled or held out for validation."""
        return ~self.is_drawn | (F.pmod("draw", F.lit(VALIDATION_INTERVAL)) == 0)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Stage the ``text`` and ``label`` of each labelled document, with the text hash as ``draw``.

    Drops null ids, null texts, labels other than 0 and 1, and ids with conflicting labels.
    """
    valid_labels_df = (
        labels.select("doc_id", F.col("label").try_cast("double").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    texts_df = docs.filter("text IS NOT NULL").select(
        "doc_id", sanitize_text("text").alias("text"), *extra_cols
    )
    sampling_exprs = ("xxhash64(text) AS draw", "octet_length(text) AS bytes")
    joined_df = texts_df.join(stage_lookup_table(valid_labels_df), "doc_id").drop(
        "doc_id"
    )
    return stage(joined_df.selectExpr("*", *sampling_exprs))


def draw_sample(labelled_df: DataFrame, limits: SampleLimits) -> Sample:
    """Draw a stratified sample, taking each class in ascending hash order up to the limits."""
    distinct_df = stage(labelled_df.select("label", "draw", "bytes").distinct())
    class_counts = dict(distinct_df.groupBy("label").count().collect())
    max_class_bytes = limits.text_bytes // 2
    sampled_keys, is_sampled = [], F.lit(False)
    for label in class_counts:
        is_eligible = (F.col("label") == label) & (
            F.col("bytes") <= min(limits.longest_text, max_class_bytes)
        )
        candidates = (
            distinct_df.filter(is_eligible).orderBy("draw").take(limits.rows // 2)
        )
        if n_sampled := bisect_right(
            list(accumulate(row.bytes for row in candidates)), max_class_bytes
        ):
            sampled_keys += [(row.draw, label) for row in candidates[:n_sampled]]
            is_sampled |= is_eligible & (
                F.col("draw") <= candidates[n_sampled - 1].draw
            )
    sampled_keys.sort()
    return Sample(
        labelled_df.filter(is_sampled)
        .select("draw", "label", "text")
        .dropDuplicates(["draw", "label"]),
        is_sampled,
        np.array([label for _, label in sampled_keys], dtype=np.float32),
        np.array([text_hash for text_hash, _ in sampled_keys], dtype=np.int64),
        (class_counts.get(0, 0), class_counts.get(1, 0)),
    )
