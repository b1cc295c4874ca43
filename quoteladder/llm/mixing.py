"""Mix sources into a single training order using time-varying weights.

Training runs from time 0 to 1. A source's schedule lists its weights at evenly spaced times, with
linear interpolation between them. The total area under the schedule sets the source's share of the
budget, and the area up to a given time is its cumulative demand. Each source's documents have a
fixed random order that repeats every epoch. A document's position is the time at which cumulative
demand reaches its midpoint, so sorting by position interleaves the sources as scheduled.

Sizes are word counts, split on ASCII whitespace. Documents are never split, so a source misses its
target by at most half a document. A null source is treated like any other. Documents with no words,
or from a source with no valid schedule, are never selected. Duplicate rows count as separate
documents. All steps use built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.llm.joins import pack_rows, text_digest
from quoteladder.operators.joins import skew_join
from quoteladder.operators.running import (
    with_row_number,
    with_sliced_running_aggregates,
)
from quoteladder.operators.staging import stage, stage_measured

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches Spark output file names, capturing the task number and the file index within that task.
_PART_FILE_PATTERN = r"/part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*$"


@dataclass(frozen=True)
class Budget:
    """Size of the mix: ``share`` times the corpus, capped at ``most_epochs`` epochs per source."""

    share: float = 1.5
    most_epochs: float = 2.0


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, ordered by code point with nulls last."""
    sources = stage(docs.select("source").distinct())
    numbered = with_row_number(sources, [], [F.asc_nulls_last("source")], "place")
    schedules = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in cycle)
    )
    schedule_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return numbered.select("source", schedules[schedule_index].alias("weights"))


def plan_mix(
    docs: DataFrame, schedules: DataFrame, budget: Budget = Budget(), seed: int = 0
) -> DataFrame:
    """Compute each document's positions in the mix from ``schedules`` (source, weights).

    Returns one row per document: doc_id, source, its text ``digest``, its ``size``, its source's
    ``source_size`` and ``target``, its ``positions`` and the words it contributes (``taken``).
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        "doc_id", "source", text_digest("text").alias("digest"), size.alias("size")
    )
    doc_sizes = stage(
        doc_sizes.withColumn("draw", F.xxhash64("digest", "doc_id", F.lit(seed)))
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _allocate_budget(
        skew_join(
            sources,
            _integrate_schedules(schedules),
            ["source"],
            "left",
            nulls_match=True,
        ),
        budget,
    )

    sort_keys = ["draw", "doc_id", "digest"]
    doc_offsets = with_sliced_running_aggregates(
        doc_sizes, ["source"], sort_keys, {"before": (F.sum, F.col("size"))}
    )
    return (
        skew_join(doc_offsets, targets, ["source"], nulls_match=True)
        .withColumn("positions", _positions())
        .withColumn("taken", F.col("size") * F.size("positions"))
        .select(
            "doc_id",
            "source",
            "digest",
            "size",
            "source_size",
            "target",
            "positions",
            "taken",
        )
    )


def training_order(
    docs: DataFrame, plan: DataFrame, position: str | None = "position"
) -> DataFrame:
    """Return one row per planned occurrence of each document, range-sorted by position.

    ``position`` names the added position column; pass None to omit it. Rows with the same id,
    source and text all take their remaining columns from an arbitrary one of those rows.
    """
    join_key = F.struct("doc_id", "source", text_digest("text").alias("digest"))
    occurrences = plan.select(
        F.struct("doc_id", "source", "digest").alias("key"),
        F.explode("positions").alias("at"),
    )
    ordered = (
        pack_rows(docs, join_key)
        .dropDuplicates(["key"])
        .join(occurrences, "key")
        .orderBy("at", "key")
    )
    row = (
        F.col("row")
        if position is None
        else F.col("row").withField(position, F.col("at"))
    )
    return ordered.select(row.alias("row")).select("row.*")


def with_stored_order(docs: DataFrame) -> DataFrame:
    """Add a ``stored_order`` sort key that restores training order when reading a saved mix.

    Spark numbers the output files of a sorted table in order, but reads the largest files first.
    """
    sort_key = F.struct(
        F.regexp_extract(F.input_file_name(), _PART_FILE_PATTERN, 1)
        .try_cast("long")
        .alias("task"),
        F.regexp_extract(F.input_file_name(), _PART_FILE_PATTERN, 2)
        .try_cast("long")
        .alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return docs.withColumn("stored_order", sort_key)


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return valid schedules with their cumulative ``areas`` (unit steps) and mean ``weight``.

    A single weight means a constant schedule. If a source has several schedules, the
    lexicographically greatest is used.
    """
    is_valid = (
        "size(weights) > 0 AND forall(weights, w -> w >= 0 AND w < double('inf'))"
    )
    areas = """aggregate(sequence(1, size(weights) - 1), array(0D), (sums, at) ->
        array_append(sums, sums[at - 1] + (weights[at - 1] + weights[at]) / 2))"""
    return (
        schedules.selectExpr("source", "CAST(weights AS array<double>) AS weights")
        .filter(is_valid)
        .groupBy("source")
        .agg(
            F.expr(
                "max(if(size(weights) = 1, concat(weights, weights), weights)) AS weights"
            )
        )
        .withColumn("areas", F.expr(areas))
        .withColumn("weight", F.expr("element_at(areas, -1) / (size(areas) - 1)"))
    )


def _allocate_budget(sources: DataFrame, budget: Budget) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    sources, metrics = stage_measured(
        sources.fillna({"weight": 0.0}), words=F.sum("source_size")
    )
    cap = F.col("source_size") * budget.most_epochs
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_rate = (
            (metrics["words"] * budget.share - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_rate <= words_per_weight * (1 + 1e-12):
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = next_rate


def _positions() -> Column:
    """Return a document's position for each epoch in which its midpoint is within the target."""
    midpoint = F.zeroifnull("before") + F.col("size") / 2
    epochs = F.sequence(
        F.lit(0), F.floor((F.col("target") - midpoint) / F.col("source_size"))
    )
    area_per_word = F.element_at("areas", -1) / F.col("target")
    areas = F.transform(
        epochs, lambda n: (midpoint + n * F.col("source_size")) * area_per_word
    )
    is_selected = (F.col("size") > 0) & (midpoint <= F.col("target"))
    return F.when(is_selected, F.transform(areas, _time_at_area)).otherwise(F.array())


def _time_at_area(area: Column) -> Column:
    """Return the earliest time the schedule's piecewise quadratic integral reaches ``area``."""
    areas, weights = F.col("areas"), F.col("weights")
    num_steps = F.size(areas) - 1
    step = (
        F.least(
            F.size(F.filter(areas, lambda cumulative: cumulative < area)), num_steps
        )
        - 1
    )
    remaining = area - areas[step]
    start = weights[step]
    slope = weights[step + 1] - weights[step]
    end = F.sqrt(F.greatest(start * start + 2 * slope * remaining, F.lit(0.0)))
    return (
        step
        + F.least(F.zeroifnull(F.try_divide(2 * remaining, start + end)), F.lit(1.0))
    ) / num_steps
