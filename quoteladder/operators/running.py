"""Running aggregates over ordered groups that may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteladder.operators.crowding import SkewedGroups
from quoteladder.operators.staging import stage

SortOrder = Sequence[Column | str]

# An aggregate function that can merge its own partial results (e.g. sum, min, max) and its input.
RunningAggregate = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    aggregates: Mapping[str, RunningAggregate],
    skewed_groups: SkewedGroups | None = None,
) -> DataFrame:
    """Add each named aggregate over the group's preceding rows; it is null for the first row.

    With no keys, all rows form one group. If ``skewed_groups`` is omitted, skew is detected with
    an extra counting pass, so ``df`` should be cheap to read twice.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    skew_split = (skewed_groups or SkewedGroups(df, keys)).split(df)
    return skew_split.map(
        lambda regular_df: _with_aggregate_inputs(regular_df, aggregates).withColumns(
            _aggregate_preceding_rows(window, aggregates)
        ),
        lambda skewed_df: with_sliced_running_aggregates(
            skewed_df, keys, order, aggregates
        ),
    ).union()


def with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add the same columns as ``with_running_aggregates`` without sorting each group in one task.

    Rows are range-partitioned into slices of similar size, so large groups span multiple slices.
    A carry row prepended to each slice holds the aggregates of the group's preceding slices.
    """
    # Break ties by source partition ID so that long runs of equal sort keys can still be split.
    inputs = _with_aggregate_inputs(df, aggregates).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned = inputs.repartitionByRange(*keys, *order, "_slice")
    # Stage the result so that slice assignments stay stable across task retries.
    sliced = stage(partitioned.withColumn("_slice", F.spark_partition_id()))

    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns(
            {
                **_aggregate_preceding_rows(cross_slice_window, aggregates),
                "_carry": F.row_number().over(cross_slice_window) > 1,
            }
        )
        .filter("_carry")
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.desc_nulls_last("_carry"), *order
    )
    return (
        sliced.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(_aggregate_preceding_rows(slice_window, aggregates))
        .filter("_carry IS NULL")
        .drop("_slice", "_carry")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    skewed_groups: SkewedGroups | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number`` but for groups of any size."""
    running_counts = with_running_aggregates(
        df, keys, order, {output_col: (F.sum, F.lit(1))}, skewed_groups
    )
    return running_counts.withColumn(output_col, F.zeroifnull(output_col) + 1)


def _with_aggregate_inputs(
    df: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    return df.withColumns(
        {name: input_col for name, (_, input_col) in aggregates.items()}
    )


def _aggregate_preceding_rows(
    window: WindowSpec, aggregates: Mapping[str, RunningAggregate]
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: agg_func(name).over(preceding_window)
        for name, (agg_func, _) in aggregates.items()
    }
