"""Compute row numbers and running aggregates within groups of any size.

A window function sends each group to one task, which fails when one shard or key is heavily skewed.
This module splits large groups into slices at sampled boundaries. Each slice runs its own window
and combines it with the preceding slices' totals. Rows are shuffled once, and the result is exact.

Throughout this module, ``group_cols`` and ``order_cols`` must name non-null columns, and
``order_cols`` must uniquely identify a row within its group.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from braidlog import settings
from braidlog.sources.scratch import stage

_SLICES_PER_TASK = 32
# Limits the size of both broadcasts: the slice boundaries and the prefix totals (one row per slice).
_MAX_SLICE_BOUNDARIES = 65_536


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over a group's preceding rows; ``combine`` merges partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one aggregate column per keyword. ``df`` is read repeatedly, so stage it if expensive."""
    return _combine_running_aggregates(
        _with_slice_prefix_totals(df, group_cols, order_cols, aggs, df.count()),
        group_cols,
        order_cols,
        aggs,
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    limit: Column | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, keeping only the first ``limit`` rows if given.

    Slices entirely beyond the limit are dropped before the shuffle. Passing a known row count as
    ``rows`` saves a scan.
    """
    aggs = {output_col: sum_before(F.lit(1))}
    sliced = _with_slice_prefix_totals(
        df, group_cols, order_cols, aggs, df.count() if rows is None else rows
    )
    if limit is not None:
        sliced = sliced.where(F.zeroifnull(output_col) < limit)
    ranked = _combine_running_aggregates(
        sliced, group_cols, order_cols, aggs
    ).withColumn(output_col, F.col(output_col) + 1)
    return ranked if limit is None else ranked.where(F.col(output_col) <= limit)


def _with_slice_prefix_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
    rows: int,
) -> DataFrame:
    """Add ``_slice`` and one column per aggregate, computed over the group's preceding slices."""
    boundaries = _sample_slice_boundaries(df, list(group_cols), order_cols, rows)
    max_boundaries = (
        0 if boundaries is None else boundaries.agg(F.max(F.size("_cuts"))).first()[0]
    )
    if not max_boundaries:
        return df.withColumns(
            {"_slice": F.lit(0), **{name: F.lit(None) for name in aggs}}
        )

    sliced = _with_slice_id(
        df.join(F.broadcast(boundaries), list(group_cols), "left"),
        order_cols,
        max_boundaries,
    )
    slice_totals = (
        sliced.where(F.col("_cuts").isNotNull())
        .groupBy(*group_cols, "_slice")
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
    )
    window = _preceding_rows_window(group_cols, ["_slice"])
    prefix_totals = slice_totals.withColumns(
        {name: agg.aggregate(F.col(name)).over(window) for name, agg in aggs.items()}
    )
    return sliced.drop("_cuts").join(
        F.broadcast(stage(prefix_totals)), [*group_cols, "_slice"], "left"
    )


def _sample_slice_boundaries(
    df: DataFrame, group_cols: list[str], order_cols: Sequence[str], rows: int
) -> DataFrame | None:
    """Sample sorted boundaries (``_cuts``) for groups estimated to be large; None for small input."""
    spark = df.sparkSession
    if rows <= settings.max_unsliced_rows(spark):
        return None
    max_samples = min(
        2 * _SLICES_PER_TASK * settings.shuffle_partitions(spark), _MAX_SLICE_BOUNDARIES
    )
    fraction = min(1.0, max_samples / rows) / 2
    # The sample affects only how balanced the slices are, not correctness.
    return stage(
        df.sample(fraction, seed=0)
        .limit(max_samples)
        .groupBy(group_cols)
        .agg(F.sort_array(F.collect_list(F.struct(*order_cols))).alias("_cuts"))
        .where(F.size("_cuts") > fraction * settings.max_unsliced_rows(spark))
    )


def _with_slice_id(
    df: DataFrame, order_cols: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Add ``_slice``, the number of boundaries in the group's ``_cuts`` at or before the row."""
    df = df.withColumns({"_place": F.struct(*order_cols), "_slice": F.lit(0)})
    # Unroll the binary search so that it stays inside generated code.
    slice_id = F.col("_slice")
    for bit in reversed(range(max_boundaries.bit_length())):
        reaches_boundary = F.get("_cuts", slice_id + (2**bit - 1)) <= F.col("_place")
        df = df.withColumn(
            "_slice", slice_id + F.when(reaches_boundary, 2**bit).otherwise(0)
        )
    return df.drop("_place")


def _combine_running_aggregates(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = _preceding_rows_window([*group_cols, "_slice"], order_cols)
    return sliced.withColumns(
        {
            name: agg.combine(F.col(name), agg.aggregate(agg.value).over(window))
            for name, agg in aggs.items()
        }
    ).drop("_slice")


def _preceding_rows_window(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
