"""Skew-tolerant running aggregates over ordered groups.

A window processes each group in a single task, so only non-hot groups use a plain window (one shuffle, one sort).
Hot groups are split off and computed from small partial aggregates:

* Whether any preceding row matches a condition is derived from the first match, so the rows are not shuffled.
* For counts and last values, the group is range-partitioned into slices. Each slice is windowed independently,
  then joined to a summary (one row per slice) that holds the aggregate of the preceding slices.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from subtally.operators.merge import join_null_safe
from subtally.operators.skew import HotKeys, split_hot_rows, get_shuffle_parallelism
from subtally.workspace import materialize

_TOP_BUCKETS = 256


@dataclass(frozen=True)
class AnyBefore:
    """Whether any preceding row matches the condition, which must never be null."""

    condition: Column

    def within(self, window: WindowSpec) -> Column:
        """Return whether any row in ``window`` matches the condition."""
        return F.max(self.condition).over(window).eqNullSafe(True)


class RunningAggregate(ABC):
    """An aggregate over preceding rows that can be merged from partial aggregates of consecutive slices."""

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Aggregate the rows in ``window``."""

    @abstractmethod
    def of_slice(self, sort_key: Column) -> Column:
        """Return the partial aggregate for a whole slice."""

    @abstractmethod
    def across(self, partial_col: str, window: WindowSpec) -> Column:
        """Merge the partial aggregates of the slices in ``window``."""

    @abstractmethod
    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        """Combine the running aggregate within a slice with the aggregate of the preceding slices."""


@dataclass(frozen=True)
class CountBefore(RunningAggregate):
    """The number of preceding rows that match the condition."""

    condition: Column

    def within(self, window: WindowSpec) -> Column:
        return F.count_if(self.condition).over(window)

    def of_slice(self, sort_key: Column) -> Column:
        return F.count_if(self.condition)

    def across(self, partial_col: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(partial_col).over(window), F.lit(0))

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        return within_slice + across_slices


@dataclass(frozen=True)
class LastBefore(RunningAggregate):
    """The last non-null value among the preceding rows."""

    value: Column

    def within(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(window)

    def of_slice(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def across(self, partial_col: str, window: WindowSpec) -> Column:
        return F.last(partial_col, ignorenulls=True).over(window)

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        return F.coalesce(within_slice, across_slices)


WindowStep = Mapping[str, AnyBefore | RunningAggregate]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *steps: WindowStep,
    distinct: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows of each group, sorted by ``order_by`` ascending with nulls first.

    Each step maps output columns to aggregates and may reference columns from earlier steps. If ``distinct`` is
    set, exact duplicates are dropped. Keys are sampled eagerly unless ``hot`` is given, and the rows of hot
    groups are materialized, so pass only the required columns.
    """
    # Projecting sort expressions to named columns lets all steps share one sort.
    sort_cols = [
        key if isinstance(key, str) else f"_order_{i}" for i, key in enumerate(order_by)
    ]
    sort_exprs = {
        name: key for name, key in zip(sort_cols, order_by) if not isinstance(key, str)
    }
    regular_df, hot_df = split_hot_rows(df, keys, distinct, hot)
    regular_df = regular_df.withColumns(sort_exprs)
    window = _preceding_rows_window(keys, sort_cols)
    for step in steps:
        regular_df = regular_df.withColumns(
            {name: agg.within(window) for name, agg in step.items()}
        )
    regular_df = regular_df.drop(*sort_exprs)
    if hot_df is None:
        return regular_df
    hot_df = _aggregate_hot_groups(
        hot_df.withColumns(sort_exprs), keys, sort_cols, steps
    )
    return regular_df.unionByName(hot_df.select(*regular_df.columns))


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[WindowStep],
) -> DataFrame:
    if any(
        isinstance(agg, RunningAggregate) for step in steps for agg in step.values()
    ):
        df = _assign_range_slices(df, keys, order_by)
    # A row ID breaks ties between exact duplicates. Materialize to keep IDs and slices stable in later passes.
    df = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    order_by = [*order_by, "_serial"]
    for step in steps:
        for name, agg in step.items():
            if isinstance(agg, AnyBefore):
                df = _flag_after_first_match(df, keys, order_by, name, agg.condition)
        if running_aggs := {
            name: agg for name, agg in step.items() if isinstance(agg, RunningAggregate)
        }:
            df = _aggregate_across_slices(df, keys, order_by, running_aggs)
    return df


def _flag_after_first_match(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    condition: Column,
) -> DataFrame:
    sort_key = F.struct(*order_by)
    # Safe to broadcast: one row per hot key, and at most two hot keys per task.
    first_matches = F.broadcast(
        df.filter(condition).groupBy(*keys).agg(F.min(sort_key).alias("_first"))
    )
    is_after_first = (sort_key > F.col("_first")).eqNullSafe(True)
    return (
        join_null_safe(df, first_matches, keys, "left")
        .withColumn(output_col, is_after_first)
        .drop("_first")
    )


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the range partition ID as ``_slice``; the input partition breaks ties so duplicates can be split too."""
    partitioned_df = df.withColumn("_slice", F.spark_partition_id()).repartitionByRange(
        get_shuffle_parallelism(df.sparkSession), *keys, *order_by, "_slice"
    )
    return partitioned_df.withColumn("_slice", F.spark_partition_id())


def _aggregate_across_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    sort_key = F.struct(*order_by)
    partials_df = df.groupBy(*slice_keys).agg(
        *(agg.of_slice(sort_key).alias(name) for name, agg in aggs.items())
    )
    preceding_slices = _preceding_rows_window(keys, ["_slice"])
    prefix_aggs = F.struct(
        *(agg.across(name, preceding_slices).alias(name) for name, agg in aggs.items())
    )
    # Safe to broadcast: one row per slice plus one per hot key, so at most three per task regardless of data size.
    prefix_df = F.broadcast(
        partials_df.select(*slice_keys, prefix_aggs.alias("_carried"))
    )

    window = _preceding_rows_window(slice_keys, order_by)
    partitioned_df = df.repartitionById(
        get_shuffle_parallelism(df.sparkSession), "_slice"
    )
    windowed_df = partitioned_df.withColumns(
        {name: agg.within(window) for name, agg in aggs.items()}
    )
    combined_cols = {
        name: agg.combine(F.col(name), F.col("_carried")[name])
        for name, agg in aggs.items()
    }
    return (
        join_null_safe(windowed_df, prefix_df, slice_keys)
        .withColumns(combined_cols)
        .drop("_carried")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_aggregates(
        df, keys, order_by, {output_col: CountBefore(F.lit(True))}
    ).withColumn(output_col, F.col(output_col) + 1)


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    output_col: str,
) -> DataFrame:
    """Join each distinct row to its key's latest event at or before its time, as the struct ``output_col``.

    Both sides must contain ``keys`` and ``time_col``. Ties are resolved by the highest ``tiebreak_col``. The two
    sides are unioned into one timeline, which avoids joining each row to every event of its key.
    """
    valid_events = events.dropna(subset=[*keys, time_col])
    event_structs = valid_events.select(
        *keys, time_col, F.struct(*events.drop(*keys).columns).alias("_event")
    )
    timeline = df.unionByName(event_structs, allowMissingColumns=True)
    event = F.col("_event")
    order_by = [time_col, event.isNull(), event[tiebreak_col]]
    filled_df = with_running_aggregates(
        timeline, keys, order_by, {output_col: LastBefore(event)}, distinct=True
    )
    return filled_df.filter(event.isNull()).drop("_event")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Rows are first ranked and filtered within hash buckets, which bounds the input to the final ranking.
    """
    bucket = F.pmod(F.hash(*df.columns), F.lit(_TOP_BUCKETS))
    for partition_cols in ([*keys, bucket], keys):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        df = df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)
    return df
