"""Deduplication and upsert operators. All key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``semi`` or ``anti`` join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, preserving nulls and adding any per-key ``extra_aggs``.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``. See :func:`first_per_key`."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by, extra_aggs)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )
    return deduplicated.select(*keys, "_row.*", *extra_aggs).select(
        *df.columns, *extra_aggs
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing rows with matching keys and inserting the rest."""
    return join_null_safe(target, updates.select(*keys), keys, "anti").unionByName(
        updates
    )


def accumulate_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``increments``, which must have one row per key."""
    measures = [field for field in increments.schema if field.name not in keys]
    previous_totals = totals.select(
        *keys, F.struct(*(field.name for field in measures)).alias("_old")
    )
    return join_null_safe(increments, previous_totals, keys, "left").select(
        *keys,
        *(
            (F.col(field.name) + F.coalesce(F.col("_old")[field.name], F.lit(0)))
            .cast(field.dataType)
            .alias(field.name)
            for field in measures
        ),
    )


def classify_upserts(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row of ``updates`` with its merge ``action``: inserted, updated or unchanged."""
    values = F.struct(*(column for column in updates.columns if column not in keys))
    joined = join_null_safe(
        updates, target.select(*keys, values.alias("_old")), keys, "left"
    )
    old_values = F.col("_old")
    action = (
        F.when(old_values.isNull(), INSERTED)
        .when(old_values == values, UNCHANGED)
        .otherwise(UPDATED)
    )
    return joined.withColumn("action", action).drop("_old")


def filter_changed_rows(classified_updates: DataFrame) -> DataFrame:
    """Filter the output of :func:`classify_upserts` to the inserted and updated rows that need to be written."""
    return classified_updates.filter(F.col("action") != UNCHANGED)


def build_merged_table(
    target: DataFrame, classified_updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge the output of :func:`classify_upserts` into ``target``, labelling unmatched target rows as kept."""
    return upsert(target.withColumn("action", F.lit(KEPT)), classified_updates, keys)
