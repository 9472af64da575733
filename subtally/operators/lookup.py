"""Skew-aware join against a lookup table bucketed by the join key, without shuffling that table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.operators.skew import HotKeys


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str, hot_keys: HotKeys
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join of ``df`` with a lookup table that has one row per ``key``.

    Salting would change the join key and force a shuffle of the lookup table. Instead, rows with hot keys get their
    values from a broadcast of just those keys. The main join spreads them over hashed keys and ignores their matches.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or left join, not {how}.")
    if not hot_keys:
        return df.join(lookup, key, how)
    value_cols = lookup.drop(key).columns
    is_hot = hot_keys.contains([key])
    hashed_key = F.xxhash64("*", F.spark_partition_id()).try_cast(
        df.schema[key].dataType
    )
    # Safe to broadcast: one row per hot key, and at most two hot keys per task.
    hot_lookup = F.broadcast(
        lookup.filter(is_hot).select(key, F.struct(*value_cols).alias("_hot"))
    )
    matched_values = F.when(is_hot, F.col("_hot")).otherwise(F.col("_ordinary"))
    joined = (
        df.withColumn("_probe", F.when(is_hot, hashed_key).otherwise(F.col(key)))
        .join(
            lookup.select(
                F.col(key).alias("_probe"), F.struct(*value_cols).alias("_ordinary")
            ),
            "_probe",
            "left",
        )
        .join(hot_lookup, key, "left")
    )
    result = joined if how == "left" else joined.filter(matched_values.isNotNull())
    return result.select(
        key,
        *df.drop(key).columns,
        *(matched_values[name].alias(name) for name in value_cols),
    )
