"""Operators for adding grand totals and combining measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.functions.numbers import sum_counts
from subtally.operators.merge import union_by_name


def with_grand_total(
    df: DataFrame, count_col: str, output_col: str = "total"
) -> DataFrame:
    """Add the sum of ``count_col`` over all rows, using a scalar subquery to avoid shuffling them."""
    return df.withColumn(output_col, df.agg(sum_counts(count_col)).scalar())


def combine_measures(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key with the measures of all inputs, using 0 where an input lacks the key.

    Equivalent to a chain of null-safe full outer joins, but needs only one shuffle.
    """
    unioned_df = union_by_name(dfs)
    measures = [field for field in unioned_df.schema if field.name not in keys]
    return unioned_df.groupBy(*keys).agg(
        *(
            F.coalesce(F.sum(field.name), F.lit(0))
            .cast(field.dataType)
            .alias(field.name)
            for field in measures
        )
    )
