"""Skew-tolerant joins of per-group aggregates back onto their source rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.llm.frames import materialize
from subtally.operators.skew import HotKeys, salted_join, get_shuffle_parallelism

# Salt keys that exceed 1/4 of the average rows per task, targeting 1/16 of that average per salt bucket.
_HOT_KEYS_PER_TASK = 4
_SPLITS_PER_TASK = 16


class KeyGroups:
    """Per-key aggregates of a materialized DataFrame, for groups with at least ``least_rows`` rows.

    ``summary`` holds each group's row count (``rows``) and its ``aggregates``, given as SQL expressions. Counts are
    exact, so ``hot`` keys are detected by their share of the rows alone, regardless of table size.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        least_rows: int = 1,
        **aggregates: str,
    ):
        self._keys = list(keys)
        agg_exprs = (
            F.expr(sql).alias(name)
            for name, sql in {"rows": "count(*)", **aggregates}.items()
        )
        self.summary = materialize(
            rows.groupBy(*keys).agg(*agg_exprs).filter(F.col("rows") >= least_rows)
        )
        self._task_share = rows.count() / get_shuffle_parallelism(rows.sparkSession)
        self.hot = self.hot_under(keys)

    def hot_under(self, join_keys: Sequence[str]) -> HotKeys:
        """Return the hot keys, at most four per task, for a join on summary columns that identify each group."""
        hot_groups = self.summary.filter(
            F.col("rows") > max(1, self._task_share / _HOT_KEYS_PER_TASK)
        )
        sizes = hot_groups.select(F.xxhash64(*join_keys), "rows").collect()
        return HotKeys(
            {
                key: min(size, math.ceil(_SPLITS_PER_TASK * size / self._task_share))
                for key, size in sizes
            }
        )

    def annotate(self, rows: DataFrame) -> DataFrame:
        """Inner join ``rows`` from the source table to their group summary, which is never broadcast."""
        return salted_join(
            rows, self.summary.hint("shuffle_hash"), self._keys, "inner", self.hot
        )
