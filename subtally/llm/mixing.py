"""Resample sources to target weights with entropy balancing, using only DataFrame functions.

Each document is assigned a sampling rate: its expected number of copies. The rates minimize relative entropy from a
uniform rate, subject to every source meeting its target word count and no rate exceeding the cap. The dual problem
is convex and has one Lagrange multiplier per source, the exponential tilt:

    rate = min(cap, budget * exp(tilt * size))

The dual gradient is each source's expected word count minus its target, and the Hessian is diagonal, so one
aggregation computes a Newton step for all sources. Per-source state stays in DataFrames, so the number of sources
is not limited.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.llm.frames import (
    shuffle_hash_join,
    deduplicate_by_key,
    add_running_total,
    materialize,
    working_tables,
)
from subtally.llm.tokens import WORD_PATTERN
from subtally.operators.skew import HotKeys, find_hot_keys, salted_join

Weights = Sequence[float] | Mapping[str | None, float]

_TOLERANCE = 1e-4
_MAX_STEPS = 100


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix totalling ``budget`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a sequence cycled over the
    sources in code point order, nulls last. Each source's target is capped at ``max_copies`` times its size, and the
    excess is redistributed to the other sources by weight. A source's sampled word count differs from its target by
    at most half of its longest document, or by the solver tolerance of 0.01%.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words), ``copies`` and ``rate``.
    The result is deterministic. Null is treated as a separate source, and documents with no words get no copies.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    if budget <= 0 or max_copies < 1:
        raise ValueError("The budget must be positive, and at least one copy allowed.")
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("There must be weights, and none may be negative.")
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    with working_tables(docs.sparkSession) as keep:
        docs = deduplicate_by_key(docs, values=["text", "source"])
        docs = materialize(
            docs.select(
                "doc_id",
                _source_key(F.col("source")).alias("source"),
                word_count.alias("size"),
            )
        )
        histogram = materialize(
            docs.groupBy("source", "size").agg(F.sum("size").alias("words"))
        )
        sources = _assign_source_weights(
            histogram.groupBy("source").agg(F.sum("words").alias("source_size")),
            weights,
        )
        sources = _solve_tilts(
            histogram,
            _allocate_budget(materialize(sources), budget, max_copies),
            budget,
            max_copies,
        )

        rate = _sampling_rate(budget, max_copies)
        hot_keys = find_hot_keys(docs, ["source"])
        sources = materialize(_add_remaining_budget(histogram, sources, rate))
        doc_rates = (
            salted_join(docs, sources, ["source"], hot_left=hot_keys)
            .withColumn("rate", rate)
            .drop("tilt")
        )
        mix = _round_rates(doc_rates, seed, hot_keys).withColumn(
            "taken", F.col("copies") * F.col("size")
        )
        return keep(
            mix.select(
                "doc_id", "size", "source_size", "target", "taken", "copies", "rate"
            )
        )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` according to its ``copies`` value in ``mix``."""
    repeated_ids = mix.select(
        F.explode(F.array_repeat("doc_id", F.col("copies").cast("int"))).alias("doc_id")
    )
    return shuffle_hash_join(docs, repeated_ids, "inner").select(docs["*"])


def _source_key(source: Column) -> Column:
    """Build a non-null string key that preserves the source sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = F.array(
            *(_source_key(F.lit(name).cast("string")) for name in weights)
        )
        weight_map = F.map_from_arrays(
            source_keys, F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "source"), F.lit(0.0))
        )
    ranked = add_running_total(
        sources.withColumn("one", F.lit(1)), [], ["source"], "one", "rank"
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise the words per unit weight until the budget is allocated."""
    capacity = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= capacity)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return sources.select(
                "source",
                "source_size",
                F.least(capacity, weight * level).alias("target"),
            )
        level = next_level


def _sampling_rate(budget: float, max_copies: int) -> Column:
    capped_rate = F.least(
        budget * F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` with a safeguarded Newton method.

    Documents with the same source and size share a rate, so each iteration reads only the histogram. The expected
    word count grows roughly exponentially with the tilt, so Newton steps are taken on its logarithm. The solution is
    bracketed by ``low`` and ``high``; a step that would leave the bracket falls back to bisection. The tilt is
    infinite when the target is zero or the maximum the cap allows.
    """
    target, tilt, expected, slope = map(F.col, ("target", "tilt", "expected", "slope"))
    infinite_tilt = F.when(target <= 0, -math.inf).when(
        target >= max_copies * F.col("source_size"), math.inf
    )
    # At half this tilt, a one-word document has the source's mean rate and longer documents overshoot it.
    bound = 2 * F.log(F.try_divide(target, budget * F.col("source_size")))
    initial_cols = {
        "tilt": infinite_tilt.otherwise(0.0),
        "low": F.least(bound, F.lit(0.0)),
        "high": F.greatest(bound, F.lit(0.0)),
    }
    state = sources.withColumns(initial_cols)

    rate = _sampling_rate(budget, max_copies)
    curvature = F.when(rate < max_copies, rate * F.col("words") * F.col("size"))
    converged = F.abs(expected - target) <= F.greatest(_TOLERANCE * target, F.lit(0.25))
    low = F.when(expected < target, tilt).otherwise(F.col("low"))
    high = F.when(expected > target, tilt).otherwise(F.col("high"))
    newton = tilt - F.try_divide(
        expected * F.log(F.try_divide(expected, target)), slope
    )
    next_tilt = (
        F.when(converged, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_STEPS):
        moments = (
            histogram.join(state, "source")
            .groupBy(*sources.columns, *initial_cols)
            .agg(
                F.sum(rate * F.col("words")).alias("expected"),
                F.sum(curvature).alias("slope"),
            )
        )
        # Round the tilt so the result does not depend on the order in which partial sums are merged.
        updates = {
            "tilt": next_tilt.cast("float").cast("double"),
            "low": low,
            "high": high,
            "solved": converged,
        }
        state = materialize(moments.withColumns(updates).drop("expected", "slope"))
        if state.filter(~F.col("solved")).isEmpty():
            return state.select(*sources.columns, "tilt")
    raise ArithmeticError(f"The tilts did not converge in {_MAX_STEPS} steps.")


def _add_remaining_budget(
    histogram: DataFrame, sources: DataFrame, rate: Column
) -> DataFrame:
    """Add ``room``: each source's remaining word budget after all its rates are rounded down."""
    remaining_budget = F.col("target") - F.sum(F.floor(rate) * F.col("words"))
    return (
        histogram.join(sources, "source")
        .groupBy(*sources.columns)
        .agg(remaining_budget.alias("room"))
    )


def _round_rates(doc_rates: DataFrame, seed: int, hot_keys: HotKeys) -> DataFrame:
    """Add ``copies``: the floor of the rate, plus one for as many documents as fit in the source's remaining budget.

    Documents are ranked for the extra copy by a seeded random draw weighted by the fractional part of their rate
    (Pareto sampling; Rosén 1997). Once the next document no longer fits, the unselected candidate closest in
    size to the remaining gap is added if that reduces the error.

    Per-source tables are materialized before joining so that Spark knows their size. It then shuffles the documents,
    with salting, only if those tables are too large to broadcast.
    """
    size, base_copies = F.col("size"), F.floor("rate")
    fraction = F.col("rate") - base_copies
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    sort_key = (
        F.log(uniform_draw / (1 - uniform_draw)) + F.log1p(-fraction) - F.log(fraction)
    )
    ranked = doc_rates.withColumns(
        {"turn": sort_key, "extra": F.when(fraction > 0, size).otherwise(0)}
    )
    ranked = add_running_total(ranked, ["source"], ["turn", "doc_id"], "extra", "ahead")
    is_selected = (F.col("extra") > 0) & (F.col("ahead") + size <= F.col("room"))
    exceeds_budget = (F.col("extra") > 0) & ~is_selected
    ranked = materialize(
        ranked.select(
            *doc_rates.columns,
            (base_copies + is_selected.cast("long")).alias("copies"),
            exceeds_budget.alias("waits"),
        )
    )

    gaps = materialize(
        ranked.groupBy("source").agg(
            (F.max("target") - F.sum(F.col("copies") * size)).alias("gap")
        )
    )
    abs_error = F.abs(size - F.col("gap"))
    adjustments = materialize(
        salted_join(ranked.filter("waits"), gaps, ["source"], hot_left=hot_keys)
        .filter(abs_error < F.col("gap"))
        .groupBy("source")
        .agg(F.min_by("doc_id", F.struct(abs_error, uniform_draw)).alias("doc_id"))
        .select("doc_id", F.lit(1).alias("closing"))
    )
    copies = F.col("copies") + F.coalesce("closing", F.lit(0))
    return ranked.join(adjustments, "doc_id", "left").select(
        *doc_rates.columns, copies.alias("copies")
    )
