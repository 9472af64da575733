"""Multi-touch attribution of conversions to traffic sources using Markov chain removal effects.

Visitor paths define a first-order Markov chain over sources. Removing a source loses exactly the conversions
of the paths that pass through it. With ``N`` as the chain's fundamental matrix (expected visit counts),

    removal_effect(s) = N[start, s] / N[s, s] * P(conversion from s) / P(conversion from start)

so the diagonal of ``N`` and its goal column are enough to compute the effect of every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.functions.traffic import reached_goal
from subtally.operators.chains import BLOCK_SIZE, compute_expected_visits
from subtally.operators.ordered import (
    AnyBefore,
    LastBefore,
    with_running_aggregates,
    with_row_number,
)
from subtally.operators.skew import salted_join
from subtally.operators.totals import with_grand_total
from subtally.workspace import materialize


def count_path_transitions(visits: DataFrame, goal: str) -> DataFrame:
    """Count transitions (``steps``) and conversions (``successes``) for each ``previous`` and ``source`` pair.

    ``previous`` is null at the start of a path. A visitor's path ends at the first visit that reaches the goal.
    """
    source = F.coalesce(F.lower("source"), F.lit("undefined")).alias("source")
    touchpoints = visits.filter("visitor_id IS NOT NULL").select(
        "visitor_id", "ts", "visit_id", source, reached_goal(goal).alias("reached")
    )
    running_aggs = {
        "ended": AnyBefore(F.col("reached")),
        "previous": LastBefore(F.col("source")),
    }
    return (
        with_running_aggregates(
            touchpoints, ["visitor_id"], ["ts", "visit_id"], running_aggs, distinct=True
        )
        .filter("NOT ended")
        .groupBy("previous", "source")
        .agg(F.count("*").alias("steps"), F.count_if("reached").alias("successes"))
    )


def compute_removal_effects(
    visits: DataFrame, goal: str = "vod", tile: int = BLOCK_SIZE
) -> DataFrame:
    """Return each source's touch count, removal effect (fraction of conversions lost) and attribution share."""
    transitions = materialize(count_path_transitions(visits, goal))
    totals = transitions.groupBy("source").agg(
        F.sum("steps").alias("touches"), F.sum("successes").alias("successes")
    )
    # Number the source states from 1; state 0 is reserved for the goal.
    sources = materialize(
        with_row_number(
            totals.withColumn("chain", F.lit(goal)), ["chain"], ["source"], "state"
        )
    )
    expected_visits = sources.join(
        compute_expected_visits(
            _compute_transition_probabilities(transitions, sources),
            sources.count() + 1,
            tile,
        ),
        "state",
    )
    # For a chain estimated from complete paths, N[start, s] = touches / paths and conversion rate = successes / paths.
    effects = with_grand_total(materialize(expected_visits), "successes").selectExpr(
        "source",
        "touches",
        "coalesce(try_divide(touches / returns * arrivals, total), 0) AS removal_effect",
    )
    return with_grand_total(effects, "removal_effect").selectExpr(
        *effects.columns, "coalesce(try_divide(removal_effect, total), 0) AS share"
    )


def _compute_transition_probabilities(
    transitions: DataFrame, sources: DataFrame
) -> DataFrame:
    """Compute the probability (``chance``) of each transition from an ``origin`` state to a ``target`` state."""
    origins = sources.selectExpr("source AS previous", "state AS origin", "touches")
    with_origin = salted_join(
        transitions.filter("previous IS NOT NULL"), origins, ["previous"]
    )
    to_source = salted_join(
        with_origin, sources.selectExpr("source", "state AS target"), ["source"]
    )
    to_goal = sources.selectExpr(
        "state AS origin", "0L AS target", "successes / touches AS chance"
    )
    return to_source.selectExpr(
        "origin", "target", "steps / touches AS chance"
    ).unionByName(to_goal)
