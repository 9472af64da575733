"""Streaming jobs for ad events, web visits and analytics responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.functions.traffic import event_date
from subtally.jobs.parallel import run_in_parallel
from subtally.operators.totals import combine_measures
from subtally.plans import campaigns, kpis, web
from subtally.sinks.tables import Table
from subtally.sources import responses as stored
from subtally.streaming.runner import (
    CATCH_UP,
    LiveTable,
    Schedule,
    add_to_totals,
    append_to_folder,
    for_each_deduplicated_batch,
    upsert_aggregates,
)
from subtally.vocabulary import GOALS
from subtally.workspace import materialize


def maintain_campaign_funnel(
    ad_events: DataFrame, output: str, schedule: Schedule = CATCH_UP
) -> LiveTable:
    """Maintain funnel counts per day and campaign in ``<output>/funnel``."""
    funnel_table = Table(
        ad_events.sparkSession, f"{output}/funnel", ["date", "campaign"]
    )

    def process_batch(batch: DataFrame) -> None:
        add_to_totals(funnel_table, campaigns.count_units(batch))

    stream = campaigns.funnel_units(ad_events, event_date(), "campaign")
    return LiveTable(
        [
            for_each_deduplicated_batch(
                stream, process_batch, [funnel_table], output, schedule
            )
        ],
        funnel_table.read,
    )


def maintain_daily_kpis(
    responses: DataFrame, output: str, schedule: Schedule = CATCH_UP
) -> LiveTable:
    """Maintain daily KPIs per app in ``<output>/kpis`` and append invalid responses to ``<output>/rejected``."""
    kpi_table = Table(responses.sparkSession, f"{output}/kpis", kpis.KPI_KEYS)
    daily_kpis = kpis.kpis_from_responses(stored.usable(responses, *kpis.DAILY_KINDS))
    kpi_query = upsert_aggregates(daily_kpis, kpi_table, output, schedule)
    rejected_sink = append_to_folder(
        stored.rejected(responses, *kpis.DAILY_KINDS), f"{output}/rejected", schedule
    )
    return LiveTable([kpi_query, *rejected_sink.queries], kpi_table.read)


def maintain_visitor_kpis(
    visits: DataFrame, output: str, schedule: Schedule = CATCH_UP
) -> LiveTable:
    """Maintain daily counts of visits, visitors, new visitors and goals in ``<output>/days``.

    ``<output>/first_visits`` stores each visitor's first visit date. When a late-arriving visit moves that date
    earlier, the new-visitor count is decremented for the old date and incremented for the earlier one.
    """
    spark = visits.sparkSession
    daily_table = Table(spark, f"{output}/days", ["date"])
    first_visits = Table(
        spark, f"{output}/first_visits", ["visitor_id"], bucket_by=["visitor_id"]
    )

    def process_batch(batch: DataFrame) -> None:
        facts = materialize(batch, spark)
        first_visit_updates = materialize(
            _find_first_visit_updates(facts, first_visits)
        )
        goal_exprs = (f"bigint({goal}_visits) AS {goal}_visits" for goal in GOALS)
        deltas = [
            facts.selectExpr(
                "date",
                "bigint(visit_id IS NOT NULL) AS visits",
                "bigint(visit_id IS NULL) AS users",
            ),
            first_visit_updates.selectExpr(
                "stack(2, date, 1L, old_date, -1L) AS (date, new_users)"
            ).filter("date IS NOT NULL"),
            facts.selectExpr("date", *goal_exprs),
        ]
        run_in_parallel(
            spark,
            lambda: add_to_totals(daily_table, combine_measures(deltas, ["date"])),
            lambda: first_visits.upsert(first_visit_updates.drop("old_date")),
        )

    return LiveTable(
        [
            for_each_deduplicated_batch(
                _build_visit_facts(visits),
                process_batch,
                [daily_table, first_visits],
                output,
                schedule,
            )
        ],
        daily_table.read,
    )


def _build_visit_facts(visits: DataFrame) -> DataFrame:
    """Expand each visit into two rows: a visit row with goal flags, and a visitor row for counting daily visitors."""
    stack_expr = F.expr(
        "stack(2, visit_id, goals, NULL, NULL, NULL, visitor_id) AS (visit_id, goals, visitor_id)"
    )
    facts = visits.select(event_date(), stack_expr).filter(
        "visit_id IS NOT NULL OR visitor_id IS NOT NULL"
    )
    return facts.select("date", "visit_id", "visitor_id", *web.goal_flags())


def _find_first_visit_updates(facts: DataFrame, first_visits: Table) -> DataFrame:
    """Return visitors who are new (null ``old_date``) or whose first ``date`` now precedes the stored ``old_date``."""
    earliest = (
        facts.filter("visitor_id IS NOT NULL")
        .groupBy("visitor_id")
        .agg(F.min("date").alias("date"))
    )
    existing = (
        first_visits.read(near=facts).join(earliest, "visitor_id", "semi")
        if first_visits.exists()
        else earliest.limit(0)
    )
    joined = earliest.join(
        existing.withColumnRenamed("date", "old_date"), "visitor_id", "left"
    )
    return joined.filter("old_date IS NULL OR date < old_date")
