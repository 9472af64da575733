"""Streaming jobs for payment labels, weekly conversions, tracker revenue and install-to-payment matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.functions.dates import DAY_SECONDS, seconds_between
from subtally.functions.numbers import sum_money
from subtally.functions.payments import has_valid_device_id, is_successful
from subtally.jobs.labels import IncrementalLabels
from subtally.jobs.parallel import run_in_parallel
from subtally.operators.merge import union_by_name, upsert
from subtally.operators.skew import find_hot_keys, salted_join
from subtally.operators.totals import combine_measures
from subtally.periods import Grain
from subtally.plans.attribution import DEVICE_KEYS, build_device_lookup
from subtally.plans.campaigns import INSTALL, events_of_kind
from subtally.plans.conversions import PACK_PERIOD_KEYS, get_converted_payers
from subtally.plans.lifecycle import CONVERSION, SUBSCRIPTION_KEYS, Policy, deals
from subtally.sinks.tables import Table
from subtally.streaming.runner import (
    CATCH_UP,
    LiveTable,
    Schedule,
    add_to_totals,
    for_each_batch,
    for_each_deduplicated_batch,
    pin_settings,
)
from subtally.vocabulary import UNKNOWN_TRACKER
from subtally.workspace import materialize


def maintain_labels(
    payments: DataFrame,
    output: str,
    schedule: Schedule = CATCH_UP,
    policy: Policy = Policy.AFTER_PROMO,
) -> LiveTable:
    """Maintain each payment's label in ``<output>/labels``.

    A late-arriving promo changes the labels of later payments, so the subscription's history is relabelled. The history
    is read from the table because a hot key's history would not fit in per-key streaming state.
    """
    labeler = IncrementalLabels(payments.sparkSession, output, policy)
    query = for_each_batch(
        payments, labeler.add, [labeler.labels, labeler.milestones], output, schedule
    )
    return LiveTable(
        [query],
        lambda: labeler.labels.read().select(
            "payment_id", *SUBSCRIPTION_KEYS, "paid_at", "deal_type"
        ),
    )


def maintain_weekly_conversions(
    payments: DataFrame,
    output: str,
    schedule: Schedule = CATCH_UP,
    policy: Policy = Policy.AFTER_PROMO,
) -> LiveTable:
    """Maintain conversion counts per week and pack in ``<output>/report``.

    Each batch retracts its payers' previous contributions and adds their updated ones. ``payers`` also counts those
    without a device, and a group is removed when that count drops to zero.
    """
    spark, week = payments.sparkSession, Grain.WEEK
    labeler = IncrementalLabels(spark, output, policy, ["pack_name", "device_id"])
    report = Table(spark, f"{output}/report")

    def compute_deltas(milestones: DataFrame, sign: int) -> DataFrame:
        payers = get_converted_payers(
            deals(milestones.select("anchor.*"), CONVERSION), week
        )
        return payers.selectExpr(
            *PACK_PERIOD_KEYS,
            f"if(member IS NULL, 0, {sign}L) AS conversions",
            f"{sign}L AS payers",
        )

    def process_batch(batch: DataFrame) -> None:
        previous, updates = labeler.add(batch)
        measure_dfs = [
            compute_deltas(previous, -1),
            compute_deltas(upsert(previous, updates, SUBSCRIPTION_KEYS), 1),
        ]
        if report.exists():
            measure_dfs.append(report.read())
        report.replace(
            combine_measures(measure_dfs, PACK_PERIOD_KEYS).filter("payers > 0")
        )

    query = for_each_batch(
        payments,
        process_batch,
        [labeler.labels, labeler.milestones, report],
        output,
        schedule,
    )
    return LiveTable(
        [query], lambda: report.read().select(*week.keys(), "pack_name", "conversions")
    )


def maintain_tracker_revenue(
    payments: DataFrame, installs: DataFrame, output: str, schedule: Schedule = CATCH_UP
) -> LiveTable:
    """Maintain successful payment counts and revenue per day and first-install tracker in ``<output>/revenue``.

    ``installs`` is treated as static and is reduced to a lookup table on the first run.
    """
    spark = payments.sparkSession
    lookup = Table(spark, f"{output}/first_installs", bucket_by=DEVICE_KEYS)
    revenue = Table(spark, f"{output}/revenue", ["date", "tracker"])
    if not lookup.exists():
        lookup.replace(
            build_device_lookup(installs).selectExpr(
                "profile_id AS device_id", "tracker"
            )
        )

    def process_batch(batch: DataFrame) -> None:
        # Pre-aggregate by device and day to avoid join skew. Only these devices' lookup rows are shuffled.
        totals = batch.groupBy("date", "device_id").agg(
            F.count("*").alias("rows"), F.sum("amount").alias("amount")
        )
        device_totals = materialize(totals, spark)
        trackers = lookup.read(near=device_totals).join(
            device_totals, DEVICE_KEYS, "semi"
        )
        attributed = device_totals.join(trackers, DEVICE_KEYS, "left")
        by_tracker = attributed.fillna({"tracker": UNKNOWN_TRACKER}).groupBy(
            "date", "tracker"
        )
        add_to_totals(
            revenue,
            by_tracker.agg(
                F.sum("rows").alias("payments"), sum_money("amount").alias("revenue")
            ),
        )

    successful_payments = payments.filter(is_successful() & F.isnotnull("paid_at"))
    stream = successful_payments.select(
        "payment_id", F.to_date("paid_at").alias("date"), "device_id", "amount"
    )
    return LiveTable(
        [
            for_each_deduplicated_batch(
                stream, process_batch, [revenue], output, schedule
            )
        ],
        revenue.read,
    )


def match_installs_to_payments(
    ad_events: DataFrame,
    payments: DataFrame,
    output: str,
    schedule: Schedule = CATCH_UP,
    window_days: int = 7,
) -> LiveTable:
    """Match installs to successful payments in the next ``window_days``, writing each pair once to ``<output>/pairs``.

    Both event types are stored in ``<output>/events``, bucketed by device. Each batch is joined with itself and with
    its devices' previously stored events. Unlike a stream-stream join, whose state partitioning is fixed, this join can
    salt the currently hot device keys on either side. ``window_days`` must not change across restarts.
    """
    spark = payments.sparkSession
    pin_settings(spark, output, window_days=window_days)
    events = Table(spark, f"{output}/events", bucket_by=DEVICE_KEYS)
    pairs = Table(spark, f"{output}/pairs")

    def process_batch(batch: DataFrame) -> None:
        new_events = materialize(batch, spark)
        if events.exists():
            prior_events = materialize(
                salted_join(
                    events.read(near=new_events),
                    new_events.select(*DEVICE_KEYS).distinct(),
                    DEVICE_KEYS,
                    "semi",
                )
            )
            matches = union_by_name(
                [
                    _join_installs_to_payments(
                        new_events,
                        union_by_name([prior_events, new_events]),
                        window_days,
                    ),
                    _join_installs_to_payments(prior_events, new_events, window_days),
                ]
            )
        else:
            matches = _join_installs_to_payments(new_events, new_events, window_days)
        run_in_parallel(
            spark, lambda: pairs.append(matches), lambda: events.append(new_events)
        )

    installs = events_of_kind(ad_events, INSTALL).select(
        "event_id", "device_id", "ts", "campaign"
    )
    successful_payments = payments.filter(is_successful()).selectExpr(
        "payment_id", "device_id", "paid_at AS ts", "amount"
    )
    stream = union_by_name([installs, successful_payments]).filter(
        has_valid_device_id() & F.isnotnull("ts")
    )
    return LiveTable(
        [
            for_each_deduplicated_batch(
                stream, process_batch, [events, pairs], output, schedule
            )
        ],
        pairs.read,
    )


def _join_installs_to_payments(
    install_source: DataFrame, payment_source: DataFrame, window_days: int
) -> DataFrame:
    """Range-join installs to payments on device and a window-sized time bucket, so only nearby events are compared."""
    join_keys = [*DEVICE_KEYS, "stretch"]
    time_bucket = F.floor(F.unix_date(F.to_date("ts")) / window_days)
    installs = (
        install_source.filter("event_id IS NOT NULL")
        .withColumn("stretch", F.explode(F.array(time_bucket, time_bucket + 1)))
        .selectExpr(*join_keys, "event_id", "campaign", "ts AS installed_at")
    )
    payments = payment_source.filter("payment_id IS NOT NULL").withColumn(
        "stretch", time_bucket
    )
    payments = payments.select(*join_keys, "payment_id", "amount", "ts")
    return (
        salted_join(
            installs, payments, join_keys, hot_right=find_hot_keys(payments, join_keys)
        )
        .withColumn("delay_seconds", seconds_between("installed_at", "ts"))
        .filter(F.col("delay_seconds").between(0, window_days * DAY_SECONDS))
        .select(
            "event_id", "payment_id", "device_id", "campaign", "amount", "delay_seconds"
        )
    )
