"""Tests that validate sketches against exact counts, and models against held-out outcomes or brute-force results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from subtally.models import (
    churn,
    install_forecast,
    promo_conversion,
    scoring,
    segments,
    source_removal,
)
from subtally.periods import Period
from subtally.plans import estimates
from subtally.queries import estimates as queries
from subtally.queries.sql_parts import (
    SUCCESSFUL,
    with_tracker,
    labelled,
    is_organic_source,
)
from subtally.sinks.tables import Table
from subtally.sources.tables import read_table, read_tables
from tests.compare import assert_rows, run_sql
from tests.rows import CANCELLED, make_df, make_payment, get_physical_plan, table


@pytest.fixture(scope="module", params=["awkward", "sf0.01", "sf0.1"])
def data_dir(samples, awkward_dir, request):
    return awkward_dir if request.param == "awkward" else str(samples / request.param)


@pytest.fixture
def learnable(data_dir, awkward_dir):
    """Return False for the edge-case dataset: it is pure noise, so only rows and score ranges are checked."""
    return data_dir != awkward_dir


def query_exact_rows(sql, data_dir):
    return run_sql(sql, data_dir)[1]


def assert_close_counts(estimated_df, exact_rows):
    actual, expected = (
        {tuple(row[:-1]): row[-1] for row in rows}
        for rows in (estimated_df.collect(), exact_rows)
    )
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[group] - count) <= max(2, 0.05 * count)
        for group, count in expected.items()
    )


def test_approx_visitor_reach_is_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT grain, date_trunc(grain, ts)::DATE, traffic, count(DISTINCT visitor_id) FROM (
            SELECT *, unnest(['all', if({is_organic_source("source")}, 'organic', 'non_organic')]) AS traffic
            FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM visits WHERE visitor_id IS NOT NULL))
        GROUP BY ALL"""
    assert_close_counts(
        queries.approx_visitor_reach(spark, data_dir), query_exact_rows(sql, data_dir)
    )


def test_approx_tracker_payers_is_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT date_trunc('month', paid_at)::DATE AS month, tracker, count(DISTINCT email) FROM {with_tracker("payments")}
        WHERE {SUCCESSFUL} AND email IS NOT NULL AND paid_at IS NOT NULL GROUP BY CUBE (month, tracker)"""
    assert_close_counts(
        queries.approx_tracker_payers(spark, data_dir), query_exact_rows(sql, data_dir)
    )


TRIALS_SQL = f"""
    SELECT email, pack_id, min(paid_at) FILTER (deal_type = 'promo') AS promo_at,
           date_diff('second', promo_at, min(paid_at) FILTER (deal_type = 'full')) AS delay
    FROM {labelled()} GROUP BY email, pack_id"""


def test_conversion_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"SELECT pack_id, list(delay ORDER BY delay) FROM ({TRIALS_SQL}) WHERE delay IS NOT NULL GROUP BY pack_id"
    delays = dict(query_exact_rows(sql, data_dir))
    actual = queries.approx_conversion_delay(spark, data_dir).collect()
    assert {row.pack_id: row.conversions for row in actual} == {
        pack_id: len(values) for pack_id, values in delays.items()
    }
    for pack_id, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(delays[pack_id], value) + 1,
                bisect_right(delays[pack_id], value) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_finds_heavy_hitters_in_high_cardinality_columns(spark):
    email_expr = "CASE WHEN id % 100 = 0 THEN 'just' WHEN id % 204 = 1 THEN 'rare' WHEN id % 2 = 0 THEN string(id) END"
    payments = spark.range(0, 400_000, 1, 7).selectExpr(
        f"{email_expr} AS email", "string(least(id, 300000)) AS device_id"
    )
    actual = {
        (row.field, row.value): row.estimated_rows
        for row in estimates.find_heavy_hitters(payments).collect()
    }
    assert actual == pytest.approx(
        {("email", "just"): 4_000, ("device_id", "300000"): 100_000}, abs=1_000
    )
    assert_rows(
        estimates.find_heavy_hitters(payments, fields=["device_id"]).select("value"),
        [("300000",)],
    )


def compute_removal_effects_reference(paths):
    """Compute removal effects by iterating the Markov chain's state distribution with each source removed in turn."""
    transitions = defaultdict(Counter)
    for path in paths:
        for src, dst in zip(["start", *path], path):
            transitions[src][dst] += 1

    def compute_conversion(removed_source):
        mass, success_prob = Counter(start=1.0), 0.0
        for _ in range(500):
            next_mass = Counter()
            for src in mass.keys() - {removed_source, "success", "failure"}:
                next_mass.update(
                    {
                        dst: mass[src] * n / transitions[src].total()
                        for dst, n in transitions[src].items()
                    }
                )
            mass, success_prob = next_mass, success_prob + next_mass["success"]
        return success_prob

    effects = {
        source: 1 - compute_conversion(source) / compute_conversion(None)
        for source in list(transitions)
        if source != "start"
    }
    return [
        (name, transitions[name].total(), effect, effect / sum(effects.values()))
        for name, effect in effects.items()
    ]


@pytest.mark.parametrize("tile", [100, 2, 1])
def test_removal_effects_match_reference(spark, tile):
    choice = random.Random(1).choice
    rows = []
    paths = []
    for visitor_id in range(80):
        path = []
        for _ in range(choice([1, 2, 3])):
            source = choice(["ad", "AD", " ad", "mail", None])
            goals = choice([["vod"], ["VOD", None], None])
            rows.append((len(rows), visitor_id, "2025-01-01", source, goals, None))
            if "success" not in path:
                path += [(source or "undefined").lower()] + ["success"] * (
                    goals == ["vod"]
                )
        paths.append(path if "success" in path else [*path, "failure"])
    visits = table(
        spark,
        "visits",
        [*rows, *rows[:9], {"visit_id": -1, "ts": "2025-01-01", "source": "nobody"}],
    )
    assert_rows(
        source_removal.compute_removal_effects(visits, tile=tile),
        compute_removal_effects_reference(paths),
    )


def test_removal_effects_on_large_markov_chain(spark):
    """Each of n sources in a cycle transitions to the next with probability 1/2, so 2/n of paths visit it, converting or not."""
    num_sources = 1100
    visits = spark.range(2 * num_sources).selectExpr(
        "id AS visit_id",
        "id div 2 AS visitor_id",
        "timestamp_ntz '2025-01-01' AS ts",
        f"string((id + 1) div 2 % {num_sources}) AS source",
        "if(id % 2 = 1, array('vod'), NULL) AS goals",
    )
    assert_rows(
        source_removal.compute_removal_effects(visits).drop("source"),
        [(2, 2 / num_sources, 1 / num_sources)] * num_sources,
    )


def test_removal_effects_are_zero_without_conversions(spark):
    visits = table(
        spark,
        "visits",
        [{"visit_id": 1, "visitor_id": 1, "ts": "2025-01-01", "source": "ad"}],
    )
    assert_rows(source_removal.compute_removal_effects(visits), [("ad", 1, 0.0, 0.0)])


def assert_good_scores(spark, scored_df, label_col, min_auc, output_dir):
    pdf = scored_df.toPandas()
    n_pos = pdf[label_col].sum()
    n_neg = (~pdf[label_col]).sum()
    auc = (pdf["score"].rank()[pdf[label_col]].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= min_auc
    assert pdf["score"].mean() == pytest.approx(pdf[label_col].mean(), abs=0.1)
    assert Table(
        spark, f"{output_dir}/quality"
    ).read().first().roc_auc == pytest.approx(auc, abs=0.005)
    assert len(scoring.load_model(spark, str(output_dir)).stages) == 2


def test_promo_model_scores_holdout_period(spark, data_dir, learnable, tmp_path):
    tables = read_tables(spark, data_dir, "payments", "installs")
    scored_df = promo_conversion.score_promo_takers(
        *tables, Period(date(2025, 3, 1), date(2025, 5, 15)), str(tmp_path)
    )
    sql = f"""
        SELECT email, pack_id, promo_at, coalesce(delay <= 45 * 86400, false) FROM ({TRIALS_SQL})
        WHERE promo_at::DATE BETWEEN '2025-03-01' AND '2025-05-14'"""
    assert_rows(scored_df.drop("score"), query_exact_rows(sql, data_dir))
    assert all(0 <= row.score <= 1 for row in scored_df.collect())
    if learnable:
        assert_good_scores(spark, scored_df, "converted", 0.64, tmp_path)


def test_churn_model_scores_holdout_period(spark, data_dir, learnable, tmp_path):
    tables = read_tables(spark, data_dir, "payments", "installs")
    scored_df = churn.score_subscribers(*tables, date(2025, 5, 1), str(tmp_path))
    sql = f"""
        SELECT email, pack_id, NOT bool_or(day BETWEEN 0 AND 44)
        FROM (SELECT *, paid_at::DATE - DATE '2025-05-01' AS day FROM payments)
        WHERE {SUCCESSFUL} AND email IS NOT NULL AND pack_id IS NOT NULL
        GROUP BY email, pack_id HAVING bool_or(day BETWEEN -35 AND -1)"""
    assert_rows(scored_df.drop("score"), query_exact_rows(sql, data_dir))
    assert all(0 <= row.score <= 1 for row in scored_df.collect())
    if learnable:
        assert_good_scores(spark, scored_df, "churned", 0.68, tmp_path)


def test_subscriber_features_and_labels_at_each_cutoff(spark, either_path):
    attempts = [
        *[make_payment("1", "2025-01-25 00:00", "promo", device_id=None)] * 2,
        make_payment("2", "2025-02-27 10:00", status=CANCELLED),
        make_payment("3", "2025-04-14 23:59"),
        make_payment("3", "2025-04-14 23:59", exported_on="2025-06-02"),
        make_payment("4", "2025-04-14 23:59", device_id="bb02"),
        make_payment("5", "2025-05-02 10:00", status=CANCELLED),
        make_payment("6", "2025-06-15 00:00"),
        make_payment("7", "2025-01-24 23:59", pack_id=20),
        make_payment("8", "2025-04-30 23:59", pack_id=20),
        make_payment("9", "2025-05-01 00:00", pack_id=20),
        make_payment("10", "2025-04-30 10:00", email=None),
    ]
    march, may = date(2025, 3, 1), date(2025, 5, 1)
    actual = churn.get_active_subscribers(
        table(spark, "payments", attempts), [may, march]
    )
    columns = (
        "last_paid.payment_id",
        "date(last_attempt_at)",
        "payments",
        "churned",
        "device_id",
        "idle_days",
    )
    expected = [
        (10, march, "1", date(2025, 2, 27), 1, False, None, 35),
        (10, may, "4", date(2025, 4, 14), 3, True, "bb02", 17),
        (20, may, "8", date(2025, 4, 30), 2, False, "aa01", 1),
    ]
    assert_rows(actual.selectExpr("pack_id", "cutoff", *columns), expected)


def test_payments_are_shuffled_and_sorted_once_for_all_cutoffs(spark):
    payments = table(
        spark,
        "payments",
        [make_payment(f"p{month}", f"2025-0{month}-15 10:00") for month in range(1, 6)],
    )
    plan = get_physical_plan(
        churn.get_active_subscribers(
            payments, [date(2025, month, 1) for month in range(2, 7)]
        )
    )
    after_explode, before_explode = plan.split("Generate ")
    blocking_operators = "Exchange ", "Sort [", "HashAggregate("
    assert [before_explode.count(operator) for operator in blocking_operators] == [
        1,
        1,
        0,
    ]
    assert not any(operator in after_explode for operator in blocking_operators)


def test_future_payments_do_not_leak_into_scores(spark, samples, tmp_path):
    payments, installs = read_tables(
        spark, str(samples / "sf0.001"), "payments", "installs"
    )
    cutoff = date(2025, 5, 1)
    censored_payments = payments.where(
        (F.to_date("paid_at") < cutoff) | (F.col("is_promo") == 1)
    )
    scorers = [
        lambda df: churn.score_subscribers(df, installs, cutoff, str(tmp_path)),
        lambda df: promo_conversion.score_promo_takers(
            df, installs, Period(cutoff), str(tmp_path)
        ),
    ]
    for scorer in scorers:
        full_scores, censored_scores = (
            {row[:2]: row.score for row in scorer(df).collect()}
            for df in (payments, censored_payments)
        )
        assert full_scores and censored_scores == pytest.approx(full_scores, abs=1e-6)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, samples, tmp_path
):
    events = read_table(spark, str(samples / "sf0.1"), "ad_events")
    start_date = date(2025, 6, 16)
    censored_forecast = install_forecast.forecast_installs(
        Period(end=start_date).select(events, "ts"), start_date, str(tmp_path)
    )
    forecast = install_forecast.forecast_installs(events, start_date, str(tmp_path))
    assert_rows(forecast.drop("actual"), censored_forecast.drop("actual"))
    assert_rows(forecast.groupBy("channel").count().select("count").distinct(), [(14,)])
    error = Table(spark, f"{tmp_path}/error").read().first()
    assert (
        error.installs > 1000 and error.absolute_error < error.last_week_absolute_error
    )


def test_forecast_is_robust_to_outlier_install_timestamp(spark, samples, tmp_path):
    events = read_table(spark, str(samples / "sf0.1"), "ad_events")
    errors = []
    outlier_df = table(
        spark,
        "ad_events",
        [{"kind": "install", "ts": "1970-01-01", "device_id": "old"}],
    )
    for df in (events, events.union(outlier_df)):
        install_forecast.forecast_installs(df, date(2025, 6, 16), str(tmp_path))
        errors.append(Table(spark, f"{tmp_path}/error").read().first().absolute_error)
    assert errors[1] == pytest.approx(errors[0], rel=0.03)


def test_forecast_actuals_count_distinct_install_devices_per_day(spark, tmp_path):
    installs = [
        ("06-01", "d0"),
        ("06-16", "d1"),
        ("06-16", "d1"),
        ("06-16", "d2"),
        ("06-16", None),
        ("06-29", "d1"),
    ]
    events = [
        {"kind": "install", "ts": f"2025-{day}", "device_id": device}
        for day, device in installs
    ]
    events += [{"kind": "click", "ts": "2025-06-17", "device_id": "d3"}]
    forecast = install_forecast.forecast_installs(
        table(spark, "ad_events", events), date(2025, 6, 16), str(tmp_path)
    )
    nonzero_actuals = forecast.where("actual > 0").drop("forecast")
    assert_rows(
        nonzero_actuals,
        [("organic", date(2025, 6, 16), 2), ("organic", date(2025, 6, 29), 1)],
    )


def test_forecast_handles_channels_with_sparse_history(spark, tmp_path):
    installs = [
        (" New ", "2025-06-15", "d1"),
        ("deviceless", "2025-06-01", None),
        ("too late", "2025-06-17", "d2"),
    ]
    events = [
        {"kind": "install", "publisher": name, "ts": ts, "device_id": device}
        for name, ts, device in installs
    ]
    forecast = install_forecast.forecast_installs(
        table(spark, "ad_events", events), date(2025, 6, 16), str(tmp_path)
    )
    assert_rows(forecast.drop("date"), [("new", 0, 1.0), ("deviceless", 0, 0.0)] * 14)


def test_segments_have_low_within_cluster_variance(spark, data_dir, tmp_path):
    payers = segments.segment_payers(
        read_table(spark, data_dir, "payments"), date(2025, 6, 30), str(tmp_path)
    )
    sql = f"""
        SELECT email, DATE '2025-06-30' - max(paid_at)::DATE, count(*), coalesce(sum(amount), 0)
        FROM (SELECT DISTINCT * FROM payments)
        WHERE {SUCCESSFUL} AND email <> 'guest@example.com' AND paid_at < '2025-06-30' GROUP BY email"""
    assert_rows(payers.drop("segment"), query_exact_rows(sql, data_dir))

    pdf = payers.toPandas()
    log_features = np.log1p(pdf[list(segments.RFM_COLUMNS)].to_numpy(float))
    labels = pdf["segment"].to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()
    sizes = Table(spark, f"{tmp_path}/segments").read().select("segment", "payers")
    assert_rows(sizes, Counter(labels.tolist()).items())


def test_payers_with_identical_features_share_one_segment(spark, tmp_path):
    payments = table(
        spark,
        "payments",
        [make_payment(name, "2025-06-01", email=name, amount=-5) for name in "abc"],
    )
    assert_rows(
        segments.segment_payers(payments, date(2025, 6, 30), str(tmp_path)).select(
            "segment"
        ),
        [(0,)] * 3,
    )


def test_single_class_training_data_yields_valid_probability(spark):
    train_df = make_df(spark, "pack string, won boolean", [("a", True)] * 8)
    assert (
        0.5
        < scoring.score(scoring.train(train_df, ["pack"], "won"), train_df)
        .first()
        .score
        < 1
    )
