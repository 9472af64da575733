"""Tests that skew-safe operators match their standard equivalents and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from subtally.operators import merge
from subtally.operators.components import connected_components
from subtally.operators.ordered import (
    AnyBefore,
    CountBefore,
    LastBefore,
    as_of_join,
    with_running_aggregates,
    top_n_per_group,
)
from subtally.operators.skew import NO_HOT_KEYS, find_hot_keys, salted_join
from subtally.operators.totals import combine_measures, with_grand_total
from tests.compare import assert_rows
from tests.rows import make_df, get_physical_plan


def make_skewed_df(spark, seed, num_rows, hot_keys=("hot", None)):
    """Build a random DataFrame with duplicates and nulls, assigning about half the rows to ``hot_keys``."""
    rng = random.Random(seed)
    rows = [
        (
            rng.choice(hot_keys) if rng.random() < 0.5 else f"k{rng.randrange(40)}",
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(12)]),
        )
        for _ in range(num_rows)
    ]
    return make_df(spark, "key string, at int, value int", rows + rows[:10] * 3)


def make_hot_key_df(spark, with_duplicates=False):
    key_expr = "if(id % 3 = 0, 0, id)"
    return spark.range(0, 240_000, 1, 16).selectExpr(
        f"{key_expr} AS key", f"{key_expr if with_duplicates else 'id'} AS at"
    )


def get_max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def always_shuffle(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_find_hot_keys_returns_only_skewed_keys(spark):
    df = make_hot_key_df(spark)
    hot_keys = find_hot_keys(df, ["key"])
    assert_rows(df.filter(hot_keys.contains(["key"])).select("key").distinct(), [(0,)])
    assert not find_hot_keys(df, ["at"])
    assert not find_hot_keys(df.limit(0), ["key"])


@pytest.mark.parametrize(
    ("how", "both_sides"),
    [
        ("inner", True),
        ("left", True),
        ("left", False),
        ("semi", False),
        ("anti", False),
    ],
)
def test_salted_join_equals_plain_join(
    spark, every_big_key_hot, always_shuffle, how, both_sides
):
    left_df = make_skewed_df(spark, 1, 200, ("hot", None, "left only"))
    right_df = make_skewed_df(spark, 2, 90, ("hot", None, "k1")).toDF(
        "key", "other_at", "other_value"
    )
    right_hot_keys = find_hot_keys(right_df, ["key"]) if both_sides else NO_HOT_KEYS
    joined_df = salted_join(left_df, right_df, ["key"], how, hot_right=right_hot_keys)
    assert "_left_salt" in get_physical_plan(joined_df)
    assert_rows(joined_df, left_df.join(right_df, "key", how))


@pytest.mark.parametrize("copies", [False, True])
def test_salted_join_spreads_hot_key_across_partitions(spark, always_shuffle, copies):
    df = make_hot_key_df(spark, copies)
    lookup_df = df.groupBy("key").agg(F.max("at").alias("last"))
    assert get_max_partition_share(df.join(lookup_df, "key")) > 1 / 3
    assert get_max_partition_share(salted_join(df, lookup_df, ["key"])) < 1 / 4


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="full"):
        salted_join(df, df, ["id"], "full")
    with pytest.raises(TypeError, match="same types"):
        salted_join(df, df.selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize("distinct", [False, True])
def test_running_aggregates_match_sequential_reference(spark, either_path, distinct):
    df = make_skewed_df(spark, 3, 400)
    is_large_value = (F.col("value") > 9).eqNullSafe(True)
    result_df = with_running_aggregates(
        df,
        ["key"],
        [F.coalesce("at", F.lit(99)), "value"],
        {"seen": AnyBefore(is_large_value), "last": LastBefore(F.col("value"))},
        {"since": CountBefore(F.col("seen"))},
        distinct=distinct,
    )
    expected, state_by_key = [], {}
    input_rows = set(df.collect()) if distinct else df.collect()
    for row in sorted(
        input_rows,
        key=lambda r: (
            99 if r.at is None else r.at,
            -1 if r.value is None else r.value,
        ),
    ):
        seen, last_value, count_since = state_by_key.get(row.key, (False, None, 0))
        expected.append((*row, seen, last_value, count_since))
        state_by_key[row.key] = (
            seen or (row.value or 0) > 9,
            last_value if row.value is None else row.value,
            count_since + seen,
        )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("copies", [False, True])
def test_running_aggregates_spread_hot_key_across_partitions(
    spark, always_shuffle, copies
):
    counts_df = with_running_aggregates(
        make_hot_key_df(spark, copies),
        ["key"],
        ["at"],
        {"earlier": CountBefore(F.lit(True))},
    )
    assert get_max_partition_share(counts_df.filter("earlier >= 0")) < 1 / 8
    assert counts_df.filter("key = 0").selectExpr(
        "count(DISTINCT earlier)", "max(earlier)"
    ).first() == (80_000, 79_999)


def test_running_aggregate_steps_share_one_shuffle_and_one_sort(spark):
    steps = {"a": AnyBefore(F.isnull("value"))}, {"b": AnyBefore(F.col("a"))}
    plan = get_physical_plan(
        with_running_aggregates(
            make_skewed_df(spark, 4, 20),
            ["key"],
            [F.isnull("at"), "at"],
            *steps,
            distinct=True,
        )
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_as_of_join_matches_brute_force_search(spark, either_path):
    df = make_skewed_df(spark, 5, 150).filter("at IS NOT NULL")
    events_df = (
        make_skewed_df(spark, 6, 80)
        .dropna(subset="value")
        .withColumnRenamed("value", "event_id")
    )
    joined_df = as_of_join(df, events_df, ["key"], "at", "event_id", "event")
    valid_events = events_df.dropna().collect()
    expected = [
        (
            *row,
            max(
                (
                    (e.at, e.event_id)
                    for e in valid_events
                    if e.key == row.key and e.at <= row.at
                ),
                default=None,
            ),
        )
        for row in set(df.collect())
    ]
    assert_rows(joined_df, expected)


def test_top_n_per_group_matches_window_ranking(spark):
    df = spark.range(5000).selectExpr(
        "least(id % 5, 2) AS key", "hash(id) % 50 AS score", "id"
    )
    order_by = [F.desc("score"), F.asc("id")]
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_rows(
        top_n_per_group(df, ["key"], order_by, 3), ranked_df.filter("rank <= 3")
    )


def test_connected_components_handles_long_chain_star_and_cycle(spark, either_path):
    chain = random.Random(7).sample(range(100, 400), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((50, neighbor) for neighbor in range(10, 90)),
        (1, 2),
        (2, 3),
        (3, 1),
        (5, None),
    ]
    expected = [
        (node, min(component))
        for component in (chain, range(10, 90), (1, 2, 3))
        for node in sorted(component)[1:]
    ]
    assert_rows(
        connected_components(make_df(spark, "a int, b int", edges), "a", "b"), expected
    )


def test_first_and_last_per_key_preserve_nulls(spark):
    df = make_df(
        spark,
        "key string, at int, value int",
        [(None, 1, None), (None, 2, 5), ("a", 1, 5), ("a", 2, None)],
    )
    assert_rows(
        merge.first_per_key(df, ["key"], ["at"]), [(None, 1, None), ("a", 1, 5)]
    )
    assert_rows(
        merge.last_per_key(df, ["key"], ["at"], n=F.count("*")),
        [(None, 2, 5, 2), ("a", 2, None, 2)],
    )


def test_merge_classifies_upserts_and_accumulates_totals(spark):
    target_df = make_df(
        spark,
        "key string, value int",
        [("x", 1), ("y", 2), ("z", 3), (None, None), ("n", None)],
    )
    updates_df = make_df(
        spark,
        "key string, value int",
        [("x", 1), ("y", 5), ("w", 4), (None, None), ("n", 0)],
    )
    merged_df = merge.build_merged_table(
        target_df, merge.classify_upserts(target_df, updates_df, ["key"]), ["key"]
    )
    unchanged_rows = [
        ("x", 1, "unchanged"),
        (None, None, "unchanged"),
        ("z", 3, "kept"),
    ]
    assert_rows(
        merged_df,
        [
            *unchanged_rows,
            ("y", 5, "updated"),
            ("n", 0, "updated"),
            ("w", 4, "inserted"),
        ],
    )
    assert_rows(
        merge.accumulate_totals(target_df, updates_df.dropna(), ["key"]),
        [("x", 2), ("y", 7), ("w", 4), ("n", 0)],
    )


def test_combine_measures_with_grand_total(spark):
    first_df = make_df(spark, "key string, a long", [("x", 1), (None, 2)])
    second_df = make_df(spark, "key string, b long", [("y", 3), (None, 4)])
    combined_df = with_grand_total(
        combine_measures([first_df, second_df], ["key"]), "b"
    )
    assert_rows(combined_df, [("x", 1, 0, 7), ("y", 0, 3, 7), (None, 2, 4, 7)])
