"""Attribution of payments to the ad trackers of the paying device's installs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.functions.numbers import MONEY_TOTAL, sum_counts, sum_money
from subtally.functions.payments import is_successful
from subtally.operators.lookup import lookup_join
from subtally.operators.merge import first_per_key
from subtally.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, salted_join
from subtally.vocabulary import UNKNOWN_TRACKER

DEVICE_KEYS = ["device_id"]


def tracker_or_unknown() -> Column:
    """Return ``tracker_name``, or ``unknown`` if it is null."""
    return F.coalesce("tracker_name", F.lit(UNKNOWN_TRACKER))


def get_device_installs(installs: DataFrame) -> DataFrame:
    """Return installs with a non-null ``profile_id``, renamed to ``device_id`` to match payments."""
    return installs.filter("profile_id IS NOT NULL").selectExpr(
        "profile_id AS device_id", "install_seq", "tracker_name"
    )


def first_installs(installs: DataFrame) -> DataFrame:
    """Return each device's first row from :func:`get_device_installs`, even if only a later one has a tracker."""
    return first_per_key(get_device_installs(installs), DEVICE_KEYS, ["install_seq"])


class Attribution:
    """Joins the install log on ``device_id`` to ``payments`` or any DataFrame derived from them.

    Every join adds the raw ``tracker_name`` and a ``tracker`` column, which is ``unknown`` if the name is null
    or no install matches. Null device IDs never match. ``payments`` is only used to sample hot devices for
    salting. Sampling runs on the first join and is skipped if ``hot_devices`` is given.

    ``first_installs`` is an optional bucketed table of the same log's first installs, which avoids shuffling them.
    """

    def __init__(
        self,
        installs: DataFrame,
        payments: DataFrame,
        hot_devices: HotKeys | None = None,
        first_installs: DataFrame | None = None,
    ):
        self._log = installs
        self._installs = get_device_installs(installs)
        self._stored_firsts = first_installs
        self._payments = payments
        self._known_hot = hot_devices

    @cached_property
    def _hot_devices(self) -> HotKeys:
        return (
            find_hot_keys(self._payments, DEVICE_KEYS)
            if self._known_hot is None
            else self._known_hot
        )

    def devices(self) -> DataFrame:
        """Return every device in the install log with the ``tracker`` of its first install."""
        return self._first_installs().withColumn("tracker", tracker_or_unknown())

    def first_install(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Attribute each row to its device's first install, even if only a later one has a tracker."""
        if self._stored_firsts is None:
            return self._join(df, self._first_installs(), how)
        joined_df = lookup_join(
            df, self._stored_firsts, "device_id", how, self._hot_devices
        )
        return joined_df.withColumn("tracker", tracker_or_unknown())

    def each_tracker(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Attribute each row to all its device's installs, as one row per tracker weighted by ``credits``.

        Weighted totals match :meth:`each_install`, without the join fan-out from reinstalls.
        """
        weights = self._installs.groupBy("device_id", "tracker_name").agg(
            F.count("*").alias("credits")
        )
        return self._join(df, weights, how).withColumn(
            "credits", F.expr("coalesce(credits, 1)")
        )

    def each_install(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join each row to every install of its device, for detail reports that list each attribution."""
        return self._join(
            df, self._installs, how, find_hot_keys(self._installs, DEVICE_KEYS)
        )

    def _first_installs(self) -> DataFrame:
        return (
            first_installs(self._log)
            if self._stored_firsts is None
            else self._stored_firsts
        )

    def _join(
        self,
        df: DataFrame,
        installs: DataFrame,
        how: str,
        hot_right: HotKeys = NO_HOT_KEYS,
    ) -> DataFrame:
        return salted_join(
            df, installs, DEVICE_KEYS, how, self._hot_devices, hot_right
        ).withColumn("tracker", tracker_or_unknown())


def attribution_weight(attributed_df: DataFrame) -> Column:
    """Return each attributed row's weight: ``credits`` if the column exists, otherwise 1."""
    return F.col("credits") if "credits" in attributed_df.columns else F.lit(1)


def weighted_sum(amount_col: str, weight: Column) -> Column:
    """Return the exact sum of ``amount_col`` weighted by ``weight``."""
    return sum_money(F.col(amount_col) * weight)


def build_device_lookup(installs: DataFrame) -> DataFrame:
    """Return each profile's first install and its tracker, install count and distinct non-null tracker count."""
    per_tracker = (
        installs.filter("profile_id IS NOT NULL")
        .groupBy("profile_id", "tracker_name")
        .agg(F.min("install_seq").alias("first_seq"), F.count("*").alias("rows"))
    )
    return per_tracker.groupBy("profile_id").agg(
        F.min("first_seq").alias("install_seq"),
        F.min_by(tracker_or_unknown(), "first_seq").alias("tracker"),
        F.sum("rows").alias("installs"),
        F.count("tracker_name").alias("trackers"),
    )


def _aggregate_by_device(payments: DataFrame, count_col: str) -> DataFrame:
    return payments.groupBy("device_id").agg(
        F.sum("amount").alias("amount"), F.count(count_col).alias("rows")
    )


def join_payments_to_installs(
    payments: DataFrame, attribution: Attribution, all_installs: bool
) -> DataFrame:
    """Inner join payments of any status to their device's first install, or to all of its installs."""
    df = payments.select("payment_id", "amount", "pack_name", "device_id")
    join_installs = (
        attribution.each_install if all_installs else attribution.first_install
    )
    return join_installs(df, "inner").selectExpr(
        *df.columns, "install_seq", "tracker_name AS tracker"
    )


def tracker_revenue(
    payments: DataFrame, attribution: Attribution, all_installs: bool
) -> DataFrame:
    """Sum revenue and count payments that have an amount, regardless of status, per non-null tracker.

    Payments are pre-aggregated by device to avoid a many-to-many join with installs.
    """
    join_installs = (
        attribution.each_tracker if all_installs else attribution.first_install
    )
    attributed_df = join_installs(
        _aggregate_by_device(payments, "amount"), "inner"
    ).filter("tracker_name IS NOT NULL")
    weight = attribution_weight(attributed_df)
    return attributed_df.groupBy("tracker").agg(
        weighted_sum("amount", weight).alias("revenue"),
        F.sum(F.col("rows") * weight).alias("payments"),
    )


def compute_reinstall_inflation(
    payments: DataFrame, attribution: Attribution
) -> DataFrame:
    """Compare each tracker's successful payments and revenue under first-install and all-installs attribution."""
    successful_payments = (
        payments.filter(is_successful())
        .select("payment_id", "device_id", "amount")
        .distinct()
    )
    device_totals = attribution.first_install(
        _aggregate_by_device(successful_payments, "*")
    ).selectExpr("device_id", "amount", "rows", "tracker_name AS first_name")
    first_install_weight = F.expr("int(tracker_name <=> first_name)")
    all_installs_weight = F.col("credits")
    tracker_totals = (
        attribution.each_tracker(device_totals)
        .groupBy("tracker")
        .agg(
            sum_counts(F.col("rows") * first_install_weight).alias("first_payments"),
            weighted_sum("amount", first_install_weight).alias("first_revenue"),
            sum_counts(F.col("rows") * all_installs_weight).alias("all_payments"),
            weighted_sum("amount", all_installs_weight).alias("all_revenue"),
        )
    )
    return tracker_totals.withColumn(
        "excess_revenue", F.expr("all_revenue - first_revenue").cast(MONEY_TOTAL)
    )
