"""Predict which promo subscribers will convert to full price."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.functions.dates import DAY_SECONDS
from subtally.models import scoring
from subtally.periods import Period
from subtally.plans.attribution import Attribution
from subtally.plans.cohorts import get_trials
from subtally.plans.lifecycle import SUBSCRIPTION_KEYS
from subtally.workspace import materialize

FEATURES = {
    "pack": "pack_id",
    "price": "amount",
    "platform": "platform",
    "tracker": "tracker",
}


def score_promo_takers(
    payments: DataFrame,
    installs: DataFrame,
    scoring_period: Period,
    output_path: str,
    window_days: int = 45,
) -> DataFrame:
    """Score conversion within ``window_days`` for subscriptions whose first promo falls in ``scoring_period``.

    To prevent leakage from later payments, the model is trained only on promos whose conversion window closed
    before ``scoring_period`` begins. All features are known at the time of the promo.
    """
    if scoring_period.start is None:
        raise ValueError(
            "The scored period needs a start, before which the model learns."
        )
    trials = Attribution(installs, payments).first_install(
        get_trials(payments, ["amount", "platform", "device_id"])
    )
    converted = (F.col("delay_seconds") <= window_days * DAY_SECONDS).eqNullSafe(True)
    examples = materialize(
        scoring.with_categorical_features(
            trials, {name: F.col(column) for name, column in FEATURES.items()}
        ).select(
            *SUBSCRIPTION_KEYS, "promo_at", converted.alias("converted"), *FEATURES
        )
    )
    training_period = Period(end=scoring_period.start - timedelta(days=window_days))
    model = scoring.train(
        training_period.select(examples, "promo_at"), list(FEATURES), "converted"
    )
    scores = scoring.score(model, scoring_period.select(examples, "promo_at")).drop(
        *FEATURES
    )
    return scoring.publish_scores(model, scores, "converted", output_path)
