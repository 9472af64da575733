"""Train, save and evaluate probabilistic binary classifiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.jobs.parallel import run_in_parallel
from subtally.operators.merge import union_by_name
from subtally.sinks.tables import publish_table
from subtally.sinks.versions import VersionStore
from subtally.workspace import materialize

# Feature hashing keeps the model size fixed regardless of the number of packs and trackers.
_NUM_HASHED_FEATURES = 2**14
# Inverse variance of the prior on each coefficient, equivalent to a standard deviation of 0.5 in log-odds.
_PRIOR_PRECISION = 4.0


def with_categorical_features(
    df: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Add the features as string columns so that the model treats them as categorical."""
    return df.withColumns(
        {name: expr.cast("string") for name, expr in features.items()}
    )


def train(
    examples: DataFrame, feature_cols: list[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression of the boolean ``label_col`` on the categorical ``feature_cols``.

    Identical examples are aggregated into one weighted row, so each optimizer iteration scans far fewer rows. One
    featureless pseudo-observation per class acts as a prior and allows training on single-class data.
    """
    example_counts = examples.groupBy(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    ).count()
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    weighted_examples = materialize(union_by_name([example_counts, prior]))
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / weighted_examples.agg(F.sum("count")).first()[0],
        standardization=False,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=feature_cols, outputCol="features"
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted probability of the positive class as ``score``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def evaluate_scores(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return a single row of ranking and calibration metrics, including ROC AUC and the Brier score."""
    scores_and_labels = predictions.select(
        "score", F.col(label_col).cast("double").alias("label")
    )
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        scores_and_labels
    )
    return scores_and_labels.agg(
        F.count("*").alias("rows"),
        F.avg("label").alias("actual_share"),
        F.avg("score").alias("mean_score"),
        F.expr("avg(pow(score - label, 2)) AS brier_score"),
        F.when(F.min("label") < F.max("label"), roc_auc).alias("roc_auc"),
    )


def publish_scores(
    model: PipelineModel, predictions: DataFrame, label_col: str, output_path: str
) -> DataFrame:
    """Publish the ``model``, its held-out ``scores`` and their ``quality`` metrics under ``output_path``."""
    spark = predictions.sparkSession
    scores = publish_table(predictions, f"{output_path}/scores")

    def save_model() -> None:
        with VersionStore(spark, f"{output_path}/model").publishing() as version_dir:
            model.save(version_dir)

    run_in_parallel(
        spark,
        save_model,
        lambda: publish_table(
            evaluate_scores(scores, label_col), f"{output_path}/quality"
        ),
    )
    return scores


def load_model(spark: SparkSession, output_path: str) -> PipelineModel:
    """Load the latest model published under ``output_path``."""
    return PipelineModel.load(VersionStore(spark, f"{output_path}/model").latest())
