"""Score documents from a small labelled set using co-training (Blum and Mitchell, 1998).

Two logistic regression models are trained on different feature views. The content view describes the text: character
classes, hashed byte-pair and word counts, and n-gram repetition. The metadata view describes the document's origin
and structure: source, language, size, layout and compression ratio.

In each round, both models score all unlabelled documents, and each model's most confident predictions become
pseudo-labels for the other. Each model is calibrated on held-out labels, and the two calibrated outputs are finally
combined into a single probability.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.llm.frames import (
    map_batches,
    deduplicate_by_key,
    materialize,
    working_tables,
)
from subtally.llm.tokens import (
    Bytes,
    RollingHash,
    Words,
    list_values,
    sum_per_text,
    text_column,
    window_starts,
)

_PAIR_BINS = 256
_WORD_BINS = 64
_CATEGORY_BINS = 64
_LAYOUT_MEASURES = 6
# ASCII character classes counted separately from lowercase letters and non-ASCII characters.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'",
    "!?",
    "#*$%&|<>=+_~^@",
)
VIEW_WIDTHS = {
    "content": _PAIR_BINS + _WORD_BINS + len(_CHARACTER_CLASSES) + 2,
    "metadata": _CATEGORY_BINS + 2 * _LAYOUT_MEASURES,
}
# Every Nth labelled row is held out of training for calibration.
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters. The driver collects at most ``max_labelled + 2 * exchanges * (growth + 1)`` rows.

    In each of up to ``exchanges`` rounds, a view pseudo-labels about ``growth`` documents, stratified by class. A
    document qualifies if its calibrated probability is at least ``confidence`` and the other view does not predict
    the opposite class at that threshold. The total weight of the pseudo-labels is capped at ``pseudo_weight`` times
    that of the true labels, so the weaker view cannot override the true labels.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    growth: int = 1_000
    confidence: float = 0.9
    ridge: float = 0.01
    seed: int = 0
    pseudo_weight: float = 0.2


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of log-odds."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        return features @ self.weights + self.bias

    def then(self, outer: LogisticModel) -> LogisticModel:
        """Compose this model with ``outer``, which takes this model's log-odds as its only feature."""
        return LogisticModel(
            self.weights * outer.weights[0], self.bias * outer.weights[0] + outer.bias
        )


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    category_cols: Sequence[str] = ("source", "lang"),
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train on a labelled subset and predict, for every document, the probability that ``label_col`` is 1.

    Returns ``doc_id``, ``score``, ``kept`` (score >= 0.5), the per-view ``content_score`` and ``metadata_score``,
    and the ``pseudo_label`` assigned during training, if any. ``category_cols`` are the categorical columns of
    ``docs`` that describe a document's origin.

    Labels that are not 0 or 1, conflict or match no document are ignored; with no valid labels, every score is 0.5.
    Null text is treated as empty, and null is a separate category. Ties are broken by a seeded hash of the id. Rows
    with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_key(docs, values=["text", *category_cols])
    category_bins = F.array(
        *(
            F.pmod(F.xxhash64(F.lit(name), name), F.lit(_CATEGORY_BINS))
            for name in category_cols
        )
    )
    with working_tables(spark) as keep:
        input_df = docs.select(
            "doc_id", "text", category_bins.cast("array<long>").alias("bins")
        )
        views = materialize(
            map_batches(
                input_df, _both_views, "doc_id long, content binary, metadata binary"
            )
        )
        valid_labels = materialize(
            _get_valid_labels(labels, label_col).join(views, "doc_id", "semi")
        )
        models, ensemble, pseudo_labels = _co_train(views, valid_labels, config)

        log_odds = sum(
            (
                F.col(view) * float(weight)
                for view, weight in zip(models, ensemble.weights)
            ),
            F.lit(ensemble.bias),
        )
        pseudo_labels_df = spark.createDataFrame(
            pseudo_labels.select(["doc_id", "label"])
        ).toDF("doc_id", "pseudo_label")
        return keep(
            _predict_log_odds(views, models)
            .join(F.broadcast(pseudo_labels_df), "doc_id", "left")
            .select(
                "doc_id",
                (1 / (1 + F.exp(-log_odds))).alias("score"),
                (log_odds >= 0).alias("kept"),
                *(
                    (1 / (1 + F.exp(-F.col(view)))).alias(f"{view}_score")
                    for view in models
                ),
                "pseudo_label",
            )
        )


def _get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    binary_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    consistent_labels = (
        binary_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    return consistent_labels.withColumn("label", F.col("label").cast("int"))


def _co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> tuple[dict[str, LogisticModel], LogisticModel, pa.Table]:
    """Run co-training and return the calibrated per-view models, the ensemble model and the pseudo-labelled rows."""
    sample = labels.orderBy(F.xxhash64(F.lit(config.seed), "doc_id")).limit(
        config.max_labelled
    )
    sample = _collect_features(
        views, sample.withColumn("teacher", F.lit("labels")), config
    )
    is_held_out = (
        np.arange(sample.num_rows) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    labelled = sample.filter(~is_held_out)
    held_out = sample.filter(is_held_out)
    pseudo_labels = sample.schema.empty_table()
    positive_rate = (sample["label"].to_numpy().sum() + 1) / (sample.num_rows + 2)

    models = _fit_views(labelled, held_out, config)
    for _ in range(config.exchanges):
        pseudo_ids = views.sparkSession.createDataFrame(
            pseudo_labels.select(["doc_id"])
        )
        unlabelled = (
            _predict_log_odds(views, models)
            .join(F.broadcast(pseudo_ids), "doc_id", "anti")
            .join(labels, "doc_id", "anti")
        )
        new_rows = _collect_features(
            views,
            _select_pseudo_labels(materialize(unlabelled), positive_rate, config),
            config,
        )
        if not new_rows.num_rows:
            break
        pseudo_labels = pa.concat_tables(
            [pseudo_labels, new_rows], promote_options="default"
        )
        models = _fit_views(
            pa.concat_tables([labelled, pseudo_labels], promote_options="default"),
            held_out,
            config,
        )

    log_odds = np.column_stack(
        [
            model.log_odds(_unpack_features(held_out, view))
            for view, model in models.items()
        ]
    )
    return (
        models,
        _fit_calibration(log_odds, held_out["label"].to_numpy()),
        pseudo_labels,
    )


def _collect_features(
    views: DataFrame, selected_docs: DataFrame, config: CoTrainingConfig
) -> pa.Table:
    """Collect the features of a bounded set of documents to the driver, sorted by a seeded hash of the id."""
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id").alias("turn")
    return (
        views.join(F.broadcast(selected_docs), "doc_id")
        .select("*", sort_key)
        .toArrow()
        .sort_by("turn")
    )


def _select_pseudo_labels(
    log_odds: DataFrame, positive_rate: float, config: CoTrainingConfig
) -> DataFrame:
    """Select each view's most confident documents per class, with the predicted ``label`` and the ``teacher`` view."""
    threshold = math.log(config.confidence / (1 - config.confidence))
    candidates = [
        log_odds.filter(
            (sign * F.col(view) >= threshold) & (sign * F.col(other_view) > -threshold)
        )
        .orderBy(
            F.floor(-sign * 1e6 * F.col(view)), F.xxhash64(F.lit(config.seed), "doc_id")
        )
        .limit(math.ceil(class_prior * config.growth))
        .select("doc_id", F.lit(label).alias("label"), F.lit(view).alias("teacher"))
        for view, other_view in permutations(VIEW_WIDTHS)
        for label, sign, class_prior in (
            (1, 1, positive_rate),
            (0, -1, 1 - positive_rate),
        )
    ]
    teacher = F.when(F.count("*") > 1, "both").otherwise(F.min("teacher"))
    return (
        reduce(DataFrame.unionByName, candidates)
        .groupBy("doc_id")
        .agg(
            F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"),
            teacher.alias("teacher"),
        )
        .dropna()
    )


def _fit_views(
    rows: pa.Table, held_out: pa.Table, config: CoTrainingConfig
) -> dict[str, LogisticModel]:
    """Fit and calibrate one model per view, excluding pseudo-labels produced by that view alone."""
    models = {}
    for view in VIEW_WIDTHS:
        train_rows = rows.select([view, "label", "teacher"]).filter(
            rows["teacher"].to_numpy() != view
        )
        is_true_label = train_rows["teacher"].to_numpy() == "labels"
        weights = np.where(
            is_true_label,
            1,
            min(
                1,
                config.pseudo_weight
                * is_true_label.sum()
                / max(1, (~is_true_label).sum()),
            ),
        )
        model = fit_logistic(
            _unpack_features(train_rows, view),
            train_rows["label"].to_numpy(),
            config.ridge,
            row_weights=weights,
        )
        raw_log_odds = model.log_odds(_unpack_features(held_out, view))
        models[view] = model.then(
            _fit_calibration(raw_log_odds[:, None], held_out["label"].to_numpy())
        )
    return models


def _fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> LogisticModel:
    """Fit Platt scaling on one or more models' log-odds. With few labels, the prior keeps it close to their mean."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    return fit_logistic(log_odds, targets, ridge=1.0, prior=1 / log_odds.shape[1])


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    prior: float = 0.0,
    row_weights: np.ndarray | float = 1.0,
) -> LogisticModel:
    """Fit logistic regression with damped Newton steps, shrinking weights towards ``prior`` and the bias towards 0."""
    design = np.column_stack([features, np.ones(len(features))])
    prior_mean = np.append(np.full(features.shape[1], prior), 0.0)

    def compute_loss(params: np.ndarray) -> float:
        log_odds = design @ params
        log_loss = np.logaddexp(0, log_odds) - targets * log_odds
        return np.sum(row_weights * log_loss) + ridge / 2 * np.sum(
            (params - prior_mean) ** 2
        )

    params, weighted_design = prior_mean, np.empty_like(design)
    while True:
        probs = (1 + np.tanh(design @ params / 2)) / 2
        gradient = design.T @ (row_weights * (probs - targets)) + ridge * (
            params - prior_mean
        )
        np.multiply(
            design,
            np.sqrt(row_weights * probs * (1 - probs))[:, None],
            out=weighted_design,
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + ridge * np.eye(len(params)), gradient
        )
        prev_loss = compute_loss(params)
        while (new_loss := compute_loss(params - step)) > prev_loss:
            step /= 2
        params = params - step
        if prev_loss - new_loss < 1e-4:
            return LogisticModel(params[:-1], float(params[-1]))


def _predict_log_odds(views: DataFrame, models: dict[str, LogisticModel]) -> DataFrame:
    return map_batches(
        views,
        _apply_models,
        "doc_id long, content double, metadata double",
        models=models,
    )


def _apply_models(
    batch: pa.RecordBatch, models: dict[str, LogisticModel]
) -> Iterator[pa.RecordBatch]:
    log_odds = {
        view: model.log_odds(_unpack_features(batch, view))
        for view, model in models.items()
    }
    yield pa.record_batch({"doc_id": batch["doc_id"], **log_odds})


def _unpack_features(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    packed = rows[view].combine_chunks() if isinstance(rows, pa.Table) else rows[view]
    return Bytes(packed).data.view(np.float16).reshape(-1, VIEW_WIDTHS[view])


def _pack_features(features: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(features, np.float16).view(np.uint8)
    return text_column(data.ravel(), np.arange(len(data) + 1) * data.shape[1])


def _both_views(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = Words(batch["text"])
    content = _extract_content_features(words)
    metadata = _extract_metadata_features(words, *list_values(batch["bins"]))
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "content": _pack_features(content),
            "metadata": _pack_features(metadata),
        }
    )


def _histograms(bins: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    return np.array(
        [
            np.bincount(text_bins, minlength=n_bins)
            for text_bins in np.split(bins, offsets[1:-1])
        ]
    )


def _normalized_histograms(
    bins: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    return _histograms(bins, offsets, n_bins) / np.maximum(np.diff(offsets), 1)[:, None]


def _extract_content_features(words: Words) -> np.ndarray:
    """Compute byte-pair, word, character-class and duplicate n-gram frequencies for each text.

    The many hashed features are noisy, so they are scaled down.
    """
    data = words.bytes.data
    text_offsets = words.bytes.offsets
    hashes = words.hashes()
    prev_bytes = np.append(np.uint8(0), data)
    prev_bytes[text_offsets] = 0
    pair_freqs = _normalized_histograms(
        prev_bytes[:-1] * np.uint8(167) + data, text_offsets, _PAIR_BINS
    )
    word_freqs = _normalized_histograms(
        (hashes % _WORD_BINS).astype(np.uint8), words.offsets, _WORD_BINS
    )
    byte_freqs = _normalized_histograms(data, text_offsets, 256)
    class_freqs = [
        byte_freqs[:, list(char_class.encode())].sum(axis=1)
        for char_class in _CHARACTER_CLASSES
    ]
    dup_fractions = [
        _duplicate_ngram_fraction(hashes, words.offsets, length) for length in (2, 4)
    ]
    return np.column_stack(
        [
            np.sqrt(pair_freqs) / 4,
            np.sqrt(word_freqs) / 4,
            *np.sqrt(class_freqs),
            *dup_fractions,
        ]
    )


def _duplicate_ngram_fraction(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the fraction of each text's words that start a previously seen n-gram of ``length`` words."""
    starts = window_starts(offsets, length)
    ngrams_by_text = np.split(
        RollingHash(hashes).at(starts, length), np.searchsorted(starts, offsets[1:-1])
    )
    return np.array(
        [np.count_nonzero(np.diff(np.sort(ngrams)) == 0) for ngrams in ngrams_by_text]
    ) / np.maximum(np.diff(offsets), 1)


def _extract_metadata_features(
    words: Words, bins: np.ndarray, bin_offsets: np.ndarray
) -> np.ndarray:
    """Compute hashed category counts and log-scaled layout metrics.

    Squared layout terms are included because either extreme may indicate low quality.
    """
    data = words.bytes.data
    text_offsets = words.bytes.offsets
    n_bytes = np.diff(text_offsets) + 1
    n_words = np.diff(words.offsets) + 1
    n_lines = (
        np.diff(np.searchsorted(np.flatnonzero(data == ord("\n")), text_offsets)) + 1
    )
    n_short_words = sum_per_text(words.ends - words.starts <= 3, words.offsets) + 1
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = np.array(
        [len(compress(text_bytes)) for text_bytes in np.split(data, text_offsets[1:-1])]
    )
    log_sizes = np.log(np.column_stack([n_bytes, n_lines, n_bytes / n_lines])) / 4
    log_ratios = np.log(
        np.column_stack(
            [n_bytes / n_words, n_short_words / n_words, compressed_sizes / n_bytes]
        )
    )
    layout = np.hstack([log_sizes, log_ratios])
    return np.hstack(
        [_histograms(bins, bin_offsets, _CATEGORY_BINS) / 16, layout, layout**2]
    )
