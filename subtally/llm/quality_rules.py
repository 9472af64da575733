"""Filter out documents that are too short or too repetitive.

Repetition is measured as coverage: the fraction of a text's word characters that fall in duplicate lines, or in
duplicate word n-grams of several lengths. All n-gram hashes for a batch come from a single rolling hash table.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.llm.frames import use_small_batches
from subtally.llm.tokens import (
    RollingHash,
    Words,
    span_coverage_mask,
    find_duplicate_hashes,
    hash_spans,
    offsets_to_text_indices,
    prefix_sums,
    sum_per_text,
)

SYMBOLS = b"#*$%&|<>"
# Maximum duplicate coverage per n-gram length, from Rae et al., "Scaling Language Models" (2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Base rules count words and coverage rules count characters; a text at a limit passes."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    line_limit: float = 0.20
    ngram_limits: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)

    def coverage_limits(self) -> dict[str, float]:
        """Return the maximum allowed value for each coverage column."""
        ngram_limits = {
            f"dup_{length}gram_coverage": limit
            for length, limit in sorted(self.ngram_limits.items())
        }
        return {"dup_line_coverage": self.line_limit, **ngram_limits}


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for every row, including duplicates and rows with a null id.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line), ``n_repeat_words`` (words in windows that occur at least twice),
    ``base_failed``, ``kept`` and the coverage columns. Coverage measures only redundant text, so it excludes the
    first occurrence of a line or n-gram. Null or empty text has all-zero metrics and fails. Other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    return docs.select("doc_id", _evaluate_rules(rules).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the quality rules, preserving all columns. Does not shuffle."""
    use_small_batches(docs.sparkSession)
    return docs.filter(_evaluate_rules(rules)["kept"])


def _evaluate_rules(rules: QualityRules) -> Column:
    limits = rules.coverage_limits()
    schema = dict.fromkeys(_COUNT_COLUMNS, "long") | {
        "base_failed": "boolean",
        "kept": "boolean",
    }
    schema |= dict.fromkeys(limits, "double")

    def evaluate_texts(texts: pa.Array) -> pa.Array:
        metrics = _compute_metrics(Words(texts), rules)
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        within_limits = np.all(
            [metrics[name] <= limit for name, limit in limits.items()], axis=0
        )
        metrics["base_failed"] = (metrics["n_words"] < rules.min_words) | is_repetitive
        metrics["kept"] = ~metrics["base_failed"] & within_limits
        return pa.StructArray.from_arrays(
            [pa.array(metrics[name]) for name in schema], list(schema)
        )

    return F.arrow_udf(
        evaluate_texts, ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    )("text")


def _compute_metrics(words: Words, rules: QualityRules) -> dict[str, np.ndarray]:
    data = words.bytes.data
    text_indices = offsets_to_text_indices(words.offsets)
    char_offsets = prefix_sums((data & 0xC0) != 0x80, np.int32)
    word_lengths = char_offsets[words.ends] - char_offsets[words.starts]
    word_chars = sum_per_text(word_lengths, words.offsets)
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )

    def compute_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return sum_per_text(
            word_lengths * span_coverage_mask(len(word_lengths), starts, ends),
            words.offsets,
        ) / np.maximum(word_chars, 1)

    line_starts, line_ends = _find_duplicate_lines(words, text_indices)
    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.bytes.offsets)),
        "n_dup_lines": np.diff(np.searchsorted(line_starts, words.offsets)),
        "dup_line_coverage": compute_coverage(line_starts, line_ends),
    }
    # An n-gram can repeat only if its prefix does, so each pass checks only the starts that repeated in the last one.
    hashes, starts = RollingHash(words.hashes()), np.arange(len(word_lengths))
    for length in sorted({rules.repeat_window, *rules.ngram_limits}):
        starts = starts[starts + length <= words.offsets[1:][text_indices[starts]]]
        all_dups, later_dups = find_duplicate_hashes(
            hashes.at(starts, length), text_indices[starts]
        )
        metrics[f"dup_{length}gram_coverage"] = compute_coverage(
            starts[later_dups], starts[later_dups] + length
        )
        starts = starts[all_dups]
        if length == rules.repeat_window:
            metrics["n_repeat_words"] = sum_per_text(
                span_coverage_mask(len(word_lengths), starts, starts + length),
                words.offsets,
            )
    return metrics


def _find_duplicate_lines(
    words: Words, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the [start, end) word indices of lines that contain a word and repeat an earlier line of the same text."""
    data = words.bytes.data
    text_offsets = words.bytes.offsets
    newlines = np.flatnonzero(data == ord("\n"))
    starts, ends = np.sort(np.append(newlines + 1, text_offsets[:-1])), np.sort(
        np.append(newlines, text_offsets[1:])
    )
    start_word, end_word = np.searchsorted(words.starts, starts), np.searchsorted(
        words.starts, ends
    )
    starts, ends, start_word, end_word = (
        values[start_word < end_word] for values in (starts, ends, start_word, end_word)
    )
    _, later_dups = find_duplicate_hashes(
        hash_spans(data, starts, ends), text_indices[start_word]
    )
    return start_word[later_dups], end_word[later_dups]
