"""Group spelling variants under their canonical form using an index of trie node pairs.

Every prefix of a word is a node in the word trie, and every suffix is a node in the trie of reversed words. A *split*
of a word is a (prefix, suffix) pair of node ids with zero or one letter skipped between them. Two words differ by one
substitution if and only if they share a split that skips a letter in both, and by one insertion if and only if it skips
a letter in just one. No candidate verification or string comparison is needed.

At most (alphabet size + 1) words share a split, and all are within edit distance 1 of each other. Aggregating the count
and the most frequent word per split is therefore enough, and word pairs are never generated.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subtally.llm.frames import shuffle_hash_join, materialize, working_tables
from subtally.llm.trie_nodes import add_trie_paths
from subtally.operators.skew import salted_join

# Matches runs of ASCII letters and characters in the upper quarter of Latin-1 (U+00C0 to U+00FF).
LATIN_RUN = r"[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class VariantThresholds:
    """Which words are long and frequent enough to count, and how many times more frequent a word's form must be."""

    min_length: int = 6
    min_count: int = 5
    dominance: float = 5

    def __post_init__(self):
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError(
                "Words must have a letter, and a form must be more frequent than its variants."
            )


def extract_word_occurrences(docs: DataFrame, pattern: str = LATIN_RUN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in each full text, after lowercasing A to Z.

    Null or empty texts produce no rows. Duplicate rows and rows with a null id are processed like any other, and
    other columns are ignored.
    """
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(pattern), 0)).alias("word"),
    )


def group_spellings(
    occurrences: DataFrame, thresholds: VariantThresholds = VariantThresholds()
) -> DataFrame:
    """Map each distinct ``word`` that meets the length and count thresholds to its canonical ``form`` and ``root``.

    ``n`` is the word's occurrence count, and ``n_near`` is its number of neighbours: words that differ by one inserted,
    deleted or substituted code point. ``form`` is the most frequent neighbour (ties go to the first in code-point
    order), provided its count, ``form_n``, is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is
    the word reached by following ``form`` transitively.

    Null words and other columns are ignored, and there is no maximum word length. Empty input produces no rows.
    """
    with working_tables(occurrences.sparkSession) as retain:
        eligible = occurrences.filter(F.length("word") >= thresholds.min_length)
        words = materialize(
            eligible.groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(F.col("n") >= thresholds.min_count)
        )
        prefix_paths = add_trie_paths(words, F.col("word"))
        suffix_paths = add_trie_paths(
            words.select("word"), F.reverse("word")
        ).selectExpr("word", "path AS back_path")
        neighbours = _find_neighbours(
            _generate_word_splits(
                shuffle_hash_join(prefix_paths, suffix_paths, "inner", ["word"])
            )
        )

        is_variant = F.col("best.n") >= F.col("n") * thresholds.dominance
        classified = shuffle_hash_join(
            prefix_paths, neighbours, "left", ["node"]
        ).select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, F.col("best.n")).alias("form_n"),
            F.when(is_variant, -F.col("best.earliness"))
            .otherwise(F.col("node"))
            .alias("node"),
        )
        # A form's variants per split are bounded by the alphabet size, so this join needs no salting.
        with_roots = shuffle_hash_join(
            classified,
            prefix_paths.selectExpr("node", "word AS root"),
            "inner",
            ["node"],
        )
        with_roots = _resolve_roots(
            materialize(
                with_roots.withColumn("form", F.nullif("root", "word")).drop("node")
            )
        )
        return retain(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )


def _generate_word_splits(words: DataFrame) -> DataFrame:
    """Generate each word's splits as ``prefix`` and ``suffix`` node ids with the number of letters ``skipped``.

    Skipping any letter in a run like ``ll`` gives the same word, so ``opens_run`` flags the split that skips the first.
    """
    return (
        words.selectExpr("node", "n", "path", "back_path", "split(word, '') AS letters")
        .selectExpr("*", "posexplode(path) AS (before, prefix)")
        .selectExpr("*", "explode(array(0, 1)) AS skipped")
        .selectExpr(
            "node",
            "n",
            "prefix",
            "get(back_path, size(letters) - before - skipped) AS suffix",
            "skipped",
            "skipped = 1 AND get(letters, before) IS DISTINCT FROM get(letters, before - 1) AS opens_run",
        )
        .filter("suffix IS NOT NULL")
    )


def _find_neighbours(splits: DataFrame) -> DataFrame:
    """Aggregate the splits by ``node`` for each word that has neighbours at edit distance 1.

    ``n_near`` is the neighbour count, and ``best`` identifies the most frequent of the word and its neighbours.
    """
    split_window = Window.partitionBy("prefix", "suffix")
    split_stats = splits.withColumns(
        {
            "words": F.count("*").over(split_window),
            "longer": F.sum("skipped").over(split_window),
            "insertions": F.count_if("opens_run").over(split_window),
            "best": F.max(F.struct("n", (-F.col("node")).alias("earliness"))).over(
                split_window
            ),
        }
    )
    n_near = F.expr("if(skipped = 0, insertions, if(opens_run, words, longer) - 1)")
    return (
        split_stats.filter("words > 1")
        .groupBy("node")
        .agg(F.sum(n_near).alias("n_near"), F.max("best").alias("best"))
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve each ``root`` to a word with no ``form`` by pointer jumping, doubling the hops on each iteration."""
    while True:
        next_roots = words.filter("form IS NOT NULL").selectExpr(
            "word AS root", "root AS further"
        )
        joined = materialize(
            salted_join(words, next_roots.hint("shuffle_hash"), ["root"], "left")
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return words
        words = joined.withColumn("root", F.coalesce("further", "root")).drop("further")
