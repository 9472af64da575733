"""Test trie node numbering and spelling variant grouping against brute force."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from subtally.llm.spelling import (
    VariantThresholds,
    group_spellings,
    extract_word_occurrences,
)
from subtally.llm.trie_nodes import add_trie_paths
from tests.compare import assert_rows
from tests.llm.corpus import make_documents, with_conflicting_columns


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that most trie nodes span range partitions, even for small inputs."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def group_spellings_brute_force(
    counts: Counter, thresholds: VariantThresholds = VariantThresholds()
) -> list[tuple]:
    """Compute the expected ``group_spellings`` rows by enumerating all strings at edit distance 1 from each word."""
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= thresholds.min_length and n >= thresholds.min_count
    }
    letters = {"", *"".join(vocab)}
    forms = {}
    neighbor_counts = {}
    for word, n in vocab.items():
        splits = [
            (word[:i], word[i + skipped :])
            for i in range(len(word) + 1)
            for skipped in (0, 1)
        ]
        neighbors = {
            prefix + letter + suffix for prefix, suffix in splits for letter in letters
        } & vocab.keys() - {word}
        best = min(
            neighbors, key=lambda neighbor: (-vocab[neighbor], neighbor), default=None
        )
        forms[word], neighbor_counts[word] = (
            best if best and vocab[best] >= thresholds.dominance * n else None
        ), len(neighbors)

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            neighbor_counts[word],
            vocab.get(forms[word]),
        )
        for word, n in vocab.items()
    ]


def _make_occurrences(spark, counts: dict):
    df = spark.createDataFrame(list(counts.items()), "word string, times int").coalesce(
        2
    )
    return df.select(
        "word",
        F.explode(F.sequence(F.lit(1), "times")).alias("n"),
        F.lit("clash").alias("node"),
    )


def test_equal_prefixes_share_node_ids_across_partitions(spark, many_ranges):
    rng = random.Random(0)
    suffixes = [
        "".join(rng.choices("ab\uffff😀", k=rng.randint(0, 4))) for _ in range(300)
    ]
    words = {"a" * rng.randint(1, 6) + suffix for suffix in suffixes}
    rows = add_trie_paths(
        spark.createDataFrame([(word,) for word in words], "word string"), F.col("word")
    ).collect()
    nodes = {
        (row.word[:depth], node) for row in rows for depth, node in enumerate(row.path)
    }
    assert len(nodes) == len(dict(nodes)) == len({node for _, node in nodes})
    assert [row.word for row in sorted(rows, key=lambda row: row.node)] == sorted(words)
    assert len({row.node >> 40 for row in rows}) == 8
    for row in rows:
        omitted_prefix = row.word[: len(row.path)]
        assert len(row.path) > len(row.word) or [
            word for word in words if word.startswith(omitted_prefix)
        ] == [row.word]


@pytest.mark.parametrize(
    "variants",
    [VariantThresholds(), VariantThresholds(min_length=1, min_count=1, dominance=1.5)],
)
def test_dense_vocabulary_with_ties_and_repeated_letters(
    spark, many_ranges, every_big_key_hot, variants
):
    rng = random.Random(1)
    words = (
        "".join(rng.choices("abé😀", [6, 3, 1, 1], k=rng.randint(1, 9)))
        for _ in range(1500)
    )
    counts = Counter(
        {word: rng.choice([1, 4, 5, 5, 5, 24, 25, 25, 125]) for word in words}
    )
    result = group_spellings(
        _make_occurrences(spark, {**counts, None: 9, "": 9}), variants
    )
    assert_rows(result, group_spellings_brute_force(counts, variants))


def test_long_variant_chain_resolves_to_root(spark):
    counts = {"z" * (6 + step): 2**step for step in range(12)}
    result = group_spellings(
        _make_occurrences(spark, counts), VariantThresholds(min_count=1, dominance=2)
    )
    assert_rows(
        result.select("root", "n_near"),
        [("z" * 17, num_neighbors) for num_neighbors in [1, 1, *[2] * 10]],
    )


def test_long_words_are_not_truncated(spark):
    long_word = "x" * 200_000
    counts = {
        long_word: 25,
        long_word + "x": 5,
        long_word[:777] + "y" + long_word[778:]: 5,
        "y" + long_word + "y": 5,
    }
    result = group_spellings(_make_occurrences(spark, counts)).select(
        F.length("word"), F.length("root"), "n_near"
    )
    assert_rows(
        result,
        [
            (200_000, 200_000, 2),
            (200_001, 200_000, 1),
            (200_000, 200_000, 1),
            (200_002, 200_002, 0),
        ],
    )


def test_extracts_words_from_edge_case_rows(spark):
    rows = [
        (1, "ÉCOLE l'École×2 naïve_CAFE"),
        (1, "Twice"),
        (1, "Twice"),
        (None, "дом no-id"),
        (2, None),
        (3, ""),
    ]
    expected = [
        (1, word)
        for word in ("École", "l", "École×", "naïve", "cafe", "twice", "twice")
    ]
    expected += [(None, "no"), (None, "id")]
    assert_rows(
        extract_word_occurrences(with_conflicting_columns(make_documents(spark, rows))),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    result = group_spellings(extract_word_occurrences(make_documents(spark, [])))
    assert (result.columns, result.collect()) == (
        ["word", "form", "root", "n", "n_near", "form_n"],
        [],
    )


def test_dominance_must_exceed_one():
    with pytest.raises(ValueError, match="more frequent"):
        VariantThresholds(dominance=1)
