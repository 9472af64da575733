"""Test the four deduplication methods against brute-force reference implementations."""

import hashlib
import random
import string
from collections import Counter
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from subtally.llm import queries, suffix_dedup
from subtally.llm.exact_dedup import find_exact_duplicates
from subtally.llm.jaccard_join import (
    SimilarityConfig,
    count_links,
    find_similar_groups,
    find_similar_pairs,
)
from subtally.llm.substring_dedup import doubling_lengths, remove_repeated_words
from subtally.llm.suffix_dedup import in_buckets, remove_repeated_bytes
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_edge_case_documents,
    make_documents,
    apply_random_edits,
    make_near_duplicate_texts,
    random_words,
    get_shingles,
    similar_links,
    words_of,
)


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"), [("largest", max, 2), ("smallest", min, 5)]
)
def test_finds_exact_duplicates(spark, every_big_key_hot, keep, choose, fan_in):
    docs_df, texts = make_edge_case_documents(
        spark, ["a third"] * 100 + [f"text {i % 120}" for i in range(200)]
    )
    ids_by_text = {
        text: [doc_id for doc_id in texts if texts[doc_id] == text]
        for text in texts.values()
    }
    expected = []
    for text, ids in ids_by_text.items():
        digest = hashlib.sha256(text.encode()).digest()
        expected += [
            (doc_id, choose(ids), len(ids), doc_id == choose(ids), digest)
            for doc_id in ids
        ]
    assert_rows(find_exact_duplicates(docs_df, keep, fan_in, run_entries=10), expected)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(block_shingles=1500),
        SimilarityConfig(2, 0.55, block_shingles=700),
    ],
)
def test_clusters_near_duplicates(spark, every_big_key_hot, similarity):
    docs_df, texts = make_edge_case_documents(spark, make_near_duplicate_texts())
    shingles = {
        doc_id: get_shingles(text, similarity.width) for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id, _ in similar_links(shingles, similarity.ratio):
        clusters.update(
            dict.fromkeys(merged := clusters[left_id] | clusters[right_id], merged)
        )
    assert_rows(
        find_similar_groups(docs_df, similarity),
        [(doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in shingles],
    )


def test_finds_all_similar_pairs_across_blocks(spark):
    docs_df, texts = make_edge_case_documents(spark, make_near_duplicate_texts())
    shingles = {doc_id: get_shingles(text, 5) for doc_id, text in texts.items()}
    canonical_ids = {
        doc_id: (
            min(other_id for other_id in shingles if shingles[other_id] == doc_shingles)
            if doc_shingles
            else doc_id
        )
        for doc_id, doc_shingles in shingles.items()
    }
    pairs_df, members_df = find_similar_pairs(
        docs_df, SimilarityConfig(block_shingles=1500)
    )
    expected = similar_links(
        {doc_id: shingles[doc_id] for doc_id in canonical_ids.values()}, Fraction(4, 5)
    )
    assert any(
        5 * overlap == 4 * len(shingles[left_id] | shingles[right_id])
        for left_id, right_id, overlap in expected
    )
    assert_rows(pairs_df, expected)
    assert_rows(
        members_df,
        [(doc_id, len(shingles[doc_id]), canonical_ids[doc_id]) for doc_id in shingles],
    )
    degrees = Counter(
        doc_id
        for pair in similar_links(shingles, Fraction(4, 5))
        for doc_id in pair[:2]
    )
    assert_rows(
        count_links(pairs_df, members_df),
        [
            (doc_id, len(shingles[doc_id]), canonical_ids[doc_id], degrees[doc_id])
            for doc_id in shingles
        ],
    )


def _make_texts_with_shared_passages() -> list[str]:
    rng = random.Random(2)
    passages = [random_words(rng, length) for length in (19, 20, 21, 60, 90)]
    texts = [
        random_words(rng, rng.randint(0, 30))
        + rng.choice(passages)
        + random_words(rng, 3)
        for _ in range(60)
    ]
    texts += [
        apply_random_edits(rng, passages[-1] * 2, num_edits)
        for num_edits in (0, 0, 1, 2, 3, 5, 8)
    ]
    texts += [random_words(rng, 400, vocabulary=2) for _ in range(4)]
    # Split a passage over two consecutive texts to check that matches never span document boundaries.
    texts += [passages[1][:10], passages[1][10:]]
    return [rng.choice([" ", " ", "\n\t"]).join(words) for words in texts]


@pytest.mark.parametrize(("window", "first_length"), [(20, 5), (7, 1), (1, 5)])
def test_removes_repeated_words(spark, window, first_length):
    docs_df, texts = make_edge_case_documents(spark, _make_texts_with_shared_passages())
    seen, expected = set(), []
    for doc_id in sorted(texts):
        words, removed_indices = words_of(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        expected.append(
            (doc_id, len(words), len(removed_indices), " ".join(remaining_words))
        )
    assert_rows(remove_repeated_words(docs_df, window, first_length), expected)


def test_lengths_double_up_to_window_size():
    assert (
        doubling_lengths(5, 20),
        doubling_lengths(4, 50),
        doubling_lengths(5, 3),
    ) == ([5, 10], [4, 8, 16, 32], [3])


def _remove_repeated_bytes_reference(texts: dict[int, str], window: int) -> list[tuple]:
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(
        text[start : start + window]
        for text in encoded.values()
        for start in range(len(text) - window + 1)
    )
    rows = []
    for doc_id, text in encoded.items():
        removed_mask = [False] * len(text)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removed_mask[start : start + window] = [True] * window
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(text)), removed_mask.__getitem__
            )
            if is_removed
        ]
        remaining_bytes = bytes(
            value for value, is_removed in zip(text, removed_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(text),
                [(run[0], run[-1] + 1) for run in runs],
                remaining_bytes,
            )
        )
    return rows


@pytest.mark.parametrize(
    ("window", "bucket_suffixes"), [(400, 50_000), (100, 40), (30, 400), (1, 2000)]
)
def test_removes_repeated_bytes(spark, window, bucket_suffixes):
    docs_df, texts = make_edge_case_documents(spark, _make_texts_with_shared_passages())
    assert_rows(
        remove_repeated_bytes(docs_df, window, bucket_suffixes),
        _remove_repeated_bytes_reference(texts, window),
    )


@pytest.mark.parametrize(
    ("window", "bucket_suffixes", "max_ranges"), [(100, 40, 1), (30, 200, 3)]
)
def test_removes_repeated_bytes_with_many_buckets_per_partition(
    spark, window, bucket_suffixes, max_ranges
):
    docs_df, texts = make_edge_case_documents(spark, _make_texts_with_shared_passages())
    result_df = remove_repeated_bytes(docs_df, window, bucket_suffixes, max_ranges)
    assert_rows(result_df, _remove_repeated_bytes_reference(texts, window))


def test_repeated_bytes_query_compares_across_partitions_on_small_sample(
    spark, samples, monkeypatch
):
    def in_buckets_spy(*args):
        bucketed_df = in_buckets(*args)
        partition_counts.append(
            bucketed_df.select(F.spark_partition_id()).distinct().count()
        )
        return bucketed_df

    partition_counts = []
    sample_dir = str(samples / "sf0.01")
    monkeypatch.setattr(suffix_dedup, "in_buckets", in_buckets_spy)
    texts = dict(
        queries.read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in _remove_repeated_bytes_reference(
            texts, 400
        )
    ]
    assert_rows(queries.repeated_bytes_removed(spark, sample_dir), expected)
    assert partition_counts == [8]


def test_buckets_stay_bounded_and_sorted_in_large_partitions(spark):
    """A third of the suffixes are identical, and each range partition spans several batches."""
    suffix_expr = "unhex(md5(string(if(id % 3 = 0, 0, id)))) AS suffix"
    suffixes_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "0L AS offset", "16L AS size", "X'' AS before", suffix_expr
    )
    bucketed_df = in_buckets(suffixes_df, 60_000, bucket_suffixes=1000, max_ranges=2)
    rows = sorted(
        bucketed_df.select(
            "suffix", "doc_id", F.spark_partition_id(), "bucket"
        ).collect()
    )
    buckets = [row[2:] for row in rows]
    assert len(rows) == 60_000 and buckets == sorted(buckets)
    assert {partition for partition, _ in buckets} == {0, 1}
    assert max(Counter(buckets).values()) < 2000


def test_removes_repeated_bytes_when_shared_line_spans_many_buckets(spark):
    rng = random.Random(3)

    def random_letters(count: int) -> str:
        return "".join(rng.choices("abcd", k=count))

    shared_line = random_letters(33)
    texts = {
        doc_id: random_letters(12) + shared_line + random_letters(12)
        for doc_id in range(400)
    }
    result_df = remove_repeated_bytes(
        make_documents(spark, texts.items()), window=40, bucket_suffixes=100
    )
    assert_rows(result_df, _remove_repeated_bytes_reference(texts, 40))


def test_removes_repeated_bytes_in_very_long_texts(spark):
    """Cover a repeated span that crosses a chunk boundary, and a long run of a single character."""
    text = "".join(random.Random(4).choices(string.ascii_letters, k=2_200_000))
    start, end = 2**20 - 150, 2**20 + 250
    docs_df = make_documents(
        spark,
        enumerate(
            [text, f"!{text[start:end]}!", f"!{text[5000:5399]}!", "z" * 1_500_000]
        ),
    )
    expected = [(0, [(start, end)]), (1, [(1, 401)]), (2, []), (3, [(0, 1_500_000)])]
    assert_rows(remove_repeated_bytes(docs_df).select("doc_id", "spans"), expected)
