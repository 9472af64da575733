"""Test HyperMinHash sketches against theoretical results and near-duplicate groups against brute force."""

import random

import numpy as np
import pytest

from subtally.llm.hyperminhash import HyperMinHash
from subtally.llm.jaccard_join import SimilarityConfig
from subtally.llm.minhash_dedup import BandedSearch, find_near_duplicates
from subtally.llm.tokens import splitmix64_finalize
from subtally.operators.components import connected_components
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_edge_case_documents,
    make_documents,
    apply_random_edits,
    make_near_duplicate_texts,
    random_words,
    get_shingles,
    similar_links,
)


def _compute_sketches(sketcher: HyperMinHash, sets: np.ndarray) -> np.ndarray:
    return sketcher.sketch(
        np.ascontiguousarray(sets).ravel(), np.arange(len(sets) + 1) * sets.shape[1]
    )


def _make_overlapping_sets(
    num_pairs: int, size: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    elements = np.random.default_rng(0).integers(
        2**63, size=(num_pairs, 2 * size - overlap)
    )
    return elements[:, :size], elements[:, size - overlap :]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    [elements], _ = _make_overlapping_sets(1, 40, 0)
    expected = [0] * 16
    for bits in sorted(
        (f"{value:064b}" for value in splitmix64_finalize(elements.view(np.uint64))),
        key=lambda bits: bits[12:],
    ):
        zeros, _, rest = bits[12:].partition("1")
        expected[int(bits[:4], 2)] = expected[int(bits[:4], 2)] or (
            len(zeros) + 1
        ) << 6 | int(rest[:6], 2)
    assert 0 in expected
    assert _compute_sketches(HyperMinHash(4, 6, 2), elements[None]).tolist() == [
        expected
    ]


@pytest.mark.parametrize("size", [300, 20_000])
def test_collision_correction_removes_bias_for_disjoint_sets(size):
    sketcher = HyperMinHash(mantissa_bits=1)
    left, right = (
        _compute_sketches(sketcher, sets)
        for sets in _make_overlapping_sets(100, size, 0)
    )
    estimates = [
        sketcher.estimate(a, size, b[None], np.array([size]))[0]
        for a, b in zip(left, right)
    ]
    uncorrected = ((left == right) & (left > 0)).sum() / np.count_nonzero(left | right)
    assert uncorrected > 0.04 and abs(np.mean(estimates)) < 0.004


@pytest.mark.parametrize("size", [9, 90, 900])
def test_pairs_at_threshold_share_a_band_and_pass_estimate_filter(size):
    sketcher = HyperMinHash()
    left, right = (
        _compute_sketches(sketcher, sets)
        for sets in _make_overlapping_sets(2000, size, size * 8 // 9)
    )
    shared_bands = (sketcher.band_keys(left) == sketcher.band_keys(right)).sum(axis=1)
    assert shared_bands.min() > 0 and shared_bands.mean() == pytest.approx(
        73 * 0.8**7, rel=0.05
    )
    for a, b in zip(left, right):
        assert sketcher.may_reach(
            0.8, *sketcher.estimate(a, size, b[None], np.array([size]))
        )


def test_small_sets_with_low_overlap_share_no_band():
    sketcher = HyperMinHash()
    left_keys, right_keys = (
        sketcher.band_keys(_compute_sketches(sketcher, sets))
        for sets in _make_overlapping_sets(500, 6, 1)
    )
    assert not (left_keys == right_keys).any()


@pytest.mark.parametrize(
    ("similarity", "sketcher"),
    [
        (SimilarityConfig(2, block_shingles=900), HyperMinHash()),
        (SimilarityConfig(5, 0.55, block_shingles=300), HyperMinHash(band_rows=3)),
    ],
)
def test_edge_case_groups_match_brute_force_across_blocks(spark, similarity, sketcher):
    docs, texts = make_edge_case_documents(
        spark, [*make_near_duplicate_texts(), *["a third of all"] * 150]
    )
    shingles = {
        doc_id: get_shingles(text, similarity.width) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id, _ in similar_links(shingles, similarity.ratio):
        if right_id not in groups[left_id]:
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    expected = [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    ]
    assert_rows(find_near_duplicates(docs, similarity, sketcher), expected)


def test_skewed_buckets_need_few_visits_per_set(spark):
    """Half the texts are near-duplicates and half share a template without matching, across more than 100 blocks."""
    rng = random.Random(2)
    base = random_words(rng, 100)
    template = random_words(rng, 85)
    texts = [apply_random_edits(rng, base, 3) for _ in range(2000)] + [
        template + random_words(rng, 15) for _ in range(2000)
    ]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    search = BandedSearch.of(
        docs, SimilarityConfig(2, block_shingles=10_000), HyperMinHash()
    )
    components = connected_components(
        search.links(search.first_visits()), "doc_id", "other_id"
    ).toDF("doc_id", "other_id")
    assert search.residents.select("block").distinct().count() > 100
    assert search.first_visits().count() + search.remaining_visits(
        components
    ).count() < 5 * len(texts)
