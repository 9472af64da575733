"""Test that the parity bitmap filter has no false negatives and prunes candidates that only share some passages."""

import random
from fractions import Fraction

import numpy as np
import pytest

from subtally.llm import jaccard_join
from subtally.llm.bitmaps import compute_candidate_mask, parity_bitmaps
from subtally.llm.frames import materialize
from subtally.llm.jaccard_join import SimilarityConfig, find_similar_pairs
from subtally.llm.tokens import prefix_sums
from tests.compare import assert_rows
from tests.llm.corpus import make_documents, random_words, get_shingles, similar_links


def _hopeful(
    sets: list[np.ndarray], is_probe: list[bool], threshold: Fraction
) -> list[bool]:
    sizes = np.array(list(map(len, sets)))
    bitmaps = parity_bitmaps(np.concatenate(sets), prefix_sums(sizes))
    return compute_candidate_mask(
        bitmaps, sizes, np.array(is_probe), threshold
    ).tolist()


def test_keeps_pairs_at_exact_threshold_for_any_bitmap_length():
    rng = np.random.default_rng(0)
    for _ in range(1000):
        hashes = rng.integers(-(2**63), 2**63, rng.integers(1, 600))
        start, end = np.sort(rng.choice(len(hashes) + 1, 2, replace=False)).tolist()
        threshold = Fraction(end - start, len(hashes))
        assert _hopeful([hashes[:end], hashes[start:]], [True, False], threshold) == [
            True,
            False,
        ]


def test_prunes_sets_with_half_overlap():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 750)
    sets = [hashes[:500], hashes[250:], hashes[:520]]
    assert _hopeful(sets, [False, True, True], Fraction(4, 5)) == [False, False, True]


@pytest.mark.parametrize("count", [150, 600])
def test_shuffled_set_count_scales_with_similar_pairs_despite_shared_passages(
    spark, monkeypatch, count
):
    def filter_spy(assignments_df, *args):
        candidates_df = materialize(original_filter(assignments_df, *args))
        probe_counts.extend(
            [assignments_df.filter("NOT resident").count(), candidates_df.count()]
        )
        return candidates_df

    rng = random.Random(3)
    original_filter = jaccard_join._hopeful
    probe_counts = []
    monkeypatch.setattr(jaccard_join, "_hopeful", filter_spy)
    passages = [" ".join(random_words(rng, 30)) for _ in range(40)]
    texts = [" ".join(rng.sample(passages, 8)) for _ in range(count)]
    texts += [f"{text} and more" for text in texts[: count // 10]]
    pairs_df, _ = find_similar_pairs(
        make_documents(spark, enumerate(texts)), SimilarityConfig(block_shingles=5000)
    )
    expected = similar_links(
        {doc_id: get_shingles(text, 5) for doc_id, text in enumerate(texts)},
        Fraction(4, 5),
    )
    assert_rows(pairs_df, expected)
    count_before_filter, count_after_filter = probe_counts
    assert count_before_filter > 2 * count and 0 < count_after_filter <= 3 * len(
        expected
    )
