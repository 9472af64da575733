"""Test the array helpers against plain Python reference implementations."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from subtally.llm.divide_skip import InvertedIndex
from subtally.llm.stretches import find_bundles
from subtally.llm.suffix_sort import sort_strings
from subtally.llm.tokens import Bytes, Words, prefix_sums
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.text("aAZ[@é\x00 \n\t\x08\x0e", max_size=60),
        max_size=6,
    )
)
def test_word_tokenization_and_hashing(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [
        word.decode()
        for word in words.bytes.passages(words.starts, words.ends).to_pylist()
    ]
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_case_folding_is_ascii_only():
    assert (
        Words(pa.array(["@AZ[`É"]), fold_case=True).bytes.data.tobytes().decode()
        == "@az[`É"
    )


@hypothesis_settings
@given(
    st.lists(st.text("ab", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
    st.integers(0, 6),
)
def test_each_window_is_in_one_bundle_and_equal_windows_share_an_anchor(
    texts, anchor_size, max_offset
):
    window_size = anchor_size + max_offset
    tokens = Bytes(pa.array(texts))
    data, anchors, seen = "".join(texts), {}, []
    for doc_index, first, stop, anchor_start, anchor_hash in zip(
        *find_bundles(tokens, anchor_size, window_size)
    ):
        for start in range(first, stop):
            seen.append((doc_index, start - tokens.offsets[doc_index]))
            anchor = (anchor_start - start, anchor_hash)
            assert (
                anchors.setdefault(data[start : start + window_size], anchor) == anchor
            )
            assert 0 <= anchor_start - start <= max_offset
    assert seen == [
        (doc_index, start)
        for doc_index, text in enumerate(texts)
        for start in range(len(text) - window_size + 1)
    ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from([b"\x00", b"\xff", b"a" * 7]), max_size=8).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_multikey_quicksort_returns_sort_order_and_lcp_array(strings):
    order, lcp = sort_strings(pa.array(strings, pa.binary()))
    expected = sorted(strings)
    assert [strings[i] for i in order] == expected
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])),
    ]


def test_divide_skip_finds_sets_meeting_min_overlap():
    rng = np.random.default_rng(0)
    for _ in range(300):
        membership = rng.random((40, 60)) < rng.random((40, 1)) ** 0.3
        index = InvertedIndex(
            np.nonzero(membership)[1], prefix_sums(membership.sum(axis=1))
        )
        query_id, min_overlap, candidate_mask = (
            rng.integers(40),
            int(rng.integers(1, 60)),
            rng.random(40) < 0.8,
        )
        overlaps = (membership & membership[query_id]).sum(axis=1)
        expected = [
            (set_id, overlaps[set_id])
            for set_id in np.flatnonzero(candidate_mask & (overlaps >= min_overlap))
        ]
        assert list(index.search(query_id, min_overlap, candidate_mask)) == expected
