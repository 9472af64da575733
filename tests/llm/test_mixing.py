"""Test source mixing: targets against hand-computed and brute-force values, sampling rates, and rounding."""

import math
import random
import struct
from collections import Counter

import pytest
import xxhash

from subtally.llm.mixing import mix_sources, repeat_documents
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_documents, make_documents, words_of


def _compute_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    targets, remaining = {}, set(sizes)
    while remaining:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if scale * weights[source] > max_copies * sizes[source]
        }
        targets |= {
            source: min(scale * weights[source], max_copies * sizes[source])
            for source in capped or remaining
        }
        remaining -= targets.keys()
    return targets


def _compute_rates_by_bisection(
    sizes: list[int], target: float, budget: float, max_copies: int
) -> list[float]:
    low, high = -50.0, 50.0
    for _ in range(100):
        tilt = (low + high) / 2
        rates = [
            min(max_copies, budget * math.exp(min(tilt * size, 50))) if size else 0.0
            for size in sizes
        ]
        low, high = (
            (tilt, high)
            if sum(rate * size for rate, size in zip(rates, sizes)) < target
            else (low, tilt)
        )
    return rates


def _count_copies_reference(rows: list, target: float) -> dict[int, int]:
    def hash_to_uniform(row) -> float:
        hash_value = xxhash.xxh64_intdigest(
            struct.pack("<q", row.doc_id), xxhash.xxh64_intdigest(bytes(4), 42)
        )
        return ((hash_value >> 12) + 0.5) / 2**52

    copies = {row.doc_id: math.floor(row.rate) for row in rows}
    deficit = target - sum(copies[row.doc_id] * row.size for row in rows)
    queue = [row for row in rows if row.rate % 1]
    queue.sort(
        key=lambda row: hash_to_uniform(row)
        / (1 - hash_to_uniform(row))
        * (1 - row.rate % 1)
        / (row.rate % 1)
    )
    while queue and queue[0].size <= deficit:
        copies[queue[0].doc_id] += 1
        deficit -= queue.pop(0).size
    if candidates := [row for row in queue if abs(row.size - deficit) < deficit]:
        copies[
            min(
                candidates,
                key=lambda row: (abs(row.size - deficit), hash_to_uniform(row)),
            ).doc_id
        ] += 1
    return copies


def test_exponentially_tilted_rates_meet_source_targets(spark, either_path):
    # Sorted by code point, which differs from UTF-16 order for the last two strings. One source has a third of the rows.
    sources = ["", "B", "a", "a10", "a9", "é", "～", "\U0001f600", None]
    source_cycle = [*sources, "a", "a", "a"]
    rng = random.Random(8)
    sizes = [int(rng.lognormvariate(3, 1)) for _ in range(900)]
    docs = make_documents(
        spark,
        [(doc_id, "word " * size) for doc_id, size in enumerate(sizes)],
        source_cycle,
    )
    mix = mix_sources(docs, (5, 2, 1), budget=1.5)
    rows = mix.collect()

    by_source = {
        source: [
            row
            for row in rows
            if source_cycle[row.doc_id % len(source_cycle)] == source
        ]
        for source in sources
    }
    totals = {
        source: sum(sizes[row.doc_id] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    targets = _compute_targets(totals, dict(zip(sources, [5, 2, 1] * 3)), 1.5, 2)
    assert sorted((row.doc_id, row.size) for row in rows) == list(enumerate(sizes))
    assert all(
        row.taken == row.copies * row.size
        and abs(row.copies - row.rate) < 1 <= 3 - row.copies
        for row in rows
    )
    for source, source_rows in by_source.items():
        assert all(
            (row.source_size, row.target)
            == (totals[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            targets[source], rel=1e-3
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], rel=0.01
        )
        tilts = [
            math.log(row.rate / 1.5) / row.size
            for row in source_rows
            if 0 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        rates = _compute_rates_by_bisection(
            [row.size for row in source_rows], targets[source], 1.5, 2
        )
        assert [row.rate for row in source_rows] == pytest.approx(rates, abs=2e-3)
        assert {
            row.doc_id: row.copies for row in source_rows
        } == _count_copies_reference(source_rows, targets[source])
    assert_rows(mix_sources(docs.repartition(5), (5, 2, 1), budget=1.5), rows)
    assert Counter(
        row.doc_id for row in repeat_documents(docs, mix).collect()
    ) == Counter({row.doc_id: row.copies for row in rows})


def test_named_weights_with_unreachable_budget(spark):
    docs = make_documents(spark, [(doc_id, "three small words") for doc_id in range(9)])
    mix = mix_sources(docs, {"a": 1, None: 100}, budget=5, max_copies=3)
    expected_by_source = {0: (27.0, 9), 1: (0.0, 0), 2: (27.0, 9)}
    assert_rows(
        mix.select("doc_id", "target", "taken"),
        [(doc_id, *expected_by_source[doc_id % 3]) for doc_id in range(9)],
    )


def test_handles_edge_case_rows_and_skewed_sizes(spark):
    docs, texts = make_edge_case_documents(
        spark, ["word " * 300_000, "word", "two words"]
    )
    rows = mix_sources(docs, (5, 2, 1), budget=1.5).collect()
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (doc_id, len(words_of(texts[doc_id]))) for doc_id in texts
    )
    assert all(0 <= row.copies <= (2 if row.size else 0) for row in rows)
    assert sum(row.rate * row.size for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), rel=1e-3
    )
