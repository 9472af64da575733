"""Align the output of two tokenizers, A and B, on the same texts for cross-vocabulary distillation.

Two tokens are *linked* if their byte ranges overlap, and shared token boundaries split a text into *groups*. Both are
computed by a two-pointer merge of the token end offsets, vectorized across all documents in a batch: one state array
holds the A and B pointers, each iteration emits a link and possibly a group boundary per document, and finished
entries are dropped. Long documents are split into several lanes at word boundaries, where both tokenizers split
anyway, so they do not become stragglers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.llm.frames import (
    shuffle_hash_join,
    deduplicate_by_key,
    materialize,
    use_small_batches,
    working_tables,
)
from subtally.llm.tokens import Bytes, list_column, prefix_sums, text_column
from subtally.llm.word_encoders import PreTokenizedWords, Tokenizer, WordEncoder
from subtally.operators.skew import salted_join

_SCHEMA = """doc_id long, a_ids array<int>, b_ids array<int>, a_linked array<int>, b_linked array<int>,
    n_groups long, groups string, pairs array<long>, repeats array<int>"""
_LANE_WORDS = 128
# An id pair is packed into one integer: the A id in the high bits and the B id in this many low bits.
_ID_BITS = 32


def align_tokens(docs: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """Encode each document's full text with both tokenizers (leading space, no special tokens) and align the tokens.

    * ``a_ids`` and ``b_ids`` are the token ids.
    * ``a_linked`` and ``b_linked`` are the ordered links, as zero-based indices into those lists.
    * ``groups`` lists the token ids of the ``n_groups`` groups, e.g. ``a1,a2|b1;a3|b2,b3``.
    * ``pairs`` holds the distinct linked id pairs, packed as ``a << 32 | b``, and ``repeats`` their link counts.

    A text yields no tokens if it is null or empty, or if either tokenizer fails to round-trip its bytes. Rows with a
    null id are dropped, the rest are deduplicated by id, and other columns are ignored. Empty input returns no rows.
    """

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in filter(len, batches):
            aligner = aligner or Aligner(a, b)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **aligner.align(batch["text"])}
            )

    use_small_batches(docs.sparkSession)
    return deduplicate_by_key(docs).mapInArrow(align_partition, _SCHEMA)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Count the ``documents`` in which each ``pair`` of ``a_id`` and ``b_id`` is linked.

    ``best`` flags the pairs with the highest count for their A id, including ties.
    """
    with working_tables(aligned.sparkSession) as keep:
        counts = (
            aligned.select(F.explode("pairs").alias("pair"))
            .groupBy("pair")
            .agg(F.count("*").alias("documents"))
        )
        id_exprs = (
            f"int(pair >> {_ID_BITS}) AS a_id",
            f"int(pair % {1 << _ID_BITS}) AS b_id",
        )
        counts = materialize(counts.selectExpr("pair", *id_exprs, "documents"))
        max_counts = counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
        return keep(
            salted_join(counts, max_counts, ["a_id"]).selectExpr(
                *counts.columns, "documents = highest AS best"
            )
        )


def score_links(aligned: DataFrame, max_broadcast_pairs: int = 1_000_000) -> DataFrame:
    """Replace ``pairs`` and ``repeats`` with corpus-wide frequency scores for each document's links.

    ``n_best`` counts the links whose pair is flagged ``best``, and ``count_sum`` sums the pairs' document counts over
    all links. Other columns are materialized and passed through unchanged, so drop any you don't need first.

    Pairs that make up at least ``1 / max_broadcast_pairs`` of the total count are broadcast, which caps the broadcast
    at ``max_broadcast_pairs`` rows. Only links of the remaining pairs are shuffled, and none of those can be a hot key.
    """
    with working_tables(aligned.sparkSession) as keep:
        aligned = materialize(aligned)
        counts = count_pairs(aligned).select("pair", "documents", "best")
        [total] = counts.agg(F.sum("documents")).first()
        is_frequent = F.col("documents") >= -(-(total or 0) // max_broadcast_pairs)
        score_aggs = F.expr("sum(if(best, repeats, 0)) AS n_best"), F.expr(
            "sum(repeats * documents) AS count_sum"
        )
        partial_scores = materialize(
            aligned.selectExpr(
                "doc_id", "inline(arrays_zip(pairs, repeats)) AS (pair, repeats)"
            )
            .join(F.broadcast(counts.filter(is_frequent)), "pair", "left")
            .groupBy(
                "doc_id", F.when(F.isnull("documents"), F.col("pair")).alias("pair")
            )
            .agg(*score_aggs, F.sum("repeats").alias("repeats"))
        )
        rare_scores = (
            shuffle_hash_join(
                partial_scores, counts.filter(~is_frequent), "inner", ["pair"]
            )
            .groupBy("doc_id")
            .agg(*score_aggs)
        )
        totals = (
            rare_scores.unionByName(
                partial_scores.filter("pair IS NULL").select(*rare_scores.columns)
            )
            .groupBy("doc_id")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        )
        scored = shuffle_hash_join(
            aligned.drop("pairs", "repeats", "n_best", "count_sum"), totals, "left"
        )
        return keep(scored.fillna(0, ["n_best", "count_sum"]))


class Tokens(NamedTuple):
    """One tokenizer's output for a batch: token ids, their end byte offsets, and each word's first token index."""

    ids: np.ndarray
    ends: np.ndarray
    of_word: np.ndarray


class Aligner:
    """Token aligner reused across the batches of one task."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self._encoders = WordEncoder(a), WordEncoder(b)
        ids = range(max(len(encoder.surfaces) for encoder in self._encoders))
        self._numerals = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in ids
                for separator in (",", "|", ";", "")
            ]
        )

    def align(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Compute the output columns of :func:`align_tokens` for a batch of texts."""
        a, b, word_offsets = self._tokenize(texts)
        lane_bounds = np.union1d(
            word_offsets, np.arange(0, word_offsets[-1], _LANE_WORDS)
        )
        a_linked, b_linked, is_boundary = merge_token_boundaries(
            a.ends, b.ends, a.of_word[lane_bounds], b.of_word[lane_bounds]
        )
        a_offsets = a.of_word[word_offsets]
        b_offsets = b.of_word[word_offsets]
        link_offsets = np.searchsorted(a_linked, a_offsets)
        a_group_ends = a_linked[is_boundary] + 1
        b_group_ends = b_linked[is_boundary] + 1
        return {
            "a_ids": list_column(a.ids, a_offsets),
            "b_ids": list_column(b.ids, b_offsets),
            "a_linked": _to_document_positions(a_linked, a_offsets, link_offsets),
            "b_linked": _to_document_positions(b_linked, b_offsets, link_offsets),
            "n_groups": np.diff(np.searchsorted(a_group_ends, a_offsets, "right")),
            "groups": self._listing(
                a.ids, b.ids, a_group_ends, b_group_ends, a_offsets + b_offsets
            ),
            **_count_distinct_pairs(
                a.ids[a_linked].astype(np.int64) << _ID_BITS | b.ids[b_linked],
                link_offsets,
            ),
        }

    def _tokenize(self, texts: pa.Array) -> tuple[Tokens, Tokens, np.ndarray]:
        """Return the A and B tokens of texts that round-trip through both tokenizers, and each text's word offset."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        prefixed = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_join_element_wise(b" ", texts, b"")
        )
        words, is_lossless, encoded = PreTokenizedWords(Bytes(prefixed)), True, []
        for encoder in self._encoders:
            ids, token_offsets = encoder.encode(words)
            decoded = Bytes(encoder.surfaces.take(ids))
            matches = pc.equal(
                text_column(
                    decoded.data, decoded.offsets[token_offsets[words.offsets]]
                ),
                prefixed,
            )
            is_lossless = is_lossless & matches.to_numpy(zero_copy_only=False)
            encoded.append(Tokens(ids, decoded.offsets[1:], token_offsets))
        if not is_lossless.all():
            encoded = [
                _select_word_tokens(
                    tokens, np.repeat(is_lossless, np.diff(words.offsets))
                )
                for tokens in encoded
            ]
        return *encoded, words.offsets

    def _listing(
        self,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        a_group_ends: np.ndarray,
        b_group_ends: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Array:
        """Format each text's groups as a string by interleaving runs of A and B ids, each id with its separator."""
        run_lengths = np.column_stack(
            [np.diff(a_group_ends, prepend=0), np.diff(b_group_ends, prepend=0)]
        ).ravel()
        from_b = np.repeat(np.tile([False, True], len(a_group_ends)), run_lengths)
        lookup_indices = np.empty(len(from_b), np.int32)
        lookup_indices[~from_b], lookup_indices[from_b] = 4 * a_ids, 4 * b_ids
        last_in_run = np.cumsum(run_lengths) - 1
        lookup_indices[last_in_run[::2]] += 1
        lookup_indices[last_in_run[1::2]] += 2
        lookup_indices[offsets[1:][np.diff(offsets) > 0] - 1] += 1
        formatted = Bytes(self._numerals.take(lookup_indices))
        return text_column(formatted.data, formatted.offsets[offsets]).view(pa.string())


def merge_token_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the A and B token indices of every link, in order, and whether both tokens end at the same offset.

    Lane i spans the tokens from ``a_bounds[i]`` and ``b_bounds[i]`` up to the next bounds. Its last A and B tokens
    must end at the same offset.
    """
    state = np.stack([a_bounds[:-1], b_bounds[:-1], a_bounds[1:]])
    # The pointer sum is strictly increasing, so it gives each link a unique output slot in the correct order.
    a_by_slot = np.full(len(a_ends) + len(b_ends), -1, np.int32)
    is_boundary = np.zeros(len(a_by_slot), bool)
    while (state := state.compress(state[0] < state[2], axis=1)).size:
        a, b, _ = state
        slots, end_diff = a + b, a_ends[a] - b_ends[b]
        a_by_slot[slots], is_boundary[slots] = a, end_diff == 0
        a += end_diff <= 0
        b += end_diff >= 0
    slots = np.flatnonzero(a_by_slot >= 0)
    a_linked = a_by_slot[slots]
    return a_linked, slots - a_linked, is_boundary[slots]


def _select_word_tokens(tokens: Tokens, word_mask: np.ndarray) -> Tokens:
    counts = np.diff(tokens.of_word)
    token_mask = np.repeat(word_mask, counts)
    return Tokens(
        tokens.ids[token_mask],
        np.cumsum(np.diff(tokens.ends, prepend=0)[token_mask]),
        prefix_sums(counts * word_mask),
    )


def _to_document_positions(
    batch_positions: np.ndarray, token_offsets: np.ndarray, link_offsets: np.ndarray
) -> pa.Array:
    doc_positions = batch_positions - np.repeat(
        token_offsets[:-1], np.diff(link_offsets)
    )
    return list_column(doc_positions.astype(np.int32), link_offsets)


def _count_distinct_pairs(
    pairs: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        pairs[start:end].sort()
    is_run_start = np.ones(len(pairs) + 1, bool)
    is_run_start[1:-1] = pairs[1:] != pairs[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    offsets = np.searchsorted(run_starts, offsets)
    counts = np.diff(run_starts).astype(np.int32)
    return {
        "pairs": list_column(pairs[run_starts[:-1]], offsets),
        "repeats": list_column(counts, offsets),
    }
