"""Encode and decode text with SentencePiece BPE models, using dynamic programming over prefixes.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair's concatenated text yields the same two pieces. Each prefix therefore has a unique last piece, the one that ends
at that position and is compatible with the last piece of the preceding prefix. An Aho-Corasick automaton finds the
pieces ending at each position, the prefix table is filled left to right, and the ids are recovered by backtracking.
Running time is linear in the text length.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from subtally.llm.frames import use_small_batches
from subtally.llm.tokens import Bytes, list_column, list_values, prefix_sums

SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "

# Per-task cache limits: the number of cached words and piece pairs, and the longest word worth caching.
_CACHE_ENTRIES = 1 << 19
_CACHED_WORD_LENGTH = 64
# Prefix table sentinel: the prefix is empty or ends in a character that needs byte fallback.
_NO_PIECE = -1


@dataclass(frozen=True)
class Vocabulary:
    """The model data needed by tasks. It is serialized with them and is about the size of the model file."""

    pieces: list[str]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Load a BPE model, requiring byte fallback, no text normalization and no pieces that span words."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if _is_unigram(model):
            raise ValueError(
                f"{model_file} is a unigram model, whose pieces are not found by merging."
            )
        pieces = [
            model.id_to_piece(piece_id) for piece_id in range(model.get_piece_size())
        ]
        scores, byte_ids, surfaces = {}, {}, []
        for piece_id, piece in enumerate(pieces):
            if model.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if model.is_unknown(piece_id) else b""
                )
            else:
                scores[piece] = model.get_score(piece_id)
                surfaces.append(piece.replace(SPACE, " ").encode())

        probe = " Ｔｗｏ  ﬁne\twords "
        pieces_valid = all(
            SPACE not in piece.lstrip(SPACE) and all(char in scores for char in piece)
            for piece in scores
        )
        if (
            len(byte_ids) < 256
            or not pieces_valid
            or model.normalize(probe) != _escape_spaces(probe)
        ):
            raise ValueError(
                f"{model_file} lacks byte pieces, normalizes text or has pieces across words."
            )
        return cls(pieces, scores, [byte_ids[value] for value in range(256)], surfaces)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning ``doc_id`` and ``ids`` with no BOS or EOS tokens.

    Null or empty text produces an empty list. Duplicate rows and rows with a null id are encoded as usual, and other
    columns are ignored. Identical texts, such as the adjacent copies produced by mixing, are encoded once per batch.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with PrefixEncoder(vocabulary) as encoder:
            for batch in batches:
                packed = encoder.encode_all(
                    batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
                )
                ids = list_column(
                    np.frombuffer(b"".join(packed), np.int32),
                    prefix_sums(list(map(len, packed))) // 4,
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    use_small_batches(docs.sparkSession)
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        encode_batches, "doc_id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``ids`` and ``text``.

    Null lists and control tokens decode to an empty string, and each invalid UTF-8 byte becomes U+FFFD.
    Out-of-range ids raise an error.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
        for batch in batches:
            ids, offsets = list_values(batch["ids"])
            token_bytes = Bytes(surfaces.take(ids))
            data = token_bytes.data.tobytes()
            text_offsets = token_bytes.offsets[offsets].tolist()
            first_nonempty_indices = (
                np.searchsorted(token_bytes.offsets, text_offsets[:-1], "right") - 1
            )
            texts = []
            for start, end, first_index in zip(
                text_offsets, text_offsets[1:], first_nonempty_indices
            ):
                has_dummy_prefix = start < end and vocabulary.pieces[
                    ids[first_index]
                ].startswith(SPACE)
                texts.append(_decode_utf8(data[start + has_dummy_prefix : end]))
            yield batch.append_column("text", pa.array(texts, pa.string()))

    use_small_batches(encoded.sparkSession)
    input_df = encoded.select(
        encoded["doc_id"].cast("long"), encoded["ids"].cast("array<int>")
    )
    return input_df.mapInArrow(
        decode_batches, "doc_id long, ids array<int>, text string"
    )


class _WordCache(dict):
    """Lazy cache of token ids for short words. Cleared when full, which is much cheaper than LRU tracking."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) >= _CACHE_ENTRIES:
            self.clear()
        if len(word) <= _CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


class PrefixEncoder:
    """Per-task BPE encoder. When used as a context manager, it releases its caches on exit."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(vocabulary.pieces):
            if piece in vocabulary.scores:
                # The dict caches this piece's compatibility with each preceding piece.
                self._automaton.add_word(piece, (piece_id, len(piece), {}))
        self._automaton.make_automaton()
        self._words = _build_word_pattern(vocabulary.scores)
        self._pairs_remembered = 0
        self._merges = cache(partial(_merges, scores=vocabulary.scores))
        self._remembered = _WordCache(self._encode_word)

    def __enter__(self) -> PrefixEncoder:
        return self

    def __exit__(self, *exc_info) -> None:
        self._automaton.clear()
        self._remembered.clear()

    def encode(self, text: str) -> bytes:
        """Return the token ids of ``text`` as packed 32-bit integers."""
        return b"".join(
            map(self._remembered.__getitem__, self._words.findall(_escape_spaces(text)))
        )

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Encode a list of UTF-8 texts, calling :meth:`encode` once per distinct text."""
        ids_by_text = {
            text: self.encode(_decode_utf8(text)) for text in dict.fromkeys(texts)
        }
        return [ids_by_text[text] for text in texts]

    def _encode_word(self, word: str) -> bytes:
        # last_piece[end] is the last piece of word[:end + 1]; the extra entry at -1 represents the empty prefix.
        last_piece = [_NO_PIECE] * (len(word) + 1)
        for end, (piece_id, length, compatibility_cache) in self._automaton.iter(word):
            if last_piece[end] == _NO_PIECE:
                prev_id = last_piece[end - length]
                if prev_id not in compatibility_cache:
                    compatibility_cache[prev_id] = self._test_pair(prev_id, piece_id)
                if compatibility_cache[prev_id]:
                    last_piece[end] = piece_id

        ids, end, pieces = array("i"), len(word) - 1, self._vocabulary.pieces
        while end >= 0:
            if last_piece[end] == _NO_PIECE:
                ids.extend(
                    self._vocabulary.byte_ids[value]
                    for value in reversed(word[end].encode())
                )
                end -= 1
            else:
                ids.append(last_piece[end])
                end -= len(pieces[last_piece[end]])
        ids.reverse()
        return ids.tobytes()

    def _test_pair(self, left_id: int, right_id: int) -> bool:
        """Return whether two pieces are compatible, first clearing the compatibility caches if they are full."""
        self._pairs_remembered += 1
        if self._pairs_remembered % _CACHE_ENTRIES == 0:
            for _, _, compatibility_cache in self._automaton.values():
                compatibility_cache.clear()
        pieces = self._vocabulary.pieces
        scores = self._vocabulary.scores
        right_merges = self._merges(pieces[right_id])
        if right_merges[-1].first != pieces[right_id]:
            return False
        return left_id == _NO_PIECE or _is_boundary_preserved(
            self._merges(pieces[left_id]), right_merges, scores
        )


class _MergeStep(NamedTuple):
    """The score of a BPE merge, and the text's first and last symbols before it is applied."""

    score: float
    first: str
    last: str


def _merges(text: str, scores: dict[str, float]) -> list[_MergeStep]:
    """Return the BPE merge steps for ``text``, highest score first and leftmost on ties, plus a final no-merge step."""
    symbols, merges = list(text), []
    while True:
        pair_scores = [
            scores.get(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        merges.append(
            _MergeStep(max(pair_scores, default=-math.inf), symbols[0], symbols[-1])
        )
        if merges[-1].score == -math.inf:
            return merges
        merge_index = pair_scores.index(merges[-1].score)
        symbols[merge_index] += symbols.pop(merge_index + 1)


def _is_boundary_preserved(
    left_merges: list[_MergeStep],
    right_merges: list[_MergeStep],
    scores: dict[str, float],
) -> bool:
    """Replay two adjacent pieces' merges in priority order and return True if no merge crosses their boundary."""
    left_steps = iter(left_merges)
    right_steps = iter(right_merges)
    left, right = next(left_steps), next(right_steps)
    while left:
        if left.score < scores.get(left.last + right.first, -math.inf) >= right.score:
            return False
        if left.score >= right.score:
            left = next(left_steps, None)
        else:
            right = next(right_steps)
    return True


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """The library does not tell a model's type, but only unigram models can list several encodings of a text."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except (RuntimeError, ValueError):
        return False
    return True


def _escape_spaces(text: str) -> str:
    return text and SPACE + text.replace(" ", SPACE)


def _build_word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a pre-tokenization regex that splits text into segments that can be encoded and cached independently.

    It splits only at boundaries no piece can span: before spaces, and between letters and non-letters. Any character
    that shares a piece with a letter also counts as a letter.
    """
    letters, char_sets = {"e"}, {frozenset(piece.lstrip(SPACE)) for piece in pieces}
    while overlapping := {
        char_set for char_set in char_sets if not char_set.isdisjoint(letters)
    }:
        letters.update(*overlapping)
        char_sets -= overlapping
    letter_class = re.escape("".join(sorted(letters)))
    return re.compile(
        f"{SPACE}*+[{letter_class}]++|{SPACE}*+[^{letter_class}{SPACE}]++|{SPACE}++"
    )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            r"[\udc80-\udcff]",
            "\N{REPLACEMENT CHARACTER}",
            data.decode(errors="surrogateescape"),
        )
