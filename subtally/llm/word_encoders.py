"""Batch-encode text with pretrained tokenizers and map token IDs back to bytes.

Tokens never cross word boundaries in the supported tokenizers. Texts can therefore be split into words, with only
the words missing from the per-task cache sent to the tokenizer library. The IDs match those of encoding the full text.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from subtally.llm.piece_tokenizer import SPACE
from subtally.llm.tokens import Bytes, text_column

# Word cache limits: entries per task and tokenizer, and the size in bytes of the longest word worth caching.
_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_BYTES = 64
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Takes space-prefixed words and returns each word's token IDs as packed 32-bit integers.
EncodeWords = Callable[[list[str]], list[bytes]]


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level tokenizer from the ``tokenizers`` library. Its file contents are serialized with each task."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str) -> ByteLevelTokenizer:
        """Load a tokenizer, validating that it leaves its input unchanged and splits on the byte-level regex."""
        definition = Path(path).read_text("utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        modifies_input = any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        if (
            modifies_input
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                f"{path} alters its input or does not split it into byte-level words."
            )
        return cls(definition)

    def open(self) -> tuple[list[bytes], EncodeWords]:
        """Return the bytes of each token ID and an encode function. Special tokens are encoded as plain text."""
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        # The vocabulary maps the space and non-printable Latin-1 bytes to consecutive code points from U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 0x100))
        tokens = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        )

        def encode(words: list[str]) -> list[bytes]:
            encoded = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            word_offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
            return text_column(
                np.array(encoded.ids, np.int32), 4 * word_offsets
            ).to_pylist()

        return [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ], encode


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """A SentencePiece model. Its file contents are serialized with each task."""

    model: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str) -> SentencePieceTokenizer:
        """Load a model, validating that it adds a leading space, preserves spaces and has no multi-word pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        spans_words = any(
            SPACE in model.id_to_piece(token_id).lstrip(SPACE)
            for token_id in range(len(model))
        )
        if spans_words or model.normalize(" a  b ") != "  a  b ".replace(" ", SPACE):
            raise ValueError(
                f"{path} adds no leading space, drops spaces or has pieces across words."
            )
        return cls(model.serialized_model_proto())

    def open(self) -> tuple[list[bytes], EncodeWords]:
        """Return the bytes of each token ID and an encode function."""
        model = sentencepiece.SentencePieceProcessor(model_proto=self.model)

        def id_to_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            return (
                bytes([int(piece[1:-1], 16)])
                if model.is_byte(token_id)
                else piece.replace(SPACE, " ").encode()
            )

        def encode(words: list[str]) -> list[bytes]:
            encoded = model.encode([word[1:] for word in words], num_threads=1)
            return [np.array(ids, np.int32).tobytes() for ids in encoded]

        return list(map(id_to_bytes, range(len(model)))), encode


Tokenizer = ByteLevelTokenizer | SentencePieceTokenizer


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``.json`` file as a byte-level tokenizer and any other file as a SentencePiece model."""
    return (
        ByteLevelTokenizer.load(path)
        if path.endswith(".json")
        else SentencePieceTokenizer.load(path)
    )


class PreTokenizedWords:
    """Space-prefixed texts, split into words before each single space that precedes a visible character.

    ``bounds`` holds the byte offsets of the word boundaries, and ``offsets`` maps each text to its range of words.
    """

    def __init__(self, texts: Bytes):
        data = texts.data
        spaces = np.flatnonzero(data[1:-1] == 0x20) + 1
        next_bytes = data[spaces + 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = (
            (data[spaces - 1] != 0x20)
            & (next_bytes > 0x20)
            & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
        )
        is_boundary[texts.offsets] = True
        self.bounds = np.flatnonzero(is_boundary)
        self.offsets = np.searchsorted(self.bounds, texts.offsets)
        dict_array = text_column(data, self.bounds).dictionary_encode()
        self.kinds = dict_array.indices
        self.distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Per-task tokenizer wrapper that caches token IDs by word."""

    def __init__(self, tokenizer: Tokenizer):
        token_bytes, self._encode = tokenizer.open()
        self.surfaces = pa.array(token_bytes, pa.large_binary())
        self._known: dict[bytes, bytes] = {}

    def encode(self, words: PreTokenizedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each word's offset. Invalid UTF-8 bytes are encoded as U+FFFD."""
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        packed_ids = list(map(self._known.get, words.distinct))
        if misses := [idx for idx, ids in enumerate(packed_ids) if ids is None]:
            for idx, ids in zip(
                misses,
                self._encode(
                    [words.distinct[i].decode(errors="replace") for i in misses]
                ),
            ):
                packed_ids[idx] = ids
                if len(word := words.distinct[idx]) <= _MAX_CACHED_WORD_BYTES:
                    self._known[word] = ids
        ids_per_word = Bytes(pa.array(packed_ids, pa.large_binary()).take(words.kinds))
        return ids_per_word.data.view(np.int32), ids_per_word.offsets // 4
