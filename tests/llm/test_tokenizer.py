"""Test the prefix-table tokenizer against the sentencepiece library."""

import os
import random
from unittest import mock

import numpy as np
import pytest
import sentencepiece

from subtally.llm.piece_tokenizer import (
    PrefixEncoder,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from subtally.llm.queries import PIECE_MODEL
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_documents


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def vocabulary(model_file) -> Vocabulary:
    return Vocabulary.load(model_file)


def test_encoding_matches_sentencepiece_for_all_pieces_and_random_concatenations(
    library, vocabulary
):
    rng = random.Random(7)
    pieces = [piece.replace("▁", " ") for piece in vocabulary.pieces]
    texts = pieces + [" " * count + "a" + " " * count for count in range(70)]
    texts += ["".join(rng.choices(pieces, k=6)) for _ in range(5000)]
    texts += [
        "".join(rng.choices(" ▁\n\r-=*._aeé1\U0001f9ea", k=30)) for _ in range(2000)
    ]
    texts += [char * count for char in "-=*.#a/" for count in range(70)]
    with PrefixEncoder(vocabulary) as encoder:
        assert [
            np.frombuffer(encoder.encode(text), np.int32).tolist() for text in texts
        ] == library.encode(texts)


def test_round_trip_matches_sentencepiece_for_every_row(spark, library, vocabulary):
    docs, _ = make_edge_case_documents(
        spark, ["<s> <0x41> <unk>", " ▁lead", "�\U0010ffff", "thequickbrown" * 20_000]
    )
    encoded = [(row.doc_id, library.encode(row.text or "")) for row in docs.collect()]
    expected = [(doc_id, ids, library.decode(ids)) for doc_id, ids in encoded]
    assert_rows(
        decode_documents(encode_documents(docs, vocabulary), vocabulary), expected
    )


def test_duplicates_in_a_batch_are_encoded_once(library, vocabulary):
    texts = ["one text", "one text", "", "another", "one text", ""]
    with PrefixEncoder(vocabulary) as encoder, mock.patch.object(
        encoder, "encode", wraps=encoder.encode
    ) as encode_spy:
        packed = encoder.encode_all([text.encode() for text in texts])
    assert [np.frombuffer(ids, np.int32).tolist() for ids in packed] == library.encode(
        texts
    )
    assert encode_spy.call_count == 3


def test_decodes_special_tokens_and_invalid_utf8(spark, library, vocabulary):
    invalid_utf8_ids = [vocabulary.byte_ids[value] for value in b"\xe2\x96 \xff"]
    word_ids = library.encode("a word")
    sequences = [
        [1, *word_ids, 2],
        [0, *word_ids],
        [*invalid_utf8_ids, *word_ids],
        invalid_utf8_ids[2:],
        [1, 2],
        None,
    ]
    decoded = decode_documents(
        spark.createDataFrame(
            list(enumerate(sequences)), "doc_id int, ids array<long>"
        ),
        vocabulary,
    )
    assert_rows(
        decoded,
        [
            (doc_id, ids, library.decode(ids or []))
            for doc_id, ids in enumerate(sequences)
        ],
    )


def test_rejects_unigram_model(library, tmp_path):
    # Later protobuf fields override earlier ones, so the appended bytes set the trainer's model type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        library.serialized_model_proto() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="unigram model"):
        Vocabulary.load(str(tmp_path / "unigram.model"))
