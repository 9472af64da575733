"""Test token alignment against a reference implementation that encodes whole texts and aligns them byte by byte."""

import hashlib
import json
import os
import random
from collections import Counter
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from subtally.llm import queries
from subtally.llm.token_alignment import Aligner, align_tokens, count_pairs, score_links
from subtally.llm.word_encoders import load_tokenizer
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_documents, random_words


@pytest.fixture(scope="module")
def paths() -> list[str]:
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in (queries.BYTE_LEVEL_MODEL, queries.PIECE_MODEL)
    ]


@pytest.fixture(scope="module")
def by_bytes(paths):
    """Return a reference aligner that computes a text's A and B token IDs, and its links and groups by byte overlap."""
    a_model = tokenizers.Tokenizer.from_file(paths[0])
    b_model = sentencepiece.SentencePieceProcessor(paths[1])
    a_model.encode_special_tokens = True

    def decode_piece(token_id: int) -> bytes:
        piece = b_model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if b_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(
        text: str | None,
    ) -> tuple[list[int], list[int], list[tuple[int, int]], str]:
        b_ids = b_model.encode(text or "")
        if not text or b"".join(map(decode_piece, b_ids)) != f" {text}".encode():
            return [], [], [], ""
        encoded = a_model.encode(f" {text}", add_special_tokens=False)
        a_ids = encoded.ids
        byte_to_a_index = [
            index for index, token in enumerate(encoded.tokens) for _ in token
        ]
        byte_to_b_index = [
            index
            for index, token_id in enumerate(b_ids)
            for _ in decode_piece(token_id)
        ]
        links = sorted(set(zip(byte_to_a_index, byte_to_b_index, strict=True)))
        group_ids = accumulate(
            i != k and j != m for (i, j), (k, m) in zip([(0, 0), *links], links)
        )
        groups = []
        for _, members in groupby(links, lambda _: next(group_ids)):
            sides = zip((a_ids, b_ids), zip(*members))
            groups.append(
                "|".join(
                    ",".join(str(ids[index]) for index in sorted(set(indices)))
                    for ids, indices in sides
                )
            )
        return a_ids, b_ids, links, ";".join(groups)

    return align


def _compute_alignment_stats(
    alignments: dict[int, tuple],
) -> tuple[Counter, dict[int, int], dict[int, tuple[int, int]]]:
    """Return the document frequency per pair, its maximum per A token, and ``(n_best, count_sum)`` per document."""
    pairs_by_doc = {
        doc_id: [(a_ids[i], b_ids[j]) for i, j in links]
        for doc_id, (a_ids, b_ids, links, _) in alignments.items()
    }
    counts = Counter(pair for pairs in pairs_by_doc.values() for pair in set(pairs))
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    scores = {
        doc_id: (
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(map(counts.get, pairs)),
        )
        for doc_id, pairs in pairs_by_doc.items()
    }
    return counts, max_counts, scores


def test_aligner_matches_reference_on_edge_case_batches(paths, by_bytes):
    rng = random.Random(0)
    aligner = Aligner(*map(load_tokenizer, paths))
    fragments = [*"     \n\t\r\x00\x1c\x7f\x85\xa0\u1680\u2003\u3000\ufeff'.,1é€я日😀"]
    fragments += ["'s", "the", "<s>", "<|endoftext|>"]
    for batch_size in (1, 1, 40, 2000):
        texts = [
            "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 5, 30])))
            for _ in range(batch_size)
        ]
        texts += (
            [None, "a▁b", " ".join(random_words(rng, 700)), ""]
            if batch_size > 1
            else []
        )
        for text, row in zip(
            texts, pa.table(aligner.align(pa.array(texts, pa.string()))).to_pylist()
        ):
            a_ids, b_ids, links, groups = by_bytes(text)
            assert (row["a_ids"], row["b_ids"], row["groups"], row["n_groups"]) == (
                a_ids,
                b_ids,
                groups,
                groups.count("|"),
            )
            assert list(zip(row["a_linked"], row["b_linked"])) == links
            assert dict(zip(row["pairs"], row["repeats"])) == Counter(
                a_ids[i] << 32 | b_ids[j] for i, j in links
            )


@pytest.mark.parametrize("text", [None, b"", b"cut \xe2\x82 short", "▁".encode()])
def test_texts_that_do_not_round_trip_have_no_tokens(paths, text):
    [row] = pa.table(
        Aligner(*map(load_tokenizer, paths)).align(pa.array([text], pa.binary()))
    ).to_pylist()
    assert not any(row.values())


@pytest.mark.parametrize("broadcast_pairs", [1, 200, 1_000_000])
def test_edge_case_scores_are_independent_of_broadcast_limit(
    spark, paths, by_bytes, broadcast_pairs
):
    rng = random.Random(1)
    docs_df, texts = make_edge_case_documents(
        spark,
        [" ".join(random_words(rng, 30, 60)) for _ in range(30)] + ["a third"] * 20,
    )
    counts, max_counts, scores = _compute_alignment_stats(
        {doc_id: by_bytes(text) for doc_id, text in texts.items()}
    )
    aligned_df = align_tokens(docs_df, *map(load_tokenizer, paths)).select(
        "doc_id", "pairs", "repeats"
    )
    assert_rows(
        score_links(aligned_df, broadcast_pairs),
        [(doc_id, *score) for doc_id, score in scores.items()],
    )
    if broadcast_pairs == 1:
        expected = [
            (a_id, b_id, count, count == max_counts[a_id])
            for (a_id, b_id), count in counts.items()
        ]
        assert_rows(count_pairs(aligned_df).drop("pair"), expected)


def test_tokenizer_agreement_matches_reference_on_sample_data(spark, samples, by_bytes):
    sample_dir = str(samples / "sf0.001")
    alignments = {
        row.doc_id: by_bytes(row.text)
        for row in queries.read_corpus(spark, sample_dir).collect()
    }
    *_, scores = _compute_alignment_stats(alignments)
    expected = []
    for doc_id, (a_ids, b_ids, links, groups) in alignments.items():
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(a_ids),
                len(b_ids),
                groups.count("|"),
                len(links),
                *scores[doc_id],
                digest,
            )
        )
    assert_rows(queries.tokenizer_agreement(spark, sample_dir), expected)


def test_rejects_tokenizers_that_normalize_text(paths, tmp_path):
    with open(paths[0]) as file:
        (tmp_path / "lower.json").write_text(
            json.dumps({**json.load(file), "normalizer": {"type": "Lowercase"}})
        )
    with pytest.raises(ValueError, match="alters its input"):
        load_tokenizer(str(tmp_path / "lower.json"))
