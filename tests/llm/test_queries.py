"""Test the named corpus queries and the pipeline on sample and empty tables."""

import hashlib
import os
import random
import zlib
from collections import Counter

import duckdb
import pytest
import sentencepiece

import corpus_pipeline
from subtally.llm import queries
from subtally.llm.frames import materialize
from subtally.queries.catalog import get_query_sql
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_documents, make_documents, random_words

WITH_SQL = [
    queries.near_duplicate_groups,
    queries.repetition_verdicts,
    queries.repeated_words_removed,
    queries.exact_copies,
    queries.sketched_near_copies,
]
WITHOUT_SQL = [
    queries.piece_token_digests,
    queries.shuffled_shards,
    queries.quality_scores,
    queries.repeated_bytes_removed,
    queries.archived_pages,
    queries.source_mix,
    queries.tokenizer_agreement,
]


@pytest.fixture(scope="module")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ("documents", "labels", "pages"):
        queries.read_corpus(spark, sample_dir, table).limit(0).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", WITH_SQL)
def test_queries_match_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_query_sql(query))
        result = query(spark, sample_dir)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


@pytest.mark.parametrize("query", [*WITH_SQL, *WITHOUT_SQL, corpus_pipeline.run])
def test_empty_tables_return_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests(spark, sample_dir):
    processor = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )
    encoded = {
        row.doc_id: processor.encode(row.text)
        for row in queries.read_corpus(spark, sample_dir).collect()
    }
    expected = [
        (
            doc_id,
            len(ids),
            _sha256(",".join(map(str, ids))),
            _sha256(processor.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_rows(queries.piece_token_digests(spark, sample_dir), expected)


def test_shard_listing(spark, sample_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_corpus(spark, sample_dir).collect()
    }
    listing = queries.shuffled_shards(spark, sample_dir)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(listing.drop("shard", "slot"), expected)
    assert {row.shard for row in listing.collect()} == set(range(40))


@pytest.fixture(scope="module")
def long_dir(spark, tmp_path_factory) -> str:
    """Write a text of 300,000 distinct words, an exact duplicate, and a near-duplicate with the middle word changed."""
    data_dir = tmp_path_factory.mktemp("long")
    words = [f"w{i:06}" for i in range(300_000)]
    text = " ".join(words)
    docs = make_documents(
        spark, enumerate([text, text, text.replace(words[150_000], "changed")])
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.selectExpr("doc_id AS page_id", "lang AS url", "text AS html").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    docs.selectExpr("doc_id", "1 AS quality").filter("doc_id = 0").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (queries.near_duplicate_groups, "component_id", [0, 0, 0]),
        (queries.shuffled_shards, "size", [2_399_999 + 16] * 3),
        (queries.repetition_verdicts, "word_chars", [2_100_000] * 3),
        (queries.quality_scores, "kept", [True] * 3),
        (queries.repeated_words_removed, "n_removed", [0, 300_000, 299_999]),
        (
            queries.repeated_bytes_removed,
            "n_removed",
            [2_399_999, 2_399_999, 2_399_992],
        ),
        (queries.archived_pages, "payload_bytes", [2_399_999] * 3),
        (queries.exact_copies, "keep_id", [1, 1, 2]),
        (queries.sketched_near_copies, "component_id", [0, 0, 0]),
        (queries.tokenizer_agreement, "n_b", [2_100_000, 2_100_000, 2_099_994]),
    ],
)
def test_queries_do_not_truncate_long_texts(spark, long_dir, query, column, expected):
    result = query(spark, long_dir)
    assert_rows(result.select(result.columns[0], column), enumerate(expected))


def test_each_stage_outputs_expected_documents(spark):
    rng = random.Random(10)
    clean_texts = [
        " ".join(random_words(rng, rng.randint(100, 200))) for _ in range(60)
    ]
    docs, texts = make_edge_case_documents(
        spark,
        [*clean_texts, clean_texts[3], f"{clean_texts[4]} more", "buy this now " * 50],
    )
    ids, id_counts = list(texts), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns[:5] == ["doc_id", *corpus_pipeline.VALUE_COLUMNS]
        docs = materialize(stage(spark, docs, "unused"))
        id_counts[name] = Counter(row.doc_id for row in docs.collect())

    assert id_counts["quality_rules"] == Counter([*ids[:62], ids[0], ids[0], None])
    assert id_counts["exact_dedup"] == Counter(set(ids[:62]) - {min(ids[3], ids[60])})
    assert id_counts["jaccard_join"] == id_counts["exact_dedup"] - Counter(
        [max(ids[4], ids[61])]
    )
    assert id_counts["source_mixing"].keys() < id_counts["jaccard_join"].keys()
    assert set(id_counts["source_mixing"].values()) == {1, 2}
    assert id_counts["sentencepiece"] == id_counts["source_mixing"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:4])
def test_stages_handle_unfiltered_edge_case_rows(spark, name, stage):
    docs, texts = make_edge_case_documents(
        spark, ["first text", "second text", "third text"]
    )
    result = stage(spark, docs, "unused")
    rows = result.collect()
    assert result.columns == ["doc_id", *corpus_pipeline.VALUE_COLUMNS]
    assert rows and all((row.text or "") == texts[row.doc_id] for row in rows)


def test_tokenize_stage_handles_unfiltered_edge_case_rows(spark):
    docs, _ = make_edge_case_documents(
        spark, ["first text", "second text", "third text"]
    )
    expected = [(row.doc_id, _sha256(row.text or "")) for row in docs.collect()]
    assert_rows(
        corpus_pipeline.tokenize(spark, docs, "unused").select(
            "doc_id", "decoded_sha256"
        ),
        expected,
    )


def test_pipeline_does_not_truncate_long_text(spark, long_dir):
    [text] = (
        queries.read_corpus(spark, long_dir).filter("doc_id = 1").select("text").first()
    )
    tokenized = corpus_pipeline.run(spark, long_dir).select(
        "doc_id", "n_tokens", "decoded_sha256"
    )
    assert_rows(tokenized.distinct(), [(1, 2_100_000, _sha256(text))])
