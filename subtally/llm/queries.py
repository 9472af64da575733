"""Named queries that run the corpus operators on whole tables, with equivalent reference SQL where possible."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.llm.exact_dedup import find_exact_duplicates
from subtally.llm.jaccard_join import SimilarityConfig, find_similar_groups
from subtally.llm.minhash_dedup import find_near_duplicates
from subtally.llm.mixing import mix_sources
from subtally.llm.piece_tokenizer import Vocabulary, decode_documents, encode_documents
from subtally.llm.quality_classifier import score_documents
from subtally.llm.quality_rules import evaluate_documents
from subtally.llm.sharding import record_size, write_shards
from subtally.llm.substring_dedup import remove_repeated_words
from subtally.llm.suffix_dedup import remove_repeated_bytes
from subtally.llm.token_alignment import align_tokens, score_links
from subtally.llm.tokens import WORD_PATTERN
from subtally.llm.warc import read_archives, resolve_revisits, write_archives
from subtally.llm.word_encoders import load_tokenizer
from subtally.workspace import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_MODEL = "byte_bpe_50k.json"
SHARDS = 40
MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}

_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    vocabulary = Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    return decode_documents(encode_documents(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.8 on five-word shingles."""
    return find_similar_groups(read_corpus(spark, data_dir))


_SIMILAR_GROUPS_SQL = f"""
WITH RECURSIVE folded AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), worded AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM folded
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - {{width}} + 1, 1) + 1),
        lambda i: array_to_string(words[i:i + {{width}} - 1], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 80 * (a.size + b.size - shared.size)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
NEAR_DUPLICATE_GROUPS_SQL = _SIMILAR_GROUPS_SQL.format(width=5)


def sketched_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates with MinHash (similarity >= 0.8, two-word shingles), marking the smallest id as kept."""
    return find_near_duplicates(read_corpus(spark, data_dir), SimilarityConfig(width=2))


SKETCHED_NEAR_COPIES_SQL = f"SELECT *, doc_id = component_id AS kept FROM ({_SIMILAR_GROUPS_SQL.format(width=2)})"


def tokenizer_agreement(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer_a, tokenizer_b = (
        load_tokenizer(os.path.join(model_dir, name))
        for name in (BYTE_LEVEL_MODEL, PIECE_MODEL)
    )
    alignment_summary = align_tokens(
        read_corpus(spark, data_dir), tokenizer_a, tokenizer_b
    ).selectExpr(
        "doc_id",
        "bigint(size(a_ids)) AS n_a",
        "bigint(size(b_ids)) AS n_b",
        "n_groups",
        "bigint(size(a_linked)) AS n_links",
        "if(n_groups > 0, sha2(groups, 256), '') AS groups_sha256",
        "pairs",
        "repeats",
    )
    return score_links(alignment_summary).selectExpr(
        "* EXCEPT (groups_sha256)", "groups_sha256"
    )


def piece_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_corpus(spark, data_dir)).drop("ids")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus into 40 shards balanced by row count, and read back each document's shard and slot."""
    return write_shards(
        read_corpus(spark, data_dir), f"{create_scratch_folder(spark)}/shards", SHARDS
    ).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, base and repetition check results, and duplicate coverage ratios."""
    return evaluate_documents(read_corpus(spark, data_dir))


_LINE_CHARS_SQL = (
    "(SELECT coalesce(sum(later * chars), 0) FROM lines l WHERE l.doc_id = m.doc_id)"
)
_NGRAM_COVERAGES_SQL = ", ".join(
    f"""(SELECT coalesce(sum(chars), 0) FROM coverage c WHERE c.doc_id = m.doc_id AND n = {n})
        / greatest(word_chars, 1) AS dup_{n}gram_coverage"""
    for n in range(5, 11)
)
REPETITION_VERDICTS_SQL = f"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, length(unnest(words)) AS chars FROM worded
), grams AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest(list_transform(range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' '))) AS gram
    FROM (SELECT doc_id, words, unnest(range(5, 11)) AS n FROM worded)
), copies AS (
    SELECT doc_id, n, start, start > min(start) OVER alike AS later FROM grams
    WINDOW alike AS (PARTITION BY doc_id, n, gram) QUALIFY count(*) OVER alike > 1
), covered AS (
    SELECT doc_id, n, place, bool_or(later) AS later
    FROM (SELECT doc_id, n, later, unnest(range(start, start + n)) AS place FROM copies) GROUP BY ALL
), coverage AS (
    SELECT doc_id, n, count(*) AS words, sum(chars) FILTER (later) AS chars
    FROM covered JOIN places USING (doc_id, place) GROUP BY ALL
), lines AS (
    SELECT doc_id, count(*) - 1 AS later, length(array_to_string({_WORDS_SQL}, '')) AS chars
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS text FROM worded) GROUP BY doc_id, text
), measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        (SELECT coalesce(sum(later), 0)::BIGINT FROM lines l WHERE l.doc_id = w.doc_id AND chars > 0) AS n_dup_lines,
        coalesce((SELECT c.words FROM coverage c WHERE c.doc_id = w.doc_id AND n = 5), 0) AS n_repeat_words
    FROM worded w
)
SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
    AND 100 * {_LINE_CHARS_SQL} <= 20 * word_chars
    AND NOT EXISTS (FROM coverage c WHERE c.doc_id = m.doc_id AND 100 * chars > (20 - n) * word_chars) AS kept,
    {_LINE_CHARS_SQL} / greatest(word_chars, 1) AS dup_line_coverage, {_NGRAM_COVERAGES_SQL}
FROM measured m
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using co-training on the labelled documents."""
    return score_documents(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences seen earlier in the corpus, and return word counts and a digest of the kept text."""
    cleaned = remove_repeated_words(read_corpus(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_WORDS_REMOVED_SQL = f"""
WITH worded AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
        unnest(list_transform(range(1, len(words) - 18), lambda i: array_to_string(words[i:i + 19], ' '))) AS run
    FROM worded
), later AS (
    SELECT doc_id, start FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM places ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM later) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings, and return counts and a digest of the kept bytes."""
    return remove_repeated_bytes(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read them back, resolving revisit records."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_archives(spark, archive_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's copy count in a mix with a 150% word budget and source weights cycling 5, 2, 1."""
    return mix_sources(read_corpus(spark, data_dir), **MIX)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    duplicates = find_exact_duplicates(read_corpus(spark, data_dir), keep="largest")
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size,
    doc_id = max(doc_id) OVER alike AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW alike AS (PARTITION BY coalesce(text, ''))
"""
