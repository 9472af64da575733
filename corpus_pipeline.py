"""Convert raw documents to training tokens: filter, remove exact and near duplicates, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
exactly the columns of the documents table. Null text is treated as empty, and empty input produces empty output. No
stage splits or truncates a document, so each document must fit in a task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subtally.llm.exact_dedup import find_exact_duplicates
from subtally.llm.frames import shuffle_hash_join, deduplicate_by_key, working_tables
from subtally.llm.jaccard_join import find_similar_groups
from subtally.llm.mixing import mix_sources, repeat_documents
from subtally.llm.quality_rules import filter_by_quality
from subtally.llm.queries import MIX, read_corpus, tokenize_documents

VALUE_COLUMNS = ["text", "lang", "source", "n_chars"]


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is too short or repetitive. Rows are evaluated independently, regardless of id."""
    return filter_by_quality(docs.select("doc_id", *VALUE_COLUMNS))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null ids and deduplicate by id, then deduplicate by text, keeping the largest id."""
    docs = deduplicate_by_key(docs, values=VALUE_COLUMNS)
    return shuffle_hash_join(
        docs, find_exact_duplicates(docs, keep="largest").filter("NOT kept"), "anti"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each group of near duplicates. Blank texts are never grouped.

    Null ids are dropped and rows are deduplicated by id first.
    """
    docs = deduplicate_by_key(docs, values=VALUE_COLUMNS)
    return shuffle_hash_join(
        docs, find_similar_groups(docs).filter("doc_id != component_id"), "anti"
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to meet per-source targets. Repeated documents keep their id.

    Null ids are dropped and rows are deduplicated by id first.
    """
    docs = deduplicate_by_key(docs, values=VALUE_COLUMNS)
    return repeat_documents(docs, mix_sources(docs, **MIX))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids for every row, including duplicates, with digests of the token ids and the decoded text.

    Null or empty text produces no tokens. Rows with a null id are also encoded, and other columns are ignored.
    """
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", drop_repetitive),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``, writing each result to shared storage for the next to read."""
    docs = read_corpus(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with working_tables(spark) as materialize_result:
        for stage in upstream_stages:
            with working_tables(spark) as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
