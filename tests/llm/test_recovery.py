"""Test that the pipeline and corpus queries return the same rows when lost shuffle output is recomputed."""

import pytest

import corpus_pipeline
from subtally.llm import queries
from subtally.llm.spelling import group_spellings, extract_word_occurrences
from tests.compare import assert_rows
from tests.losses import losing_shuffles


def _build_spelling_groups(spark, data_dir):
    return group_spellings(
        extract_word_occurrences(queries.read_corpus(spark, data_dir))
    )


@pytest.mark.parametrize(
    "chosen",
    [
        (queries.shuffled_shards, queries.archived_pages, queries.source_mix),
        (
            queries.repeated_words_removed,
            queries.repeated_bytes_removed,
            queries.quality_scores,
        ),
        (queries.exact_copies, queries.near_duplicate_groups),
        (
            queries.sketched_near_copies,
            queries.tokenizer_agreement,
            _build_spelling_groups,
        ),
        (corpus_pipeline.run,),
    ],
)
def test_results_are_unchanged_after_shuffle_loss(
    spark, samples, every_big_key_hot, chosen
):
    sample_dir = str(samples / "sf0.001")
    expected = {query: query(spark, sample_dir).collect() for query in chosen}
    with losing_shuffles(spark):
        for query, rows in expected.items():
            assert_rows(query(spark, sample_dir), rows)
