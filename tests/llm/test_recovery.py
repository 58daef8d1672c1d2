"""Test that queries return the same rows when shuffle output is lost mid-run, as happens on executor failure."""

import pytest

import corpus_pipeline
from scorewarden.llm import queries
from tests.support import assert_same_rows, losing_shuffle_output


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.document_shards,
        queries.language_model_scores,
        queries.token_alignments,
        queries.embedding_clusters,
        queries.deduplicated_passages,
        corpus_pipeline.run,
    ],
)
def test_lost_shuffle_output_is_recomputed_with_the_same_result(
    spark, small_dir, many_partitions, query
):
    expected = query(spark, small_dir).toArrow()
    with losing_shuffle_output(spark):
        actual = query(spark, small_dir).toArrow()
    assert_same_rows(actual, expected)
