"""Tests that operators return the same results when shuffle output is lost during execution."""

import pytest

import corpus_pipeline
from rackledger.llm import queries
from rackledger.session import temporary_settings
from tests.support import assert_same_rows, losing_shuffles

# Use more tasks than cores so shuffle loss occurs while a stage has both completed and pending tasks.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def split_dir(spark, small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("split")
    for name in ("documents", "labels", "pages", "embeddings"):
        queries.read_table(spark, small_dir, name).repartition(4).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.page_texts,
        queries.language_model_scores,
        queries.nearest_vectors,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, split_dir, query):
    expected = query(spark, split_dir).toArrow()

    with temporary_settings(spark, MANY_PARTITIONS_CONF), losing_shuffles(spark):
        actual = query(spark, split_dir).toArrow()

    assert len(expected)
    assert_same_rows(actual, expected)
