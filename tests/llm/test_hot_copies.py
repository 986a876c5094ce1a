"""Test that a heavily duplicated text does not skew one task when results are joined back."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortsmith.llm import bpe
from cohortsmith.llm.jaccard import similarity_classes
from cohortsmith.llm.queries import BYTE_RANKS
from cohortsmith.llm.secret_scan import scan_secrets
from cohortsmith.llm.vocabulary import resolve_tokenizer_path

# The password is a dummy test value.
HOT_TEXT = "one text that is copied very often, with password=made-up-1"
NUM_ROWS = 8_000

OPERATORS = {
    "findings": scan_secrets,
    "ids": lambda docs: bpe.encode(docs, resolve_tokenizer_path(BYTE_RANKS), 16, 4),
    "component_id": similarity_classes,
}


@pytest.fixture
def large_table_plans(spark):
    """Disable auto-broadcast joins and lower AQE size thresholds to simulate large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("column", OPERATORS)
def test_hot_key_rows_are_distributed_across_tasks_with_identical_results(
    spark, large_table_plans, column
):
    text_expr = f"if(id % 100 > 0, '{HOT_TEXT}', md5(string(id))) AS text"
    docs = spark.range(NUM_ROWS, numPartitions=4).selectExpr("id AS doc_id", text_expr)
    result = OPERATORS[column](docs).withColumn("task", F.spark_partition_id())
    hot_rows = [row for row in result.collect() if row.text == HOT_TEXT]
    assert len(hot_rows) == NUM_ROWS - NUM_ROWS // 100
    assert hot_rows[0][column] and all(
        row[column] == hot_rows[0][column] for row in hot_rows
    )
    assert max(Counter(row.task for row in hot_rows).values()) <= len(hot_rows) / 2
