"""Tests for skew handling in the DataFrame helpers, and for operators with task retries or broadcasts disabled."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from stormkin.llm.exact_dedup import exact_copies
from stormkin.llm.frames import (
    emit_keyed_rows,
    deduplicate_by_id,
    salted_join,
    with_key_totals,
)
from stormkin.llm.jaccard_join import find_jaccard_components
from stormkin.llm.packing import pack_by_retrieval, explode_pieces
from stormkin.session import configured
from tests.llm.corpora import DOCS_SCHEMA, replace_random_words, random_words
from tests.support import assert_rows_equal, collect_rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where half the rows have key 0, key 1 spans two partitions, and other keys are unique."""
    with configured(spark, SHUFFLE_JOIN_CONF):
        yield spark.range(4000, numPartitions=4).selectExpr(
            "id", "if(id = 3999, 1, id * (id % 2)) AS key"
        )


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_key_totals_aggregate_across_partitions(skewed):
    result_df = with_key_totals(
        skewed, "key", "id", holders=(F.sum, lit(1)), last=(F.max, "id")
    )
    assert_rows_equal(
        result_df.filter("holders > 1").drop("id").distinct(),
        [(0, 2000, 3998), (1, 2, 3999)],
    )
    assert max_partition_size(result_df) < 2000


def test_salted_join_splits_hot_key(spark, skewed):
    result_df = salted_join(skewed, spark.range(2).toDF("key"), "key", "id")
    assert result_df.count() == 2002 and max_partition_size(result_df) < 1100


def test_shared_keys_are_detected_within_and_across_partitions(skewed):
    shared_df = emit_keyed_rows(
        skewed, lambda batches: batches, "id long, key long"
    ).filter("is_shared")
    assert_rows_equal(shared_df.groupBy("key").count(), [(0, 2000), (1, 2)])
    assert max_partition_size(shared_df) < 500


def test_deduplicate_keeps_one_row_per_id_and_preserves_column_order(table):
    df = table(
        "text string, note string, doc_id long",
        [("b", "x", 1), ("a", "y", 1), ("c", "z", 2)],
    )
    assert_rows_equal(deduplicate_by_id(df), [("b", "x", 1), ("c", "z", 2)])


def test_finds_near_duplicates_with_broadcast_disabled(spark, table):
    rng = random.Random(1)
    base = random_words(rng, 300)
    docs_df = table(
        DOCS_SCHEMA,
        [
            (
                n,
                " ".join(
                    replace_random_words(rng, base, 1)
                    if n % 2
                    else random_words(rng, 300)
                ),
            )
            for n in range(60)
        ],
    )
    with configured(spark, SHUFFLE_JOIN_CONF):
        assert_rows_equal(
            find_jaccard_components(docs_df),
            [(n, 296, 1 if n % 2 else n) for n in range(60)],
        )


def test_task_retries_do_not_change_results(table, vocabulary):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    docs_df = table(
        DOCS_SCHEMA, [(doc_id, f"text number {doc_id % 7}") for doc_id in range(40)]
    ).repartition(2)
    flaky_df = docs_df.mapInArrow(fail_once, DOCS_SCHEMA)
    for operator in (
        exact_copies,
        lambda df: explode_pieces(pack_by_retrieval(df, vocabulary, window=9)),
    ):
        assert_rows_equal(operator(flaky_df), collect_rows(operator(docs_df)))
