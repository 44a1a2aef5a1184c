"""Tests for joins against lookup tables that are too large to broadcast."""

import pytest

from tests.llm.corpus import to_sorted_tuples, documents
from tests.llm.test_decontamination import (
    ITEMS_SCHEMA,
    brute_force_contamination,
    make_contaminated_corpus,
)
from vintagelake.llm import dataflow, decontamination
from vintagelake.session import scoped_settings


@pytest.fixture
def small_limit(spark):
    with scoped_settings(spark, {dataflow.BROADCAST_LIMIT_SETTING: "2048"}):
        yield


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).toDF("key")
    lookup_df = spark.range(0, 100_000, 100).toDF("key")
    candidate_keys = {
        row.key
        for row in dataflow.apply_bloom_filter(
            df, lookup_df, "key", n_words=512
        ).collect()
    }
    assert candidate_keys >= set(range(0, 100_000, 100)) and len(candidate_keys) < 5000


@pytest.mark.parametrize(
    "how, key_type",
    [
        ("inner", "bigint"),
        ("inner", "int"),
        ("left_semi", "bigint"),
        ("left_anti", "bigint"),
    ],
)
def test_bloom_filtered_lookup_matches_regular_join(spark, small_limit, how, key_type):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 3000, 7).selectExpr(
        f"{key_type}(nullif(id, 0)) AS key", "-id AS value"
    )
    assert to_sorted_tuples(
        dataflow.lookup_join(df, lookup_df, "key", ["id"], how)
    ) == to_sorted_tuples(df.join(lookup_df, "key", how))


def test_contamination_matches_brute_force_above_broadcast_limit(spark, small_limit):
    rows, items = make_contaminated_corpus()
    result = decontamination.measure_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert to_sorted_tuples(result.drop("matches")) == to_sorted_tuples(
        brute_force_contamination(rows, items)
    )
