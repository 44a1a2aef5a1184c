import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_sorted_tuples
from vintagelake.llm import dataflow
from vintagelake.session import scoped_settings


@pytest.fixture
def skewed(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 2 = 0, 0, id % 50) AS key")
    return df, spark.range(40).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed, how):
    df, lookup_df = skewed
    assert to_sorted_tuples(
        dataflow.salted_join(df, lookup_df, "key", ["id"], how)
    ) == to_sorted_tuples(df.join(lookup_df, "key", how))


def test_skewed_key_is_distributed_across_partitions(spark, skewed, no_broadcasts):
    with scoped_settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        joined = dataflow.lookup_join(*skewed, "key", ["id"])
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert max(partition_sizes) < 400


def test_small_lookup_table_is_broadcast(spark, skewed):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            dataflow.lookup_join(*skewed, "key", ["id"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
