"""Per-task and driver memory usage must stay bounded as the input grows."""

import pytest
from pyspark.sql import functions as F

from tests.support.building import make_df, make_observation, write_tables
from tests.support.comparing import assert_matches_reference_sql, collect_sorted_rows
from vintagelake.analytics import history
from vintagelake.operators import spread
from vintagelake.queries import all_queries, inputs
from vintagelake.queries.inputs import Inputs
from vintagelake.session import get_setting_bytes
from vintagelake.storage import dense
from vintagelake.storage.scratch import materialize

YEARS = range(1000, 2000)


@pytest.fixture
def long_history(spark, tmp_path, monkeypatch):
    """Return a data directory with enough observations for three tasks per core."""
    write_tables(
        tmp_path, all_data=[make_observation(str(year), str(year)) for year in YEARS]
    )
    size_bytes = (tmp_path / "all_data.parquet").stat().st_size
    monkeypatch.setattr(
        dense, "TASK_BYTES", size_bytes // (3 * spark.sparkContext.defaultParallelism)
    )
    return tmp_path


def test_large_input_is_read_in_small_partitions_in_callers_session(
    spark, long_history
):
    original_conf = spark.conf.getAll
    df = Inputs(spark, str(long_history)).table("all_data")
    assert df.rdd.getNumPartitions() >= 3 * spark.sparkContext.defaultParallelism
    assert df.sparkSession is spark and spark.conf.getAll == original_conf
    assert collect_sorted_rows(df.select("year")) == [(str(year),) for year in YEARS]


def test_value_history_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 50)
    history_df = history.build_value_history(
        make_df(spark, [make_observation(year=str(year)) for year in YEARS], "all_data")
    )
    partition_sizes = [
        row["count"]
        for row in history_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(YEARS) and max(partition_sizes) < 100


@pytest.fixture
def run_in_small_tasks(spark, long_history, monkeypatch):
    """Return a function that runs a query and asserts that shuffle partitions were sized for the input."""

    def run_query(name):
        original_conf = spark.conf.getAll
        shuffle_configs = []

        def materialize_spy(df):
            advisory_bytes = get_setting_bytes(
                spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
            )
            shuffle_configs.append(
                (int(spark.conf.get("spark.sql.shuffle.partitions")), advisory_bytes)
            )
            return materialize(df)

        monkeypatch.setattr(inputs, "materialize", materialize_spy)
        result_df = all_queries()[name](spark, str(long_history))
        [(num_partitions, advisory_bytes)] = shuffle_configs
        assert (
            num_partitions >= 6 * spark.sparkContext.defaultParallelism
            and advisory_bytes == dense.SHUFFLE_TASK_BYTES
        )
        assert spark.conf.getAll == original_conf
        return result_df

    return run_query


def test_outlier_detection_uses_small_partitions(run_in_small_tasks, long_history):
    assert_matches_reference_sql(
        run_in_small_tasks("value_outliers"), "value_outliers", long_history
    )
