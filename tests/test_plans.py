"""Tests for physical plan properties that are not visible in query results but determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.building import make_df, make_observation
from tests.support.comparing import assert_matches_reference_sql
from vintagelake.analytics.reconciliation import count_row_outcomes
from vintagelake.datasets import ALL_DATA
from vintagelake.functions.codes import QUARTERS
from vintagelake.plans import gold, observations
from vintagelake.queries import all_queries, history
from vintagelake.queries.inputs import Inputs
from vintagelake.session import scoped_settings
from vintagelake.sources.downloads import (
    get_attempted_versions,
    get_downloaded_versions,
)
from vintagelake.sources.listings import get_listed_files


@pytest.fixture
def data(spark, sample_dir):
    return Inputs(spark, str(sample_dir))


@pytest.fixture
def final_plan(spark, capsys):
    def get_executed_plan(df) -> str:
        with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


def test_deduplication_and_yearly_aggregation_share_one_shuffle(data, final_plan):
    plan = final_plan(observations.aggregate_by_year(data.observations()))
    before_shuffle = plan.partition("Exchange")[2]
    assert plan.count("Exchange") == 1 and "partial_max" in before_shuffle
    assert not re.search("ReadSchema: .*(footnote_codes|landed_at)", plan)


def test_label_broadcast_joins_share_one_lookup_scan(data, final_plan):
    plan = final_plan(
        gold.labelled(
            gold.compute_best_years(data.observations(QUARTERS)), data.lookups()
        )
    )
    assert plan.count("BroadcastHashJoin") == 5 and plan.count("FileScan") == 2


def test_population_join_scans_observations_once(data, final_plan):
    plan = final_plan(
        gold.series_population(data.observations([gold.PERIOD]), data.populations())
    )
    assert plan.count("FileScan parquet [series_id") == 1


def test_current_observations_filter_is_pushed_below_row_validation(data, final_plan):
    plan = final_plan(data.observations().filter(F.col("year") == 2020))
    assert plan.index("RLIKE") < plan.index("= 2020") < plan.index("FileScan")


def test_rescued_data_filter_is_pushed_down_to_scan(data, final_plan):
    assert "PushedFilters: [IsNull(_rescued_data)" in final_plan(data.observations())


def test_aggregates_exclude_body_and_listing_columns(data, final_plan):
    downloads_df = data.table("downloads")
    for df in (
        get_downloaded_versions(downloads_df),
        get_attempted_versions(downloads_df),
        get_listed_files(data.table("listing_pages")),
    ):
        assert not re.search(
            r"Aggregate.*max\(struct\(.*(body|listing)#", final_plan(df)
        )


def test_count_row_outcomes_filters_to_latest_rows_before_single_shuffle(
    spark, final_plan
):
    plan = final_plan(
        count_row_outcomes(
            ALL_DATA,
            make_df(spark, [make_observation("1"), make_observation("2")], "all_data"),
        )
    )
    assert len(re.findall(r"Exchange hashpartitioning\(.*(series_id|key)#", plan)) == 1
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_version_inventory_windows_are_partitioned_by_block(
    spark, sample_dir, final_plan
):
    windows = re.findall(
        r"Window \[.*", final_plan(history.version_inventory(spark, str(sample_dir)))
    )
    assert windows and all("_block" in window for window in windows)


@pytest.mark.parametrize("name", ["bronze_observations", "version_diff", "source_sync"])
def test_results_match_reference_without_auto_broadcast_or_partition_coalescing(
    spark, awkward_dir, name
):
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, large_data_conf):
        assert_matches_reference_sql(
            all_queries()[name](spark, str(awkward_dir)), name, awkward_dir
        )
