"""Lineage and reconciliation tests using hand-written rows. Invalid rows are synthetic test data."""

from datetime import datetime

import pytest

from tests.support.building import (
    SERIES_ID,
    parse_utc,
    make_df,
    make_observation,
    make_population_record,
    make_snapshot,
)
from tests.support.comparing import collect_sorted_rows
from vintagelake.analytics import lineage, reconciliation
from vintagelake.datasets import ALL_DATA
from vintagelake.plans import silver

NEWER_VERSION_SUFFIX = "_20240201_083000"


def test_lineage_traces_value_to_latest_file_and_its_first_landing_time(spark):
    observations = [
        make_observation("9"),
        make_observation("2", version=NEWER_VERSION_SUFFIX),
        make_observation(
            None, version=NEWER_VERSION_SUFFIX, landed_at=parse_utc("2024-03-01")
        ),
        make_observation("3", "2021", "Q02"),
        make_observation("50", period="Q05"),
    ]
    snapshots = [
        make_snapshot(
            "20240101_000000",
            [
                make_population_record("2013", "4"),
                make_population_record("2020", "5"),
                make_population_record("2021", "6"),
            ],
        )
    ]
    lineage_df = lineage.trace_gold_lineage(
        make_df(spark, observations, "all_data"),
        make_df(spark, snapshots, "population_snapshots"),
    )
    assert collect_sorted_rows(
        lineage_df.select("gold_table", "year", "figure", "source_file", "first_landed")
    ) == [
        (
            "best_year",
            2021,
            3.0,
            "pr.data.1.AllData_20240101_083000",
            datetime(2024, 6, 1),
        ),
        (
            "population_stats",
            2013,
            4.0,
            "population_20240101_000000.json",
            datetime(2024, 6, 1),
        ),
        (
            "series_population",
            2020,
            2.0,
            f"pr.data.1.AllData{NEWER_VERSION_SUFFIX}",
            datetime(2024, 3, 1),
        ),
        (
            "series_population",
            2020,
            5.0,
            "population_20240101_000000.json",
            datetime(2024, 6, 1),
        ),
    ]


def test_reconciliation_counts_each_row_once_and_reports_missing_rows(
    spark, lake, caplog
):
    latest_rows = [
        make_observation(value, version=NEWER_VERSION_SUFFIX)
        for value in ("2", " 2.0", "2", "1", None)
    ]
    source_df = make_df(spark, [make_observation("9")] * 3 + latest_rows, "all_data")
    outcome_counts = [reconciliation.count_row_outcomes(ALL_DATA, source_df)]
    published_df = silver.publish(lake, ALL_DATA, source_df)
    assert collect_sorted_rows(reconciliation.reconcile(lake, outcome_counts)) == [
        ("all_data", 8, 1, 3, 2, 1, 1)
    ]
    assert "does not add up" not in caplog.text

    lake.silver(ALL_DATA).replace(published_df.limit(0))
    reconciliation.reconcile(lake, outcome_counts)
    assert (
        "silver all_data does not add up: 8 rows were delivered, 7 are accounted for"
        in caplog.text
    )
