"""Version precedence, strict-mode guarantees and the three gold tables."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import awkward
from tests.support.building import (
    SERIES_ID,
    make_df,
    make_observation,
    make_population_record,
    make_snapshot,
)
from tests.support.comparing import collect_sorted_rows
from vintagelake.datasets import ALL_DATA, LOOKUP_DATASETS, POPULATION
from vintagelake.operators.rules import RuleViolation, filter_invalid_rows
from vintagelake.plans import (
    gate,
    gold,
    incremental,
    observations,
    populations,
    refresh,
    retention,
    silver,
)

OLD, NEW = "_20230101_000000", "_20240101_000000"


def build_silver_observations(spark, *rows):
    return silver.from_delivered(ALL_DATA, make_df(spark, rows, "all_data"))


@pytest.fixture
def delivered(spark):
    return make_df(spark, awkward.tables()["all_data"], "all_data")


def test_keeps_latest_version_per_key_and_retains_keys_missing_from_newer_files(spark):
    silver_df = build_silver_observations(
        spark,
        make_observation("1", version=NEW),
        make_observation("5", version=OLD),
        make_observation("9", version=""),
        make_observation("x", version="_20250101_000000"),
        make_observation(" 2 ", "2019", version=OLD, footnote_codes="  "),
    )
    assert collect_sorted_rows(silver_df) == [
        (SERIES_ID, 2019, "Q01", 2.0, ""),
        (SERIES_ID, 2020, "Q01", 1.0, None),
    ]


def test_row_order_partitioning_and_duplicates_do_not_change_silver(spark, delivered):
    shuffled_df = (
        delivered.union(delivered.sample(0.5, seed=1))
        .withColumn("landed_at", F.now())
        .repartition(5)
    )
    assert collect_sorted_rows(
        silver.from_delivered(ALL_DATA, shuffled_df)
    ) == collect_sorted_rows(silver.from_delivered(ALL_DATA, delivered))


def test_strict_mode_reports_failed_rule_and_preserves_published_table(spark, lake):
    silver.publish(
        lake, ALL_DATA, make_df(spark, [make_observation("1")], "all_data"), strict=True
    )
    revised_df = make_df(
        spark, [make_observation("2"), make_observation("3", year="24")], "all_data"
    )
    with pytest.raises(RuleViolation, match="year_format"):
        silver.publish(lake, ALL_DATA, revised_df, strict=True)
    assert lake.silver(ALL_DATA).read().first().value == 1

    assert silver.publish(lake, ALL_DATA, revised_df).first().value == 2
    assert collect_sorted_rows(
        lake.audit("all_data_quarantine").read().select("year", "broken_rules")
    ) == [("24", ["year_format"])]


def test_quarantine_stores_all_invalid_rows_unchanged_with_duplicate_counts(
    lake, delivered
):
    duplicated_df = delivered.union(delivered)
    silver.publish(lake, ALL_DATA, duplicated_df)
    expected_df = filter_invalid_rows(
        duplicated_df.groupBy(duplicated_df.columns).count(), ALL_DATA.rules
    )
    assert collect_sorted_rows(
        lake.audit("all_data_quarantine").read()
    ) == collect_sorted_rows(expected_df)


def test_rejects_both_invalid_snapshots_and_invalid_records(spark, lake):
    snapshots = [
        make_snapshot(
            "20240101_000000",
            [make_population_record("2020", "5"), make_population_record("2021", "0")],
        ),
        make_snapshot("20240102_000000", []),
    ]
    with pytest.raises(RuleViolation) as exc_info:
        silver.publish(
            lake,
            POPULATION,
            make_df(spark, snapshots, "population_snapshots"),
            strict=True,
        )
    assert exc_info.value.rules == [
        "has_data",
        "population_positive",
    ] and not lake.tables("silver")


def test_publishes_all_lookup_tables_or_none(spark, lake):
    lookups_df = make_df(spark, awkward.tables()["code_lookups"], "code_lookups")
    with pytest.raises(RuleViolation, match="measure_code_format"):
        silver.publish_lookups(lake, lookups_df, strict=True)
    assert not lake.tables("silver")
    silver.publish_lookups(lake, lookups_df)
    for lookup in LOOKUP_DATASETS:
        assert lake.silver(lookup).read().columns == list(lookup.columns)


def test_null_key_fails_silver_write(spark, lake):
    with pytest.raises(SparkRuntimeException, match="year_not_null"):
        silver.draft(
            lake,
            ALL_DATA,
            make_df(
                spark, [("a", None, "b")], "series_id string, year int, period string"
            ),
        )


def test_population_stats_for_published_census_figures(spark):
    census_values = [
        314112078,
        316128839,
        318857056,
        321418821,
        323127515,
        325719178,
        327167439,
        328239523,
    ]
    records = [
        make_population_record(str(year), f"{population}.0")
        for year, population in enumerate(census_values, 2012)
    ]
    snapshots = [
        make_snapshot("20240101_000000", records),
        make_snapshot(
            "20240102_000000", [*records, make_population_record("2015", "7", "other")]
        ),
    ]
    stats = gold.population_stats(
        populations.get_current_records(
            make_df(spark, snapshots, "population_snapshots")
        )
    ).first()
    assert (stats.mean_population, round(stats.stddev_population)) == (
        322_069_808,
        4_158_441,
    )


def test_best_year_excludes_annual_average_and_breaks_ties_by_latest_year(spark):
    silver_df = build_silver_observations(
        spark,
        make_observation("0.1", "2001", "Q01"),
        make_observation("0.2", "2001", "Q02"),
        make_observation("9", "2001", "Q05"),
        make_observation("0.3", "2002", "Q01"),
    )
    assert collect_sorted_rows(gold.compute_best_years(silver_df)) == [
        (SERIES_ID, 2002, 0.3)
    ]
    assert collect_sorted_rows(
        gold.compute_best_years(silver_df, with_annual_average=True)
    ) == [(SERIES_ID, 2001, 9.3)]


def test_merge_ignores_late_versions_and_replayed_batches(spark, lake):
    table = incremental.merged_observations_table(lake)
    batches = {
        1: [make_observation("1", version=NEW)],
        2: [make_observation("5", version=OLD), make_observation("2", "2019")],
    }
    for batch_id in (1, 2, 2):
        incremental.merge_batch(
            table, make_df(spark, batches[batch_id], "all_data"), batch_id
        )
    merged_df = table.read().select("year", "value", "inserted_batch", "written_batch")
    assert collect_sorted_rows(merged_df) == [(2019, 2.0, 2, 2), (2020, 1.0, 1, 1)]


def test_downward_revision_updates_stored_best_year(spark, lake):
    table = incremental.merged_best_years_table(lake)
    initial_rows = [
        make_observation("9", version=OLD),
        make_observation("5", "2019", version=OLD),
        make_observation(series="PRU00000000"),
    ]
    initial_df = make_df(spark, initial_rows, "all_data")
    revision_df = make_df(spark, [make_observation("1", version=NEW)], "all_data")
    incremental.store_best_years(table, initial_df)
    incremental.refresh_best_years(table, initial_df.union(revision_df), revision_df)
    assert collect_sorted_rows(table.read()) == [
        (SERIES_ID, 2019, 5.0),
        ("PRU00000000", 2020, 1.0),
    ]


def test_merge_keeps_silver_consistent_across_batches_retention_and_full_refresh(
    spark, lake
):
    bronze_table = lake.bronze(ALL_DATA)
    silver_table = lake.silver(ALL_DATA)

    def merge_and_read_best_years(*rows):
        bronze_table.append(make_df(spark, rows, "all_data"), hold=True)
        refresh.rebuild(lake, gold.BEST_YEAR.inputs, merge=True)
        assert collect_sorted_rows(silver_table.read()) == collect_sorted_rows(
            silver.from_bronze(ALL_DATA, bronze_table.read())
        )
        return collect_sorted_rows(
            gold.BEST_YEAR.table(lake).read().select("year", "total")
        )

    other_series_row = make_observation("3", "1999", series="PRU00000000")
    assert merge_and_read_best_years(
        make_observation("9", version=OLD),
        make_observation("5", "2019"),
        other_series_row,
    ) == [(1999, 3), (2020, 9)]
    silver_pointer = silver_table.pointer()
    gold_pointer = gold.BEST_YEAR.table(lake).pointer()
    assert merge_and_read_best_years(
        make_observation("1", version=NEW, footnote_codes="R"), other_series_row
    ) == [(1999, 3), (2019, 5)]
    assert silver_table.rows_at(silver_table.pointer(), silver_pointer).count() == 1
    assert (
        gold.BEST_YEAR.table(lake)
        .rows_at(gold.BEST_YEAR.table(lake).pointer(), gold_pointer)
        .count()
        == 1
    )
    merged_pointer = silver_table.pointer()
    refresh.rebuild(lake, gold.BEST_YEAR.inputs, merge=True)
    assert silver_table.pointer() == merged_pointer

    retention.expire_versions(
        bronze_table.read(), bronze_table, lake.audit("retention"), recent=1
    )
    assert merge_and_read_best_years(make_observation("7", "2018")) == [
        (1999, 3),
        (2018, 7),
    ]

    bronze_table.start_over()
    assert merge_and_read_best_years(make_observation("2", version=OLD)) == [(2020, 2)]


def test_retention_expires_versions_without_changing_silver(spark, lake, sample_dir):
    source_df = spark.read.parquet(f"{sample_dir}/all_data.parquet")
    retention.expire_versions(source_df, lake.bronze(ALL_DATA), lake.audit("retention"))
    retained_df = lake.bronze(ALL_DATA).read()
    assert (
        retained_df.columns == source_df.columns
        and retained_df.count() < source_df.count()
    )
    assert collect_sorted_rows(
        silver.from_delivered(ALL_DATA, retained_df)
    ) == collect_sorted_rows(silver.from_delivered(ALL_DATA, source_df))


def test_union_of_valid_and_quarantined_rows_equals_input(lake, delivered):
    table = lake.bronze(ALL_DATA)
    quarantined_df = gate.publish_clean_rows(
        delivered, observations.RULES, table, lake.audit("quarantine")
    )
    assert gate.publish_clean_rows(
        delivered, observations.RULES, table, lake.audit("quarantine")
    ).isEmpty()
    assert collect_sorted_rows(
        table.read().unionByName(quarantined_df.drop("broken_rules"))
    ) == collect_sorted_rows(delivered)


def test_quality_gate_publishes_valid_files_once_and_reports_invalid_files(
    spark, lake, caplog
):
    versions = {" 1": OLD, "2": NEW, "-": NEW}
    source_df = make_df(
        spark,
        [
            make_observation(value, version=version)
            for value, version in versions.items()
        ],
        "all_data",
    )
    for _ in range(2):
        gate.publish_clean_files(
            source_df, observations.RULES, lake.bronze(ALL_DATA), lake.audit("updates")
        )
    assert lake.audit("updates").read().count() == 2
    assert collect_sorted_rows(lake.bronze(ALL_DATA).read()) == collect_sorted_rows(
        source_df.filter("value = ' 1'")
    )
    assert "value_numeric" in caplog.text
