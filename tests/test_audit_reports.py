"""Test the ingestion and revision audit reports against hand-computed expected rows."""

from datetime import datetime

import pytest

from tests.support.building import (
    SERIES_ID,
    parse_utc,
    make_data_file,
    data_line,
    make_download,
    make_listing_html,
    make_observation,
    make_page,
    make_population_record,
    make_snapshot,
    write_tables,
)
from tests.support.comparing import collect_sorted_rows
from vintagelake.queries import all_queries

OLD, NEW = "_20230101_000000", "_20240101_000000"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: all_queries()[query_name](
        spark, str(write_tables(tmp_path, **tables))
    )


def test_attempts_without_last_modified_are_not_counted_as_versions(run):
    attempts = [
        make_download(1, "f.1", "2026-01-01", None, 500),
        make_download(2, "f.1", "2026-01-01", "saved by a retry"),
        make_download(3, "f.2", "2026-01-01", None, None),
        make_download(4, "f.2", None, "undated"),
        make_download(5, "f.3", None, None, 404),
    ]
    assert collect_sorted_rows(run("download_reliability", downloads=attempts)) == [
        ("f", 5, 1, 2, 2, 1, 1)
    ]


def test_missed_version_is_lost_if_superseded_and_pending_if_still_listed(run):
    pages = [
        make_page(
            month,
            f"2026-0{month}-02",
            make_listing_html(("f", f"{month}/1/2026 12:00 AM 1")),
        )
        for month in (1, 2, 3)
    ]
    actual = run(
        "missed_versions",
        listing_pages=pages,
        downloads=[make_download(1, "f", "2026-01-01", "x")],
    )
    expected = [(datetime(2026, 2, 1), 0, "lost"), (datetime(2026, 3, 1), 0, "pending")]
    assert (
        collect_sorted_rows(actual.select("last_modified", "attempts", "status"))
        == expected
    )


def test_active_observations_exclude_withdrawn_rows(run):
    rows = [
        make_observation("1", version=OLD),
        make_observation("2", "2019", version=OLD),
        make_observation("3", version=NEW),
    ]
    assert collect_sorted_rows(run("standing_observations", all_data=rows)) == [
        (SERIES_ID, 2020, "Q01", 3, datetime(2024, 1, 1))
    ]


def test_population_revisions_include_only_changed_values(run):
    populations = {OLD: "80", NEW: "100"}
    rows = [
        make_snapshot(
            version[1:],
            [
                make_population_record("2020", population),
                make_population_record("2021", "7"),
            ],
        )
        for version, population in populations.items()
    ]
    assert collect_sorted_rows(
        run("population_revisions", population_snapshots=rows)
    ) == [("01000US", 2020, 80, datetime(2023, 1, 1), 100, datetime(2024, 1, 1), 25)]


def test_ingestion_delays_use_earliest_landing_time(run):
    landings = [
        (NEW, "2024-01-01T06:00"),
        (NEW, "2024-03-01"),
        ("_20240110_000000", "2024-01-13"),
    ]
    rows = [
        make_observation(version=version, landed_at=parse_utc(landed_at))
        for version, landed_at in landings
    ]
    assert collect_sorted_rows(run("delivery_delays", all_data=rows)) == [
        ("all_data", "2024-01", 2, 39, 72, 1)
    ]


def test_label_changes_count_affected_series(run):
    labels = {OLD: "Mills", NEW: "Works", "_20250101_000000": " Works "}
    lookups = [
        dict(
            kind="sector",
            code="3000",
            label=labels[version],
            source_file=f"pr.sector{version}",
        )
        for version in labels
    ]
    series = [
        dict(series_id=series_id, measure_code="03", source_file="pr.series")
        for series_id in (SERIES_ID, "PRS40006032")
    ]
    assert collect_sorted_rows(
        run("label_changes", code_lookups=lookups, series_catalog=series)
    ) == [("sector", "3000", datetime(2024, 1, 1), "Mills", "Works", 1)]


def test_bronze_rejections_list_all_violated_rules(run):
    bodies = [
        make_data_file(data_line()),
        make_data_file(data_line(), data_line("x"), data_line(year="20")),
    ]
    attempts = [
        make_download(day, "pr.data.1.AllData", f"2026-01-0{day}", body)
        for day, body in enumerate(bodies, 1)
    ]
    assert collect_sorted_rows(
        run("bronze_rejections", downloads=attempts).drop("expected", "actual")
    ) == [
        (
            "all_data",
            "pr.data.1.AllData_20260102_000000",
            ["value_numeric", "year_format"],
            3,
            2,
        )
    ]
