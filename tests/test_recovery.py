"""Failed runs: logging, data visibility and recovery. Invalid input is synthetic test data."""

import json

import pytest

from tests.support.building import (
    POPULATION_COLUMNS,
    make_data_file,
    data_line,
    make_download,
    read_all_files,
    make_df,
    write_landing_file,
    make_listing_html,
    to_local_path,
    make_page,
    make_population_record,
    make_response,
    make_snapshot,
)
from tests.support.comparing import collect_sorted_rows
from vintagelake.datasets import ALL_DATA, POPULATION
from vintagelake.operators.rules import RuleViolation
from vintagelake.plans import bronze, catalog, daily, intake, refresh, run_log, sync
from vintagelake.sources.listings import get_listed_files
from vintagelake.storage.table import Table


def test_job_fails_by_default_and_recovers_after_snapshot_is_quarantined(spark, lake):
    def make_population_response(response_id, *records):
        return make_response(
            response_id,
            f"2026-01-0{response_id}",
            json.dumps({"columns": POPULATION_COLUMNS, "data": records}),
        )

    file_names = [ALL_DATA.file_type, f"{ALL_DATA.file_type}.2"]
    pages = [
        make_page(
            1,
            "2026-01-06",
            make_listing_html(*((name, "1/5/2026 8:30 AM 1") for name in file_names)),
        )
    ]
    bodies = [make_data_file(data_line()), make_data_file()]
    downloads = [
        make_download(i, file_names[i], "2026-01-05 08:30", body)
        for i, body in enumerate(bodies)
    ]
    sources = daily.Sources(
        get_listed_files(make_df(spark, pages, "listing_pages")),
        sync.make_replay_fetcher(make_df(spark, downloads, "downloads")),
        make_df(
            spark,
            [
                make_population_response(1, make_population_record(2020, 5)),
                make_population_response(
                    2, make_population_record(2020, 0), make_population_record(2021, 6)
                ),
            ],
            "api_responses",
        ),
    )
    with pytest.raises(RuleViolation, match="population_positive"):
        daily.run_daily(lake, sources)
    assert (
        lake.bronze(ALL_DATA).read().isEmpty()
        and not lake.tables("silver")
        and not lake.tables("gold")
    )

    quarantined_df = bronze.quarantine_files(lake).select("source_file", "broken_rules")
    assert collect_sorted_rows(quarantined_df) == [
        ("population_20260102_000000.json", ["population_positive"])
    ]
    daily.run_daily(lake, sources)
    write_landing_file(
        lake, ALL_DATA.file_type, "20260201_000000", make_data_file(data_line("n/a"))
    )
    daily.run_daily(lake, sources, strict=False)

    assert len(read_all_files(lake.landed_populations)) == 2
    assert collect_sorted_rows(
        lake.silver(POPULATION).read().select("year", "population")
    ) == [(2020, 5)]
    assert collect_sorted_rows(
        run_log.task_runs_table(lake).read().drop("error", "finished_at")
    ) == [
        (1, "file_sync", "succeeded", 2, 0, 0),
        (1, "population_fetch", "succeeded", 2, 0, 0),
        (1, "refresh", "failed", 0, 0, 0),
        (2, "file_sync", "succeeded", 0, 0, 1),
        (2, "population_fetch", "succeeded", 0, 0, 1),
        (2, "refresh", "succeeded", 3, 0, 1),
        (3, "file_sync", "succeeded", 0, 0, 1),
        (3, "population_fetch", "succeeded", 0, 0, 1),
        (3, "refresh", "succeeded", 0, 1, 1),
    ]


def test_logs_any_error_and_marks_downstream_tasks_skipped(lake):
    with pytest.raises(OSError), run_log.logged_run(lake, "first", "second") as (
        first_task,
        _,
    ), first_task:
        raise OSError("disk full")
    task_runs_df = (
        run_log.task_runs_table(lake).read().select("task", "status", "error")
    )
    assert collect_sorted_rows(task_runs_df) == [
        ("first", "failed", "disk full"),
        ("second", "skipped", None),
    ]


def test_only_current_invalid_record_blocks_refresh_until_superseded(spark, lake):
    def append_and_rebuild(*snapshots):
        lake.bronze(POPULATION).append(
            make_df(spark, snapshots, "population_snapshots").drop("landed_at")
        )
        refresh.rebuild(lake, [POPULATION], strict=True)

    with pytest.raises(RuleViolation) as exc_info:
        append_and_rebuild(
            make_snapshot(
                "20240101_000000",
                [
                    make_population_record("2020", "0"),
                    make_population_record("2021", "-1"),
                ],
            ),
            make_snapshot(
                "20240201_000000",
                [
                    make_population_record("2020", "0"),
                    make_population_record("2020", "5"),
                    make_population_record("2021", None),
                ],
            ),
        )
    violations_df = exc_info.value.offending.select(
        "source_file", "record_no", "broken_rules"
    )
    assert collect_sorted_rows(violations_df) == [
        ("population_20240201_000000.json", 3, ["population_positive"])
    ]
    assert not lake.silver(POPULATION).exists()

    append_and_rebuild(
        make_snapshot("20240301_000000", [make_population_record("2021", "6")])
    )
    assert collect_sorted_rows(
        lake.silver(POPULATION).read().select("year", "population")
    ) == [(2020, 5), (2021, 6)]


def test_catalog_updates_on_refresh_and_survives_failed_refresh(spark, lake):
    catalog.set_up(lake, "lasting_")
    assert spark.table(
        "lasting_raw.ingest_state"
    ).isEmpty() and spark.catalog.databaseExists("lasting_gold")
    write_landing_file(
        lake, ALL_DATA.file_type, "20260101_000000", make_data_file(data_line("1"))
    )
    refresh.refresh(lake, [ALL_DATA])

    write_landing_file(
        lake,
        ALL_DATA.file_type,
        "20260201_000000",
        make_data_file(data_line("2"), data_line("n/a")),
    )
    with pytest.raises(RuleViolation):
        refresh.refresh(lake, [ALL_DATA], strict=True)
    assert collect_sorted_rows(
        spark.sql("SELECT value FROM lasting_silver.all_data")
    ) == [(1.0,)]
    catalog_tables = [
        table
        for table in spark.catalog.listTables("lasting_silver")
        if not table.isTemporary
    ]
    assert [(table.name, table.description) for table in catalog_tables] == [
        ("all_data", lake.silver(ALL_DATA).description)
    ]


@pytest.fixture
def files_read(monkeypatch):
    """Record the names of landing files read during loads, with one entry per read."""
    original_read_files = intake.read_files
    file_names = []

    def read_files_spy(landed, dataset, files):
        file_names.extend(row.source_file for row in files.collect())
        return original_read_files(landed, dataset, files)

    monkeypatch.setattr(intake, "read_files", read_files_spy)
    return file_names


@pytest.mark.parametrize("batch_bytes", [None, 1], ids=["one batch", "many batches"])
def test_failed_load_reads_each_file_once_and_leaves_no_orphaned_data(
    lake, files_read, batch_bytes
):
    contents = [
        make_data_file(data_line()),
        make_data_file(data_line("n/a"), data_line("n/a")),
        make_data_file(data_line(year="")),
        "",
    ]
    file_names = [
        write_landing_file(
            lake, ALL_DATA.file_type, f"20260{month}01_000000", text
        ).name
        for month, text in enumerate(contents, 1)
    ]
    with pytest.raises(RuleViolation) as exc_info:
        bronze.load(lake, [ALL_DATA], strict=True, batch_bytes=batch_bytes)
    assert exc_info.value.rules == ["header_matches", "value_numeric", "year_format"]
    assert collect_sorted_rows(
        bronze.blocking_files(lake).select("source_file", "broken_rules", "bad_lines")
    ) == [
        (file_names[1], ["value_numeric"], 2),
        (file_names[2], ["year_format"], 1),
        (file_names[3], ["header_matches"], 0),
    ]
    assert sorted(files_read) == file_names
    assert lake.bronze(ALL_DATA).unused_folders() == []


def test_failed_load_reads_each_snapshot_once(lake, files_read):
    for file_name, records in {
        "a.json": [make_population_record(2020, 5)],
        "b.json": None,
    }.items():
        document = json.dumps({"columns": POPULATION_COLUMNS, "data": records})
        (to_local_path(lake.landed_populations.create()) / file_name).write_text(
            document
        )
    with pytest.raises(RuleViolation) as exc_info:
        bronze.load(lake, [POPULATION], strict=True)
    assert collect_sorted_rows(
        exc_info.value.offending.select("source_file", "broken_rules")
    ) == [("b.json", ["has_data"])]
    assert sorted(files_read) == ["a.json", "b.json"]


def test_valid_snapshots_are_not_rescanned_for_blocking_records(
    spark, lake, monkeypatch
):
    original_draft, input_files = Table.draft, {}

    def draft_spy(table, df):
        input_files[table.folder.name] = df.inputFiles()
        return original_draft(table, df)

    snapshots = [
        make_snapshot(
            "20240101_000000", [make_population_record("2020", "5", nation=None)] * 2
        )
    ] * 2
    lake.bronze(POPULATION).append(
        make_df(spark, snapshots, "population_snapshots").drop("landed_at")
    )
    monkeypatch.setattr(Table, "draft", draft_spy)
    refresh.rebuild(lake, [POPULATION], strict=True)
    blocking_df = lake.audit("population_blocking_records").read()
    assert (
        blocking_df.isEmpty()
        and blocking_df.dtypes == bronze.find_blocking_records(lake).dtypes
    )
    assert (
        input_files["population_quarantine"]
        and not input_files["population_blocking_records"]
    )


def test_sync_counts_outcomes_during_write(spark, lake, monkeypatch):
    entries = [
        (name, "1/5/2026 8:30 AM 1")
        for name in ("pr.notes", "pr.notes", "pr.series", "pr.class")
    ]
    downloads = [
        make_download(1, "pr.notes", "2026-01-05 08:30", ""),
        make_download(2, "pr.series", "2026-01-05 08:30", None),
    ]
    responses = [
        make_response(1, "2026-01-01", "{}"),
        make_response(2, "2026-01-01", "[]"),
        *[make_response(3, "2026-01-02", None)] * 2,
    ]
    sources = daily.Sources(
        get_listed_files(
            make_df(
                spark,
                [make_page(1, "2026-01-06", make_listing_html(*entries))],
                "listing_pages",
            )
        ),
        sync.make_replay_fetcher(make_df(spark, downloads, "downloads")),
        make_df(spark, responses, "api_responses"),
    )
    original_count = type(sources.answers).count
    count_calls = []

    def count_spy(df):
        count_calls.append(df)
        return original_count(df)

    monkeypatch.setattr(type(sources.answers), "count", count_spy)
    with pytest.raises(sync.SyncFailed):
        daily.run_daily(lake, sources)
    task_runs_df = (
        run_log.task_runs_table(lake).read().select("task", "new_files", "failures")
    )
    assert collect_sorted_rows(task_runs_df) == [
        ("file_sync", 1, 2),
        ("population_fetch", 1, 2),
        ("refresh", 0, 0),
    ]
    # A separate Spark job is needed only to distinguish new snapshots from those of earlier runs.
    assert len(count_calls) == 1
