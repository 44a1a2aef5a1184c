"""Tests for atomic, exactly-once loading of landing files into bronze."""

import json
import os
from contextlib import nullcontext
from dataclasses import replace

import pytest

from tests.support.building import (
    HEADER,
    POPULATION_COLUMNS,
    make_data_file,
    data_line,
    make_download,
    make_df,
    write_landing_file,
    to_local_path,
    make_observation,
    make_population_record,
)
from tests.support.comparing import collect_sorted_rows
from vintagelake.datasets import ALL_DATA, CURRENT_DATA, POPULATION, Dataset
from vintagelake.functions.text import matches
from vintagelake.operators.rules import RuleViolation
from vintagelake.plans import bronze, refresh, sync
from vintagelake.session import cached, scoped_settings
from vintagelake.sources import delimited, landed
from vintagelake.sources.delimited import HeaderPolicy
from vintagelake.sources.downloads import get_downloaded_versions
from vintagelake.storage.table import Table

FILE_TYPE = ALL_DATA.file_type
JANUARY = "20260101_000000"
FEBRUARY = "20260201_000000"
MARCH = "20260301_000000"


def read_bronze_values(lake, dataset=ALL_DATA) -> list[int]:
    return sorted(int(row.value) for row in lake.bronze(dataset).read().collect())


def test_loads_each_version_once_regardless_of_mtime(lake):
    write_landing_file(lake, FILE_TYPE, FEBRUARY, make_data_file(data_line("2")))
    bronze.load(lake, [ALL_DATA])
    os.utime(
        write_landing_file(lake, FILE_TYPE, JANUARY, make_data_file(data_line("1"))),
        (1e9, 1e9),
    )
    bronze.load(lake, [ALL_DATA])
    pointer_before = lake.bronze(ALL_DATA).pointer()
    bronze.load(lake, [ALL_DATA])
    assert (
        read_bronze_values(lake) == [1, 2]
        and lake.bronze(ALL_DATA).pointer() == pointer_before
    )


@pytest.mark.parametrize("cache", [cached, nullcontext], ids=["cached", "cache lost"])
def test_large_file_is_split_across_tasks_but_validated_at_file_level(
    spark, lake, monkeypatch, cache
):
    monkeypatch.setattr(bronze, "cached", cache)
    lines = [data_line(str(i)) for i in range(400)]
    write_landing_file(
        lake, FILE_TYPE, JANUARY, "\n" * 3000 + make_data_file(*lines, end="\r\n")
    )
    write_landing_file(
        lake, FILE_TYPE, FEBRUARY, make_data_file(*lines, data_line("x"))
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        bronze.load(lake, [ALL_DATA])
    assert read_bronze_values(lake) == list(range(400))
    assert len(lake.bronze(ALL_DATA).read().inputFiles()) > 4


def test_header_mismatch_reports_expected_and_actual_columns(lake, caplog):
    write_landing_file(
        lake,
        FILE_TYPE,
        JANUARY,
        make_data_file(data_line(), header=HEADER.replace("value", "amount")),
    )
    expected = "series_id,year,period,value,footnote_codes"
    actual = "series_id,year,period,amount,footnote_codes"
    with pytest.raises(RuleViolation, match=f"header_matches.*{expected}.*{actual}"):
        bronze.load(lake, [ALL_DATA], strict=True)
    bronze.load(lake, [ALL_DATA])
    assert actual in caplog.text and read_bronze_values(lake) == []
    assert collect_sorted_rows(bronze.rejected_files(lake)) == [
        (
            "all_data",
            f"{FILE_TYPE}_{JANUARY}",
            ["header_matches"],
            1,
            0,
            expected,
            actual,
        )
    ]


def test_empty_file_fails_strict_load_and_is_reported_once(spark, lake):
    sync.land_versions(
        lake,
        get_downloaded_versions(
            make_df(spark, [make_download(1, FILE_TYPE, "2026-01-01", "")], "downloads")
        ),
    )
    with pytest.raises(RuleViolation, match="actual columns: none"):
        bronze.load(lake, [ALL_DATA], strict=True)
    write_landing_file(lake, FILE_TYPE, FEBRUARY, make_data_file(data_line()))
    bronze.load(lake, [ALL_DATA])
    assert [row.source_file for row in bronze.rejected_files(lake).collect()] == [
        f"{FILE_TYPE}_{JANUARY}"
    ]


def test_strict_failure_blocks_all_datasets_until_file_is_repaired(lake):
    write_landing_file(
        lake, CURRENT_DATA.file_type, JANUARY, make_data_file(data_line("9"))
    )
    os.utime(
        write_landing_file(lake, FILE_TYPE, JANUARY, make_data_file(data_line("1"))),
        (1e9, 1e9),
    )
    invalid_file = write_landing_file(
        lake,
        FILE_TYPE,
        FEBRUARY,
        make_data_file(data_line("2"), data_line(period="Q06"), data_line("3")),
    )
    datasets = [ALL_DATA, CURRENT_DATA]
    with pytest.raises(RuleViolation) as exc_info:
        bronze.load(lake, datasets, strict=True, batch_bytes=1)
    assert exc_info.value.rules == ["period_format"]
    assert read_bronze_values(lake) == read_bronze_values(lake, CURRENT_DATA) == []
    assert [row.source_file for row in bronze.blocking_files(lake).collect()] == [
        invalid_file.name
    ]

    assert collect_sorted_rows(bronze.repair_files(lake, ALL_DATA)) == [
        (invalid_file.name, data_line(period="Q06"))
    ]
    assert invalid_file.read_text() == make_data_file(data_line("2"), data_line("3"))
    bronze.load(lake, datasets, strict=True)
    assert (read_bronze_values(lake), read_bronze_values(lake, CURRENT_DATA)) == (
        [1, 2, 3],
        [9],
    )
    assert (
        bronze.blocking_files(lake).isEmpty()
        and bronze.repair_files(lake, ALL_DATA).isEmpty()
    )


def test_single_repair_fixes_invalid_files_across_batches(lake):
    invalid_lines = {
        JANUARY: data_line("x"),
        FEBRUARY: data_line(year="20"),
        MARCH: data_line(period="Q06"),
    }
    for value, (timestamp, invalid_line) in enumerate(invalid_lines.items()):
        write_landing_file(
            lake,
            FILE_TYPE,
            timestamp,
            make_data_file(data_line(str(value)), invalid_line),
        )
    with pytest.raises(RuleViolation) as exc_info:
        bronze.load(lake, [ALL_DATA], strict=True, batch_bytes=1)
    assert exc_info.value.rules == ["period_format", "value_numeric", "year_format"]
    assert bronze.repair_files(lake, ALL_DATA).count() == 3
    bronze.load(lake, [ALL_DATA], strict=True, batch_bytes=1)
    assert read_bronze_values(lake) == [0, 1, 2]


def test_schema_evolution_supports_many_new_columns(lake):
    for timestamp, column_indices in {
        JANUARY: range(501),
        FEBRUARY: range(501, 1001),
    }.items():
        extra_columns = "".join(f"\tc{i}" for i in column_indices)
        write_landing_file(
            lake,
            FILE_TYPE,
            timestamp,
            make_data_file(data_line() + extra_columns, header=HEADER + extra_columns),
        )
    bronze.load(lake, [ALL_DATA], headers=HeaderPolicy.ADDITIVE, strict=True)
    assert collect_sorted_rows(lake.bronze(ALL_DATA).read().select("c0", "c1000")) == [
        (None, "c1000"),
        ("c0", None),
    ]


@pytest.mark.parametrize("appends_before_crash", [1, 2, 3, 4])
def test_load_recovers_from_crash_without_data_loss_or_duplicates(
    lake, monkeypatch, appends_before_crash
):
    for value, timestamp in enumerate((JANUARY, FEBRUARY)):
        write_landing_file(
            lake, FILE_TYPE, timestamp, make_data_file(data_line(str(value)))
        )
    original_append = Table.append
    remaining_appends = iter(range(appends_before_crash - 1))

    def append_then_crash(*args, **kwargs):
        original_append(*args, **kwargs)
        if next(remaining_appends, None) is None:
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", append_then_crash)
        bronze.load(lake, [ALL_DATA], batch_bytes=1)
    assert read_bronze_values(lake) == []
    bronze.load(lake, [ALL_DATA])
    assert (
        read_bronze_values(lake) == [0, 1]
        and bronze.read_load_log(lake, [ALL_DATA]).count() == 2
    )


def test_schema_evolution_adds_and_logs_new_columns(lake, caplog):
    write_landing_file(lake, FILE_TYPE, JANUARY, make_data_file(data_line("1")))
    write_landing_file(
        lake,
        FILE_TYPE,
        FEBRUARY,
        make_data_file(data_line("2") + "\tfinal", header=HEADER + "\tStatus"),
    )
    bronze.load(lake, [ALL_DATA], headers=HeaderPolicy.ADDITIVE)
    write_landing_file(
        lake,
        FILE_TYPE,
        MARCH,
        make_data_file(
            data_line("3") + "\tpct\tdraft", header=HEADER + "\tunit\tstatus"
        ),
    )
    bronze.load(lake, [ALL_DATA], headers=HeaderPolicy.ADDITIVE)
    bronze_df = lake.bronze(ALL_DATA).read().selectExpr("int(value)", "status", "unit")
    assert collect_sorted_rows(bronze_df) == [
        (1, None, None),
        (2, "final", None),
        (3, "draft", "pct"),
    ]
    assert "'status' was added" in caplog.text and "'unit' was added" in caplog.text


def test_full_refresh_reloads_retained_versions_with_new_schema(lake):
    raw_file = write_landing_file(
        lake, FILE_TYPE, JANUARY, make_data_file(data_line("1", footnotes="R"))
    )
    bronze.load(lake, [replace(ALL_DATA, unstored=("footnote_codes",))])
    assert "footnote_codes" not in lake.bronze(ALL_DATA).read().columns
    original_mtime = raw_file.stat().st_mtime_ns

    refresh.refresh(lake, [ALL_DATA], full=True)
    assert (
        read_bronze_values(lake) == [1]
        and raw_file.stat().st_mtime_ns == original_mtime
    )
    assert collect_sorted_rows(lake.silver(ALL_DATA).read()) == [
        ("PRS30006032", 2020, "Q01", 1.0, "R")
    ]


def test_snapshots_load_as_nested_data_and_report_rule_violations(lake):
    valid_document = {
        "annotations": {"rows": 1},
        "columns": POPULATION_COLUMNS,
        "data": [make_population_record(2020, 5120.0)],
    }
    documents = {
        "good": valid_document,
        "key": valid_document | {"new": 1},
        "bare": valid_document | {"data": []},
        "other": valid_document | {"columns": []},
    }
    for name, document in documents.items():
        (to_local_path(lake.landed_populations.create()) / f"{name}.json").write_text(
            json.dumps(document, indent=2)
        )
    with pytest.raises(RuleViolation) as exc_info:
        bronze.load(lake, [POPULATION], strict=True)
    assert exc_info.value.rules == ["expected_columns", "has_data", "no_rescued_data"]

    bronze.load(lake, [POPULATION])
    [row] = lake.bronze(POPULATION).read().collect()
    assert (row.source_file, row.annotations, row.data) == (
        "good.json",
        {"rows": "1"},
        [make_population_record("2020", "5120.0")],
    )


def test_loads_oversized_and_deeply_nested_snapshots(lake):
    # The oversized values and invalid fields are synthetic.
    valid_document = {
        "annotations": {"note": "?"},
        "columns": POPULATION_COLUMNS,
        "data": [make_population_record(2020, 5)],
        "page": None,
    }
    nested_json = "[" * 1100 + "]" * 1100
    long_string = "x" * 21_000_000
    notes = {"deep": nested_json, "long": f'"{long_string}"', "number": "1" * 5000}
    invalid_overrides = {
        "key": {"new": 1},
        "shape": {"page": [1]},
        "record": {"data": [None]},
        "scalar": {"data": [1]},
    }
    payloads = {
        name: json.dumps(valid_document).replace('"?"', note)
        for name, note in notes.items()
    }
    payloads |= {
        name: json.dumps(valid_document | override).replace('"?"', nested_json)
        for name, override in invalid_overrides.items()
    }
    payloads["cut"] = payloads["deep"][:-1]
    for name, payload in payloads.items():
        (to_local_path(lake.landed_populations.create()) / f"{name}.json").write_text(
            payload
        )

    bronze.load(lake, [POPULATION])
    loaded_df = (
        lake.bronze(POPULATION)
        .read()
        .selectExpr("source_file", "length(annotations.note)", "data", "page")
    )
    expected_lengths = {
        "deep.json": len(nested_json),
        "long.json": len(long_string),
        "number.json": 5000,
    }
    assert sorted(loaded_df.collect()) == [
        (name, length, [make_population_record("2020", "5")], None)
        for name, length in expected_lengths.items()
    ]
    rejected_df = bronze.rejected_files(lake, [POPULATION]).filter(
        "array_contains(broken_rules, 'no_rescued_data')"
    )
    assert {row.source_file for row in rejected_df.collect()} == {
        f"{name}.json" for name in (*invalid_overrides, "cut")
    }


def test_full_refresh_keeps_existing_rows_on_failure_and_imported_rows_on_success(
    spark, lake
):
    refresh.import_history(
        lake, {ALL_DATA: make_df(spark, [make_observation("7", "1990")], "all_data")}
    )
    write_landing_file(lake, FILE_TYPE, JANUARY, make_data_file(data_line("1")))
    write_landing_file(
        lake, FILE_TYPE, FEBRUARY, make_data_file(data_line("2"), data_line("x"))
    )
    refresh.refresh(lake, [ALL_DATA])
    with pytest.raises(RuleViolation):
        refresh.refresh(lake, [ALL_DATA], full=True, strict=True)
    assert read_bronze_values(lake) == [1, 7]
    bronze.repair_files(lake, ALL_DATA)
    refresh.refresh(lake, [ALL_DATA], full=True, strict=True)
    assert read_bronze_values(lake) == [1, 2, 7]
    assert collect_sorted_rows(
        lake.silver(ALL_DATA).read().select("year", "value")
    ) == [(1990, 7), (2020, 2)]


def test_invalid_population_record_blocks_publishing_until_corrected_or_waived(lake):
    def write_snapshot_and_refresh(timestamp, *records):
        document = json.dumps({"columns": POPULATION_COLUMNS, "data": records})
        (
            to_local_path(lake.landed_populations.create())
            / f"population_{timestamp}.json"
        ).write_text(document)
        refresh.refresh(lake, [ALL_DATA, POPULATION], strict=True)

    write_landing_file(lake, FILE_TYPE, JANUARY, make_data_file(data_line("1")))
    with pytest.raises(RuleViolation, match="population_positive"):
        write_snapshot_and_refresh(JANUARY, make_population_record(2020, 0))
    assert read_bronze_values(lake) == [] and lake.bronze(POPULATION).read().isEmpty()
    assert not lake.tables("silver") and not lake.tables("gold")
    write_snapshot_and_refresh(FEBRUARY, make_population_record(2020, 5))
    assert read_bronze_values(lake) == [1]

    with pytest.raises(RuleViolation, match="year_not_null"):
        write_snapshot_and_refresh(
            MARCH, make_population_record(2021, 6), make_population_record(None, 7)
        )
    with pytest.raises(RuleViolation, match="has_data"):
        write_snapshot_and_refresh("20260401_000000")
    assert collect_sorted_rows(
        bronze.waive_population_violations(lake).select(
            "record_no", "broken_rules", "population"
        )
    ) == [
        (None, ["has_data"], None),
        (1, ["population_positive"], 0),
        (2, ["year_not_null"], 7),
    ]
    refresh.refresh(lake, [POPULATION], strict=True)
    assert collect_sorted_rows(
        lake.silver(POPULATION).read().select("year", "population")
    ) == [(2020, 5), (2021, 6)]


def test_new_file_type_requires_only_dataset_definition(lake):
    weights = Dataset(
        "weights",
        "pr.weights",
        "weights of sectors",
        columns=("id", "weight"),
        key=("id",),
        formats={"id_format": matches("id", "[0-9]+")},
        conversions={"weight": "try_cast(weight AS DOUBLE)"},
    )
    write_landing_file(lake, "pr.weights", JANUARY, "Id\tWeight\n01\t0.5\n02\t0.5\n")
    write_landing_file(lake, "pr.weights", FEBRUARY, "Id\tWeight\n01 \t0.25\n")
    refresh.refresh(lake, [weights], strict=True)
    assert collect_sorted_rows(lake.silver(weights).read()) == [
        ("01", 0.25),
        ("02", 0.5),
    ]


@pytest.mark.parametrize("piece_bytes", [1, 2, 7, 1000])
def test_reads_each_line_once_regardless_of_chunk_size(lake, monkeypatch, piece_bytes):
    # The malformed line endings are synthetic.
    monkeypatch.setattr(landed, "PIECE_BYTES", piece_bytes)
    write_landing_file(
        lake,
        FILE_TYPE,
        JANUARY,
        "\r\n\nhead\r\n\nä\n\r\r\nlonger than a piece\r\ncut\r",
    )
    chunks_df = landed.read_chunks(
        delimited.landed_files(lake.landed_files, [ALL_DATA]), lake.landed_files
    )
    lines = sorted(
        delimited.split_lines(chunks_df)
        .filter("line != ''")
        .select("block", "id", "header", "line")
        .collect()
    )
    assert [row[2:] for row in lines] == [
        ("head", line) for line in ("ä", "\r", "longer than a piece", "cut\r")
    ]


def test_failed_load_resumes_after_files_are_manually_fixed_or_deleted(lake):
    write_landing_file(lake, FILE_TYPE, JANUARY, make_data_file(data_line("x")))
    file_to_delete = write_landing_file(
        lake, FILE_TYPE, FEBRUARY, make_data_file(data_line("y"))
    )
    with pytest.raises(RuleViolation):
        bronze.load(lake, [ALL_DATA], strict=True)
    write_landing_file(
        lake,
        FILE_TYPE,
        JANUARY,
        make_data_file(data_line("1"), data_line("2"), data_line("3")),
    )
    file_to_delete.unlink()
    bronze.load(lake, [ALL_DATA], strict=True)
    assert read_bronze_values(lake) == [1, 2, 3]


def test_checkpoint_without_manifests_requires_full_refresh_to_avoid_duplicates(lake):
    write_landing_file(lake, FILE_TYPE, JANUARY, make_data_file(data_line("1")))
    (lake.bronze(ALL_DATA).stream_checkpoint / "offsets").add_text("0", "v1")
    with pytest.raises(RuntimeError, match="full refresh"):
        bronze.load(lake, [ALL_DATA])
    refresh.refresh(lake, [ALL_DATA], full=True)
    assert read_bronze_values(lake) == [1]
