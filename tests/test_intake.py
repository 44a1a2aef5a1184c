"""Tests that the driver tracks batches rather than individual landing files. The malformed files are synthetic."""

import json

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.building import (
    POPULATION_COLUMNS,
    make_data_file,
    data_line,
    write_landing_file,
    to_local_path,
    make_population_record,
)
from vintagelake.datasets import (
    ALL_DATA,
    CURRENT_DATA,
    OBSERVATION_DATASETS,
    POPULATION,
    SERIES,
)
from vintagelake.operators.rules import RuleViolation
from vintagelake.plans import bronze, catalog, intake, refresh
from vintagelake.sources.delimited import HeaderPolicy
from vintagelake.storage.folder import Folder

NUM_SLICES = 5
SOUND = make_data_file(data_line())
SPOILED = make_data_file(data_line(), data_line("n/a"))


def write_landing_slices(lake, content, month=1):
    for i in range(NUM_SLICES):
        write_landing_file(
            lake, f"{ALL_DATA.file_type}.{i}", f"20260{month}01_000000", content
        )


def count_source_log_paths(lake, dataset=ALL_DATA) -> int:
    """Count the paths the driver tracks in the file source log of a table's streaming checkpoint."""
    logs = to_local_path(lake.bronze(dataset).stream_checkpoint).glob(
        "sources/0/[0-9]*"
    )
    return sum(log.read_text().count('"path"') for log in logs)


def test_catalog_tables_refresh_with_one_source_log_entry_per_batch(spark, lake):
    catalog.set_up(lake, "listed_")
    for month in (1, 2):
        write_landing_slices(lake, SOUND, month)
        refresh.refresh(lake, [ALL_DATA])
        assert (
            spark.table("listed_bronze.all_data").count() == month * NUM_SLICES
            and count_source_log_paths(lake) == month
        )


def test_quarantining_files_reuses_original_batch(lake):
    write_landing_slices(lake, SOUND)
    write_landing_slices(lake, SPOILED, 2)
    with pytest.raises(RuleViolation):
        bronze.load(lake, [ALL_DATA], strict=True)
    assert bronze.quarantine_files(lake).count() == NUM_SLICES
    bronze.load(lake, [ALL_DATA], strict=True)
    assert (
        lake.bronze(ALL_DATA).read().count() == NUM_SLICES
        and count_source_log_paths(lake) == 1
    )


def test_non_hidden_json_snapshots_load_in_one_batch(lake):
    document = json.dumps(
        {"columns": POPULATION_COLUMNS, "data": [make_population_record(2020, 5)]}
    )
    for name in ("a.json", "b.json", "_hidden.json", ".draft.json", "notes.txt"):
        (to_local_path(lake.landed_populations.create()) / name).write_text(document)
    refresh.refresh(lake, [POPULATION])
    assert (
        lake.bronze(POPULATION).read().count() == 2
        and count_source_log_paths(lake, POPULATION) == 1
    )


def test_files_load_in_one_batch_when_headers_are_ignored(lake):
    write_landing_slices(lake, make_data_file(data_line(), header="other names"))
    bronze.load(lake, [ALL_DATA], headers=HeaderPolicy.IGNORED)
    assert (
        lake.bronze(ALL_DATA).read().count() == NUM_SLICES
        and count_source_log_paths(lake) == 1
    )


def test_reports_every_rejected_file_in_batch(lake):
    write_landing_slices(lake, SPOILED)
    bronze.load(lake, [ALL_DATA])
    assert (
        bronze.rejected_files(lake).count() == NUM_SLICES
        and count_source_log_paths(lake) == 1
    )


def test_repaired_files_are_reloaded_from_original_batch(lake):
    write_landing_slices(lake, SPOILED)
    with pytest.raises(RuleViolation):
        bronze.load(lake, [ALL_DATA], strict=True)
    assert bronze.repair_files(lake, ALL_DATA).count() == NUM_SLICES
    bronze.load(lake, [ALL_DATA], strict=True)
    assert (
        lake.bronze(ALL_DATA).read().count() == NUM_SLICES
        and count_source_log_paths(lake) == 1
    )


def test_restart_without_new_files_adds_no_batch(lake):
    write_landing_slices(lake, SOUND)
    for _ in range(2):
        bronze.load(lake, [ALL_DATA])
    assert (
        lake.bronze(ALL_DATA).read().count() == NUM_SLICES
        and count_source_log_paths(lake) == 1
    )


def test_enqueues_batches_for_all_datasets_in_single_write(lake, monkeypatch):
    original_write = DataFrameWriter.parquet
    manifest_writes = []

    def record_and_write(writer, path, partitionBy=None):
        if partitionBy:
            manifest_writes.append(path)
        original_write(writer, path, partitionBy=partitionBy)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    write_landing_slices(lake, SOUND)
    write_landing_file(lake, CURRENT_DATA.file_type, "20260101_000000", "")
    datasets = [ALL_DATA, CURRENT_DATA, SERIES]
    for _ in range(2):
        intake.enqueue_files(lake, lake, datasets, batch_bytes=2 * len(SOUND))
    enqueued_dfs = [intake.read_enqueued_files(lake, dataset) for dataset in datasets]
    assert [(df.count(), len(df.inputFiles())) for df in enqueued_dfs] == [
        (NUM_SLICES, 3),
        (1, 1),
        (0, 0),
    ]
    assert len(manifest_writes) == 1


def test_uncommitted_manifests_are_recreated_after_crash(lake, monkeypatch):
    original_move = Folder.move_to

    def move_or_crash(folder, target):
        if f"/{CURRENT_DATA.name}/" in target.path:
            raise ConnectionError
        original_move(folder, target)

    for dataset in OBSERVATION_DATASETS:
        write_landing_file(lake, dataset.file_type, "20260101_000000", SOUND)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move_to", move_or_crash)
        bronze.load(lake, OBSERVATION_DATASETS)
    bronze.load(lake, OBSERVATION_DATASETS)
    assert [
        lake.bronze(dataset).read().count() for dataset in OBSERVATION_DATASETS
    ] == [1, 1]
    assert list(lake.tables("bronze")) == [
        dataset.name for dataset in OBSERVATION_DATASETS
    ]
