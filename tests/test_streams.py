"""Streaming results match batch results regardless of micro-batch boundaries, restarts or crashes."""

import os
import random
from functools import partial
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from tests.support import awkward
from tests.support.building import make_arrow_table
from tests.support.comparing import assert_matches_reference_sql
from vintagelake.datasets import CURRENT_DATA
from vintagelake.sources.tables import SCHEMAS, replay_in_order, stream_table
from vintagelake.storage.folder import Folder
from vintagelake.storage.lake import Lake
from vintagelake.storage.table import Table
from vintagelake.streaming import arrivals, current_values

# Reference query name -> (streaming job, input table, sort key for the required arrival order or None).
STREAMS = {
    "stream_latest_observations": (
        current_values.track_observations,
        "current_data",
        None,
    ),
    "stream_best_year": (current_values.track_best_years, "all_data", None),
    "stream_population_upsert": (
        current_values.track_populations,
        "population_snapshots",
        None,
    ),
    "stream_quality_windows": (arrivals.track_daily_quality, "all_data", None),
    "stream_drop_redeliveries": (
        partial(arrivals.append_first_copies, dataset=CURRENT_DATA),
        "current_data",
        None,
    ),
    "stream_late_versions": (
        arrivals.flag_late_versions,
        "all_data",
        itemgetter("landed_at"),
    ),
    "stream_listing_changes": (
        arrivals.watch_listings,
        "listing_pages",
        itemgetter("fetched_at", "listing_id"),
    ),
}
NUM_BATCHES = 3


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql_after_crash_recovery(
    spark, lake, tmp_path, awkward_dir, monkeypatch, name
):
    job, table, sort_key = STREAMS[name]
    rows = awkward.tables()[table]
    random.Random(4).shuffle(rows)
    if sort_key:
        rows.sort(key=sort_key)
    source_dir = tmp_path / f"{table}.parquet"
    source_dir.mkdir()

    def write_batch(batch_id: int) -> None:
        batch_rows = rows[
            batch_id
            * len(rows)
            // NUM_BATCHES : (batch_id + 1)
            * len(rows)
            // NUM_BATCHES
        ]
        pq.write_table(
            make_arrow_table(batch_rows, SCHEMAS[table]),
            source_dir / f"{batch_id}.parquet",
        )
        os.utime(source_dir / f"{batch_id}.parquet", (1e9 + batch_id, 1e9 + batch_id))

    def run_stream() -> Table:
        return job(lake, stream_table(Folder(spark, tmp_path), table, batch_bytes=1))

    def commit_then_crash(folder, file_name, text, commit=Folder.add_text):
        commit(folder, file_name, text)
        raise ConnectionError

    write_batch(0)
    run_stream()
    write_batch(1)
    write_batch(2)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "add_text", commit_then_crash)
        run_stream()
    assert_matches_reference_sql(run_stream().read(), name, awkward_dir)


@pytest.mark.parametrize(
    "name", [name for name, (*_, sort_key) in STREAMS.items() if sort_key]
)
def test_replays_shuffled_files_in_order_and_reports_out_of_order_data(
    spark, lake, tmp_path, awkward_dir, name
):
    job, table, sort_key = STREAMS[name]
    rows = awkward.tables()[table]
    random.Random(4).shuffle(rows)
    (tmp_path / f"{table}.parquet").mkdir()
    for part in range(2):
        pq.write_table(
            make_arrow_table(rows[part::2], SCHEMAS[table]),
            tmp_path / f"{table}.parquet/{part}.parquet",
        )
    folder = Folder(spark, tmp_path)
    sort_columns = (
        ["landed_at"] if table == "all_data" else ["fetched_at", "listing_id"]
    )
    streams = replay_in_order(
        folder,
        table,
        sort_columns,
        (folder / f"{table}.parquet").size() // NUM_BATCHES + 1,
    )
    results = [job(lake, stream) for stream in streams]
    assert len(results) == NUM_BATCHES and not any(
        audit.endswith("out_of_order") for audit in lake.tables("audit")
    )
    assert_matches_reference_sql(results[-1].read(), name, awkward_dir)

    out_of_order_lake = Lake.scratch(spark)
    source_dir = tmp_path / f"backwards/{table}.parquet"
    source_dir.mkdir(parents=True)
    rows.sort(key=sort_key)
    for batch_id, batch_rows in enumerate(
        [rows[len(rows) // 2 :], rows[: len(rows) // 2]]
    ):
        pq.write_table(
            make_arrow_table(batch_rows, SCHEMAS[table]),
            source_dir / f"{batch_id}.parquet",
        )
        job(out_of_order_lake, stream_table(folder / "backwards", table))
    assert any(
        audit.endswith("out_of_order") for audit in out_of_order_lake.tables("audit")
    )
