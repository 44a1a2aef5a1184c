"""Atomic table writes and shared scratch storage."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.building import make_df, to_local_path
from tests.support.comparing import collect_sorted_rows
from vintagelake import session
from vintagelake.storage import scratch
from vintagelake.storage.lake import LAYERS


@pytest.fixture
def table(lake):
    return lake.audit("numbers", "id bigint")


def test_unwritten_table_reads_as_empty_only_with_schema(lake, table):
    assert table.read().dtypes == [("id", "bigint")] and table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        lake.table("gold", "unknown").read()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.replace(
            spark.range(0, 8, numPartitions=4).selectExpr(
                "if(id = 7, raise_error('stopped'), id) AS id"
            )
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, table):
    snapshot_df = table.replace(spark.range(2)).rows
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    assert len(table.unused_folders()) == 1


def test_replayed_batch_is_appended_once(spark, table):
    for batch_id in (0, 0, 1, 0, 1):
        table.append(spark.range(batch_id, batch_id + 1), {"stream": batch_id})
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_release_publishes_staged_rows_with_schema_evolution(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(1, 2).selectExpr("id", "'x' AS note"), hold=True)
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.release()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.sql(table.select_statement()))
        == [(0, None), (1, "x")]
    )


def test_pointer_resolves_to_latest_version(spark, table):
    draft = table.draft(spark.range(1))
    for version in range(1, 20):
        table.replace(draft)
        assert table.pointer().version == version


def test_control_file_is_never_overwritten(lake):
    lake.root.add_text("claim", "first")
    with pytest.raises(FileExistsError):
        lake.root.add_text("claim", "second")
    assert lake.root.read_text("claim") == "first"


def test_upsert_writes_only_incoming_rows_and_merges_on_read(spark, lake):
    table = lake.audit("keyed", "n bigint, id bigint")
    table.upsert(spark.range(5000).selectExpr("id", "5 AS n"), ["id"])
    previous_pointer = table.pointer()
    table.upsert(spark.range(4990, 5030).selectExpr("id", "1 AS n"), ["id"])
    assert (
        table.rows_at(table.pointer(), previous_pointer).count() == 40
        and not table.unused_folders()
    )

    expected = sorted((5 if key < 4990 else 1, key) for key in range(5030))
    assert (
        collect_sorted_rows(lake.audit("keyed").read())
        == collect_sorted_rows(spark.sql(table.select_statement()))
        == expected
    )
    assert collect_sorted_rows(table.rows_for(spark.range(4989, 4991))) == [
        (1, 4990),
        (5, 4989),
    ]


def test_compaction_rewrites_full_table_only_for_large_upserts(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("vintagelake.storage.table.MAX_FOLDERS", 2)
    table = lake.audit("keyed", "id bigint, n int")
    initial_write = table.upsert(spark.range(100).selectExpr("id", "9 AS n"), ["id"])
    for n in (3, 2):
        table.upsert(spark.range(n).selectExpr("id", f"{n} AS n"), ["id"])
    assert (
        len(table.pointer().folders) == 2
        and table.pointer().folders[0] == initial_write.folder
    )
    assert collect_sorted_rows(table.read())[:4] == [(0, 2), (1, 2), (2, 3), (3, 9)]
    table.upsert(spark.range(1, 100).selectExpr("id", "0 AS n"), ["id"])
    assert len(table.pointer().folders) == 1 and collect_sorted_rows(table.read()) == [
        (0, 2),
        *((n, 0) for n in range(1, 100)),
    ]


def test_set_up_creates_missing_folders_and_preserves_existing_data(spark, lake):
    lake.set_up().ingest_state.append(
        make_df(spark, [{"file_name": "a"}], "ingest_state")
    )
    lake.set_up()
    assert (
        lake.root.names() == sorted(LAYERS)
        and to_local_path(lake.landed_files).is_dir()
    )
    assert collect_sorted_rows(lake.ingest_state.read()) == [("a", None, None, None)]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert to_local_path(scratch.scratch_folder(spark, "step")).parent.samefile(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_never_falls_back_to_local_scratch_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(spark, "step")


def test_tuning_preserves_user_config(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.openCostInBytes", "1m")
    session.apply_tuning(new_session)
    assert new_session.conf.get("spark.sql.files.openCostInBytes") == "1m"
    assert new_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
