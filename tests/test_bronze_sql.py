"""Tests for the SQL-based bronze load. The malformed files are synthetic."""

import pytest

from tests.support.building import (
    make_data_file,
    data_line,
    make_download,
    make_df,
    write_landing_file,
    write_tables,
)
from tests.support.comparing import assert_matches_reference_sql, collect_sorted_rows
from vintagelake.datasets import ALL_DATA
from vintagelake.operators import spread
from vintagelake.operators.rules import RuleViolation
from vintagelake.plans import bronze, bronze_sql
from vintagelake.queries.bronze import bronze_sql_forms
from vintagelake.storage.lake import Lake


def test_sql_and_dataframe_loads_differ_only_on_header_mismatches_across_batches(
    spark, lake
):
    file_contents = [
        "\n" + make_data_file(data_line("1"), "", data_line("1"), end="\r\n"),
        "\N{BYTE ORDER MARK}"
        + make_data_file(
            data_line("2", footnotes="R"), header="other names", end="\r\n"
        )[:-1],
        make_data_file(data_line("3"), data_line("n/a")),
    ]
    for month, content in enumerate(file_contents, 1):
        write_landing_file(lake, ALL_DATA.file_type, f"20260{month}01_000000", content)
    write_landing_file(
        lake,
        f"{ALL_DATA.file_type}.1x",
        "20260101_000000",
        make_data_file(data_line("4")),
    )
    sql_lake = Lake.scratch(spark)
    bronze.load(lake, [ALL_DATA])
    for _ in range(2):
        bronze_sql.load(lake, sql_lake, [ALL_DATA], batch_bytes=250)

    bronze_df = sql_lake.bronze(ALL_DATA).read().select("value", "footnote_codes")
    assert collect_sorted_rows(bronze_df) == [
        ("   1", None),
        ("   1", None),
        ("   2", "R\r"),
    ]
    assert collect_sorted_rows(
        bronze_sql.compare_tables(sql_lake, lake, [ALL_DATA])
    ) == [("all_data", 3, 2, 1, 0)]
    rejected_df = sql_lake.audit("all_data_sql_rejections").read()
    assert collect_sorted_rows(rejected_df) == [
        (f"{ALL_DATA.file_type}_20260301_000000", ["value_numeric"])
    ]


def test_strict_load_reports_violated_rule_and_publishes_nothing(spark, lake):
    write_landing_file(
        lake, ALL_DATA.file_type, "20260101_000000", make_data_file(data_line())
    )
    write_landing_file(
        lake,
        ALL_DATA.file_type,
        "20260201_000000",
        make_data_file(data_line(year="20")),
    )
    sql_lake = Lake.scratch(spark)
    with pytest.raises(RuleViolation, match="year_format"):
        bronze_sql.load(lake, sql_lake, [ALL_DATA], strict=True, batch_bytes=1)
    assert sql_lake.bronze(ALL_DATA).read().isEmpty()


def test_comparison_sizes_partitions_without_count_action(
    spark, tmp_path, monkeypatch, capsys
):
    num_rows = spark.sparkContext.defaultParallelism
    bodies = [
        make_data_file(*[data_line()] * num_rows),
        make_data_file(data_line(), header="other names"),
        make_data_file(data_line(), "\t\t\t\t"),
        "",
        None,
    ]
    downloads = [
        make_download(day, ALL_DATA.file_type, f"2026-01-0{day}", body)
        for day, body in enumerate(bodies, 1)
    ]
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(
        type(spark.range(0)),
        "count",
        lambda df: pytest.fail("the rows were scanned to count them"),
    )
    result_df = bronze_sql_forms(
        spark, str(write_tables(tmp_path, downloads=downloads))
    )
    result_df.explain()
    assert f", {2 * (num_rows + 1)}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert ("all_data", num_rows + 1, num_rows, 1, 0) in collect_sorted_rows(result_df)
    assert_matches_reference_sql(result_df, "bronze_sql_forms", tmp_path)


def test_load_returns_row_count_across_batches_and_zero_on_rerun(spark, lake):
    for month, values in enumerate([("1", "1"), ("2", "n/a"), (), ("3",)], 1):
        write_landing_file(
            lake,
            ALL_DATA.file_type,
            f"20260{month}01_000000",
            make_data_file(*map(data_line, values)),
        )
    sql_lake = Lake.scratch(spark)
    assert [
        bronze_sql.load(lake, sql_lake, [ALL_DATA], batch_bytes=1) for _ in range(2)
    ] == [3, 0]
