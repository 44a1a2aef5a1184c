"""Data quality gates that either reject entire files or quarantine individual rows."""

from functools import partial

from pyspark.sql import DataFrame

from vintagelake.operators.rules import (
    Rules,
    filter_invalid_rows,
    validate_groups,
    filter_valid_rows,
    report_violations,
)
from vintagelake.session import run_concurrently
from vintagelake.storage.table import Table


def publish_clean_files(
    source_df: DataFrame, rules: Rules, target: Table, log: Table
) -> DataFrame:
    """Append the files whose rows all pass validation to ``target``, and warn about the rest.

    Files already in ``log`` are skipped. Returns the new files' validation results, which are appended to ``log`` last.
    """
    new_df = _exclude_loaded_files(log, source_df)
    staged_results = log.draft(validate_groups(new_df, rules, "source_file"))
    rejected_files_df = staged_results.rows.filter("bad_rows > 0")
    valid_df = _exclude_loaded_files(
        target,
        new_df.join(rejected_files_df, "source_file", "left_anti").select(new_df["*"]),
    )
    report = partial(report_violations, target.folder.name, rejected_files_df)
    run_concurrently(source_df.sparkSession, [partial(target.append, valid_df), report])
    return log.append(staged_results).rows


def publish_clean_rows(
    source_df: DataFrame, rules: Rules, target: Table, quarantine: Table
) -> DataFrame:
    """Append valid rows to ``target`` and invalid rows, with their ``broken_rules``, to ``quarantine``.

    Writes to each table are idempotent per source file. Returns the newly quarantined rows.
    """
    dfs_by_table = {
        target: filter_valid_rows(source_df, rules),
        quarantine: filter_invalid_rows(source_df, rules),
    }
    write_tasks = (
        partial(table.draft, _exclude_loaded_files(table, df))
        for table, df in dfs_by_table.items()
    )
    staged_valid, staged_invalid = run_concurrently(source_df.sparkSession, write_tasks)
    quarantine.append(staged_invalid)
    target.append(staged_valid)
    return staged_invalid.rows


def _exclude_loaded_files(table: Table, df: DataFrame) -> DataFrame:
    if not table.exists():
        return df
    return df.join(
        table.read().select("source_file").distinct(), "source_file", "left_anti"
    ).select(df["*"])
