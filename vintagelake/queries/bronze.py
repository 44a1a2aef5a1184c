"""Queries that land downloaded files and load them into bronze.

With ``strict``, a header mismatch or malformed line raises ``RuleViolation`` instead of rejecting the file.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.datasets import (
    ALL_DATA,
    DELIMITED_DATASETS,
    LOOKUP_DATASETS,
    OBSERVATION_DATASETS,
    POPULATION,
    SERIES,
    Dataset,
)
from vintagelake.functions.text import quoted
from vintagelake.operators.combine import union_all
from vintagelake.operators.rules import RuleViolation
from vintagelake.plans import bronze, bronze_sql, lookups, responses, sync
from vintagelake.queries.inputs import Inputs
from vintagelake.session import tuned
from vintagelake.sources import bodies
from vintagelake.sources.delimited import HeaderPolicy
from vintagelake.storage.lake import Lake

logger = logging.getLogger(__name__)

RUN_TIMES = (
    datetime(2026, 3, 1, tzinfo=timezone.utc),
    datetime(2026, 5, 1, tzinfo=timezone.utc),
)


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file version's header against its dataset's declared columns."""
    return bodies.check_headers(Inputs(spark, data_dir).table("downloads"))


def rescued_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file, line number and rescued data of each line with the wrong field count."""
    return bodies.find_malformed_lines(Inputs(spark, data_dir).table("downloads"))


@tuned
def bronze_observations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load file versions with a valid header and no malformed lines, and union both observation tables."""
    lake = _build_loaded_lake(spark, data_dir, OBSERVATION_DATASETS, strict)
    bronze_dfs = (
        lake.bronze(dataset).read().selectExpr(f"'{dataset.name}' AS dataset", "*")
        for dataset in OBSERVATION_DATASETS
    )
    return union_all(bronze_dfs).drop("_rescued_data")


@tuned
def bronze_series(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load all valid file versions and return the series table, preserving raw codes and padding."""
    return (
        _build_loaded_lake(spark, data_dir, [SERIES], strict)
        .bronze(SERIES)
        .read()
        .drop("_rescued_data")
    )


@tuned
def bronze_lookups(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load all valid file versions and return the union of the seven lookup tables."""
    lake = _build_loaded_lake(spark, data_dir, LOOKUP_DATASETS, strict)
    return lookups.combine_lookups(
        {lookup: lake.bronze(lookup).read() for lookup in LOOKUP_DATASETS},
        "source_file",
    )


@tuned
def bronze_population(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the column names and record count of each population snapshot that matches the declared schema."""
    lake = Lake.scratch(spark)
    responses.land_responses(lake, Inputs(spark, data_dir).table("api_responses"))
    bronze.load(lake, [POPULATION], strict=strict)
    snapshots_df = lake.bronze(POPULATION).read()
    return snapshots_df.selectExpr(
        "source_file", "columns AS column_names", "size(data) AS record_count"
    )


@tuned
def bronze_positional(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load by column position, ignoring headers, and count lines, malformed lines and loaded rows per file version."""
    lake = _build_loaded_lake(
        spark, data_dir, DELIMITED_DATASETS, strict, HeaderPolicy.IGNORED
    )
    load_log_df = bronze.read_load_log(lake, DELIMITED_DATASETS).select(
        "source_file", "dataset", "line_count", "bad_lines"
    )
    loaded_df = union_all(
        lake.bronze(dataset).read().select("source_file")
        for dataset in DELIMITED_DATASETS
    )
    return load_log_df.join(
        _count_rows_per_file(loaded_df, "loaded_rows"), "source_file", "left"
    ).fillna(0)


@tuned
def bronze_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ten delimited datasets and return the rejected files with all rejection reasons, for triage."""
    return bronze.rejected_files(
        _build_loaded_lake(spark, data_dir, DELIMITED_DATASETS, strict=False),
        DELIMITED_DATASETS,
    )


@tuned
def additive_schema_drift(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load full-history files, allowing new trailing columns, and report schema drift and load counts per version."""
    lake = _build_loaded_lake(
        spark, data_dir, [ALL_DATA], strict, HeaderPolicy.ADDITIVE
    )
    bronze_df = lake.bronze(ALL_DATA).read()
    added_columns = [
        quoted(column)
        for column in bronze_df.columns
        if column not in ALL_DATA.bronze_columns
    ]
    counts_df = bronze_df.groupBy("source_file").agg(
        F.count("*").alias("loaded_rows"),
        F.sum(F.size(F.array_compact(F.array(*added_columns)))).alias("added_values"),
    )
    load_log_df = bronze.read_load_log(lake, [ALL_DATA]).select(
        "source_file", "drift", "added_columns"
    )
    return load_log_df.join(counts_df, "source_file", "left").fillna(0)


@tuned
def bronze_restart(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Load files incrementally by fetch time and report which run loaded each file's rows.

    Runs once at each of ``run_times``, once for the remaining files, and once more with no new input.
    """
    lake = Lake.scratch(spark)
    versions_df = Inputs(spark, data_dir).downloaded([ALL_DATA])
    assigned_run_no = sum(
        ((F.col("fetched_at") >= run_time).cast("int") for run_time in run_times),
        F.lit(1),
    )
    table = lake.bronze(ALL_DATA)
    appended_dfs = []
    noop_run_no = len(run_times) + 2
    for run_no in range(1, noop_run_no + 1):
        if run_no < noop_run_no:
            sync.land_versions(lake, versions_df.filter(assigned_run_no == run_no))
        previous_pointer = table.pointer()
        bronze.load(lake, [ALL_DATA])
        appended_dfs.append(
            table.rows_at(table.pointer(), previous_pointer).selectExpr(
                "source_file", f"{run_no} AS run_no"
            )
        )
    return (
        union_all(appended_dfs)
        .groupBy("source_file", "run_no")
        .agg(F.count("*").alias("row_count"))
    )


@tuned
def bronze_fail_and_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in strict mode; on failure, remove malformed lines in place and resume. Return row counts per version."""
    lake = Lake.scratch(spark)
    versions_df = Inputs(spark, data_dir).downloaded([ALL_DATA])
    sync.land_versions(
        lake, versions_df.filter(bodies.extract_header() == F.lit(ALL_DATA.header))
    )
    table = lake.bronze(ALL_DATA)
    try:
        bronze.load(lake, [ALL_DATA], strict=True)
    except RuleViolation as violation:
        logger.warning("%s", violation)
    before_repair_df = table.read()
    removed_lines_df = bronze.repair_files(lake, ALL_DATA)
    bronze.load(lake, [ALL_DATA], strict=True)
    return (
        bronze.read_load_log(lake, [ALL_DATA])
        .select("source_file")
        .join(
            _count_rows_per_file(removed_lines_df, "removed_lines"),
            "source_file",
            "left",
        )
        .join(
            _count_rows_per_file(before_repair_df, "rows_before_repair"),
            "source_file",
            "left",
        )
        .join(_count_rows_per_file(table.read(), "row_count"), "source_file", "left")
        .fillna(0)
        .withColumn(
            "rows_before_repair",
            F.expr("if(removed_lines > 0, rows_before_repair, NULL)"),
        )
    )


@tuned
def bronze_sql_forms(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load every bronze table with both the SQL loader, which ignores headers, and the Python loader, and compare."""
    python_lake = Lake.scratch(spark)
    sql_lake = Lake.scratch(spark)
    Inputs(spark, data_dir).land_all(python_lake)
    bronze.load(python_lake, strict=strict)
    sql_row_count = bronze_sql.load(python_lake, sql_lake, strict=strict)
    # The Python loader also validates headers, so it never loads more rows than the SQL loader.
    return bronze_sql.compare_tables(
        sql_lake, python_lake, expected_rows=2 * sql_row_count
    )


def _build_loaded_lake(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[Dataset],
    strict: bool,
    headers: HeaderPolicy = HeaderPolicy.EXACT,
) -> Lake:
    lake = Lake.scratch(spark)
    sync.land_versions(lake, Inputs(spark, data_dir).downloaded(datasets))
    bronze.load(lake, datasets, headers=headers, strict=strict)
    return lake


def _count_rows_per_file(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("source_file").agg(F.count("*").alias(name))
