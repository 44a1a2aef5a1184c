"""Queries that run end-to-end jobs across the medallion layers.

With ``strict``, a failed download or rule violation raises before anything is published.
"""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.datasets import ALL_DATA, DATASETS
from vintagelake.functions.text import to_sql_literals
from vintagelake.operators.combine import union_all
from vintagelake.operators.rules import RuleViolation
from vintagelake.plans import (
    bronze,
    catalog,
    daily,
    gold,
    refresh,
    responses,
    run_log,
    sync,
)
from vintagelake.queries.inputs import Inputs
from vintagelake.session import run_concurrently, tuned
from vintagelake.sources.listings import get_listed_files
from vintagelake.storage.lake import Lake
from vintagelake.storage.scratch import materialize

SCHEMA_CHANGE_TIME = datetime(2026, 4, 1, tzinfo=timezone.utc)
FIRST_REFRESH_TIME = datetime(2026, 5, 1, tzinfo=timezone.utc)

# The column summed as a control total to distinguish one state of a table from another.
MEASURE_COLUMNS = {
    "silver.all_data": "value",
    "silver.current_data": "value",
    "silver.population": "population",
    "gold.population_stats": "mean_population",
    "gold.best_year": "total",
    "gold.series_population": "value",
}


@tuned
def daily_run(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Run the daily job on a lake seeded with historical data and return the best-year table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    seed_history = partial(refresh.import_history, lake, inputs.delivered(DATASETS))
    seed_ingest_state = partial(lake.ingest_state.replace, inputs.table("ingest_state"))
    run_concurrently(spark, [seed_history, seed_ingest_state])

    daily.run_daily(lake, _recorded_sources(inputs), strict=strict)
    return gold.BEST_YEAR.table(lake).read()


@tuned
def medallion_refresh(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Land all downloads, build all 25 tables and return their row counts."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark).set_up()
    inputs.land_all(lake)
    refresh.refresh(lake, strict=strict)
    return catalog.count_rows(lake)


@tuned
def full_refresh(
    spark: SparkSession, data_dir: str, changed_at: datetime = SCHEMA_CHANGE_TIME
) -> DataFrame:
    """Load bronze without footnotes until ``changed_at``, run a full refresh to backfill them, and return silver."""
    lake = Lake.scratch(spark)
    versions_df = Inputs(spark, data_dir).downloaded([ALL_DATA])
    is_before_change = F.col("last_modified") < changed_at
    sync.land_versions(lake, versions_df.filter(is_before_change))
    bronze.load(lake, [replace(ALL_DATA, unstored=("footnote_codes",))])

    sync.land_versions(lake, versions_df.filter(~is_before_change))
    refresh.refresh(lake, [ALL_DATA], full=True)
    return lake.silver(ALL_DATA).read()


@tuned
def job_failure_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job three times, recovering from failures between runs, and return the run log.

    The second run excludes failed downloads and responses. Invalid files are quarantined before the third.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.ingest_state.replace(inputs.table("ingest_state"))

    def try_daily_run(sources: daily.Sources) -> None:
        with suppress(sync.SyncFailed, RuleViolation):
            daily.run_daily(lake, sources)

    all_sources = _recorded_sources(inputs)
    try_daily_run(all_sources)
    usable_sources = all_sources.without(
        sync.SyncRun(lake.landing_log.read()).failed,
        responses.filter_rejected(lake.response_log.read()),
    )
    try_daily_run(usable_sources)
    bronze.quarantine_files(lake)
    try_daily_run(usable_sources)
    return run_log.task_runs_table(lake).read().drop("error", "finished_at")


@tuned
def named_tables(
    spark: SparkSession, data_dir: str, first_refresh: datetime = FIRST_REFRESH_TIME
) -> DataFrame:
    """Refresh at ``first_refresh`` and again with all files, querying the 25 tables by catalog name in SQL each time."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    prefix = f"{lake.root.name.replace('-', '_')}_"
    catalog.set_up(lake, prefix)
    in_first_refresh = F.col("fetched_at") < first_refresh
    totals_dfs = []
    for refresh_no, fetch_filter in enumerate((in_first_refresh, ~in_first_refresh), 1):
        inputs.land_all(lake, fetch_filter)
        refresh.refresh(lake)
        totals_dfs.append(
            materialize(spark.sql(_table_totals_sql(prefix))).selectExpr(
                f"{refresh_no} AS refresh_no", "*"
            )
        )
    return union_all(totals_dfs)


def _recorded_sources(data: Inputs) -> daily.Sources:
    listed_files_df = get_listed_files(data.table("listing_pages"))
    return daily.Sources(
        listed_files_df,
        sync.make_replay_fetcher(data.table("downloads")),
        data.table("api_responses"),
    )


def _table_totals_sql(prefix: str) -> str:
    """Build SQL for each table's row count and control total. Zero-weight rows keep empty tables in the result."""
    table_names = [
        f"{layer}.{dataset.name}"
        for layer in ("bronze", "silver")
        for dataset in DATASETS
    ]
    table_names += [f"gold.{report.name}" for report in gold.REPORTS]
    selects = (
        f"SELECT '{name}', 1, double({MEASURE_COLUMNS.get(name, 'NULL')}) FROM {prefix}{name}"
        for name in table_names
    )
    return f"""SELECT split_part(name, '.', 1) AS layer, split_part(name, '.', 2) AS table_name,
            sum(weight) AS row_count, sum(figure) AS figure_sum
        FROM (SELECT explode(array({to_sql_literals(table_names)})) AS name, 0 AS weight, double(NULL) AS figure
            UNION ALL {" UNION ALL ".join(selects)})
        GROUP BY name"""
