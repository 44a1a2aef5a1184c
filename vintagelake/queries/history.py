"""Queries on version history: revisions, deletions, growth and retention."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from vintagelake.analytics import history, monitoring, nations
from vintagelake.datasets import ALL_DATA
from vintagelake.plans import retention
from vintagelake.queries.inputs import TABLE_NAMES, Inputs
from vintagelake.session import tuned
from vintagelake.storage.lake import Lake

AS_OF = datetime(2024, 7, 1, tzinfo=timezone.utc)


@tuned
def version_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table's ingested versions with their timestamp, per-file sequence number and size."""
    return history.build_version_inventory(_read_versions(Inputs(spark, data_dir)))


@tuned
def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute release-to-landing latency by table and month, to show when the sync lagged."""
    return monitoring.delivery_delays(_read_versions(Inputs(spark, data_dir)))


@tuned
def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's value history, with the validity interval of each value."""
    return history.build_value_history(Inputs(spark, data_dir).table("all_data"))


def observations_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of the observations as of ``moment``, to reproduce an earlier analysis."""
    return history.get_observations_as_of(
        Inputs(spark, data_dir).table("all_data"), moment
    )


@tuned
def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the added, removed, changed and unchanged observations in each version of a data file."""
    return history.version_diff(Inputs(spark, data_dir).table("all_data"))


@tuned
def deleted_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations that were deleted at the source but remain in silver."""
    return history.find_deleted_observations(Inputs(spark, data_dir).table("all_data"))


@tuned
def standing_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active observations: the current silver rows with source deletions applied."""
    return history.standing_observations(Inputs(spark, data_dir).table("all_data"))


@tuned
def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and magnitude of revisions to each series' values since their first release."""
    return history.summarize_revisions(Inputs(spark, data_dir).table("all_data"))


def population_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find populations that differ from the value the API first reported. These revisions silently change gold."""
    return nations.revisions(Inputs(spark, data_dir).table("population_snapshots"))


def label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each code's label changed and how many series this affects in gold, which keeps no label history."""
    inputs = Inputs(spark, data_dir)
    return history.label_changes(inputs.table("code_lookups"), inputs.series())


@tuned
def raw_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bronze table without unreferenced versions and return the retention decision for each version."""
    lake = Lake.scratch(spark)
    all_data_df = Inputs(spark, data_dir).table("all_data")
    return retention.expire_versions(
        all_data_df, lake.bronze(ALL_DATA), lake.audit("all_data_retention")
    )


def approx_bronze_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingested row counts and approximate distinct observation counts by month."""
    return monitoring.compute_monthly_growth(Inputs(spark, data_dir).table("all_data"))


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: frequently republished series that each account for at least 0.1% of bronze rows."""
    return monitoring.find_heavy_hitter_series(
        Inputs(spark, data_dir).table("all_data")
    )


def _read_versions(data: Inputs) -> DataFrame:
    tables = {
        name: data.table(name) for name in (*TABLE_NAMES.values(), "code_lookups")
    }
    return history.list_ingested_versions(tables, json_tables=["population_snapshots"])
