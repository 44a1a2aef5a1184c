"""Queries that stream an input table and return the output table once all available data is processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vintagelake.datasets import CURRENT_DATA
from vintagelake.queries.inputs import Inputs
from vintagelake.session import tuned
from vintagelake.storage.lake import Lake
from vintagelake.streaming import arrivals, current_values


@tuned
def stream_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest value and input row count of each recent observation."""
    stream_df = Inputs(spark, data_dir).stream("current_data")
    return current_values.track_observations(Lake.scratch(spark), stream_df).read()


@tuned
def stream_best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each series' best year as file versions add and revise its quarterly values."""
    stream_df = Inputs(spark, data_dir).stream("all_data")
    return current_values.track_best_years(Lake.scratch(spark), stream_df).read()


@tuned
def stream_population_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert population records by nation and year as snapshots arrive."""
    snapshots_df = Inputs(spark, data_dir).stream("population_snapshots")
    return current_values.track_populations(Lake.scratch(spark), snapshots_df).read()


@tuned
def stream_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a change event whenever a directory listing shows a new file or a newer file version."""
    job = partial(arrivals.watch_listings, Lake.scratch(spark))
    return (
        Inputs(spark, data_dir)
        .replay("listing_pages", ["fetched_at", "listing_id"], job)
        .read()
    )


@tuned
def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and violations per ingestion day, with an alert when the violation rate exceeds 1%."""
    stream_df = Inputs(spark, data_dir).stream("all_data")
    return arrivals.track_daily_quality(Lake.scratch(spark), stream_df).read()


@tuned
def stream_late_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag file versions that arrived out of order (after a newer version) or were redelivered."""
    job = partial(arrivals.flag_late_versions, Lake.scratch(spark))
    return Inputs(spark, data_dir).replay("all_data", ["landed_at"], job).read()


@tuned
def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the recent-years stream, dropping duplicate lines and redeliveries."""
    stream_df = Inputs(spark, data_dir).stream("current_data")
    return arrivals.append_first_copies(
        Lake.scratch(spark), stream_df, CURRENT_DATA
    ).read()
