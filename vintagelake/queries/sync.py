"""Queries on the raw layer: listings, downloads, landing and the ingestion state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.analytics import monitoring
from vintagelake.plans import responses, sync
from vintagelake.queries.inputs import Inputs
from vintagelake.session import tuned
from vintagelake.sources import listings
from vintagelake.sources.downloads import get_attempted_versions
from vintagelake.storage.lake import Lake
from vintagelake.storage.scratch import materialize

FRESHNESS_DATE = date(2026, 7, 1)


@tuned
def setup_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a lake, load the ingestion state, rerun setup and return the state, which must be unchanged."""
    return (
        _build_lake_with_state(spark, Inputs(spark, data_dir))
        .set_up()
        .ingest_state.read()
    )


def listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all directory listings into file entries with modification time, size and absolute URL."""
    return listings.parse_entries(Inputs(spark, data_dir).table("listing_pages")).drop(
        "fetched_at"
    )


def file_change_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each currently listed file as new, updated or unchanged relative to the ingestion state."""
    inputs = Inputs(spark, data_dir)
    return sync.classify_files(
        listings.get_listed_files(inputs.table("listing_pages")),
        inputs.table("ingest_state"),
    )


@tuned
def source_sync(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Land new and updated files, and return each file's outcome and resulting ingestion state."""
    inputs = Inputs(spark, data_dir)
    lake = _build_lake_with_state(spark, inputs)
    listed_files_df = listings.get_listed_files(inputs.table("listing_pages"))
    sync_run = sync.sync_files(
        lake,
        listed_files_df,
        sync.make_replay_fetcher(inputs.table("downloads")),
        strict=strict,
    )
    outcomes_df = sync_run.outcomes.select("file_name", "outcome", "landed_path")
    return outcomes_df.join(lake.ingest_state.read(), "file_name", "full").fillna(
        {"outcome": "unlisted"}
    )


@tuned
def source_sync_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync using only first download attempts, retry with all attempts, and report which run landed each file."""
    inputs = Inputs(spark, data_dir)
    lake = _build_lake_with_state(spark, inputs)
    listed_files_df = materialize(
        listings.get_listed_files(inputs.table("listing_pages"))
    )
    downloads_df = inputs.table("downloads")
    first_attempts_df = downloads_df.groupBy("file_name", "last_modified").agg(
        F.min("download_id").alias("download_id")
    )
    first_run = sync.sync_files(
        lake,
        listed_files_df,
        sync.make_replay_fetcher(
            downloads_df.join(first_attempts_df, "download_id", "left_semi")
        ),
    )
    retry_run = sync.sync_files(
        lake, listed_files_df, sync.make_replay_fetcher(downloads_df)
    )

    landed_on_retry_df = retry_run.outcomes.filter("outcome = 'landed'").selectExpr(
        "file_name", "download_id AS retry_id"
    )
    state_df = lake.ingest_state.read().selectExpr(
        "file_name", "last_modified AS state_modified"
    )
    return (
        first_run.outcomes.filter("outcome != 'unchanged'")
        .join(landed_on_retry_df, "file_name", "left")
        .join(state_df, "file_name", "left")
        .selectExpr(
            "file_name",
            "CASE WHEN outcome = 'landed' THEN 1 WHEN retry_id IS NOT NULL THEN 2 END AS landed_in_run",
            "if(outcome = 'landed', download_id, retry_id) AS download_id",
            "state_modified",
        )
    )


@tuned
def state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each file's latest download into the ingestion state and return the state with each row's merge action."""
    inputs = Inputs(spark, data_dir)
    return sync.record_downloads(
        _build_lake_with_state(spark, inputs), inputs.table("downloads")
    )


@tuned
def versioned_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each downloaded version at its own timestamped path and report its size and checksum."""
    versions_df = get_attempted_versions(Inputs(spark, data_dir).table("downloads"))
    return sync.land_versions(Lake.scratch(spark), versions_df).selectExpr(
        "file_name",
        "last_modified",
        "if(landed_path IS NULL, 'failed', 'landed') AS status",
        "attempts",
        "landed_path",
        "landed_bytes AS size_bytes",
        "sha256",
    )


@tuned
def population_landing(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Land the population responses that are valid JSON and return the outcome of every response."""
    outcomes_df = responses.land_responses(
        Lake.scratch(spark), Inputs(spark, data_dir).table("api_responses")
    )
    responses.report_rejected(outcomes_df, strict)
    return outcomes_df.drop("url", "error")


@tuned
def unchanged_snapshot_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land only population responses that differ from the previous one, and map each response to its stored snapshot."""
    responses_df = Inputs(spark, data_dir).table("api_responses")
    return responses.land_changed_responses(Lake.scratch(spark), responses_df).drop(
        "fetched_at"
    )


def download_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect truncated transfers by comparing each successful download's size with its listed size."""
    inputs = Inputs(spark, data_dir)
    return monitoring.check_download_sizes(
        inputs.table("downloads"), inputs.table("listing_pages")
    )


def download_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize download failures and recovery through retries by file type."""
    return monitoring.download_reliability(Inputs(spark, data_dir).table("downloads"))


def missed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed versions newer than the ingestion state that were never downloaded, and flag those still available."""
    inputs = Inputs(spark, data_dir)
    return monitoring.missed_versions(
        inputs.table("ingest_state"),
        inputs.table("listing_pages"),
        inputs.table("downloads"),
    )


def removed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in the ingestion state that the publisher no longer lists."""
    inputs = Inputs(spark, data_dir)
    return monitoring.find_removed_files(
        inputs.table("ingest_state"), inputs.table("listing_pages")
    )


def unmodelled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file types that are downloaded but not loaded into any table."""
    return monitoring.find_unmodelled_files(
        Inputs(spark, data_dir).table("ingest_state")
    )


def source_freshness(
    spark: SparkSession, data_dir: str, today: date = FRESHNESS_DATE
) -> DataFrame:
    """Compute each file's age as of ``today``, marking files with no new version for over a quarter as stale."""
    return monitoring.check_freshness(
        Inputs(spark, data_dir).table("ingest_state"), today
    )


def _build_lake_with_state(spark: SparkSession, data: Inputs) -> Lake:
    lake = Lake.scratch(spark).set_up()
    lake.ingest_state.append(data.table("ingest_state"))
    return lake
