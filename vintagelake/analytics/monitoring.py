"""Monitoring reports for source health and bronze table growth."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.datasets import DELIMITED_DATASETS, is_dataset_file, extract_file_type
from vintagelake.functions.utc import to_utc_date, format_utc_month, truncate_to_seconds
from vintagelake.plans import observations, sync
from vintagelake.sources import listings
from vintagelake.sources.downloads import SUCCEEDED
from vintagelake.storage.scratch import materialize

# Length of the longest calendar quarter.
FRESHNESS_THRESHOLD_DAYS = 92

# Two daily runs should be enough to ingest any version.
MAX_INGESTION_DELAY_HOURS = 48

# HyperLogLog sketches with 2**14 registers have a standard error below one percent.
SKETCH_BITS = 14


def check_download_sizes(downloads_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Compare each successful download with its listed size and classify it as complete, short, long or unlisted."""
    version_key = ["file_name", "last_modified"]
    listed_sizes_df = (
        listings.parse_entries(pages_df)
        .groupBy(*version_key)
        .agg(F.max("size_bytes").alias("listed_bytes"))
    )
    successful_df = downloads_df.filter(SUCCEEDED).withColumn(
        "body_bytes", F.octet_length("body").cast("bigint")
    )
    return successful_df.join(listed_sizes_df, version_key, "left").selectExpr(
        "download_id",
        "file_name",
        "body_bytes",
        "listed_bytes",
        """CASE WHEN body_bytes = listed_bytes THEN 'complete' WHEN body_bytes < listed_bytes THEN 'short'
                WHEN body_bytes > listed_bytes THEN 'long' ELSE 'unlisted' END AS status""",
    )


def download_reliability(downloads_df: DataFrame) -> DataFrame:
    """Count attempts with no body or an HTTP error, and versions recovered by retry or never downloaded, per file type.

    An attempt without a modification time counts as an attempt but is not attributed to any version.
    """
    version_stats_df = downloads_df.groupBy(
        "file_name", truncate_to_seconds("last_modified").alias("stamp")
    ).agg(
        F.expr("count(*) AS attempts"),
        F.expr(f"count_if({SUCCEEDED}) AS successes"),
        F.expr("count_if(http_status != 200) AS refused"),
        F.expr(f"min_by(({SUCCEEDED}) IS TRUE, download_id) AS came_at_once"),
    )
    return version_stats_df.groupBy(extract_file_type().alias("file_type")).agg(
        F.expr("sum(attempts) AS attempts"),
        F.expr("sum(attempts - successes - refused) AS unanswered"),
        F.expr("sum(refused) AS refused"),
        F.expr("count(stamp) AS versions"),
        F.expr(
            "count(stamp) FILTER (WHERE successes > 0 AND NOT came_at_once) AS recovered_versions"
        ),
        F.expr("count(stamp) FILTER (WHERE successes = 0) AS missing_versions"),
    )


def missed_versions(
    state_df: DataFrame, pages_df: DataFrame, downloads_df: DataFrame
) -> DataFrame:
    """Return listed versions that are newer than the sync state but have no successful download.

    A version is ``pending`` while it is still listed, and ``lost`` once it is replaced or removed.
    """
    version_key = ["file_name", "last_modified"]
    listing_time_aggs = F.min("fetched_at").alias("first_listed_at"), F.max(
        "fetched_at"
    ).alias("last_listed_at")
    listed_versions_df = (
        listings.parse_entries(pages_df).groupBy(*version_key).agg(*listing_time_aggs)
    )
    attempts_df = downloads_df.groupBy(*version_key).agg(
        F.expr("count(*) AS tries"), F.expr(f"bool_or({SUCCEEDED}) AS obtained")
    )
    available_df = listings.get_listed_files(pages_df).selectExpr(
        *version_key, "true AS offered"
    )
    return (
        sync.classify_files(listed_versions_df, state_df)
        .join(attempts_df, version_key, "left")
        .filter("status != 'unchanged' AND obtained IS NOT TRUE")
        .join(available_df, version_key, "left")
        .selectExpr(
            *listed_versions_df.columns,
            "coalesce(tries, 0) AS attempts",
            "if(offered, 'pending', 'lost') AS status",
        )
    )


def find_removed_files(state_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return sync state rows whose file is no longer listed, with ``last_listed_at`` (null if never listed)."""
    last_listed_df = (
        listings.parse_entries(pages_df)
        .groupBy("file_name")
        .agg(F.max("fetched_at").alias("last_listed_at"))
    )
    return (
        state_df.join(listings.get_listed_files(pages_df), "file_name", "left_anti")
        .join(last_listed_df, "file_name", "left")
        .select("file_name", "last_modified", "url", "last_listed_at")
    )


def find_unmodelled_files(state_df: DataFrame) -> DataFrame:
    """Summarize the file types that are downloaded but not loaded into any bronze table."""
    return (
        state_df.filter(~is_dataset_file(DELIMITED_DATASETS))
        .groupBy(extract_file_type().alias("file_type"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("last_modified").alias("newest_modified"),
        )
    )


def check_freshness(
    state_df: DataFrame, today: date, max_age_days: int = FRESHNESS_THRESHOLD_DAYS
) -> DataFrame:
    """Return each file's age in UTC calendar days and its status: fresh, stale or unknown."""
    age_days = F.datediff(F.lit(today), to_utc_date("last_modified"))
    status = (
        F.when(age_days > max_age_days, "stale")
        .when(age_days <= max_age_days, "fresh")
        .otherwise("unknown")
    )
    return state_df.select(
        "file_name", "last_modified", age_days.alias("age_days"), status.alias("status")
    )


def delivery_delays(
    versions_df: DataFrame, max_delay_hours: float = MAX_INGESTION_DELAY_HOURS
) -> DataFrame:
    """Summarize the hours from version timestamp to first ingestion, per table and UTC release month.

    ``versions_df`` is the result of :func:`vintagelake.analytics.history.list_ingested_versions`.
    """
    return (
        versions_df.filter("stamp IS NOT NULL")
        .withColumn(
            "hours", F.expr("(unix_seconds(first_landed) - unix_seconds(stamp)) / 3600")
        )
        .groupBy("table_name", format_utc_month("stamp").alias("month"))
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("avg(hours) AS mean_hours"),
            F.expr("max(hours) AS max_hours"),
            F.expr(f"count_if(hours > {max_delay_hours}) AS overdue_versions"),
        )
    )


def compute_monthly_growth(bronze_df: DataFrame) -> DataFrame:
    """Count valid rows (exact) and distinct keys (approximate) per UTC ingestion month, with running totals.

    A single pass builds a fixed-size HyperLogLog sketch per month. The running totals merge these in an
    unpartitioned window, which processes only twelve rows per year regardless of table size.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(*observations.KEY), SKETCH_BITS)
    monthly_df = (
        observations.releases(bronze_df)
        .groupBy(F.trunc(to_utc_date("landed_at"), "month"))
        .agg(
            format_utc_month(F.min("landed_at")).alias("month"),
            F.count("*").alias("row_count"),
            sketch.alias("keys"),
        )
    )
    cumulative_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_df.select(
        "month",
        "row_count",
        F.sum("row_count").over(cumulative_window).alias("total_rows"),
        F.hll_sketch_estimate("keys").alias("key_count"),
        F.hll_sketch_estimate(F.hll_union_agg("keys").over(cumulative_window)).alias(
            "total_keys"
        ),
    )


def find_heavy_hitter_series(
    bronze_df: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return the series that account for at least 1 / ``share_denominator`` of all valid rows.

    A series' rows are contiguous within a file, so partial aggregation reduces the shuffle about as well as a
    frequent-items sketch would. It also avoids a single-task merge, and the result is exact.
    """
    grouped_by_series = observations.releases(bronze_df).groupBy("series_id")
    counts_df = materialize(grouped_by_series.agg(F.count("*").alias("estimated_rows")))
    counts_with_total_df = counts_df.withColumn(
        "total_rows", counts_df.select(F.sum("estimated_rows")).scalar()
    )
    return counts_with_total_df.filter(
        f"estimated_rows * {share_denominator} >= total_rows"
    )
