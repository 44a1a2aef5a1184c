"""Derive file versions from download attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.stamps import add_timestamp_suffix
from vintagelake.functions.utc import truncate_to_seconds

SUCCEEDED = "http_status = 200 AND body IS NOT NULL"


def get_attempted_versions(downloads_df: DataFrame) -> DataFrame:
    """Return one row per attempted version, keyed by file name and ``last_modified`` truncated to seconds.

    ``attempts`` is the attempt count. ``download_id``, ``fetched_at`` and ``body`` come from the latest
    successful attempt and are null if none succeeded. ``source_file`` is the version's timestamped name.
    """
    versions_df = (
        _with_version_columns(downloads_df)
        .groupBy("file_name", "last_modified", "source_file")
        .agg(
            F.count("*").alias("attempts"),
            F.expr(f"max(download_id) FILTER (WHERE {SUCCEEDED}) AS download_id"),
        )
    )
    # Force a sort-merge join: bodies compress so well that Spark might broadcast them based on their size on disk.
    bodies_df = downloads_df.select("download_id", "fetched_at", "body").hint("merge")
    return versions_df.join(bodies_df, "download_id", "left").select(
        *versions_df.columns, "fetched_at", "body"
    )


def get_downloaded_versions(downloads_df: DataFrame) -> DataFrame:
    """Return each successfully downloaded version with the body of its latest successful attempt."""
    latest_df = get_latest_successes(
        _with_version_columns(downloads_df), "file_name", "last_modified"
    )
    return latest_df.select(
        "file_name", "last_modified", "source_file", "download_id", "fetched_at", "body"
    )


def get_latest_successes(downloads_df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the latest successful attempt per key, selected by id alone to keep bodies out of the aggregation."""
    successful_df = downloads_df.filter(SUCCEEDED)
    latest_ids_df = successful_df.groupBy(*key_columns).agg(
        F.max("download_id").alias("download_id")
    )
    return successful_df.join(latest_ids_df, "download_id", "left_semi")


def versioned_path() -> Column:
    """Build a version's storage path from ``file_name`` and ``last_modified``.

    Returns null if the name is empty, hidden or contains a slash, so that a server cannot control the output path.
    """
    path = F.concat(
        "file_name", F.lit("/"), add_timestamp_suffix("file_name", "last_modified")
    )
    return F.when(F.col("file_name").rlike(r"\A[^./][^/]*\z"), path)


def _with_version_columns(downloads_df: DataFrame) -> DataFrame:
    timestamped_df = downloads_df.filter("last_modified IS NOT NULL").withColumn(
        "last_modified", truncate_to_seconds("last_modified")
    )
    return timestamped_df.withColumn(
        "source_file", add_timestamp_suffix("file_name", "last_modified")
    )
