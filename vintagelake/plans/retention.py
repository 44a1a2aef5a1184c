"""Expire old file versions from bronze without changing any current observation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.stamps import with_version_timestamp, strip_timestamp_suffix
from vintagelake.operators.combine import union_all
from vintagelake.operators.timeline import Timeline
from vintagelake.plans import versions
from vintagelake.plans.observations import PERIOD_COLUMNS
from vintagelake.session import run_concurrently
from vintagelake.storage.scratch import materialize
from vintagelake.storage.table import Table

RECENT_VERSIONS = 3


def classify_versions(delivered: DataFrame, recent: int = RECENT_VERSIONS) -> DataFrame:
    """Return each file version's ``row_count``, ``age_rank`` (1 is the file's latest) and retention ``decision``.

    Retains versions without a timestamp (keep_unstamped), the latest ``recent`` versions of each file
    (keep_recent) and versions containing the latest release of any observation (keep_needed). The rest expire.
    """
    row_counts_df = with_version_timestamp(
        delivered.groupBy("source_file").agg(F.count("*").alias("row_count"))
    )
    files_df, contents_df = run_concurrently(
        delivered.sparkSession,
        [partial(materialize, row_counts_df), partial(versions.contents, delivered)],
    )
    timestamped_df = files_df.filter("stamp IS NOT NULL").withColumn(
        "file_name", strip_timestamp_suffix()
    )
    ranked_df = (
        Timeline.by_time(["file_name"], "stamp")
        .reversed()
        .with_position(timestamped_df, "age_rank")
    )
    flagged_df = ranked_df.join(
        _get_contributing_versions(contents_df), "source_file", "left"
    )
    return union_all([flagged_df, files_df.filter("stamp IS NULL")]).selectExpr(
        "source_file",
        "row_count",
        "int(age_rank) AS age_rank",
        f"""CASE WHEN stamp IS NULL THEN 'keep_unstamped' WHEN age_rank <= {recent} THEN 'keep_recent'
                 WHEN supplies THEN 'keep_needed' ELSE 'expire' END AS decision""",
    )


def expire_versions(
    delivered: DataFrame,
    target_table: Table,
    log_table: Table,
    recent: int = RECENT_VERSIONS,
) -> DataFrame:
    """Overwrite ``target_table`` with the retained versions; append the decisions to ``log_table`` and return them."""
    decisions_df = log_table.append(classify_versions(delivered, recent)).rows
    expired_df = decisions_df.filter("decision = 'expire'")
    target_table.replace(
        delivered.join(expired_df, "source_file", "left_anti").select(delivered["*"])
    )
    return decisions_df


def _get_contributing_versions(contents_df: DataFrame) -> DataFrame:
    """Return the versions that contain the latest release of at least one observation."""
    period_columns = PERIOD_COLUMNS.values()
    latest_timestamps_df = contents_df.groupBy("series_id", "year").agg(
        *(
            F.expr(f"max(stamp) FILTER (WHERE {column} IS NOT NULL) AS newest_{column}")
            for column in period_columns
        )
    )
    has_latest_sql = " OR ".join(
        f"({column} IS NOT NULL AND stamp = newest_{column})"
        for column in period_columns
    )
    contributing_df = contents_df.join(
        latest_timestamps_df, ["series_id", "year"]
    ).filter(has_latest_sql)
    return contributing_df.selectExpr("source_file", "true AS supplies").distinct()
