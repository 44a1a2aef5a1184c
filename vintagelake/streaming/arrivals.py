"""Streams that monitor ingestion: data quality, late versions, duplicates and listing changes.

Each job processes all available data, resumes from its checkpoint on the next run, and returns its table.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.datasets import Dataset
from vintagelake.functions.stamps import with_version_timestamp, strip_timestamp_suffix
from vintagelake.operators.combine import union_all
from vintagelake.operators.rules import violates_rules
from vintagelake.operators.timeline import Timeline
from vintagelake.plans import observations
from vintagelake.sources import listings
from vintagelake.storage.lake import Lake
from vintagelake.storage.scratch import materialize
from vintagelake.storage.table import Progress, Table
from vintagelake.streaming.runner import process_available_batches

logger = logging.getLogger(__name__)


def track_daily_quality(
    lake: Lake, delivered: DataFrame, alert_percent: float = 1
) -> Table:
    """Count total, invalid and rescued observation rows per UTC day, and set ``alert`` if too many are invalid.

    There is no watermark, since each day's state is only three counters and late rows must not be dropped.
    """
    table = lake.audit(
        "daily_quality",
        "window_start timestamp, row_count bigint, invalid_rows bigint, rescued_rows bigint, alert boolean",
    )
    daily_counts_df = delivered.groupBy(F.window("landed_at", "1 day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(violates_rules(observations.RULES)).alias("invalid_rows"),
        F.count("_rescued_data").alias("rescued_rows"),
    )
    metrics_df = daily_counts_df.selectExpr(
        "window.start AS window_start",
        "row_count",
        "invalid_rows",
        "rescued_rows",
        f"invalid_rows * 100 > row_count * {alert_percent} AS alert",
    )
    process_available_batches(metrics_df, table, table.replace, "complete")
    return table


def append_first_copies(lake: Lake, delivered: DataFrame, dataset: Dataset) -> Table:
    """Append each distinct row once, deduplicating across all batches with no time limit.

    ``dropDuplicates`` would keep a second copy of the table as state and send all duplicates of a row to
    one task. Instead, rows are deduplicated before the shuffle and then against the table itself. A source
    file index identifies the earlier batches that could contain duplicates, and only those are read.
    """
    stream_df = delivered.select("source_file", *dataset.columns, "_rescued_data")
    table = Table(
        lake.root / f"bronze/distinct_{dataset.name}",
        stream_df.schema.toDDL(),
        "Rows without their repeats",
    )
    file_index = lake.audit(
        f"distinct_{dataset.name}_files", "source_file string, folder string"
    )

    def read_existing_rows(files_df: DataFrame) -> DataFrame:
        folders_df = (
            file_index.read()
            .join(files_df, "source_file", "left_semi")
            .select("folder")
            .distinct()
        )
        folders = {row.folder for row in folders_df.collect()} & set(
            table.pointer().folders
        )
        return table.scan(sorted(folders)).join(files_df, "source_file", "left_semi")

    def append_new_rows(batch_df: DataFrame, progress: Progress) -> None:
        new_df = batch_df.distinct()
        if table.exists():
            new_df = new_df.subtract(
                read_existing_rows(
                    materialize(batch_df.select("source_file").distinct())
                )
            )
        staged = table.draft(new_df)
        file_index.append(
            staged.rows.select(
                "source_file", F.lit(staged.folder).alias("folder")
            ).distinct()
        )
        table.append(staged, progress)

    process_available_batches(stream_df, table, append_new_rows)
    return table


def flag_late_versions(lake: Lake, delivered: DataFrame) -> Table:
    """Alert on deliveries that are ``late`` (a newer version arrived earlier) or ``repeated``.

    Rows must arrive in ``landed_at`` order. Each batch is reduced to its distinct deliveries, which are
    logged in a table, so a delivery that spans batches is evaluated once. Out-of-order deliveries
    trigger a warning and are recorded in the audit table ``deliveries_out_of_order``.
    """
    alerts_table = lake.audit(
        "late_versions",
        "source_file string, landed_at timestamp, late boolean, repeated boolean, newest_stamp timestamp",
    )
    delivery_log = lake.audit(
        "deliveries",
        "source_file string, landed_at timestamp, stamp timestamp, file_name string",
    )
    delivery_key = ["source_file", "landed_at"]

    def flag_deliveries(batch_df: DataFrame, progress: Progress) -> None:
        existing_df = delivery_log.read()
        incoming_df = with_version_timestamp(
            batch_df.select(*delivery_key).distinct()
        ).filter("stamp IS NOT NULL")
        staged = delivery_log.draft(
            incoming_df.withColumn("file_name", strip_timestamp_suffix()).join(
                existing_df, delivery_key, "left_anti"
            )
        )
        new_df = staged.rows
        _report_late_arrivals(
            lake, delivery_log, new_df.select(*delivery_key), ["landed_at"], progress
        )
        history_df = union_all(
            [
                new_df.withColumn("new", F.lit(True)),
                existing_df.join(new_df, "file_name", "left_semi"),
            ]
        )
        # Break ties on landed_at by stamp, so simultaneous deliveries don't mark each other as late.
        timeline = Timeline.by_time(["file_name"], "landed_at", "stamp")
        first_landed_df = history_df.groupBy("source_file").agg(
            F.min("landed_at").alias("first_landed")
        )
        flagged_df = (
            timeline.with_earlier_max(history_df, F.col("stamp"), "newest_stamp")
            .filter("new")
            .join(first_landed_df, "source_file")
            .selectExpr(
                "*",
                "newest_stamp > stamp AS late",
                "first_landed < landed_at AS repeated",
            )
            .filter("late OR repeated")
        )
        alerts_table.append(
            flagged_df.select(*delivery_key, "late", "repeated", "newest_stamp"),
            progress,
        )
        delivery_log.append(staged, progress)

    process_available_batches(
        delivered.select(*delivery_key), alerts_table, flag_deliveries
    )
    return alerts_table


def watch_listings(lake: Lake, pages: DataFrame) -> Table:
    """Append an event whenever a listed file is new or its modification time is later than any seen for it.

    Pages must arrive in ``fetched_at`` order. The events table also serves as the stream's state.
    Entries older than the last event trigger a warning and are recorded in ``listing_changes_out_of_order``.
    """
    events_table = lake.audit(
        "listing_changes",
        "listing_id bigint, file_name string, fetched_at timestamp, last_modified timestamp, "
        "previous_modified timestamp, change string",
    )

    def detect_changes(batch_df: DataFrame, progress: Progress) -> None:
        grouped_entries = listings.parse_entries(batch_df).groupBy(
            "listing_id", "file_name", "fetched_at"
        )
        entries_df = materialize(
            grouped_entries.agg(F.max("last_modified").alias("last_modified"))
        )
        _report_late_arrivals(
            lake, events_table, entries_df, ["fetched_at", "listing_id"], progress
        )
        stored_max_df = (
            events_table.read()
            .groupBy("file_name")
            .agg(F.max("last_modified").alias("stored"))
        )
        changes_df = (
            Timeline.by_time(["file_name"], "fetched_at", "listing_id")
            .with_earlier_max(entries_df, F.col("last_modified"), "earlier")
            .join(stored_max_df, "file_name", "left")
            .selectExpr(
                *entries_df.columns, "greatest(earlier, stored) AS previous_modified"
            )
            .filter("previous_modified IS NULL OR last_modified > previous_modified")
        )
        events_table.append(
            changes_df.selectExpr(
                "*", "if(previous_modified IS NULL, 'new', 'updated') AS change"
            ),
            progress,
        )

    process_available_batches(pages, events_table, detect_changes)
    return events_table


def _report_late_arrivals(
    lake: Lake,
    state_table: Table,
    incoming_df: DataFrame,
    order_by: Sequence[str],
    progress: Progress,
) -> None:
    """Record rows older than the stream's high-water mark, since earlier alerts may have missed them."""
    if not state_table.exists() or state_table.pointer().includes(progress):
        return
    late_df = incoming_df.filter(
        F.struct(*order_by)
        < state_table.read().agg(F.max(F.struct(*order_by))).scalar()
    )
    if late_count := late_df.count():
        table_name = f"{state_table.folder.name}_out_of_order"
        lake.audit(table_name).append(late_df, progress)
        logger.warning(
            "%d rows arrived behind the stored progress; the audit table %s lists them",
            late_count,
            table_name,
        )
