"""Raw layer: land versioned copies of the publisher's files and track them in the state table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vintagelake.operators.latest import deduplicate_by_key
from vintagelake.operators.upsert import upsert
from vintagelake.sources.downloads import (
    SUCCEEDED,
    get_latest_successes,
    versioned_path,
)
from vintagelake.sources.landing import write_files
from vintagelake.storage.lake import Lake
from vintagelake.storage.scratch import materialize, scratch_folder

logger = logging.getLogger(__name__)

# Takes the files to fetch (file_name, last_modified, url) and returns their download attempts.
Fetch = Callable[[DataFrame], DataFrame]

EXAMPLES_IN_MESSAGE = 20


class SyncFailed(Exception):
    """Raised when some items fail to download or land. Successes are kept, so the next run retries only the failures.

    ``failures`` contains the names of all failed items.
    """

    def __init__(self, message: str, failures: DataFrame):
        super().__init__(message)
        self.failures = failures


@dataclass(frozen=True)
class SyncRun:
    """The logged ``outcomes`` of a sync: one row per listed file, marked as landed, failed or unchanged."""

    outcomes: DataFrame

    @property
    def failed(self) -> DataFrame:
        return self.outcomes.filter("outcome = 'failed'").select(
            "file_name", "last_modified", "url", "error"
        )

    @property
    def landed(self) -> DataFrame:
        return self.outcomes.filter("outcome = 'landed'")

    def report(self, strict: bool) -> None:
        report_failures(
            "files that could not be landed", self.failed.select("file_name"), strict
        )


def make_replay_fetcher(downloads_df: DataFrame) -> Fetch:
    """Return a fetch function that replays recorded download attempts."""
    return lambda requested_df: downloads_df.join(
        requested_df, ["file_name", "last_modified"], "left_semi"
    )


def classify_files(listing_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Add ``stored_modified`` and a ``status`` (new, updated or unchanged) to the file listing.

    A tracked file is updated if its modification time is later than the stored one, or if either is null.
    """
    tracked_df = state_df.selectExpr(
        "file_name", "last_modified AS stored_modified", "true AS known"
    )
    return listing_df.join(tracked_df, "file_name", "left").selectExpr(
        *listing_df.columns,
        "stored_modified",
        """CASE WHEN known IS NULL THEN 'new'
                WHEN last_modified <= stored_modified THEN 'unchanged'
                ELSE 'updated' END AS status""",
    )


def sync_files(
    lake: Lake, listing_df: DataFrame, fetch: Fetch, *, strict: bool = False
) -> SyncRun:
    """Fetch and land the new or updated files in the listing, then record the successes in the state table.

    A failed file keeps its old state row, so the next run retries it. Failures are reported only
    after the successes are recorded: as a warning or, in strict mode, by raising :class:`SyncFailed`.
    """
    run = land_changes(lake, listing_df, fetch)
    run.report(strict)
    return run


def land_changes(
    lake: Lake, listing_df: DataFrame, fetch: Fetch, counter: Observation | None = None
) -> SyncRun:
    """Like :func:`sync_files`, but leave failure reporting to the caller.

    ``counter`` collects the ``landed`` and ``failed`` file counts while the outcomes are written.
    """
    state_df = lake.ingest_state.read()
    classified_df = materialize(classify_files(listing_df, state_df))
    changed_df = classified_df.filter("status != 'unchanged'").select(
        "file_name", "last_modified", "url"
    )
    downloads_df = get_latest_successes(fetch(changed_df), "file_name").select(
        "file_name", "download_id", "body"
    )
    payloads_df = classified_df.join(downloads_df.hint("merge"), "file_name", "left")
    write_results_df = write_files(
        payloads_df.withColumn("landed_path", versioned_path()), lake.landed_files
    )
    outcomes_df = write_results_df.selectExpr(
        "*",
        """CASE WHEN status = 'unchanged' THEN 'unchanged'
                WHEN landed_path IS NULL THEN 'failed' ELSE 'landed' END AS outcome""",
    ).selectExpr(
        "* EXCEPT (error)",
        """CASE WHEN outcome != 'failed' THEN NULL WHEN download_id IS NULL THEN 'no successful download'
                ELSE coalesce(error, 'unusable file name') END AS error""",
        "current_timestamp() AS run_at",
    )
    if counter is not None:
        count_exprs = (
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in ("landed", "failed")
        )
        outcomes_df = outcomes_df.observe(counter, *count_exprs)
    run = SyncRun(lake.landing_log.append(outcomes_df).rows)
    lake.ingest_state.replace(
        upsert(state_df, run.landed, ["file_name"]).drop("merge_action")
    )
    return run


def report_failures(description: str, names_df: DataFrame, strict: bool) -> None:
    """Log a warning, or raise in strict mode, for any failures named in the single-column ``names_df``.

    If there are too many to show, write the full list to text files and add the count and path to the message.
    """
    examples = [
        str(name)
        for (name,) in names_df.orderBy(*names_df.columns).take(EXAMPLES_IN_MESSAGE + 1)
    ]
    if not examples:
        return
    if len(examples) > EXAMPLES_IN_MESSAGE:
        folder = scratch_folder(names_df.sparkSession, "failures")
        counter = Observation()
        names_df.observe(counter, F.count("*").alias("count")).write.text(folder.path)
        examples[-1] = f"... ({counter.get['count']} in all, listed in {folder.path})"
    if strict:
        raise SyncFailed(f"{description}: {', '.join(examples)}", names_df)
    logger.warning("the sync failed in part; %s: %s", description, ", ".join(examples))


def land_versions(lake: Lake, versions: DataFrame) -> DataFrame:
    """Land the given file versions regardless of ingest state, e.g. for a backfill, and return the write results."""
    write_results_df = write_files(
        versions.withColumn("landed_path", versioned_path()), lake.landed_files
    )
    return lake.landing_log.append(write_results_df).rows


def record_downloads(lake: Lake, downloads_df: DataFrame) -> DataFrame:
    """Upsert each file's latest successful download into the state table; return the state with each row's ``action``."""
    successful_df = downloads_df.filter(SUCCEEDED).selectExpr(
        "file_name",
        "last_modified",
        "download_id",
        "octet_length(body) AS size_bytes",
        "url",
    )
    latest_df = deduplicate_by_key(
        successful_df, ["file_name"], ["last_modified", "download_id"]
    )
    merged_df = materialize(upsert(lake.ingest_state.read(), latest_df, ["file_name"]))
    state_df = lake.ingest_state.replace(merged_df.drop("merge_action")).rows
    return state_df.join(
        merged_df.selectExpr("file_name", "merge_action AS action"), "file_name"
    )
