"""Daily pipeline: ingest both sources and publish the gold tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vintagelake.operators.rules import RuleViolation
from vintagelake.plans import access, bronze, refresh, responses, sync
from vintagelake.plans.run_log import TaskOutcome, logged_run
from vintagelake.session import run_concurrently
from vintagelake.sources import web
from vintagelake.sources.delimited import HeaderPolicy
from vintagelake.sources.listings import get_listed_files
from vintagelake.storage.lake import Lake


@dataclass(frozen=True)
class Sources:
    """Pipeline inputs: the ``listed`` files, a function to ``fetch`` them, and population responses (``answers``)."""

    listed: DataFrame
    fetch: sync.Fetch
    answers: DataFrame

    def without(self, files_df: DataFrame, responses_df: DataFrame) -> Self:
        """Exclude known failures by ``file_name`` and ``response_id`` so they do not block later runs."""
        listed_df = self.listed.join(files_df, "file_name", "left_anti")
        return replace(
            self,
            listed=listed_df,
            answers=self.answers.join(responses_df, "response_id", "left_anti"),
        )


@dataclass(frozen=True)
class DailyReport:
    """Failed and rejected inputs, for on-call triage."""

    lake: Lake
    failed_downloads: DataFrame
    rejected_responses: DataFrame

    @property
    def rejected_files(self) -> DataFrame:
        """All landed files rejected by bronze in this or any earlier run."""
        return bronze.rejected_files(self.lake)


def run_daily(
    lake: Lake,
    sources: Sources,
    *,
    headers: HeaderPolicy = HeaderPolicy.EXACT,
    strict: bool = True,
    merge: bool = False,
    skip_unchanged: bool = False,
    readers: str | None = None,
) -> DailyReport:
    """Sync files and populations concurrently, refresh all layers and grant the ``readers`` group read access to gold.

    Both syncs always run and persist their successful results. A failed download or rejected response then raises
    ``SyncFailed`` and skips the refresh, and a validation failure raises ``RuleViolation``; either way, readers see
    no change in bronze, silver or gold. Without ``strict``, failures are logged as warnings and returned instead.

    Each task's outcome is appended to the audit table ``task_runs``. Every step checkpoints its progress, so
    the job is safe to rerun after any interruption. ``merge`` avoids recomputing the full history, and
    ``skip_unchanged`` saves a population response only if it differs from the previous one.
    """
    with logged_run(lake.set_up(), "file_sync", "population_fetch", "refresh") as (
        sync_outcome,
        fetch_outcome,
        refresh_outcome,
    ):
        sync_tasks = [
            partial(_sync_files, sync_outcome, lake, sources, strict),
            partial(
                _fetch_populations, fetch_outcome, lake, sources, strict, skip_unchanged
            ),
        ]
        report = DailyReport(lake, *run_concurrently(lake.spark, sync_tasks))
        _refresh_layers(refresh_outcome, lake, headers, strict, merge)
    if readers:
        access.grant_read(lake, readers)
    return report


def fetch_sources(
    lake: Lake,
    client: web.WebClient,
    directory_urls: Sequence[str],
    population_urls: Sequence[str],
    *,
    strict: bool = False,
) -> Sources:
    """Fetch directory listings and population responses eagerly; file downloads are deferred to the sync.

    Failed listing requests are reported here, as they would otherwise look like directories with no changes.
    """

    def fetch_urls(urls: Sequence[str], id_column: str) -> DataFrame:
        urls_df = lake.spark.range(1).select(
            F.explode(F.lit(list(urls)).cast("array<string>")).alias("url")
        )
        return web.fetch(urls_df, client, id_column)

    listings_df, responses_df = run_concurrently(
        lake.spark,
        [
            partial(fetch_urls, directory_urls, "listing_id"),
            partial(fetch_urls, population_urls, "response_id"),
        ],
    )
    failed_listings_df = listings_df.filter("NOT http_status <=> 200")
    sync.report_failures(
        "directories that did not answer", failed_listings_df.select("url"), strict
    )
    fetch = partial(web.fetch, client=client, id_column="download_id")
    return Sources(
        get_listed_files(listings_df.withColumnRenamed("body", "html")),
        fetch,
        responses_df,
    )


def _sync_files(
    outcome: TaskOutcome, lake: Lake, sources: Sources, strict: bool
) -> DataFrame:
    with outcome:
        metrics = Observation()
        sync_result = sync.land_changes(lake, sources.listed, sources.fetch, metrics)
        outcome.new_files, outcome.failures = (
            metrics.get["landed"],
            metrics.get["failed"],
        )
        if outcome.failures:
            sync_result.report(strict)
        return sync_result.failed


def _fetch_populations(
    outcome: TaskOutcome,
    lake: Lake,
    sources: Sources,
    strict: bool,
    skip_unchanged: bool,
) -> DataFrame:
    with outcome:
        if skip_unchanged:
            new_df = responses.land_changed_responses(lake, sources.answers).filter(
                "written"
            )
            rejected_df = responses.filter_unusable(sources.answers)
            outcome.new_files, outcome.failures = run_concurrently(
                lake.spark, [new_df.count, rejected_df.count]
            )
        else:
            previous_log_df = lake.response_log.read()
            metrics = Observation()
            results_df = responses.land_responses(lake, sources.answers, metrics)
            new_df = results_df.filter("outcome = 'landed'").join(
                previous_log_df, "source_file", "left_anti"
            )
            rejected_df = responses.filter_rejected(results_df)
            outcome.new_files, outcome.failures = (
                new_df.count(),
                metrics.get["rejected"],
            )
        return (
            responses.report_rejected(rejected_df, strict)
            if outcome.failures
            else rejected_df
        )


def _refresh_layers(
    outcome: TaskOutcome, lake: Lake, headers: HeaderPolicy, strict: bool, merge: bool
) -> None:
    with outcome:
        try:
            bronze.load(lake, headers=headers, strict=strict, hold=True)
        except RuleViolation:
            # Dataset loads fail independently, so report the blocking files across all of them.
            blocking_df = bronze.blocking_files(lake)
            outcome.failures = blocking_df.count()
            bronze.report_rejected_files("bronze", blocking_df, strict)
            raise
        publish = partial(refresh.rebuild, lake, strict=strict, merge=merge)
        results_df = bronze.read_staged_results(lake)
        counts_df = results_df.selectExpr(
            "count_if(size(broken_rules) = 0)", "count_if(size(broken_rules) > 0)"
        )
        (outcome.new_files, outcome.failures), _ = run_concurrently(
            lake.spark, [counts_df.first, publish]
        )
