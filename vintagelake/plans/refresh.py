"""Refresh the bronze, silver and gold layers in dependency order."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from vintagelake.datasets import (
    ALL_DATA,
    DATASETS,
    OBSERVATION_DATASETS,
    POPULATION,
    Dataset,
)
from vintagelake.operators.rules import filter_valid_rows, report_violations
from vintagelake.plans import bronze, catalog, gold, incremental, populations, silver
from vintagelake.session import run_concurrently
from vintagelake.sources.delimited import HeaderPolicy
from vintagelake.storage.lake import Lake
from vintagelake.storage.scratch import materialize
from vintagelake.storage.table import StagedWrite


def refresh(
    lake: Lake,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    headers: HeaderPolicy = HeaderPolicy.EXACT,
    strict: bool = False,
    full: bool = False,
    merge: bool = False,
) -> None:
    """Load newly landed files and update downstream tables. On failure, readers still see the previous data.

    ``full`` reloads all retained file versions into new bronze tables, which is required after a change to the
    bronze schema or rules. Rows from :func:`import_history` are preserved, and raw files are never modified.
    See :func:`rebuild` for ``merge``.
    """
    if full:
        bronze.start_over(lake, datasets)
    bronze.load(lake, datasets, headers=headers, strict=strict, hold=True)
    rebuild(lake, datasets, strict=strict, merge=merge)


def rebuild(
    lake: Lake,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    strict: bool = False,
    merge: bool = False,
) -> None:
    """Publish the datasets' pending bronze rows, their silver tables and the gold tables that depend only on them.

    Tables with unchanged bronze inputs are skipped. All others are staged before any is published.
    ``merge`` produces the same result incrementally: it reads only new bronze observations, upserts only those
    that are new to silver or supersede a stored row, and re-ranks only the affected series.
    """
    update = _StagedUpdate(lake, datasets, strict, merge)
    silver_dfs = dict(
        zip(
            datasets,
            run_concurrently(
                lake.spark, (partial(update.silver, dataset) for dataset in datasets)
            ),
        )
    )
    reports = [report for report in gold.REPORTS if set(report.inputs) <= set(datasets)]
    run_concurrently(
        lake.spark, (partial(update.gold, report, silver_dfs) for report in reports)
    )
    run_concurrently(lake.spark, (lake.bronze(dataset).release for dataset in datasets))
    run_concurrently(lake.spark, update.publications)
    catalog.refresh_views(lake)


def import_history(lake: Lake, delivered: Mapping[Dataset, DataFrame]) -> None:
    """Seed bronze with historical rows that predate this lake. The import is idempotent and skips invalid rows."""

    def append_valid_rows(dataset: Dataset, df: DataFrame) -> None:
        lake.bronze(dataset).append(
            filter_valid_rows(df, dataset.rules).select(*dataset.bronze_columns),
            bronze.IMPORTED_PROGRESS,
        )

    run_concurrently(
        lake.spark,
        (partial(append_valid_rows, dataset, df) for dataset, df in delivered.items()),
    )


class _StagedUpdate:
    """Stages silver and gold writes from bronze, including pending rows, and queues a publish callback for each."""

    def __init__(
        self, lake: Lake, datasets: Sequence[Dataset], strict: bool, merge: bool
    ):
        self.lake = lake
        self.strict = strict
        self.merge = merge
        self.loaded = {
            dataset: lake.bronze(dataset).pointer().released() for dataset in datasets
        }
        self.merged: dict[Dataset, StagedWrite] = {}
        self.publications: list[Callable[[], object]] = []

    def silver(self, dataset: Dataset) -> DataFrame:
        """Stage a write if the silver table is stale, and return the rows it will contain once published."""
        table = self.lake.silver(dataset)
        progress = self._progress([dataset])
        if table.pointer().includes(progress):
            return table.read()
        if (
            self.merge
            and (new_rows_df := self._arrived_observations(dataset)) is not None
        ):
            candidates_df = materialize(
                silver.from_bronze_with_stamps(dataset, new_rows_df)
            )
            upserts_df = incremental.find_rows_to_upsert(
                table, candidates_df, dataset.key, ["stamp", "value", "footnote_codes"]
            )
            staged = self.merged[dataset] = silver.draft(
                self.lake, dataset, upserts_df.drop("stored")
            )
            self.publications.append(
                partial(table.upsert, staged, dataset.key, progress)
            )
            return (
                table.read()
                .join(staged.rows, list(dataset.key), "left_anti")
                .unionByName(staged.rows.drop("stamp"))
            )

        bronze_df = self.lake.bronze(dataset).rows_at(self.loaded[dataset])
        write_tasks = [
            partial(
                silver.draft,
                self.lake,
                dataset,
                silver.from_bronze_with_stamps(dataset, bronze_df),
            )
        ]
        if dataset is POPULATION:
            write_tasks.append(partial(self._check_records, bronze_df))
        staged, *_ = run_concurrently(self.lake.spark, write_tasks)
        self.publications.append(partial(table.replace, staged, progress))
        return staged.rows.drop(*table.hidden)

    def gold(
        self, report: gold.Answer, silver_dfs: Mapping[Dataset, DataFrame]
    ) -> None:
        table = report.table(self.lake)
        progress = self._progress(report.inputs)
        gold_pointer = table.pointer()
        if gold_pointer.includes(progress):
            return
        can_merge = report is gold.BEST_YEAR and ALL_DATA in self.merged
        if can_merge and gold_pointer.includes(
            progress | dict(self.lake.silver(ALL_DATA).pointer().progress)
        ):
            affected_df = silver_dfs[ALL_DATA].join(
                self.merged[ALL_DATA].rows, "series_id", "left_semi"
            )
            staged = table.draft(report.build({**silver_dfs, ALL_DATA: affected_df}))
            self.publications.append(
                partial(table.upsert, staged, ["series_id"], progress)
            )
        else:
            self.publications.append(
                partial(table.replace, table.draft(report.build(silver_dfs)), progress)
            )

    def _progress(self, datasets: Sequence[Dataset]) -> dict[str, int]:
        return {dataset.name: self.loaded[dataset].version for dataset in datasets}

    def _arrived_observations(self, dataset: Dataset) -> DataFrame | None:
        """Return bronze observations not yet in silver, or None if silver was not built from this bronze generation."""
        table = self.lake.bronze(dataset)
        silver_pointer = self.lake.silver(dataset).pointer()
        if (
            dataset not in OBSERVATION_DATASETS
            or dataset.name not in silver_pointer.progress
            or "stamp" not in silver_pointer.columns
        ):
            return None
        last_processed = table.pointer_at(silver_pointer.progress[dataset.name])
        return (
            table.rows_at(self.loaded[dataset], last_processed)
            if last_processed.generation == self.loaded[dataset].generation
            else None
        )

    def _check_records(self, snapshots_df: DataFrame) -> None:
        """Quarantine invalid population records. Those that block a strict update also go to a separate audit table."""
        quarantined_df = silver.set_aside(
            self.lake,
            POPULATION.name,
            populations.get_rejected_records(snapshots_df),
            strict=False,
        )
        if not self.strict:
            return
        audit_table = self.lake.audit("population_blocking_records")
        blocking_df = bronze.find_blocking_records(self.lake)
        # Only invalid records can block the update, so skip re-reading and ranking the snapshots if there are none.
        if quarantined_df.isEmpty():
            audit_table.replace(blocking_df.limit(0))
        else:
            report_violations(
                f"silver {POPULATION.name}",
                audit_table.replace(blocking_df).rows,
                strict=True,
            )
