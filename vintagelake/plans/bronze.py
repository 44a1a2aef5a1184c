"""Bronze layer: ingest each landed file atomically and exactly once into its dataset's append-only table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vintagelake.datasets import DATASETS, POPULATION, Dataset
from vintagelake.functions.stamps import strip_timestamp_suffix
from vintagelake.operators.combine import union_all
from vintagelake.operators.rules import (
    RuleViolation,
    get_violations_by_file,
    filter_invalid_rows,
    filter_valid_rows,
    report_violations,
)
from vintagelake.operators.upsert import align_to_schema
from vintagelake.plans import intake, populations
from vintagelake.session import cached, run_concurrently
from vintagelake.sources import delimited, snapshots
from vintagelake.sources.delimited import HeaderPolicy
from vintagelake.sources.landing import rewrite_files
from vintagelake.storage.lake import Lake
from vintagelake.storage.scratch import materialize
from vintagelake.storage.table import StagedWrite, Progress, Table
from vintagelake.streaming.runner import process_available_batches

logger = logging.getLogger(__name__)

# Progress marker for a table containing imported rows, which have no raw files.
IMPORTED_PROGRESS = {"history": 0}

LOG_SCHEMA = (
    "dataset string, source_file string, expected string, actual string, drift string, "
    "added_columns array<string>, line_count bigint, bad_lines bigint, broken_rules array<string>"
)

_WAIVED_SCHEMA = (
    "source_file string, record_no int, broken_rules array<string>, "
    "nation string, nation_id string, year int, population bigint"
)

_REPORT_COLUMNS = (
    "dataset",
    "source_file",
    "broken_rules",
    "line_count",
    "bad_lines",
    "expected",
    "actual",
)

_FILE_DESCRIPTION_SQL = """concat(source_file, if(expected <=> actual, '',
    concat(' (expected columns: ', expected, '; actual columns: ', coalesce(actual, 'none'), ')')))"""


def load(
    lake: Lake,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    headers: HeaderPolicy = HeaderPolicy.EXACT,
    strict: bool = False,
    batch_bytes: int | None = None,
    hold: bool = False,
) -> None:
    """Append newly landed files to bronze, running one concurrent stream per dataset.

    A file with an invalid header or line is skipped with a warning and listed by :func:`rejected_files`.
    In strict mode it raises ``RuleViolation`` instead, and the next load retries it. Rows become visible
    only after all streams have caught up, so a failed load publishes nothing.
    With ``hold``, rows stay staged until the caller releases them.
    """
    intake.enqueue_files(lake, lake, datasets, batch_bytes)
    run_concurrently(
        lake.spark,
        (_DatasetLoader(lake, dataset, headers, strict).run for dataset in datasets),
    )
    if not hold:
        run_concurrently(
            lake.spark, (lake.bronze(dataset).release for dataset in datasets)
        )


def read_staged_results(
    lake: Lake, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return the ``broken_rules`` of each file read since the last release. Call after a load with ``hold``."""

    def read_dataset_results(dataset: Dataset) -> DataFrame:
        # Each batch adds one folder to the log and one to the staged rows.
        log = _load_log_table(lake, dataset)
        batch_count = len(lake.bronze(dataset).pointer().held)
        return log.scan(log.pointer().folders[-batch_count:] if batch_count else [])

    return _exclude_quarantined_files(
        lake, union_all(map(read_dataset_results, datasets))
    ).select("dataset", "source_file", "broken_rules")


def read_load_log(lake: Lake, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Return the validation result of every processed file."""
    return union_all(_load_log_table(lake, dataset).read() for dataset in datasets)


def rejected_files(lake: Lake, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Return the rejected files with their rule violations and their expected and actual column names."""
    return (
        read_load_log(lake, datasets)
        .filter("size(broken_rules) > 0")
        .select(*_REPORT_COLUMNS)
    )


def blocking_files(lake: Lake, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Return the unresolved files that failed a strict load, with the same schema as :func:`rejected_files`."""
    blocked_df = _exclude_quarantined_files(
        lake, union_all(_blocked(lake, dataset).read() for dataset in datasets)
    )
    return blocked_df.join(
        read_load_log(lake, datasets), "source_file", "left_anti"
    ).select(*_REPORT_COLUMNS)


def report_rejected_files(table: str, rejected_df: DataFrame, strict: bool) -> None:
    """Warn about rejected files, or raise in strict mode. Header mismatches show expected and actual columns."""
    report_violations(table, rejected_df, strict, _FILE_DESCRIPTION_SQL)


def find_blocking_records(lake: Lake) -> DataFrame:
    """Return the population records that fail a strict update: invalid, current for their key, and not waived.

    Only snapshots not yet processed by silver are checked, since a non-strict update has already quarantined the rest.
    """
    table = lake.bronze(POPULATION)
    processed_pointer = table.pointer_at(
        lake.silver(POPULATION).pointer().progress.get(POPULATION.name, 0)
    )
    pending_df = table.rows_at(table.pointer().released(), processed_pointer)
    return populations.get_uncorrected_records(_read_unwaived_records(lake)).join(
        pending_df, "source_file", "left_semi"
    )


def start_over(lake: Lake, datasets: Sequence[Dataset] = DATASETS) -> None:
    """Reset bronze so the next load rebuilds each table from all retained file versions plus any imported rows."""
    for dataset in datasets:
        table = lake.bronze(dataset)
        log = _load_log_table(lake, dataset)
        pointer = table.pointer()
        if not pointer.includes(IMPORTED_PROGRESS):
            table.start_over()
        elif pointer.restarting:
            table.start_over(pointer.held[:1], IMPORTED_PROGRESS)
        else:
            imported_df = table.read().join(log.read(), "source_file", "left_anti")
            table.start_over([table.draft(imported_df).folder], IMPORTED_PROGRESS)
        log.start_over()
        log.release()


def waive_population_violations(lake: Lake) -> DataFrame:
    """Waive and return the blocking snapshots and all invalid bronze records so strict updates can proceed.

    Superseded invalid records are waived too, or they would block next. Waived data stays excluded from bronze
    or silver and is recorded with its rule violations in the audit table ``population_waived``.
    """
    waived_df = union_all(
        [
            filter_invalid_rows(_read_unwaived_records(lake), populations.RECORD_RULES),
            blocking_files(lake, [POPULATION]),
        ]
    )
    return (
        _waivers_table(lake)
        .append(align_to_schema(waived_df, StructType.fromDDL(_WAIVED_SCHEMA)))
        .rows
    )


def quarantine_files(lake: Lake) -> DataFrame:
    """Quarantine and return the :func:`blocking_files` and any unpublished snapshots with invalid records.

    All later loads skip these files. They remain in the landing zone and are recorded with their rule
    violations in the audit table ``files_set_aside``.
    """
    table = lake.bronze(POPULATION)
    files_df = _exclude_quarantined_files(
        lake, snapshots.landed_files(lake.landed_responses)
    )
    pending_files_df = materialize(
        files_df.join(table.read(), "source_file", "left_anti")
    )
    unpublished_df = snapshots.parse_snapshots(
        intake.read_files(lake, POPULATION, pending_files_df)
    )
    invalid_records_df = filter_invalid_rows(
        populations.explode_records(
            filter_valid_rows(unpublished_df, POPULATION.rules)
        ),
        populations.RECORD_RULES,
    )
    invalid_files_df = get_violations_by_file(invalid_records_df).withColumn(
        "dataset", F.lit(POPULATION.name)
    )
    quarantine_write = _quarantined_files_table(lake).append(
        union_all([blocking_files(lake), invalid_files_df])
    )
    table.filter_held(partial(_exclude_quarantined_files, lake))
    return quarantine_write.rows


def repair_files(lake: Lake, dataset: Dataset) -> DataFrame:
    """Remove invalid lines from the :func:`blocking_files` in place so the failed load can resume.

    Files with a header mismatch need a manual fix and are skipped. Repaired files have no empty lines or CRLF.
    The removed lines are saved to the audit table ``<dataset>_removed_lines`` before the rewrite, then returned.
    """
    audit_table = lake.audit(
        f"{dataset.name}_removed_lines", "source_file string, line string"
    )
    landed_path = F.concat(strip_timestamp_suffix(), F.lit("/"), "source_file")
    repairable_df = blocking_files(lake, [dataset]).filter("expected = actual")
    if repairable_df.isEmpty():
        return audit_table.read().limit(0)
    files_df = intake.read_enqueued_files(lake, dataset).join(
        repairable_df, "source_file", "left_semi"
    )
    with cached(intake.read_files(lake, dataset, files_df)) as chunks_df:
        header_df = chunks_df.filter("block = 0").selectExpr(
            "source_file", "block", "-1 AS id", "header AS line", "0L AS bits"
        )
        data_df = delimited.validate_lines(
            delimited.split_lines(chunks_df).filter("line != ''"), dataset
        )
        # Materialize first so a retried task cannot read files that have already been rewritten.
        lines_df = materialize(
            header_df.unionByName(data_df.select(*header_df.columns))
        )
    audit_write = audit_table.append(
        lines_df.filter("bits != 0").select("source_file", "line")
    )
    rewrite_files(
        lines_df.filter("bits = 0").withColumn("landed_path", landed_path),
        ["block", "id"],
        lake.landed_files,
    )
    return audit_write.rows


def _read_unwaived_records(lake: Lake) -> DataFrame:
    """Return the bronze population records that have not been waived, including staged records."""
    table = lake.bronze(POPULATION)
    records_df = populations.explode_stamped_records(
        table.rows_at(table.pointer().released())
    )
    return records_df.join(
        _waivers_table(lake).read(), ["source_file", "record_no"], "left_anti"
    )


def _exclude_quarantined_files(lake: Lake, rows: DataFrame) -> DataFrame:
    quarantine_table = _quarantined_files_table(lake)
    return (
        rows.join(quarantine_table.read(), "source_file", "left_anti")
        if quarantine_table.exists()
        else rows
    )


def _quarantined_files_table(lake: Lake) -> Table:
    return lake.audit("files_set_aside")


def _load_log_table(lake: Lake, dataset: Dataset) -> Table:
    return lake.audit(f"{dataset.name}_loads", LOG_SCHEMA)


def _waivers_table(lake: Lake) -> Table:
    return lake.audit("population_waived", _WAIVED_SCHEMA)


def _blocked(lake: Lake, dataset: Dataset) -> Table:
    return lake.audit(f"{dataset.name}_blocked", LOG_SCHEMA)


@dataclass(frozen=True)
class _DatasetLoader:
    """Streaming loader for one dataset. Validates each file in a micro-batch, then writes the valid files."""

    lake: Lake
    dataset: Dataset
    headers: HeaderPolicy
    strict: bool

    @property
    def table(self) -> Table:
        return self.lake.bronze(self.dataset)

    @property
    def log(self) -> Table:
        return _load_log_table(self.lake, self.dataset)

    def run(self) -> None:
        self.table.create()
        file_stream = intake.stream_files(self.lake, self.dataset)
        process_available_batches(
            file_stream,
            self.table,
            self._documents if self.dataset is POPULATION else self._lines,
        )

    def _list_blocking_files(
        self, batch: DataFrame, batch_results_df: DataFrame, progress: Progress
    ) -> DataFrame:
        """Record and return the invalid files in this batch and all pending ones, so one repair covers them all."""
        results_df = self._unloaded(batch_results_df)
        enqueued_df = intake.read_enqueued_files(self.lake, self.dataset)
        if intake.has_later_batches(enqueued_df, progress):
            # Force a sort-merge join: file names compress so well that Spark could otherwise auto-broadcast them.
            pending_df = self._unloaded(enqueued_df).join(
                batch.hint("merge"), ["source_file", "path"], "left_anti"
            )
            results_df = union_all([results_df, self._judge(self._read(pending_df))])
        blocking_df = self._offending(
            results_df.withColumn("dataset", F.lit(self.dataset.name))
        )
        return (
            _blocked(self.lake, self.dataset)
            .replace(align_to_schema(blocking_df, StructType.fromDDL(LOG_SCHEMA)))
            .rows
        )

    def _judge(self, contents_df: DataFrame) -> DataFrame:
        if self.dataset is POPULATION:
            return snapshots.validate_snapshots(snapshots.parse_snapshots(contents_df))
        return delimited.validate_files(contents_df, self.dataset, self.headers)

    def _read(self, files_df: DataFrame) -> DataFrame:
        return intake.read_files(
            self.lake, self.dataset, _exclude_quarantined_files(self.lake, files_df)
        )

    def _lines(self, batch: DataFrame, progress: Progress) -> None:
        with cached(self._read(batch)) as chunks_df:
            staged_results = self._draft_verdicts(
                delimited.validate_files(chunks_df, self.dataset, self.headers)
            )
            valid_files_df = staged_results.rows.filter("size(broken_rules) = 0")
            added_columns = (
                self._added_columns(valid_files_df)
                if self.headers is HeaderPolicy.ADDITIVE
                else []
            )
            self._store(
                batch,
                delimited.parse_data_rows(
                    chunks_df, valid_files_df, self.dataset, added_columns
                ),
                staged_results,
                progress,
            )

    def _documents(self, batch: DataFrame, progress: Progress) -> None:
        with cached(snapshots.parse_snapshots(self._read(batch))) as parsed_df:
            staged_results = self._draft_verdicts(
                snapshots.validate_snapshots(parsed_df)
            )
            self._store(
                batch,
                filter_valid_rows(parsed_df, POPULATION.rules),
                staged_results,
                progress,
            )

    def _unloaded(self, rows: DataFrame) -> DataFrame:
        return (
            rows.join(self.log.read(), "source_file", "left_anti")
            if self.log.exists()
            else rows
        )

    def _offending(self, results_df: DataFrame) -> DataFrame:
        rejected_df = results_df.filter("size(broken_rules) > 0")
        if self.dataset is POPULATION:
            return rejected_df.join(
                _waivers_table(self.lake).read(), "source_file", "left_anti"
            )
        return rejected_df

    def _report(self, rejected_df: DataFrame, strict: bool) -> None:
        report_rejected_files(f"bronze {self.dataset.name}", rejected_df, strict)

    def _draft_verdicts(self, results_df: DataFrame) -> StagedWrite:
        return self.log.draft(
            results_df.withColumn("dataset", F.lit(self.dataset.name))
        )

    def _store(
        self,
        batch: DataFrame,
        rows: DataFrame,
        staged_results: StagedWrite,
        progress: Progress,
    ) -> None:
        """Write a batch and its validation results. Violations are reported first to avoid writing a failed batch."""
        try:
            self._report(self._offending(staged_results.rows), self.strict)
        except RuleViolation:
            self._report(
                self._list_blocking_files(batch, staged_results.rows, progress),
                strict=True,
            )
            raise
        staged_data = self.table.draft(rows)
        self.log.append(staged_results, progress)
        self.table.append(staged_data, progress, hold=True)

    def _added_columns(self, valid_files_df: DataFrame) -> list[str]:
        """Log and return the added column names. Collecting is safe, as the table schema will hold them anyway."""
        counts_df = (
            valid_files_df.select(F.explode("added_columns").alias("name"))
            .groupBy("name")
            .count()
        )
        column_counts = sorted(counts_df.collect())
        for name, file_count in column_counts:
            logger.warning(
                "schema drift in %s: column %r was added by %d files",
                self.dataset.name,
                name,
                file_count,
            )
        return [name for name, _ in column_counts]
