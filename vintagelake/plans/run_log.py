"""Audit log of task outcomes for each run of the daily job."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import functions as F

from vintagelake.plans import gold
from vintagelake.storage.lake import Lake
from vintagelake.storage.table import Table

logger = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "task string, status string, new_files bigint, failures bigint, error string"
)


@dataclass
class TaskOutcome:
    """Status and metrics for one task. The status stays skipped unless the task runs inside this context manager."""

    task: str
    status: str = "skipped"
    new_files: int = 0
    failures: int = 0
    error: str | None = None

    def __enter__(self) -> None:
        self.status = "succeeded"

    def __exit__(self, kind, error, traceback) -> None:
        if kind:
            self.status, self.error = "failed", str(error)
            logger.warning("task %s failed: %s", self.task, error)


def task_runs_table(lake: Lake) -> Table:
    """Return the audit table with one row per run and task. ``gold_rows`` is the best-year row count after the run."""
    return lake.audit(
        "task_runs",
        f"run_no int, {_OUTCOME_SCHEMA}, gold_rows bigint, finished_at timestamp",
    )


@contextmanager
def logged_run(lake: Lake, *tasks: str) -> Iterator[list[TaskOutcome]]:
    """Yield a :class:`TaskOutcome` per task and append them to :func:`task_runs_table`, even if the run fails."""
    outcomes = [TaskOutcome(task) for task in tasks]
    try:
        yield outcomes
    finally:
        log_table = task_runs_table(lake)
        best_year_table = gold.BEST_YEAR.table(lake)
        outcomes_df = lake.spark.createDataFrame(
            pa.Table.from_pylist(list(map(asdict, outcomes))), _OUTCOME_SCHEMA
        )
        run_columns = {
            "run_no": F.lit(log_table.pointer().version + 1),
            "gold_rows": F.lit(
                best_year_table.read().count() if best_year_table.exists() else 0
            ).cast("bigint"),
            "finished_at": F.current_timestamp(),
        }
        log_table.append(outcomes_df.withColumns(run_columns).coalesce(1))
