"""Silver layer: cleaned, typed tables with one row per key."""

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, Observation

from vintagelake.datasets import OBSERVATION_DATASETS, POPULATION, Dataset
from vintagelake.functions.stamps import with_version_timestamp
from vintagelake.operators.latest import clean_and_deduplicate
from vintagelake.operators.rules import (
    observe_row_counts,
    enforce_rules,
    filter_invalid_rows,
    passes_rules,
    not_null_rules,
    filter_valid_rows,
    report_violations,
)
from vintagelake.plans import lookups, observations, populations
from vintagelake.session import run_concurrently
from vintagelake.storage.lake import Lake
from vintagelake.storage.scratch import materialize
from vintagelake.storage.table import StagedWrite


def from_bronze(dataset: Dataset, bronze_df: DataFrame) -> DataFrame:
    """Build a dataset's silver rows from bronze rows that have already been validated."""
    if dataset is POPULATION:
        return populations.get_current_records(bronze_df)
    if dataset in OBSERVATION_DATASETS:
        return observations.get_current_values(
            observations.cast_columns(bronze_df), "footnote_codes"
        )
    return clean_and_deduplicate(bronze_df, dataset.cleaned, dataset.key)


def from_bronze_with_stamps(dataset: Dataset, bronze_df: DataFrame) -> DataFrame:
    """Like :func:`from_bronze`, but keep ``stamp`` on observations for comparison with later releases."""
    if dataset in OBSERVATION_DATASETS:
        return observations.get_latest_per_key(
            with_version_timestamp(observations.cast_columns(bronze_df)),
            "footnote_codes",
        )
    return from_bronze(dataset, bronze_df)


def from_delivered(dataset: Dataset, delivered: DataFrame) -> DataFrame:
    """Build a dataset's silver rows from unvalidated source rows, filtering out invalid rows first."""
    return from_bronze(dataset, filter_valid_rows(delivered, dataset.rules))


def draft(lake: Lake, dataset: Dataset, rows: DataFrame) -> StagedWrite:
    """Stage silver rows without publishing them. A null key indicates a parsing bug and fails the write."""
    rules = (
        populations.RECORD_RULES
        if dataset is POPULATION
        else not_null_rules(*dataset.key)
    )
    return lake.silver(dataset).draft(enforce_rules(rows, rules))


def set_aside(lake: Lake, name: str, rejected: DataFrame, strict: bool) -> DataFrame:
    """Write rejected rows to the ``<name>_quarantine`` audit table and return them. In strict mode, raise if any exist."""
    quarantine_write = lake.audit(f"{name}_quarantine").replace(rejected)
    if strict:
        report_violations(f"silver {name}", quarantine_write.rows, strict)
    return quarantine_write.rows


def publish(
    lake: Lake,
    dataset: Dataset,
    delivered: DataFrame,
    *,
    strict: bool = False,
    counter: Observation | None = None,
) -> DataFrame:
    """Overwrite a silver table from unvalidated rows, quarantining invalid ones, and return its contents.

    In strict mode, any invalid row raises ``RuleViolation`` and leaves the existing table unchanged.
    For delimited datasets, ``counter`` collects ``input_rows`` and ``valid_rows`` without an extra scan.
    """
    with _split_valid_and_rejected(dataset, delivered, counter) as (
        silver_df,
        rejected,
    ):
        return _publish_tables(
            lake, dataset.name, {dataset: silver_df}, rejected, strict
        )[dataset]


def publish_lookups(
    lake: Lake, delivered: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Like :func:`publish` for a combined lookup table: overwrite all seven tables and return the combined rows."""
    combined_df = materialize(lookups.get_current_lookups(delivered))
    lookup_dfs = {
        lookup: df.select(*lookup.columns)
        for lookup, df in lookups.split(combined_df).items()
    }
    _publish_tables(
        lake,
        "lookups",
        lookup_dfs,
        filter_invalid_rows(delivered, lookups.COMBINED_RULES),
        strict,
    )
    return combined_df


def _split_valid_and_rejected(
    dataset: Dataset, delivered: DataFrame, counter: Observation | None
) -> AbstractContextManager[tuple[DataFrame, DataFrame]]:
    """Split the input into silver and rejected rows. Observations use a single scan because of their volume."""
    if dataset in OBSERVATION_DATASETS:
        return observations.current_and_rejected(delivered, counter)
    if dataset is POPULATION:
        rejected = populations.get_rejected_records(delivered)
    else:
        rejected = filter_invalid_rows(
            observe_row_counts(delivered, counter, passes_rules(dataset.rules)),
            dataset.rules,
        )
    return nullcontext((from_delivered(dataset, delivered), rejected))


def _publish_tables(
    lake: Lake,
    name: str,
    silver_dfs: Mapping[Dataset, DataFrame],
    rejected: DataFrame,
    strict: bool,
) -> dict[Dataset, DataFrame]:
    write_tasks = [
        partial(draft, lake, dataset, df) for dataset, df in silver_dfs.items()
    ]
    *staged_writes, _ = run_concurrently(
        lake.spark, [*write_tasks, partial(set_aside, lake, name, rejected, strict)]
    )
    return {
        dataset: staged.table.replace(staged).rows
        for dataset, staged in zip(silver_dfs, staged_writes)
    }
