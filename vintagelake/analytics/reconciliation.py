"""Reconcile row counts between the bronze and silver layers."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from vintagelake.datasets import POPULATION, Dataset
from vintagelake.functions.evaluation import evaluate_once
from vintagelake.functions.stamps import with_version_timestamp
from vintagelake.functions.text import quoted
from vintagelake.operators.combine import union_all
from vintagelake.operators.rules import passes_rules
from vintagelake.plans import catalog, lookups, populations
from vintagelake.storage.lake import Lake

logger = logging.getLogger(__name__)

ROW_OUTCOME_COLUMNS = (
    "invalid_rows",
    "superseded_rows",
    "repeated_rows",
    "conflicting_rows",
    "published_rows",
)


def reconcile(lake: Lake, outcome_dfs: Iterable[DataFrame]) -> DataFrame:
    """Join ``outcome_dfs`` with the row count of each stored silver table and save the result as an audit table.

    Logs a warning for each table whose :data:`ROW_OUTCOME_COLUMNS` do not sum to ``input_rows``.
    """
    silver_counts_df = catalog.count_rows(lake, ["silver"]).selectExpr(
        "table_name", "row_count AS published_rows"
    )
    reconciliation_df = silver_counts_df.join(
        union_all(outcome_dfs), "table_name", "left"
    ).fillna(0)
    audit_df = (
        lake.audit("silver_reconciliation")
        .replace(
            reconciliation_df.select("table_name", "input_rows", *ROW_OUTCOME_COLUMNS)
        )
        .rows
    )
    totals_df = audit_df.selectExpr(
        "table_name", "input_rows", f"{' + '.join(ROW_OUTCOME_COLUMNS)} AS accounted"
    )
    for mismatch in totals_df.filter("input_rows != accounted").collect():
        logger.warning(
            "silver %s does not add up: %d rows were delivered, %d are accounted for",
            *mismatch,
        )
    return audit_df


def count_row_outcomes(
    dataset: Dataset, bronze_df: DataFrame, observed_metrics: Observation | None = None
) -> DataFrame:
    """Count a dataset's unvalidated rows (or snapshot records) and those excluded from silver, by reason.

    An excluded row is invalid, superseded by a newer version of its key, or tied with the published row
    on timestamp, in which case it is either a duplicate or a conflict. Pass the ``observed_metrics``
    collected while publishing these rows to scan the input once instead of twice.
    """
    table_name = F.lit(dataset.name)
    if dataset is not POPULATION:
        return _count_outcomes(
            with_version_timestamp(bronze_df),
            table_name,
            passes_rules(dataset.rules),
            dataset.cleaned,
            dataset.key,
            observed_metrics,
        )
    records_df = populations.explode_stamped_records(
        bronze_df.withColumn("sound", passes_rules(dataset.rules)), "sound"
    )
    passthrough_exprs = {
        column: column for column in (*dataset.key, "population", "nation")
    }
    return _count_outcomes(
        records_df,
        table_name,
        F.col("sound") & passes_rules(populations.RECORD_RULES),
        passthrough_exprs,
        dataset.key,
    )


def count_lookup_row_outcomes(bronze_df: DataFrame) -> DataFrame:
    """Like :func:`count_row_outcomes`, for each kind in a combined lookup table. Unknown kinds are ignored."""
    known_kinds_df = with_version_timestamp(
        bronze_df.filter(lookups.COMBINED_RULES["known_kind"])
    )
    return _count_outcomes(
        known_kinds_df,
        F.col("kind"),
        passes_rules(lookups.COMBINED_RULES),
        lookups.COMBINED_CLEANING_EXPRS,
        ["kind", "code"],
    )


def _count_outcomes(
    timestamped_df: DataFrame,
    table_name: Column,
    is_valid: Column,
    cleaning_exprs: Mapping[str, str],
    key_columns: Sequence[str],
    observed_metrics: Observation | None = None,
) -> DataFrame:
    """Count row outcomes per table, comparing only each key's latest rows; older valid rows are superseded.

    Spark prunes each task's rows to the latest timestamp per key before the shuffle, so frequently republished keys
    do not cause skew, and no further shuffle by key follows. Ties are broken by the ``cleaning_exprs`` columns in order.
    """
    flagged_df = timestamped_df.withColumn(
        "_valid", evaluate_once(is_valid)
    ).withColumn("table_name", table_name)
    if observed_metrics is None:
        count_exprs = [
            F.expr("count(*) AS input_rows"),
            F.expr("count_if(_valid) AS valid_rows"),
        ]
        totals_df = flagged_df.groupBy("table_name").agg(*count_exprs)
    else:
        count_exprs = [
            F.lit(count).cast("bigint").alias(column)
            for column, count in observed_metrics.get.items()
        ]
        totals_df = timestamped_df.sparkSession.range(1, numPartitions=1).select(
            table_name.alias("table_name"), *count_exprs
        )
    select_exprs = (
        f"{expr} AS {quoted(column)}" for column, expr in cleaning_exprs.items()
    )
    tiebreak_sql = ", ".join(
        [
            *(quoted(column) for column in cleaning_exprs if column not in key_columns),
            "_copies",
        ]
    )
    latest_counts_df = (
        flagged_df.filter("_valid")
        .selectExpr("table_name", "stamp", *select_exprs)
        .withColumn(
            "_age",
            F.rank().over(Window.partitionBy(*key_columns).orderBy(F.desc("stamp"))),
        )
        .filter("_age = 1")
        .groupBy("table_name", *map(quoted, cleaning_exprs))
        .agg(F.expr("count(*) AS _copies"))
        .groupBy("table_name", *key_columns)
        .agg(
            F.expr("sum(_copies) AS _size"),
            F.expr(f"max(struct({tiebreak_sql}))._copies AS _winners"),
        )
        .groupBy("table_name")
        .agg(
            F.expr("count(*) AS keys"),
            F.expr("sum(_size) AS newest"),
            F.expr("sum(_winners) AS winners"),
        )
    )
    return totals_df.join(latest_counts_df, "table_name", "left").selectExpr(
        "table_name",
        "input_rows",
        "input_rows - valid_rows AS invalid_rows",
        "valid_rows - newest AS superseded_rows",
        "winners - keys AS repeated_rows",
        "newest - winners AS conflicting_rows",
    )
