"""Violation counts for each dataset's data quality rules, used as alerting metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.datasets import POPULATION, Dataset
from vintagelake.operators.combine import union_all
from vintagelake.operators.rules import count_violations, filter_valid_rows
from vintagelake.plans import populations


def count_violations_by_dataset(bronze_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count violations per ``dataset`` and ``rule``, including zeros. A row counts toward every rule it violates."""
    return union_all(
        count_violations(df, dataset.rules).select(
            F.lit(dataset.name).alias("dataset"), "*"
        )
        for dataset, df in bronze_dfs.items()
    )


def count_population_violations(snapshots_df: DataFrame) -> DataFrame:
    """Count violations per rule at snapshot and record ``level``. Only records in valid snapshots are checked."""
    counts_by_level = {
        "snapshot": count_violations(snapshots_df, POPULATION.rules),
        "record": count_violations(
            populations.explode_records(
                filter_valid_rows(snapshots_df, POPULATION.rules)
            ),
            populations.RECORD_RULES,
        ),
    }
    return union_all(
        counts_df.selectExpr(
            f"'{level}' AS level", "rule", "checked_rows AS checked", "violations"
        )
        for level, counts_df in counts_by_level.items()
    )
