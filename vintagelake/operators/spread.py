"""Repartition DataFrames based on row count."""

import math

from pyspark.sql import DataFrame

from vintagelake.session import get_parallelism

ROWS_PER_TASK = 200_000


def repartition_by_key(
    df: DataFrame, *key: str, expected_rows: int | None = None
) -> DataFrame:
    """Repartition by ``key``, targeting about :data:`ROWS_PER_TASK` rows per partition.

    Without ``expected_rows`` this triggers a count, so materialize ``df`` first.
    Adaptive query execution sizes partitions by compressed bytes, a poor estimate of these rows' memory use.
    """
    row_count = expected_rows or df.count()
    n_partitions = max(
        get_parallelism(df.sparkSession), math.ceil(row_count / ROWS_PER_TASK)
    )
    return df.repartition(n_partitions, *key)
