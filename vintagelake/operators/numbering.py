"""Assign global row numbers without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.storage.scratch import materialize


def with_row_number(df: DataFrame, order_cols: Sequence[str], name: str) -> DataFrame:
    """Prepend a consecutive, 1-based row number column, ordered by ``order_cols`` ascending with nulls first.

    Rows are range-partitioned, with ties also split across partitions, then materialized so that
    executor loss cannot change the numbering. Only one summary row per partition is collected.
    Ties are broken by position, so ``df`` must come from a stored table that reads identically on retry.
    """
    sorted_df = materialize(
        df.withColumn("_spread", F.monotonically_increasing_id())
        .orderBy(*order_cols, "_spread")
        .select(
            *df.columns,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.count("*"), F.min("_id")).collect()
    )
    starts = accumulate((row_count for _, row_count, _ in partition_stats), initial=1)
    offsets = {
        partition_id: start - first_id
        for (partition_id, _, first_id), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.select(
        F.expr(f"_id + array({offsets_sql})[_part]").alias(name), *df.columns
    )
