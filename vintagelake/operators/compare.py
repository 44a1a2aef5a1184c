"""Compare two tables row by row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def compare_rows(
    left_df: DataFrame, right_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return a one-row summary of ``left_rows``, ``right_rows`` and ``differing_rows`` (unmatched on either side).

    The comparison is null-safe and counts duplicates. Identical rows are matched first. The rest are grouped
    by their non-double columns and match only if all values in each double column are within the relative
    ``tolerance``, so differences may be overcounted but never missed. Both steps use aggregations, not joins.
    """
    double_cols = [
        field.name for field in left_df.schema if isinstance(field.dataType, DoubleType)
    ]
    exact_cols = [column for column in left_df.columns if column not in double_cols]
    row_counts_df = (
        left_df.withColumn("_is_left", F.lit(True))
        .unionByName(right_df.withColumn("_is_left", F.lit(False)))
        .groupBy(*left_df.columns)
        .agg(
            F.expr("count_if(_is_left) AS _left"),
            F.expr("count_if(NOT _is_left) AS _right"),
        )
    )
    within_tolerance = F.lit(True)
    for column in double_cols:
        within_tolerance &= _unmatched_within_tolerance(column, tolerance)
    group_counts_df = row_counts_df.groupBy(*exact_cols).agg(
        F.expr("sum(_left) AS left_rows"),
        F.expr("sum(_right) AS right_rows"),
        F.when(within_tolerance, F.expr("abs(sum(_left - _right))"))
        .otherwise(F.expr("sum(abs(_left - _right))"))
        .alias("differing_rows"),
    )
    metrics = ("left_rows", "right_rows", "differing_rows")
    return group_counts_df.selectExpr(
        *(f"coalesce(sum({metric}), 0) AS {metric}" for metric in metrics)
    )


def _unmatched_within_tolerance(column: str, tolerance: float) -> Column:
    unmatched = F.when(
        F.col("_left") != F.col("_right"), F.struct(F.col(column).alias("value"))
    )
    low = F.min(unmatched)["value"]
    high = F.max(unmatched)["value"]
    return low.eqNullSafe(high) | (
        high - low <= tolerance * F.least(F.abs(low), F.abs(high))
    )
