"""Deduplicate rows by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.stamps import with_version_timestamp
from vintagelake.functions.text import quoted


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_cols`` values for each key, ranking nulls lowest.

    The remaining columns break ties from left to right, so the result never depends on row order.
    Uses an aggregation, so each task shuffles at most one row per key, even for skewed keys.
    """
    rank_cols = [
        *order_cols,
        *(column for column in df.columns if column not in (*key_cols, *order_cols)),
    ]
    latest_df = df.groupBy(*key_cols).agg(
        F.expr(f"max(struct({', '.join(map(quoted, rank_cols))})) AS _best")
    )
    return latest_df.selectExpr(
        *(
            ("" if column in key_cols else "_best.") + quoted(column)
            for column in df.columns
        )
    )


def clean_and_deduplicate(
    df: DataFrame, column_exprs: Mapping[str, str], key_cols: Sequence[str]
) -> DataFrame:
    """Select the SQL ``column_exprs`` and keep the row from the latest ``source_file`` for each key."""
    exprs = (f"{expr} AS {quoted(column)}" for column, expr in column_exprs.items())
    return deduplicate_by_key(
        with_version_timestamp(df).selectExpr(*exprs, "stamp"), key_cols, ["stamp"]
    ).drop("stamp")
