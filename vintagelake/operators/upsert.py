"""Key-based upserts for Parquet tables, which do not support ``MERGE``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vintagelake.functions.text import quoted
from vintagelake.operators.combine import union_all


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    return df.selectExpr(*build_cast_exprs(schema, df.columns))


def build_cast_exprs(
    schema: StructType, existing_cols: Sequence[str] = ()
) -> list[str]:
    """Build a SQL cast for each field in ``schema``, using null for fields not in ``existing_cols``."""
    return [
        f"CAST({quoted(field.name) if field.name in existing_cols else 'NULL'} AS {field.dataType.simpleString()})"
        f" AS {quoted(field.name)}"
        for field in schema
    ]


def upsert(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    when_matched: str = "offered",
) -> DataFrame:
    """Merge ``source`` into ``target`` and add each row's ``merge_action``: updated, inserted or kept.

    Each side must have at most one row per key. ``when_matched`` is a SQL expression over the ``stored`` (target)
    and ``offered`` (source) structs of non-key columns. By default the source overwrites them all, even with nulls.
    """
    struct_sql = f"struct({', '.join(quoted(column) for column in target.columns if column not in key_cols)})"
    existing_df = target.selectExpr(*key_cols, f"{struct_sql} AS stored")
    incoming_df = align_to_schema(source, target.schema).selectExpr(
        *key_cols, f"{struct_sql} AS offered"
    )
    return (
        union_all([existing_df, incoming_df])
        .groupBy(*key_cols)
        .agg(
            F.expr("first(stored, true) AS stored"),
            F.expr("first(offered, true) AS offered"),
        )
        .selectExpr(
            "*",
            """CASE WHEN stored IS NULL THEN 'inserted' WHEN offered IS NULL THEN 'kept'
                    ELSE 'updated' END AS merge_action""",
        )
        .selectExpr(
            "*",
            f"if(merge_action = 'updated', {when_matched}, coalesce(stored, offered)) AS merged",
        )
        .selectExpr(
            *(
                col if col in key_cols else f"merged.{quoted(col)}"
                for col in target.columns
            ),
            "merge_action",
        )
    )
