"""Transformations for the seven lookup tables that map codes to labels.

Lookups have two layouts: seven separate tables with table-specific column names, as stored in bronze and
silver, and one combined table with ``kind``, ``code``, ``label``, ``abbr`` and the hierarchy columns.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from vintagelake.datasets import (
    CODE_PATTERNS,
    LABEL_COLUMNS,
    LOOKUP_DATASETS,
    NO_RESCUED_DATA,
    HIERARCHY_COLUMNS,
    HIERARCHY_CASTS,
    Dataset,
)
from vintagelake.functions.codes import SERIES_ID_LAYOUT, decode_series_id
from vintagelake.functions.text import to_sql_literals, matches
from vintagelake.operators.combine import union_all
from vintagelake.operators.latest import clean_and_deduplicate
from vintagelake.operators.rules import filter_valid_rows

COMBINED_COLUMNS = ("kind", "code", "label", "abbr", *HIERARCHY_COLUMNS)
COMBINED_CLEANING_EXPRS = {
    column: HIERARCHY_CASTS.get(column, f"trim({column})")
    for column in COMBINED_COLUMNS
}

COMBINED_RULES = {
    **NO_RESCUED_DATA,
    "known_kind": f"kind IN ({to_sql_literals(CODE_PATTERNS)})",
    **{
        f"{kind}_code_format": f"kind != '{kind}' OR {matches('code', pattern)}"
        for kind, pattern in CODE_PATTERNS.items()
    },
}


def get_current_lookups(delivered: DataFrame) -> DataFrame:
    """Clean a combined lookup table and return the latest valid row for each kind and code."""
    return clean_and_deduplicate(
        filter_valid_rows(delivered, COMBINED_RULES),
        COMBINED_CLEANING_EXPRS,
        ["kind", "code"],
    )


def split(combined_df: DataFrame, *extra_columns: str) -> dict[Dataset, DataFrame]:
    """Split a combined table into the seven lookup tables, restoring their table-specific column names.

    Columns absent from a lookup's source file come last. They are usually null, but are kept to avoid data loss.
    """

    def extract_lookup(lookup: Dataset) -> DataFrame:
        combined_names = {
            lookup_column: column
            for column, lookup_column in _get_column_mapping(lookup).items()
        }
        ordered_columns = dict.fromkeys([*lookup.columns, *combined_names])
        lookup_df = combined_df.filter(f"kind = '{lookup.name}'")
        return lookup_df.selectExpr(
            *(f"{combined_names[name]} AS {name}" for name in ordered_columns),
            *extra_columns,
        )

    return {lookup: extract_lookup(lookup) for lookup in LOOKUP_DATASETS}


def combine_lookups(
    lookup_dfs: Mapping[Dataset, DataFrame], *extra_columns: str
) -> DataFrame:
    """Union lookup tables into the combined layout, filling missing columns with null. Inverse of :func:`split`."""

    def to_combined_schema(lookup: Dataset, df: DataFrame) -> DataFrame:
        column_pairs = _get_column_mapping(lookup).items()
        exprs = (
            f"{source if source in df.columns else 'string(NULL)'} AS {target}"
            for target, source in column_pairs
        )
        return df.selectExpr(f"'{lookup.name}' AS kind", *exprs, *extra_columns)

    return union_all(
        to_combined_schema(lookup, df) for lookup, df in lookup_dfs.items()
    )


def with_label(
    df: DataFrame, lookups_df: DataFrame, kind: str, code_column: str
) -> DataFrame:
    """Add the label for ``code_column`` from the current combined ``lookups_df``; null for unmatched codes.

    Every kind joins to the same relation, so Spark computes it once. There is no broadcast hint because
    label length is unbounded, even though the number of codes is bounded. Spark broadcasts the relation
    if it is under the session's threshold, and otherwise uses a shuffle join that splits skewed keys.
    """
    labels_df = lookups_df.selectExpr(
        "concat_ws(' ', kind, code) AS _code", f"label AS {LABEL_COLUMNS[kind]}"
    )
    keyed_df = df.selectExpr("*", f"concat('{kind} ', {code_column}) AS _code")
    return keyed_df.join(labels_df, "_code", "left").drop("_code")


def with_series_labels(df: DataFrame, lookups_df: DataFrame, *kinds: str) -> DataFrame:
    """Decode ``series_id`` and add the codes and labels of the given kinds (default: all five)."""
    labelled_df = df.withColumns(decode_series_id(*kinds))
    for kind in kinds or SERIES_ID_LAYOUT:
        labelled_df = with_label(
            labelled_df, lookups_df, kind, SERIES_ID_LAYOUT[kind].column
        )
    return labelled_df


def _get_column_mapping(lookup: Dataset) -> dict[str, str]:
    """Map each combined column except ``kind`` to its name in the given lookup table."""
    renamed = {
        "code": f"{lookup.name}_code",
        "label": LABEL_COLUMNS[lookup.name],
        "abbr": f"{lookup.name}_abbr",
    }
    return renamed | {column: column for column in HIERARCHY_COLUMNS}
