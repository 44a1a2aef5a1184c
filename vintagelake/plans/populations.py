"""Flatten, validate and deduplicate nested population snapshots to one record per nation and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.datasets import POPULATION
from vintagelake.functions.evaluation import evaluate_once
from vintagelake.functions.stamps import with_version_timestamp, strip_json_suffix
from vintagelake.functions.text import as_integer, truncate_to_bigint
from vintagelake.operators.combine import union_all
from vintagelake.operators.latest import deduplicate_by_key
from vintagelake.operators.rules import (
    filter_invalid_rows,
    not_null_rules,
    filter_valid_rows,
)

RECORD_RULES = {
    **not_null_rules(*POPULATION.key),
    "population_positive": "population > 0",
}

_TYPED_RECORD = f"""struct(
    trim(record['Nation']) AS nation,
    trim(record['Nation ID']) AS nation_id,
    {as_integer("record['Year']")} AS year,
    {truncate_to_bigint("record['Population']")} AS population)"""


def explode_records(snapshots_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``data`` into typed rows with a 1-based ``record_no``, without validating them."""
    exploded_df = snapshots_df.select(
        "source_file", *extra_columns, F.posexplode("data").alias("index", "record")
    )
    parsed_df = exploded_df.withColumn("typed", evaluate_once(F.expr(_TYPED_RECORD)))
    return parsed_df.selectExpr(
        "source_file", "index + 1 AS record_no", "typed.*", *extra_columns
    )


def explode_stamped_records(snapshots_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Like :func:`explode_records`, but include the snapshot timestamp as ``stamp``."""
    return explode_records(
        with_version_timestamp(snapshots_df, strip_json_suffix()),
        "stamp",
        *extra_columns,
    )


def get_valid_records(snapshots_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid records from valid snapshots, each with its snapshot's ``stamp``."""
    valid_df = filter_valid_rows(
        explode_stamped_records(filter_valid_rows(snapshots_df, POPULATION.rules)),
        RECORD_RULES,
    )
    return valid_df.select(
        *POPULATION.key, "nation", "population", "stamp", *extra_columns
    )


def get_latest_records(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest valid record per nation and year, breaking ties by greatest population, then name."""
    return deduplicate_by_key(
        get_valid_records(snapshots_df),
        POPULATION.key,
        ["stamp", "population", "nation"],
    )


def get_current_records(snapshots_df: DataFrame) -> DataFrame:
    """Return the rows of the silver population table."""
    return get_latest_records(snapshots_df).select(
        "nation", "nation_id", "population", "year"
    )


def get_uncorrected_records(timestamped_df: DataFrame) -> DataFrame:
    """Return invalid :func:`explode_stamped_records` rows that rank highest per key by ``stamp``, then population.

    Null keys are treated as equal. A later record cannot correct a null key, since it would violate the same rule.
    """
    return filter_invalid_rows(
        deduplicate_by_key(timestamped_df, POPULATION.key, ["stamp", "population"]),
        RECORD_RULES,
    ).drop("stamp")


def get_rejected_records(snapshots_df: DataFrame) -> DataFrame:
    """Return invalid records and snapshots with their ``broken_rules``; ``record_no`` is null for a snapshot."""
    return union_all(
        [
            filter_invalid_rows(
                explode_records(filter_valid_rows(snapshots_df, POPULATION.rules)),
                RECORD_RULES,
            ),
            filter_invalid_rows(snapshots_df, POPULATION.rules).select(
                "source_file", "broken_rules"
            ),
        ]
    )
