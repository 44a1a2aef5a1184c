"""Revision and deletion analytics over the retained file versions.

Unless noted, these functions use only the valid rows of timestamped versions. Duplicate keys within a
version resolve to the maximum value.
"""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.codes import explode_codes
from vintagelake.functions.stamps import (
    with_version_timestamp,
    strip_json_suffix,
    strip_timestamp_suffix,
)
from vintagelake.operators.combine import union_all
from vintagelake.operators.rules import filter_valid_rows
from vintagelake.operators.spread import repartition_by_key
from vintagelake.operators.timeline import Timeline
from vintagelake.plans import lookups, observations, versions
from vintagelake.plans.observations import DECIMALS, KEY, PERIOD_COLUMNS
from vintagelake.storage.scratch import materialize

# A series-year with more versions than this is a hot key, and its history is split into time blocks.
HOT_KEY_VERSION_THRESHOLD = 100_000

_SERIES_YEAR_KEY = ["series_id", "year"]
_VALUE_COLUMNS = tuple(PERIOD_COLUMNS.values())


def get_observations_as_of(bronze_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest observation per key released before ``as_of``, regardless of ingestion time."""
    return observations.get_latest_per_key(
        with_version_timestamp(observations.releases(bronze_df)).filter(
            F.col("stamp") < as_of
        )
    )


def build_value_history(
    bronze_df: DataFrame, crowded_versions: int = HOT_KEY_VERSION_THRESHOLD
) -> DataFrame:
    """Build each observation's SCD Type 2 history: revision number, ``valid_from`` and ``valid_to`` (null if current).

    Most keys have few versions and use one window partition each. Hot keys (series-years with more than
    ``crowded_versions`` versions) are distributed across tasks to avoid skew.
    """
    versions_df = versions.contents(bronze_df).filter("stamp IS NOT NULL")
    hot_keys_df = (
        versions_df.groupBy(*_SERIES_YEAR_KEY)
        .count()
        .filter(f"count > {crowded_versions}")
    )
    if hot_keys_df.isEmpty():
        return _build_validity_intervals(
            repartition_by_key(versions_df, *_SERIES_YEAR_KEY), Timeline(KEY, ["stamp"])
        )
    regular_history_df = _build_validity_intervals(
        repartition_by_key(
            materialize(versions_df.join(hot_keys_df, _SERIES_YEAR_KEY, "left_anti")),
            *_SERIES_YEAR_KEY,
        ),
        Timeline(KEY, ["stamp"]),
    )
    return regular_history_df.unionByName(
        _build_validity_intervals(
            versions_df.join(hot_keys_df, _SERIES_YEAR_KEY, "left_semi"),
            Timeline.by_time(KEY, "stamp"),
        )
    )


def summarize_revisions(bronze_df: DataFrame) -> DataFrame:
    """Summarize, per series, how many keys changed between their first and latest release, and by how much."""
    abs_revision_sql = f"if(first.stamp < last.stamp, abs(round(last.value + first.negated, {DECIMALS})), NULL)"
    return (
        with_version_timestamp(observations.releases(bronze_df))
        .filter("stamp IS NOT NULL")
        .groupBy(*KEY)
        .agg(
            F.expr("min(struct(stamp, -value AS negated)) AS first"),
            F.expr("max(struct(stamp, value)) AS last"),
        )
        .selectExpr("series_id", f"{abs_revision_sql} AS size")
        .groupBy("series_id")
        .agg(
            F.count("*").alias("key_count"),
            F.count("size").alias("compared"),
            F.expr("count_if(size != 0) AS revised"),
            F.avg("size").alias("mean_abs_revision"),
            F.max("size").alias("max_abs_revision"),
        )
    )


def version_diff(bronze_df: DataFrame) -> DataFrame:
    """Count the keys added, removed, changed and unchanged in each file version relative to the previous one.

    Consecutive versions are joined per series-year, so no single task processes a file's entire history.
    """
    versions_df = versions.with_next_stamp(versions.contents(bronze_df))
    values_sql = f"struct({', '.join(_VALUE_COLUMNS)})"
    current_df = versions_df.filter("stamp IS NOT NULL").selectExpr(
        "stamp", *_SERIES_YEAR_KEY, "file_name", f"{values_sql} AS own"
    )
    previous_df = versions_df.filter("next_stamp IS NOT NULL").selectExpr(
        "next_stamp AS stamp",
        *_SERIES_YEAR_KEY,
        "file_name",
        f"{values_sql} AS earlier",
        "stamp AS previous_stamp",
    )
    value_pairs_sql = ", ".join(
        f"own.{column}, earlier.{column}" for column in _VALUE_COLUMNS
    )
    return (
        current_df.join(previous_df, ["stamp", *_SERIES_YEAR_KEY, "file_name"], "full")
        .selectExpr(
            "*", f"stack({len(_VALUE_COLUMNS)}, {value_pairs_sql}) AS (new, old)"
        )
        .groupBy("file_name", "stamp")
        .agg(
            F.expr("max(previous_stamp) AS previous_stamp"),
            F.expr("count_if(new IS NOT NULL AND old IS NULL) AS added"),
            F.expr("count_if(new IS NULL AND old IS NOT NULL) AS removed"),
            F.expr("count_if(new != old) AS changed"),
            F.expr("count_if(new = old) AS unchanged"),
        )
    )


def find_deleted_observations(bronze_df: DataFrame) -> DataFrame:
    """Return keys that are no longer in a file's latest version, with their last value and deletion time."""
    return (
        _get_latest_per_key_and_file(bronze_df)
        .filter("next_stamp IS NOT NULL")
        .selectExpr(
            "file_name",
            *KEY,
            "value AS last_value",
            "stamp AS last_seen",
            "next_stamp AS removed_at",
        )
    )


def standing_observations(bronze_df: DataFrame) -> DataFrame:
    """Return the current observations, excluding those deleted from every file that contained them.

    Keys that appear only in versions without a timestamp are kept, since their deletion cannot be detected.
    """
    return (
        _get_latest_per_key_and_file(bronze_df)
        .groupBy(*KEY)
        .agg(
            F.expr("max(struct(stamp, value)) AS newest"),
            F.expr(
                "bool_or(next_stamp IS NULL) FILTER (WHERE stamp IS NOT NULL) AS standing"
            ),
        )
        .filter("standing IS NOT FALSE")
        .selectExpr(*KEY, "newest.value", "newest.stamp")
    )


def label_changes(bronze_lookups_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Return each label change between lookup versions, with the number of series whose id uses that code."""
    labels_df = materialize(
        with_version_timestamp(
            filter_valid_rows(bronze_lookups_df, lookups.COMBINED_RULES)
        )
        .filter("stamp IS NOT NULL")
        .groupBy("kind", F.trim("code").alias("code"), "stamp")
        .agg(F.expr("struct(max(trim(label)) AS label) AS own"))
    )
    series_counts_df = series_df.select(explode_codes()).groupBy("kind", "code").count()
    return (
        Timeline.by_time(["kind", "code"], "stamp")
        .with_previous(labels_df, "own", "before")
        .filter("own != before")
        .join(series_counts_df, ["kind", "code"], "left")
        .selectExpr(
            "kind",
            "code",
            "stamp AS changed_at",
            "before.label AS previous_label",
            "own.label",
            "coalesce(count, 0) AS series_count",
        )
    )


def list_ingested_versions(
    tables: Mapping[str, DataFrame], json_tables: Collection[str] = ()
) -> DataFrame:
    """List every file version in ``tables`` with its timestamp, row count and first ingestion time.

    All rows are counted, valid or not. In ``json_tables`` the timestamp precedes a ``.json`` suffix.
    """
    ingested_df = union_all(
        df.select(F.lit(name).alias("table_name"), "source_file", "landed_at")
        for name, df in tables.items()
    )
    files_df = ingested_df.groupBy("table_name", "source_file").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("landed_at").alias("deliveries"),
        F.min("landed_at").alias("first_landed"),
    )
    versioned_name = F.when(
        F.col("table_name").isin(*json_tables), strip_json_suffix()
    ).otherwise(F.col("source_file"))
    return with_version_timestamp(files_df, versioned_name).withColumn(
        "file_name", strip_timestamp_suffix(versioned_name)
    )


def build_version_inventory(versions_df: DataFrame) -> DataFrame:
    """Add a per-file ``version_no`` to the output of :func:`list_ingested_versions`; null without a timestamp."""
    versions_df = materialize(versions_df)
    timestamps_df = (
        versions_df.select("table_name", "file_name", "stamp").dropna().distinct()
    )
    numbered_df = Timeline.by_time(["table_name", "file_name"], "stamp").with_position(
        timestamps_df, "version_no"
    )
    return versions_df.join(numbered_df, timestamps_df.columns, "left").selectExpr(
        "table_name",
        "source_file",
        "file_name",
        "stamp",
        "int(version_no) AS version_no",
        "row_count",
        "deliveries",
        "first_landed",
    )


def _get_latest_per_key_and_file(bronze_df: DataFrame) -> DataFrame:
    """Return ``stamp``, ``value`` and ``next_stamp`` from the latest version containing each key, per file."""
    latest_aggs = (
        F.expr(
            f"max(struct(stamp, {column} AS value, next_stamp)) FILTER (WHERE {column} IS NOT NULL) AS {column}"
        )
        for column in _VALUE_COLUMNS
    )
    yearly_df = (
        versions.with_next_stamp(versions.contents(bronze_df))
        .groupBy(*_SERIES_YEAR_KEY, "file_name")
        .agg(*latest_aggs)
    )
    return observations.unpivot_periods(yearly_df, "last").selectExpr(
        "file_name", *KEY, "last.*"
    )


def _build_validity_intervals(versions_df: DataFrame, timeline: Timeline) -> DataFrame:
    maybe_materialize = materialize if timeline.block else lambda df: df
    deduplicated_df = versions_df.groupBy(*_SERIES_YEAR_KEY, "stamp").agg(
        *(F.expr(f"max({column}) AS {column}") for column in _VALUE_COLUMNS)
    )
    values_df = maybe_materialize(
        observations.unpivot_periods(deduplicated_df, "value")
    )
    changes_df = maybe_materialize(
        timeline.with_previous(values_df, "value", "before").filter(
            "NOT value <=> before"
        )
    )
    return timeline.with_next(
        timeline.with_position(changes_df, "revision_no"), "stamp", "valid_to"
    ).selectExpr(
        *KEY,
        "int(revision_no) AS revision_no",
        "value",
        "stamp AS valid_from",
        "valid_to",
    )
