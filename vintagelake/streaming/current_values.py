"""Streams that maintain the latest value for each key, regardless of the order in which versions arrive.

An old version may arrive at any time and a key may be revised years later, so there is no watermark.
Each job processes all available data, resumes from its checkpoint on the next run, and returns its table.
Batches contain full values, not increments, so replaying one after a crash is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.datasets import POPULATION
from vintagelake.functions.codes import QUARTERS
from vintagelake.functions.stamps import with_version_timestamp
from vintagelake.plans import gold, incremental, observations, populations
from vintagelake.storage.lake import Lake
from vintagelake.storage.scratch import materialize
from vintagelake.storage.table import Progress, Table
from vintagelake.streaming.runner import (
    process_available_batches,
    process_aggregate_updates,
)


def track_observations(lake: Lake, delivered: DataFrame) -> Table:
    """Maintain each observation's current ``value`` and ``stamp``, and its valid row count (``rows_seen``)."""
    table = Table(
        lake.root / "silver/live_observations",
        "series_id string, year int, period string, value double, stamp timestamp, rows_seen bigint",
        "Current observations, kept up to date by a stream",
    )
    latest_df = (
        with_version_timestamp(observations.releases(delivered))
        .groupBy(*observations.KEY)
        .agg(
            F.expr("max(struct(stamp, value)) AS newest"),
            F.count("*").alias("rows_seen"),
        )
        .selectExpr(*observations.KEY, "newest.value", "newest.stamp", "rows_seen")
    )
    process_aggregate_updates(
        latest_df,
        table,
        lambda updates_df, _: table.upsert(updates_df, observations.KEY),
    )
    return table


def track_best_years(lake: Lake, delivered: DataFrame) -> Table:
    """Maintain the best year for each series.

    The stream's state holds the latest release of each quarter, by series and year. Each batch upserts
    the changed years into a totals table, and only the affected series are re-ranked.
    """
    schema = "series_id string, year int, total double, quarter_count int"
    totals_table = Table(lake.root / "silver/live_totals", schema, "Sums of quarters")
    best_year_table = Table(
        lake.root / "gold/live_best_year",
        schema,
        "Best years, kept current by a stream",
    )

    def update_best_years(updates_df: DataFrame, _: Progress) -> None:
        affected_series_df = totals_table.upsert(
            updates_df, ["series_id", "year"]
        ).rows.select("series_id")
        best_year_table.upsert(
            gold.select_best_year(totals_table.rows_for(affected_series_df)),
            ["series_id"],
        )

    releases_df = with_version_timestamp(observations.releases(delivered))
    pivoted_df = observations.pivot_periods(
        releases_df, "struct(stamp, value)", periods=QUARTERS
    )
    yearly_df = pivoted_df.withColumns(
        {column: F.col(f"{column}.value") for column in observations.QUARTER_COLUMNS}
    )
    process_aggregate_updates(
        observations.with_total(yearly_df).drop(*observations.QUARTER_COLUMNS),
        best_year_table,
        update_best_years,
    )
    return best_year_table


def track_populations(lake: Lake, snapshots: DataFrame) -> Table:
    """Upsert each batch's latest records. Stored timestamps resolve conflicts, so the stream is stateless."""
    table = Table(
        lake.root / "silver/live_population",
        "nation_id string, year int, nation string, population bigint, stamp timestamp",
        "Populations by nation and year, kept up to date by a stream",
    )

    def upsert_latest_records(batch_df: DataFrame, _: Progress) -> None:
        candidates_df = materialize(populations.get_latest_records(batch_df))
        updates_df = incremental.find_rows_to_upsert(
            table, candidates_df, POPULATION.key, ["stamp", "population", "nation"]
        )
        table.upsert(updates_df, POPULATION.key)

    process_available_batches(snapshots, table, upsert_latest_records)
    return table
