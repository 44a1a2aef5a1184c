"""Update silver and gold with incremental merges instead of full recomputation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.codes import QUARTERS
from vintagelake.functions.stamps import with_version_timestamp
from vintagelake.operators.combine import union_all
from vintagelake.plans import gold, observations
from vintagelake.storage.lake import Lake
from vintagelake.storage.scratch import materialize
from vintagelake.storage.table import Table


def find_rows_to_upsert(
    table: Table,
    source_df: DataFrame,
    key_columns: Sequence[str],
    order_columns: Sequence[str],
) -> DataFrame:
    """Return the source rows, one per key, that are new or rank above the ``stored`` row by ``order_columns``.

    Each stored version of a key ranks above the previous one, so the maximum is the current row.
    """

    def pack_into_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *key_columns,
            F.struct(
                *order_columns, *df.drop(*key_columns, *order_columns).columns
            ).alias(alias),
        )

    existing_df = table.scan(table.pointer().folders).join(
        source_df, list(key_columns), "left_semi"
    )
    grouped = union_all(
        [
            pack_into_struct(existing_df, "stored"),
            pack_into_struct(source_df, "offered"),
        ]
    ).groupBy(*key_columns)
    paired_df = grouped.agg(
        F.max("stored").alias("stored"), F.max("offered").alias("offered")
    )
    should_update = F.struct(*order_columns) > F.struct(
        *(f"stored.{column}" for column in order_columns)
    )
    return paired_df.select(*key_columns, "offered.*", "stored").filter(
        F.col("stored").isNull() | should_update
    )


def merged_observations_table(lake: Lake) -> Table:
    """Return the table that :func:`merge_batch` maintains from numbered batches of source rows."""
    return Table(
        lake.root / "silver/merged_observations",
        "series_id string, year int, period string, value double, stamp timestamp, "
        "inserted_batch int, written_batch int",
        "Current observations, with the batches that first and last wrote each",
        dense=True,
    )


def merged_best_years_table(lake: Lake) -> Table:
    """Return the table that :func:`refresh_best_years` maintains."""
    return Table(
        lake.root / "gold/merged_best_year",
        "series_id string, year int, total double",
        "Each series' best year, refreshed for the series that new files touch",
    )


def merge_batch(table: Table, source_df: DataFrame, batch_id: int) -> None:
    """Upsert one batch of source rows into the observations table. Batch IDs must be increasing.

    Each key's top-ranked row is inserted, or replaces the existing row if it has a newer timestamp, or the same
    timestamp and a greater value. Late-arriving versions never overwrite newer data, and replays are idempotent.
    """
    _merge_candidates(
        table,
        materialize(_build_merge_candidates(source_df, F.lit(batch_id)), dense=True),
        batch_id,
    )


def merge_backlog(table: Table, source_df: DataFrame, batch_column: Column) -> None:
    """Merge multiple batches in ascending order; ``batch_column`` gives each row's batch ID.

    All batches are deduplicated in one pass and partitioned by batch, so each merge reads only its own partition.
    """
    candidates_df = materialize(
        _build_merge_candidates(source_df, batch_column), "batch", dense=True
    )
    for (batch_id,) in sorted(candidates_df.select("batch").distinct().collect()):
        _merge_candidates(
            table, candidates_df.filter(F.col("batch") == batch_id), batch_id
        )


def store_best_years(table: Table, history_df: DataFrame) -> None:
    """Upsert the best year of every series in ``history_df``, which must contain their full history."""
    _upsert_best_years(table, observations.releases(history_df))


def refresh_best_years(
    table: Table, history_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Recompute and upsert the best year of each series in ``new_df``, and return the affected series IDs.

    ``history_df`` must contain all rows, old and new: a revision can lower the best year's total, so an
    affected series needs its full history. Other series are filtered out before deduplication.
    """
    affected_series_df = materialize(
        observations.releases(new_df).select("series_id").distinct()
    )
    _upsert_best_years(
        table,
        observations.releases(history_df).join(
            affected_series_df, "series_id", "left_semi"
        ),
    )
    return affected_series_df


def _build_merge_candidates(source_df: DataFrame, batch_column: Column) -> DataFrame:
    releases_df = with_version_timestamp(observations.releases(source_df)).withColumn(
        "batch", batch_column
    )
    return observations.pivot_periods(releases_df, "struct(stamp, value)", "batch")


def _merge_candidates(table: Table, candidates_df: DataFrame, batch_id: int) -> None:
    if table.pointer().includes({"batch": batch_id}):
        return
    source_df = observations.unpivot_periods(candidates_df, "release").selectExpr(
        *observations.KEY, "release.*", "batch"
    )
    upserts_df = find_rows_to_upsert(
        table, source_df, observations.KEY, ["stamp", "value"]
    ).selectExpr(
        "*",
        "coalesce(stored.inserted_batch, batch) AS inserted_batch",
        "batch AS written_batch",
    )
    table.upsert(upserts_df, observations.KEY, {"batch": batch_id})


def _upsert_best_years(table: Table, releases_df: DataFrame) -> None:
    table.upsert(
        gold.compute_best_years(
            observations.get_current_values(releases_df, periods=QUARTERS)
        ),
        ["series_id"],
    )
