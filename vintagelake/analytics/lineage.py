"""Row-level lineage from the gold tables back to their source file versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.datasets import ALL_DATA, POPULATION
from vintagelake.functions.codes import QUARTERS
from vintagelake.functions.stamps import with_version_timestamp
from vintagelake.operators.combine import union_all
from vintagelake.operators.latest import deduplicate_by_key
from vintagelake.plans import gold, observations, populations


def trace_gold_lineage(bronze_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Return one row per gold table and contributing silver row, given unvalidated full-history rows and snapshots.

    ``source_file`` is the version whose row deduplication kept; ties resolve to the greatest file name.
    ``first_landed`` is the earliest ingestion time of any row in that version. Labels are not traced.
    """
    series_values_df = _trace_series_population_values(bronze_df)
    observation_lineage_df = union_all(
        [_trace_best_year_quarters(bronze_df), series_values_df]
    ).selectExpr(
        "*",
        f"'{ALL_DATA.name}' AS silver_table",
        "series_id AS item_id",
        "value AS figure",
    )
    population_lineage_df = _trace_population_rows(
        snapshots_df, series_values_df
    ).selectExpr(
        "*",
        f"'{POPULATION.name}' AS silver_table",
        "nation_id AS item_id",
        "double(population) AS figure",
    )
    return union_all(
        [
            _with_first_landed_time(observation_lineage_df, bronze_df),
            _with_first_landed_time(population_lineage_df, snapshots_df),
        ]
    ).select(
        "gold_table",
        "silver_table",
        "item_id",
        "year",
        "period",
        "figure",
        "source_file",
        "first_landed",
    )


def _trace_best_year_quarters(bronze_df: DataFrame) -> DataFrame:
    """Trace each best year's quarters, carrying ``source_file`` through the ranking to avoid rejoining the history."""
    timestamped_df = with_version_timestamp(observations.releases(bronze_df))
    yearly_df = observations.pivot_periods(
        timestamped_df, "struct(stamp, value, source_file)", periods=QUARTERS
    )
    total_sql = observations.rounded_sum_sql(
        *(f"{quarter}.value" for quarter in observations.QUARTER_COLUMNS)
    )
    quarters_df = observations.unpivot_periods(
        gold.select_best_year(yearly_df.selectExpr("*", f"{total_sql} AS total")),
        "release",
    )
    return _tag_with_gold_table(
        gold.BEST_YEAR,
        quarters_df.select(*observations.KEY, "release.value", "release.source_file"),
    )


def _trace_series_population_values(bronze_df: DataFrame) -> DataFrame:
    # Raw ids are padded, so a substring filter is needed for Parquet to skip other series' row groups.
    releases_df = observations.releases(
        bronze_df.filter(F.col("series_id").contains(gold.SERIES_ID))
    )
    return _tag_with_gold_table(
        gold.SERIES_POPULATION,
        observations.get_current_values(
            releases_df, "source_file", periods=[gold.PERIOD]
        ),
    )


def _trace_population_rows(
    snapshots_df: DataFrame, series_values_df: DataFrame
) -> DataFrame:
    """Trace the population rows used by the gold tables.

    ``series_values_df`` covers one series and period, so its four-digit years are few enough to broadcast.
    """
    records_df = populations.get_valid_records(snapshots_df, "source_file").drop(
        "nation"
    )
    current_df = deduplicate_by_key(
        records_df, POPULATION.key, ["stamp", "population", "source_file"]
    )
    matched_df = current_df.join(
        F.broadcast(series_values_df.select("year")), "year", "left_semi"
    )
    stats_inputs_df = gold.select_stats_inputs(current_df)
    return union_all(
        [
            _tag_with_gold_table(gold.POPULATION_STATS, stats_inputs_df),
            _tag_with_gold_table(gold.SERIES_POPULATION, matched_df),
        ]
    )


def _tag_with_gold_table(gold_table: gold.Answer, df: DataFrame) -> DataFrame:
    return df.withColumn("gold_table", F.lit(gold_table.name))


def _with_first_landed_time(lineage_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    return lineage_df.join(
        bronze_df.groupBy("source_file").agg(F.min("landed_at").alias("first_landed")),
        "source_file",
    )
