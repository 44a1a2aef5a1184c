"""Reports on the series, computed from their current observations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.functions.codes import (
    YEAR_OVER_YEAR,
    INDEX,
    extract_code,
    decode_series_id,
)
from vintagelake.plans import gold, observations
from vintagelake.plans.lookups import with_label, with_series_labels
from vintagelake.plans.observations import QUARTER_COLUMNS

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def label_observations(current_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Decode each current observation's series id and add the labels for its codes and period."""
    labeled_df = with_label(
        with_series_labels(current_df, lookups_df), lookups_df, "period", "period"
    )
    return labeled_df.select(
        *observations.KEY,
        "value",
        *gold.CODE_COLUMNS,
        *gold.TEXT_COLUMNS,
        "period_name",
    )


def count_footnote_usage(current_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Count current observations and distinct series per footnote code and period."""
    codes_sql = "array_distinct(array_remove(split(footnote_codes, ' *, *'), ''))"
    usage_df = (
        current_df.filter("footnote_codes != ''")
        .selectExpr("series_id", "period", f"explode({codes_sql}) AS footnote_code")
        .groupBy("footnote_code", "period")
        .agg(
            F.count("*").alias("observation_count"),
            F.count_distinct("series_id").alias("series_count"),
        )
    )
    return with_label(
        with_label(usage_df, lookups_df, "footnote", "footnote_code"),
        lookups_df,
        "period",
        "period",
    ).select(
        "footnote_code",
        "period",
        "footnote_text",
        "period_name",
        "observation_count",
        "series_count",
    )


def compute_annual_average_effect(current_df: DataFrame) -> DataFrame:
    """Return the series whose best year changes if the annual average is incorrectly summed with the quarters."""
    inflated_total_sql = observations.rounded_sum_sql(
        *QUARTER_COLUMNS, "annual_average"
    )
    return (
        observations.aggregate_by_year(current_df)
        .groupBy("series_id")
        .agg(
            F.expr("max(struct(total, year)) AS sound"),
            F.expr(f"max(struct({inflated_total_sql} AS total, year)) AS inflated"),
        )
        .filter("sound.total IS NOT NULL AND sound.year != inflated.year")
        .selectExpr(
            "series_id",
            "sound.year AS best_year",
            "sound.total",
            "inflated.year AS inflated_year",
            "inflated.total AS inflated_total",
        )
    )


def get_top_by_measure(
    current_df: DataFrame, lookups_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` complete series-years by total for each measure, duration and year.

    Spark limits each task to ``top_n`` rows per group before the shuffle, so large groups do not cause skew.
    """
    complete_years_df = observations.aggregate_by_year(current_df).filter(
        "quarter_count = 4"
    )
    group_columns = ("measure_code", "duration_code", "year")
    rank_window = Window.partitionBy(*group_columns).orderBy(
        F.desc("total"), "series_id"
    )
    top_df = (
        complete_years_df.withColumns(decode_series_id("measure", "duration"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
    )
    return with_series_labels(top_df, lookups_df, "measure", "sector").select(
        *group_columns, "position", "series_id", "total", "measure_text", "sector_name"
    )


def compute_index_growth(current_df: DataFrame) -> DataFrame:
    """Compute each index value's year-over-year growth, alongside the published percent change.

    An index and its percent-change series differ only in the last character of their id, so a single
    shuffle co-locates them, in groups of at most 10,000 years.
    """
    index_and_yoy_df = current_df.filter(
        extract_code("duration").isin(INDEX, YEAR_OVER_YEAR)
    )
    is_index = extract_code("duration") == INDEX
    paired_df = (
        index_and_yoy_df.withColumn("family", F.substring("series_id", 1, 10))
        .repartition("family", "period")
        .groupBy("family", "period", "year")
        .agg(
            F.max(F.when(is_index, F.col("value"))).alias("level"),
            F.max(F.when(~is_index, F.col("value"))).alias("published_pct"),
        )
    )
    year_window = Window.partitionBy("family", "period").orderBy("year")
    return (
        paired_df.withColumns(
            {
                "base": F.lag("level").over(year_window),
                "base_year": F.lag("year").over(year_window),
            }
        )
        .filter("level IS NOT NULL AND base != 0 AND base_year = year - 1")
        .selectExpr(
            f"concat(family, '{INDEX}') AS series_id",
            "year",
            "period",
            "100 * (level - base) / base AS growth_pct",
            "published_pct",
        )
    )


def compute_value_quantiles(
    current_df: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate quantiles of the current quarterly values per measure and duration, within 1 / ``accuracy`` in rank."""
    group_columns = decode_series_id("measure", "duration")
    estimates = F.percentile_approx("value", list(quantiles.values()), accuracy)
    return (
        observations.filter_quarters(current_df)
        .withColumns(group_columns)
        .groupBy(*group_columns)
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .selectExpr(
            *group_columns,
            "value_count",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)),
        )
    )
