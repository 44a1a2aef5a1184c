"""Cross-row and cross-table consistency checks for issues that row-level rules cannot detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.functions.codes import (
    SERIES_ID_LAYOUT,
    INDEX,
    PERIOD_NUMBER_SQL,
    extract_code,
    explode_codes,
)
from vintagelake.functions.evaluation import evaluate_once
from vintagelake.operators.combine import union_all
from vintagelake.plans import observations
from vintagelake.plans.observations import DECIMALS, KEY, QUARTER_COLUMNS


def find_missing_labels(keys_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Return series ID codes with no lookup row (no_row) or an empty label (no_label), with usage counts.

    ``keys_df`` holds typed observation rows. Each key is counted once, so deduplication is not required.
    """
    series_counts_df = (
        _build_period_bitmasks(keys_df)
        .groupBy("series_id")
        .agg(F.expr("sum(bit_count(periods)) AS observed"))
    )
    code_usage_df = (
        series_counts_df.select(explode_codes(), "observed")
        .groupBy("kind", "code")
        .agg(
            F.count("*").alias("series_count"),
            F.sum("observed").alias("observation_count"),
        )
    )
    known_codes_df = lookups_df.selectExpr(
        "kind", "code", "coalesce(label, '') != '' AS labelled"
    )
    return (
        code_usage_df.join(known_codes_df, ["kind", "code"], "left")
        .filter("labelled IS NOT TRUE")
        .selectExpr(
            "kind",
            "code",
            "if(labelled IS NULL, 'no_row', 'no_label') AS reason",
            "series_count",
            "observation_count",
        )
    )


def find_code_mismatches(series_df: DataFrame) -> DataFrame:
    """Return one row per silver series and code column that is null or does not match the series ID."""
    kind_by_field = {
        "seasonal" if kind == "seasonal" else segment.column: kind
        for kind, segment in SERIES_ID_LAYOUT.items()
    }
    comparisons = (
        F.struct(
            F.lit(field).alias("field"),
            extract_code(kind).alias("decoded"),
            F.col(field).alias("stored"),
        )
        for field, kind in kind_by_field.items()
    )
    return series_df.select("series_id", F.inline(F.array(*comparisons))).filter(
        "NOT decoded <=> stored"
    )


def compute_coverage(keys_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Compare declared and observed year ranges per series and count missing quarters in the observed range.

    ``keys_df`` holds typed observation rows. Each key is counted once, so deduplication is not required.
    """
    observed_df = (
        _build_period_bitmasks(observations.filter_quarters(keys_df))
        .groupBy("series_id")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.expr("sum(bit_count(periods)) AS present"),
            F.expr(
                "max(year * 4 + last_period) - min(year * 4 + first_period) + 1 AS spanned"
            ),
        )
    )
    declared_df = series_df.selectExpr(
        "series_id", "begin_year", "end_year", "true AS declared"
    )
    return observed_df.join(declared_df, "series_id", "full").selectExpr(
        "series_id",
        "begin_year",
        "end_year",
        "first_year",
        "last_year",
        "coalesce(present, 0) AS quarter_count",
        "coalesce(spanned - present, 0) AS missing_quarters",
        """CASE WHEN present IS NULL THEN 'no_data' WHEN declared IS NULL THEN 'not_in_catalog'
                WHEN begin_year = first_year AND end_year = last_year THEN 'ok'
                ELSE 'range_differs' END AS status""",
    )


def find_value_mismatches(recent_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return keys whose values differ between the recent-years and full-history silver tables.

    Each series is compared from its first year in ``recent_df`` onward. A single shuffle by series is
    reused to match keys and compute that lower bound; each side contributes at most 50,000 rows per series.
    """
    input_dfs = [
        recent_df.selectExpr(*KEY, "value AS current_value"),
        history_df.selectExpr(*KEY, "value AS all_value"),
    ]
    first_year = F.expr("min(if(current_value IS NULL, NULL, year))").over(
        Window.partitionBy("series_id")
    )
    return (
        union_all(input_dfs)
        .repartition("series_id")
        .groupBy(*KEY)
        .agg(
            F.expr("max(current_value) AS current_value"),
            F.expr("max(all_value) AS all_value"),
        )
        .withColumn("first_year", first_year)
        .filter("year >= first_year AND NOT current_value <=> all_value")
        .selectExpr(
            *KEY,
            """CASE WHEN all_value IS NULL THEN 'only_current' WHEN current_value IS NULL THEN 'only_all'
                    ELSE 'differs' END AS status""",
            "current_value",
            "all_value",
        )
    )


def find_annual_average_mismatches(
    current_df: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return complete years of index series whose published annual average differs from the quarterly mean."""
    mean_sql = f"({' + '.join(QUARTER_COLUMNS)}) / 4"
    return (
        observations.aggregate_by_year(
            current_df.filter(extract_code("duration") == INDEX)
        )
        .selectExpr(
            "series_id",
            "year",
            "annual_average AS annual_value",
            f"round({mean_sql}, {DECIMALS}) AS quarter_mean",
            f"round(annual_average - {mean_sql}, {DECIMALS}) AS gap",
        )
        .filter(F.abs("gap") > tolerance)
    )


def find_outliers(
    current_df: DataFrame, factor: float = 10, min_quarters: int = 12
) -> DataFrame:
    """Return quarterly values more than ``factor`` median absolute deviations (MAD) from the series median.

    Medians are exact. Four-digit years limit a series to 40,000 current quarters, so its values fit
    in one array regardless of how often it was republished.
    """
    series_points_df = (
        observations.filter_quarters(current_df)
        .repartition("series_id")
        .groupBy("series_id")
        .agg(F.collect_list(F.struct("year", "period", "value")).alias("points"))
        .filter(F.size("points") >= min_quarters)
    )
    median = F.expr(
        f"round((sorted[(size(sorted) - 1) DIV 2] + sorted[size(sorted) DIV 2]) / 2, {DECIMALS})"
    )
    abs_deviations = F.expr(
        f"transform(points.value, value -> round(abs(value - median_value), {DECIMALS}))"
    )
    return (
        series_points_df.withColumn("sorted", F.sort_array("points.value"))
        .withColumn("median_value", evaluate_once(median))
        .withColumn("distances", abs_deviations)
        .withColumn("sorted", F.sort_array("distances"))
        .withColumn("median_distance", evaluate_once(median))
        .filter("median_distance > 0")
        .withColumn("allowed", F.round(F.col("median_distance") * factor, DECIMALS))
        .selectExpr("*", "posexplode(distances) AS (index, distance)")
        .filter("distance > allowed")
        .withColumn("point", F.expr("points[index]"))
        .selectExpr("series_id", "point.*", "median_value", "median_distance")
    )


def _build_period_bitmasks(keys_df: DataFrame) -> DataFrame:
    """Build a bitmask of the observed periods for each series and year."""
    return (
        keys_df.withColumn("number", F.expr(PERIOD_NUMBER_SQL))
        .groupBy("series_id", "year")
        .agg(
            F.expr("bit_or(shiftleft(1, number)) AS periods"),
            F.min("number").alias("first_period"),
            F.max("number").alias("last_period"),
        )
    )
