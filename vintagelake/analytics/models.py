"""Trends, forecasts and clusters of the series, computed from their current observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.codes import (
    QUARTER_OVER_QUARTER,
    INDEX,
    PERIOD_NUMBER_SQL,
    QUARTERS,
    SEASONALLY_ADJUSTED,
    extract_code,
)
from vintagelake.functions.evaluation import evaluate_once
from vintagelake.operators import kmeans
from vintagelake.plans import observations
from vintagelake.storage.scratch import materialize

WINDOW_YEARS = 4
WINDOW_QUARTERS = 4 * WINDOW_YEARS

# Series that differ only in scale must get identical profiles, despite floating-point error.
PROFILE_DECIMALS = 10


def fit_trends(
    current_df: DataFrame, origin_year: int = 2015, min_quarters: int = 8
) -> DataFrame:
    """Fit a least-squares line to each series' quarters: slope per year, intercept at ``origin_year`` and R-squared."""
    return (
        observations.filter_quarters(current_df)
        .withColumn("time", F.expr(f"{_quarter_offset_sql(origin_year)} / 4"))
        .groupBy("series_id")
        .agg(
            F.count("*").cast("int").alias("quarter_count"),
            F.expr("if(min(value) = max(value), 0, regr_slope(value, time)) AS slope"),
            F.expr(
                "if(min(value) = max(value), min(value), regr_intercept(value, time)) AS intercept"
            ),
            F.expr(
                "if(min(value) = max(value), NULL, least(regr_r2(value, time), 1)) AS r_squared"
            ),
        )
        .filter(F.col("quarter_count") >= min_quarters)
    )


def forecast_quarters(current_df: DataFrame, year: int) -> DataFrame:
    """Forecast the quarters of ``year`` for index series that have every quarter of the previous four years.

    The model is a random walk from the last quarter, or from the median of the last three if that
    quarter is an outlier. Its drift is the median year-over-year change; series that are not seasonally
    adjusted also get a seasonal component from each quarter's median change. Medians make the model robust
    to misplaced decimal points. ``baseline`` is the seasonal naive forecast (the previous year's value)
    and ``actual`` is the published value, which is held out from the model.
    """
    last_index = WINDOW_QUARTERS - 1
    pivoted_df = _pivot_quarters(
        current_df.filter(extract_code("duration") == INDEX), year - WINDOW_YEARS, year
    )
    yearly_changes = [
        f"v{quarter} - v{quarter - 4}" for quarter in range(4, WINDOW_QUARTERS)
    ]
    changes_by_season = [
        [
            f"v{quarter} - v{quarter - 1}"
            for quarter in range(season or 4, WINDOW_QUARTERS, 4)
        ]
        for season in range(4)
    ]
    recent_median_sql = _median_sql([f"v{last_index - lag}" for lag in range(3)])
    fitted_df = pivoted_df.select(
        "*",
        F.expr(
            f"if(abs(v{last_index} - {recent_median_sql}) > abs({recent_median_sql}) / 2, {recent_median_sql}, v{last_index}) AS start"
        ),
        F.expr(f"{_median_sql(yearly_changes)} / 4 AS drift"),
        *(
            F.expr(f"{_median_sql(changes)} AS step{season}")
            for season, changes in enumerate(changes_by_season)
        ),
        (extract_code("seasonal") == SEASONALLY_ADJUSTED).alias("adjusted"),
    )

    def build_forecast_sql(horizon: int) -> str:
        cumulative_change_sql = " + ".join(f"step{season}" for season in range(horizon))
        seasonal_sql = (
            f"{cumulative_change_sql} - {horizon} * (step0 + step1 + step2 + step3) / 4"
        )
        return f"""struct('{QUARTERS[horizon - 1]}' AS period,
                          start + {horizon} * drift + if(adjusted, 0, {seasonal_sql}) AS forecast,
                          v{last_index + horizon - 4} AS baseline, v{last_index + horizon} AS actual)"""

    forecasts_df = fitted_df.selectExpr(
        "series_id", f"inline(array({', '.join(map(build_forecast_sql, range(1, 5)))}))"
    )
    return forecasts_df.withColumn(
        "forecast", F.expr("if(abs(forecast) < double('inf'), forecast, baseline)")
    )


def cluster_series(
    current_df: DataFrame, last_year: int, num_clusters: int = 6
) -> DataFrame:
    """Cluster the seasonally adjusted quarter-over-quarter series by their four-year profile ending in ``last_year``.

    Each k-means cluster is identified by its smallest series id. ``distance`` is measured from a series'
    standardized profile to its cluster's centroid.
    """
    changes_df = current_df.filter(
        (extract_code("seasonal") == SEASONALLY_ADJUSTED)
        & (extract_code("duration") == QUARTER_OVER_QUARTER)
    )
    value_columns = [f"v{quarter}" for quarter in range(WINDOW_QUARTERS)]
    variance_sql = f"({' + '.join(f'({column} - mean) * ({column} - mean)' for column in value_columns)}) / {WINDOW_QUARTERS}"
    profile_sql = ", ".join(
        f"round(({column} - mean) / spread, {PROFILE_DECIMALS})"
        for column in value_columns
    )
    profiles_df = (
        _pivot_quarters(changes_df, last_year - WINDOW_YEARS + 1, last_year)
        .filter(F.least(*value_columns) < F.greatest(*value_columns))
        .withColumn(
            "mean", F.expr(f"({' + '.join(value_columns)}) / {WINDOW_QUARTERS}")
        )
        .withColumn("spread", evaluate_once(F.expr(f"sqrt({variance_sql})")))
        .filter("spread > 0")
        .selectExpr("series_id", f"array({profile_sql}) AS point")
    )
    assignments_df = kmeans.cluster(materialize(profiles_df), num_clusters)
    summary_df = assignments_df.groupBy("cluster").agg(
        F.min("series_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    # The summary has one row per cluster, so it is small enough to broadcast.
    return assignments_df.join(F.broadcast(summary_df), "cluster", "left").select(
        "series_id", "cluster_id", "cluster_size", "distance"
    )


def _quarter_offset_sql(origin_year: int) -> str:
    return f"((year - {origin_year}) * 4 + {PERIOD_NUMBER_SQL} - 1)"


def _pivot_quarters(
    current_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Pivot to one row per series with quarters as ``v0``, ``v1``, ...; drop series missing any of the first 16."""
    quarters = range(4 * (last_year - first_year + 1))
    return (
        observations.filter_quarters(current_df)
        .filter(F.col("year").between(first_year, last_year))
        .withColumn("quarter", F.expr(_quarter_offset_sql(first_year)))
        .groupBy("series_id")
        .agg(
            *(
                F.expr(f"max(if(quarter = {quarter}, value, NULL)) AS v{quarter}")
                for quarter in quarters
            )
        )
        .dropna(subset=[f"v{quarter}" for quarter in range(WINDOW_QUARTERS)])
    )


def _median_sql(exprs: list[str]) -> str:
    sorted_sql = f"sort_array(array({', '.join(exprs)}))"
    return f"(({sorted_sql}[{(len(exprs) - 1) // 2}] + {sorted_sql}[{len(exprs) // 2}]) / 2)"
