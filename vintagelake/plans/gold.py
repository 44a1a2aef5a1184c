"""Gold layer: the three published reports, built from silver."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.datasets import (
    ALL_DATA,
    DATASETS_BY_NAME,
    LABEL_COLUMNS,
    POPULATION,
    Dataset,
)
from vintagelake.functions.codes import SERIES_ID_LAYOUT, PERIODS, QUARTERS
from vintagelake.operators.combine import union_all
from vintagelake.operators.latest import deduplicate_by_key
from vintagelake.plans import lookups, observations
from vintagelake.storage.lake import Lake
from vintagelake.storage.table import Table

# Report parameters: the nation, year range, series and period to report on, plus the
# survey code and title under which all series are published.
NATION_ID = "01000US"
STATS_YEARS = (2013, 2018)
SERIES_ID = "PRS30006032"
PERIOD = "Q01"
PROGRAM_COLUMNS = {
    "survey_code": "PR",
    "survey_abbreviation": "Major Sector Productivity and Costs Index",
}

ID_LOOKUPS = tuple(DATASETS_BY_NAME[name] for name in SERIES_ID_LAYOUT)
CODE_COLUMNS = tuple(segment.column for segment in SERIES_ID_LAYOUT.values())
TEXT_COLUMNS = tuple(LABEL_COLUMNS[name] for name in SERIES_ID_LAYOUT)


def select_stats_inputs(
    population_df: DataFrame,
    nation_id: str = NATION_ID,
    year_range: tuple[int, int] = STATS_YEARS,
) -> DataFrame:
    """Return the rows that :func:`population_stats` aggregates."""
    return population_df.filter(
        (F.col("nation_id") == nation_id) & F.col("year").between(*year_range)
    )


def population_stats(
    population_df: DataFrame,
    nation_id: str = NATION_ID,
    year_range: tuple[int, int] = STATS_YEARS,
) -> DataFrame:
    """Return one row with a nation's population mean and sample standard deviation over ``year_range`` (inclusive)."""
    filtered_df = select_stats_inputs(population_df, nation_id, year_range)
    return filtered_df.selectExpr(
        "avg(population) AS mean_population",
        "stddev_samp(population) AS stddev_population",
    )


def select_best_year(yearly_totals_df: DataFrame) -> DataFrame:
    """Return the row with the highest ``total`` for each series, breaking ties by latest year."""
    return deduplicate_by_key(yearly_totals_df, ["series_id"], ["total", "year"])


def compute_best_years(
    current_df: DataFrame, *, with_annual_average: bool = False
) -> DataFrame:
    """Return each series' ``year`` with the highest ``total`` across quarters, including incomplete years.

    ``with_annual_average`` also adds the fifth period. This inflates totals and is intended for exploration.
    """
    periods = PERIODS if with_annual_average else QUARTERS
    total_expr = observations.rounded_sum_sql(
        *(observations.PERIOD_COLUMNS[period] for period in periods)
    )
    pivoted_df = observations.pivot_periods(current_df, "value", periods=periods)
    return select_best_year(
        pivoted_df.selectExpr("series_id", "year", f"{total_expr} AS total")
    )


def labelled(best_years_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Enrich the best years with descriptive series labels and select the published columns."""
    code, title = (
        F.lit(text).alias(column) for column, text in PROGRAM_COLUMNS.items()
    )
    return lookups.with_series_labels(best_years_df, lookups_df).select(
        "series_id", code, *CODE_COLUMNS, title, *TEXT_COLUMNS, "year", "total"
    )


def series_population(
    current_df: DataFrame,
    population_df: DataFrame,
    series_id: str = SERIES_ID,
    period: str = PERIOD,
) -> DataFrame:
    """Left join one series' values for one period to all population records on year.

    Shuffling by year would skew all nations into a few partitions, and Spark cannot broadcast the
    left side of a left join. Instead, the observations (at most 10,000, given four-digit years) are
    broadcast into an inner join, and unmatched years are unioned back in with a null population.
    """
    series_df = current_df.filter(
        (F.col("series_id") == series_id) & (F.col("period") == period)
    )
    series_df = series_df.filter(observations.VALID_YEAR_SQL).select(
        *observations.KEY, "value"
    )
    yearly_population_df = population_df.filter(observations.VALID_YEAR_SQL).select(
        "year", "population"
    )
    matched_df = yearly_population_df.join(F.broadcast(series_df), "year")
    unmatched_df = series_df.join(
        F.broadcast(yearly_population_df.select("year").distinct()), "year", "left_anti"
    )
    return union_all([matched_df, unmatched_df]).select(
        *observations.KEY, "population", "value"
    )


@dataclass(frozen=True)
class Answer:
    """Definition of a gold table: its silver inputs and the transformation that builds it."""

    name: str
    description: str
    inputs: tuple[Dataset, ...]
    build: Callable[[Mapping[Dataset, DataFrame]], DataFrame]

    def table(self, lake: Lake) -> Table:
        return lake.table("gold", self.name, self.description)


POPULATION_STATS = Answer(
    "population_stats",
    "Mean and sample standard deviation of one nation's yearly population, 2013 to 2018",
    (POPULATION,),
    lambda silver: population_stats(silver[POPULATION]),
)
BEST_YEAR = Answer(
    "best_year",
    "The year with the highest sum of quarters for every series, with readable labels",
    (ALL_DATA, *ID_LOOKUPS),
    lambda silver: labelled(
        compute_best_years(silver[ALL_DATA]),
        lookups.combine_lookups({dataset: silver[dataset] for dataset in ID_LOOKUPS}),
    ),
)
SERIES_POPULATION = Answer(
    "series_population",
    "First-quarter values of one series by year, with that year's population where it is known",
    (ALL_DATA, POPULATION),
    lambda silver: series_population(silver[ALL_DATA], silver[POPULATION]),
)
REPORTS = (POPULATION_STATS, BEST_YEAR, SERIES_POPULATION)
INPUTS = (ALL_DATA, *ID_LOOKUPS, POPULATION)
