"""Validate and deduplicate source observations to one current value per series, year and period."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from vintagelake.datasets import ALL_DATA, NO_RESCUED_DATA
from vintagelake.functions.codes import ANNUAL_AVERAGE, PERIODS, QUARTERS
from vintagelake.functions.evaluation import evaluate_once
from vintagelake.functions.stamps import with_version_timestamp
from vintagelake.functions.text import to_sql_literals
from vintagelake.operators.rules import (
    violates_rules,
    observe_row_counts,
    filter_invalid_rows,
    passes_rules,
    filter_valid_rows,
)
from vintagelake.session import cached

# The full-history and the recent-years files have the same columns, key and rules.
KEY = ALL_DATA.key
RULES = ALL_DATA.rules

# Years have four digits. That limits a series to 10,000 years and 50,000 current observations.
VALID_YEAR_SQL = "year BETWEEN 0 AND 9999"

# Round sums and differences to this many decimals so that floating-point error never breaks a tie.
DECIMALS = 6

# Column name for each period in the pivoted layout (one row per year).
PERIOD_COLUMNS = {
    **{quarter: quarter.lower() for quarter in QUARTERS},
    ANNUAL_AVERAGE: "annual_average",
}
QUARTER_COLUMNS = tuple(PERIOD_COLUMNS[quarter] for quarter in QUARTERS)


def cast_columns(bronze_df: DataFrame) -> DataFrame:
    """Trim and cast the observation columns without validating them; other columns pass through."""
    return bronze_df.withColumns(
        {column: F.expr(expr) for column, expr in ALL_DATA.cleaned.items()}
    )


def releases(delivered: DataFrame) -> DataFrame:
    """Return the valid rows of every file version, cast to their target types.

    Validation is the expensive part of the scan. It is kept separate from downstream filters, so Spark
    applies those filters first, including to malformed rows.
    """
    conforming_df = filter_valid_rows(delivered, NO_RESCUED_DATA)
    return cast_columns(
        conforming_df.withColumn(
            "_valid", evaluate_once(passes_rules(ALL_DATA.formats))
        )
        .filter("_valid")
        .drop("_valid")
    )


def get_latest_per_key(
    timestamped_df: DataFrame, *extra_columns: str, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``stamp``, then ``value``, then ``extra_columns``.

    Periods are pivoted to one row per year, which makes the shuffle several times smaller and leaves the
    result partitioned by series and year, so yearly sums need no second shuffle. With partial aggregation,
    each task emits one row per series and year regardless of how often the series was republished.
    """
    pivoted_df = pivot_periods(
        timestamped_df,
        f"struct({', '.join(('stamp', 'value', *extra_columns))})",
        periods=periods,
    )
    return unpivot_periods(pivoted_df, "release").selectExpr(
        *KEY, *(f"release.{name}" for name in ("value", *extra_columns, "stamp"))
    )


def get_current_values(
    releases_df: DataFrame, *extra_columns: str, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Return the latest value for each key in ``periods``, breaking ties by the greatest value.

    Keys missing from newer versions are retained. Versions without a valid timestamp rank as the oldest.
    Filters on the result's ``series_id`` and ``year`` are pushed down to the scan.
    """
    return get_latest_per_key(
        with_version_timestamp(releases_df), *extra_columns, periods=periods
    ).drop("stamp")


@contextmanager
def current_and_rejected(
    delivered: DataFrame, counter: Observation | None = None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the silver rows and the invalid rows (with ``broken_rules``) from a single pass over the input.

    Each distinct invalid row forms its own group during deduplication and appears once, with its occurrence
    count in ``copies``. ``counter`` reports the input row counts once the invalid rows have been written.
    """
    flagged_df = with_version_timestamp(
        cast_columns(
            delivered.withColumn(
                "invalid", F.when(violates_rules(RULES), F.struct("*"))
            )
        )
    )
    agg_exprs = [
        *_period_max_exprs("struct(stamp, value, footnote_codes)", PERIODS),
        F.expr("count(*) AS copies"),
    ]
    with cached(
        flagged_df.groupBy("series_id", "year", "invalid").agg(*agg_exprs)
    ) as pivoted_df:
        valid_df = unpivot_periods(pivoted_df.filter("invalid IS NULL"), "release")
        observed_df = observe_row_counts(
            pivoted_df, counter, F.expr("invalid IS NULL"), "copies"
        )
        invalid_df = observed_df.filter("invalid IS NOT NULL").select(
            "invalid.*", "copies"
        )
        yield valid_df.selectExpr(
            *KEY, "release.value", "release.footnote_codes"
        ), filter_invalid_rows(invalid_df, RULES)


def filter_quarters(df: DataFrame) -> DataFrame:
    """Filter out the annual averages, which the publisher lists as a fifth period."""
    return df.filter(f"period != '{ANNUAL_AVERAGE}'")


def pivot_periods(
    df: DataFrame, value_sql: str, *group_columns: str, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Pivot to one row per series, year and ``group_columns``, with the maximum ``value_sql`` for each period."""
    filtered_df = (
        df
        if periods == PERIODS
        else df.filter(f"period IN ({to_sql_literals(periods)})")
    )
    return filtered_df.groupBy("series_id", "year", *group_columns).agg(
        *_period_max_exprs(value_sql, periods)
    )


def unpivot_periods(pivoted_df: DataFrame, value_column: str) -> DataFrame:
    """Reverse :func:`pivot_periods`, dropping null values. Unlike ``unpivot``, this preserves partitioning."""
    period_columns = {
        period: column
        for period, column in PERIOD_COLUMNS.items()
        if column in pivoted_df.columns
    }
    stack_args = ", ".join(
        f"'{period}', {column}" for period, column in period_columns.items()
    )
    id_columns = (
        column for column in pivoted_df.columns if column not in period_columns.values()
    )
    unpivoted_df = pivoted_df.selectExpr(
        *id_columns,
        f"stack({len(period_columns)}, {stack_args}) AS (period, {value_column})",
    )
    return unpivoted_df.filter(f"{value_column} IS NOT NULL")


def aggregate_by_year(observations_df: DataFrame) -> DataFrame:
    """Return ``q01`` to ``q04``, ``annual_average``, ``quarter_count`` and ``total`` for each series and year."""
    return with_total(pivot_periods(observations_df, "value"))


def with_total(pivoted_df: DataFrame) -> DataFrame:
    """Add ``quarter_count`` and the ``total`` of ``q01`` to ``q04``, which is null if all quarters are null."""
    count_sql = " + ".join(f"int({column} IS NOT NULL)" for column in QUARTER_COLUMNS)
    return pivoted_df.selectExpr(
        "*",
        f"{count_sql} AS quarter_count",
        f"{rounded_sum_sql(*QUARTER_COLUMNS)} AS total",
    )


def rounded_sum_sql(*columns: str) -> str:
    """Build SQL for the rounded sum of the non-null ``columns``, added in a deterministic order."""
    sum_sql = " + ".join(f"coalesce({column}, 0)" for column in columns)
    return f"if(coalesce({', '.join(columns)}) IS NULL, NULL, round({sum_sql}, {DECIMALS}))"


def _period_max_exprs(value_sql: str, periods: Sequence[str]) -> list[Column]:
    return [
        F.expr(
            f"max({value_sql}) FILTER (WHERE period = '{period}') AS {PERIOD_COLUMNS[period]}"
        )
        for period in periods
    ]
