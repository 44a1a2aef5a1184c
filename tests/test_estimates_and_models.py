"""Tests for results with no SQL equivalent, validated against exact counts, brute force and holdout data."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support.building import make_df
from tests.support.comparing import (
    assert_matches_reference_sql,
    collect_sorted_rows,
    run_reference_sql,
)
from vintagelake.analytics import history, models
from vintagelake.functions.codes import QUARTERS
from vintagelake.queries import history as history_queries
from vintagelake.queries.inputs import Inputs

SILVER_SCHEMA = "series_id string, year int, period string, value double"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return str(request.getfixturevalue(request.param))


def make_quarterly_rows(series_id: str, first_year: int, values) -> list[tuple]:
    return [
        (series_id, first_year + n // 4, QUARTERS[n % 4], float(value))
        for n, value in enumerate(values)
    ]


def test_growth_counts_rows_exactly_and_distinct_keys_within_five_percent(
    spark, data_dir
):
    keys_by_month = defaultdict(list)
    releases = (
        run_reference_sql("releases", data_dir)
        .filter("dataset = 'all_data'")
        .select("landed_at, series_id, year, period")
    )
    for landed_at, *key in releases.fetchall():
        keys_by_month[f"{landed_at:%Y-%m}"].append(tuple(key))
    actual = collect_sorted_rows(history_queries.approx_bronze_growth(spark, data_dir))
    assert [month for month, *_ in actual] == sorted(keys_by_month)
    cumulative_keys = []
    for month, row_count, total_rows, key_count, total_keys in actual:
        cumulative_keys += keys_by_month[month]
        assert (row_count, total_rows) == (
            len(keys_by_month[month]),
            len(cumulative_keys),
        )
        assert (key_count, total_keys) == pytest.approx(
            (len(set(keys_by_month[month])), len(set(cumulative_keys))), rel=0.05, abs=2
        )


def test_value_history_is_unchanged_when_skewed_keys_are_split_into_blocks(
    spark, data_dir
):
    history_df = history.build_value_history(
        Inputs(spark, data_dir).table("all_data"), crowded_versions=4
    )
    assert_matches_reference_sql(history_df, "observation_history", data_dir)


def test_forecasts_capture_trend_and_seasonality_and_ignore_outliers_and_future_data(
    spark,
):
    values = [100 + n + (5, 0, -5, 0)[n % 4] for n in range(20)]
    rows = [
        *make_quarterly_rows("PRU00000013", 2020, values[:16]),
        *make_quarterly_rows("PRU00000023", 2020, [*values[:16], 0, 0, 0, 0]),
        *make_quarterly_rows(
            "PRU00000033", 2020, [*values[:6], values[6] * 10, *values[7:16]]
        ),
        *make_quarterly_rows("PRU00000043", 2020, values[:15]),
        *make_quarterly_rows("PRS00000053", 2020, [1e308, -1e308] * 8),
        *make_quarterly_rows("PRS00000063", 2020, [100] * 15 + [1000]),
    ]
    forecasts = defaultdict(list)
    for series_id, _, forecast, *_ in collect_sorted_rows(
        models.forecast_quarters(make_df(spark, rows, SILVER_SCHEMA), 2024)
    ):
        forecasts[series_id].append(forecast)
    assert np.isfinite(forecasts.pop("PRS00000053")).all()
    assert forecasts.pop("PRS00000063") == [100] * 4
    assert forecasts == dict.fromkeys(
        ["PRU00000013", "PRU00000023", "PRU00000033"], pytest.approx(values[16:])
    )


def test_series_clustering_is_scale_invariant(spark):
    sine_wave = np.sin(np.arange(16)).round(1)
    linear_trend = np.arange(16)
    values_by_series = {
        "PRS00000012": sine_wave,
        "PRS00000022": 3 * sine_wave + 7,
        "PRS00000032": linear_trend,
        "PRS00000042": [1] * 16,
    }
    rows = [
        row
        for series_id, values in values_by_series.items()
        for row in make_quarterly_rows(series_id, 2021, values)
    ]
    assert [
        row[:3]
        for row in collect_sorted_rows(
            models.cluster_series(make_df(spark, rows, SILVER_SCHEMA), 2024)
        )
    ] == [
        ("PRS00000012", "PRS00000012", 2),
        ("PRS00000022", "PRS00000012", 2),
        ("PRS00000032", "PRS00000032", 1),
    ]
