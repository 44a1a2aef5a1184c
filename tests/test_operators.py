"""Tests for the generic operators against brute-force reference implementations."""

import random
from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support.building import make_df
from tests.support.comparing import sort_rows, collect_sorted_rows
from vintagelake.operators import kmeans, rules
from vintagelake.operators.compare import compare_rows
from vintagelake.operators.latest import deduplicate_by_key
from vintagelake.operators.numbering import with_row_number
from vintagelake.operators.timeline import Timeline
from vintagelake.operators.upsert import upsert
from vintagelake.session import scoped_settings

RULES = {"positive": "n > 0", "it's even": "n % 2 = 0"}


@pytest.fixture
def numbers(spark):
    return make_df(
        spark,
        [("a", 2), ("a", 3), ("b", -1), ("b", None), ("c", 4)],
        "source_file string, n int",
    )


def test_rules_split_rows_and_treat_null_as_invalid(numbers):
    both_rules = ["it's even", "positive"]
    assert collect_sorted_rows(rules.filter_valid_rows(numbers, RULES)) == [
        ("a", 2),
        ("c", 4),
    ]
    assert collect_sorted_rows(rules.filter_invalid_rows(numbers, RULES)) == [
        ("a", 3, ["it's even"]),
        ("b", None, both_rules),
        ("b", -1, both_rules),
    ]


def test_validate_groups_aggregates_violations_across_rows(numbers):
    assert collect_sorted_rows(
        rules.validate_groups(numbers, RULES, "source_file")
    ) == [
        ("a", 2, 1, ["it's even"]),
        ("b", 2, 2, ["it's even", "positive"]),
        ("c", 1, 0, []),
    ]


def test_count_violations_reports_every_rule(numbers):
    assert collect_sorted_rows(rules.count_violations(numbers, RULES)) == [
        ("it's even", 5, 3, 2),
        ("positive", 5, 2, 1),
    ]
    assert collect_sorted_rows(rules.count_violations(numbers.limit(0), RULES)) == [
        ("it's even", 0, 0, 0),
        ("positive", 0, 0, 0),
    ]


def test_enforce_rules_raises_despite_downstream_filter_and_column_pruning(numbers):
    validated_df = rules.enforce_rules(numbers.repartition(2), {"positive": "n > 0"})
    with pytest.raises(SparkRuntimeException, match="broken rule: positive"):
        validated_df.filter("source_file = 'c'").select("source_file").collect()
    assert (
        rules.enforce_rules(
            numbers.filter("source_file != 'b'"), {"positive": "n > 0"}
        ).count()
        == 3
    )


def test_deduplicate_by_key_keeps_whole_rows_and_breaks_ties_deterministically(spark):
    rows = [(1, None, "z"), (1, 5, None), (1, 5, "a"), (1, 4, "y"), (None, None, None)]
    for input_rows in (rows, rows[::-1]):
        deduplicated_df = deduplicate_by_key(
            make_df(spark, input_rows, "id int, version int, `a.b` string"),
            ["id"],
            ["version"],
        )
        assert collect_sorted_rows(deduplicated_df) == [(None, None, None), (1, 5, "a")]


def test_upsert_replaces_whole_rows_and_aligns_source_to_target_schema(spark):
    target_df = make_df(
        spark, [("a", 1, "x"), ("b", 2, "y")], "name string, size bigint, url string"
    )
    source_df = make_df(
        spark,
        [("7", "b", True), (None, "c", True)],
        "size string, name string, surplus boolean",
    )
    merged_df = upsert(target_df, source_df, ["name"])
    assert merged_df.dtypes[:3] == target_df.dtypes
    assert collect_sorted_rows(merged_df) == [
        ("a", 1, "x", "kept"),
        ("b", 7, None, "updated"),
        ("c", None, None, "inserted"),
    ]
    rerun_df = upsert(merged_df.drop("merge_action"), source_df, ["name"])
    assert collect_sorted_rows(rerun_df.drop("merge_action")) == collect_sorted_rows(
        merged_df.drop("merge_action")
    )


@pytest.mark.parametrize("block", [None, "at DIV 7", "at"])
def test_timeline_results_are_independent_of_block_partitioning(spark, block):
    rng = random.Random(3)
    rows_per_key = {None: 5, "hot": 80, "single": 1}
    times_by_key = {
        key: rng.sample(range(-99, 99), num_rows)
        for key, num_rows in rows_per_key.items()
    }
    rows = sort_rows(
        (key, event_time, rng.randint(0, 99))
        for key in times_by_key
        for event_time in times_by_key[key]
    )
    expected = []
    for _, group in groupby(rows, itemgetter(0)):
        group_rows = list(group)
        values = [None, *(value for *_, value in group_rows), None]
        for position, row in enumerate(group_rows, 1):
            expected.append(
                (
                    *row,
                    values[position - 1],
                    values[position + 1],
                    max(values[1:position], default=None),
                    position,
                )
            )

    timeline = Timeline(["key"], ["at"], block)
    result_df = timeline.with_previous(
        make_df(spark, rows, "key string, at int, value int"), "value", "previous"
    )
    result_df = timeline.with_next(result_df, "value", "next")
    result_df = timeline.with_earlier_max(result_df, F.col("value"), "record")
    assert collect_sorted_rows(timeline.with_position(result_df, "place")) == expected


def test_row_numbers_are_sequential_across_partitions_with_ties(spark):
    values = [None, *[5] * 200, *range(100)]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(
            make_df(spark, zip(values), "n int").repartition(4), ["n"], "row_no"
        )
    assert collect_sorted_rows(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(sort_rows(zip(values)), 1)
    ]


@pytest.mark.parametrize(
    "right, differing",
    [
        ([("a", 1.0), ("a", 1.0), (None, None)], 0),
        ([("a", 1.0), ("a", 1.0 + 1e-12), (None, None)], 0),
        ([("a", 1.0), ("a", 1.001), (None, None)], 2),
        ([("a", 1.0), (None, None)], 1),
        ([("a", 1.0), ("a", 1.0), (None, 0.0)], 2),
        ([], 3),
    ],
)
def test_compare_rows_counts_unmatched_rows(spark, right, differing):
    dfs = (
        make_df(spark, rows, "name string, x double")
        for rows in ([("a", 1.0), ("a", 1.0), (None, None)], right)
    )
    assert collect_sorted_rows(compare_rows(*dfs)) == [(3, len(right), differing)]


def test_kmeans_converges_and_is_independent_of_partitioning(spark):
    points = np.random.default_rng(1).normal(size=(60, 3)).round(3)
    points_df = make_df(
        spark, enumerate(points.tolist()), "id int, point array<double>"
    )
    assignments = collect_sorted_rows(kmeans.cluster(points_df, 4))
    labels = np.array([row[2] for row in assignments])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert [row[3] for row in assignments] == pytest.approx(distances.min(axis=1))
    assert (
        collect_sorted_rows(kmeans.cluster(points_df.repartition(5), 4)) == assignments
    )


def test_kmeans_recovers_well_separated_clusters(spark):
    points = np.repeat(np.eye(6), 30, axis=0) + np.random.default_rng(2).normal(
        scale=0.1, size=(180, 6)
    )
    assignments = collect_sorted_rows(
        kmeans.cluster(
            make_df(spark, enumerate(points.tolist()), "id int, point array<double>"), 6
        )
    )
    assert len({(point_id // 30, label) for point_id, _, label, _ in assignments}) == 6


def test_kmeans_caps_cluster_count_at_number_of_distinct_points(spark):
    points_df = make_df(spark, [([1.0],), ([1.0],), ([2.0],)], "point array<double>")
    assignments = collect_sorted_rows(kmeans.cluster(points_df, 6))
    assert assignments[0] == assignments[1] and assignments[0][1] != assignments[2][1]
    assert {distance for *_, distance in assignments} == {0}


def test_kmeans_reinitializes_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "_fitted_centres", lambda *_: np.array([[0.0], [500.0], [10.0]])
    )
    points_df = make_df(
        spark,
        [([value],) for value in (0.0, 1.0, 10.0, 11.0, 30.0)],
        "point array<double>",
    )
    assert [
        distance for *_, distance in collect_sorted_rows(kmeans.cluster(points_df, 3))
    ] == [0.5, 0.5, 0.5, 0.5, 0]
