import zlib
from collections import Counter

import pytest

from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_text,
)
from vintagelake.llm import sharding
from vintagelake.llm.queries import balanced_shards, read_table


def get_record_size(text):
    return len((text or "").encode()) + 8


def assert_shards_match_prefix_sums(assignments, n_shards):
    assignments = sorted(assignments, key=lambda row: (row.shard, row.slot))
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in assignments]
    assert sort_keys == sorted(sort_keys)
    total_size = sum(row.size for row in assignments)
    prefix_sum = 0
    shard_counts = Counter()
    for row in assignments:
        shard = (2 * prefix_sum + row.size) * n_shards // (2 * total_size)
        assert (row.shard, row.slot) == (shard, shard_counts[shard])
        prefix_sum, shard_counts[shard] = prefix_sum + row.size, shard_counts[shard] + 1


@pytest.mark.parametrize("n_shards", [1, 7, 1000])
def test_shard_assignments_match_prefix_sums_on_edge_cases(spark, n_shards):
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            *((seed, generate_text(seed, seed)) for seed in range(300)),
            *[(150, "same")] * 200,
        ],
    )
    assignments = sharding.assign_shards(docs, n_shards)
    assert assignments.columns == [*docs.columns, "shard", "slot"]
    assert to_sorted_tuples(
        assignments.drop("size", "shard", "slot")
    ) == to_sorted_tuples(docs.drop("size"))
    assert all(row.size == get_record_size(row.text) for row in assignments.collect())
    assert_shards_match_prefix_sums(assignments.collect(), n_shards)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    sharding.write_shards(
        documents(spark, [(doc_id, "text") for doc_id in range(40)]),
        str(tmp_path / "out"),
        4,
    )
    result = spark.read.parquet(str(tmp_path / "out")).select("doc_id", "shard", "slot")
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, *divmod(doc_id, 10)) for doc_id in range(40)
    )


def test_empty_input(spark):
    assert sharding.assign_shards(documents(spark, []), 3).isEmpty()


def test_shards_are_balanced_on_sample_data(spark, sample_dir):
    assignments = balanced_shards(spark, sample_dir).collect()
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = [
        (row.doc_id, get_record_size(row.text), zlib.crc32(row.text.encode()))
        for row in docs
    ]
    assert to_sorted_tuples(row[:3] for row in assignments) == to_sorted_tuples(
        expected
    )
    assert_shards_match_prefix_sums(assignments, 24)
    shard_sizes = [
        sum(row.size for row in assignments if row.shard == shard)
        for shard in range(24)
    ]
    assert max(abs(size - sum(shard_sizes) / 24) for size in shard_sizes) <= max(
        row.size for row in assignments
    )
