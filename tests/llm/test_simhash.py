import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from vintagelake.llm import bit_planes, simhash
from vintagelake.llm.components import connected_components
from vintagelake.llm.queries import near_duplicates, read_table


def compute_reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_clusters(fingerprints, radius):
    """Label each fingerprint with the smallest index in its connected component, comparing all pairs."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints[None, :]) <= radius
    )
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def make_nearby_fingerprints(seed, n):
    """Generate fingerprints, mostly by flipping a few bits of earlier ones, so distances near the radius are common."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n:
        neighbor = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 8))
        )
        fingerprints.append(neighbor if rng.random() < 0.9 else rng.getrandbits(64))
    return list(dict.fromkeys(fingerprints))


def compute_expected_clusters(rows):
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    labels = brute_force_clusters(fingerprints, 4)
    ids_by_label = {}
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label.setdefault(label, set()).add(doc_id)
    return [
        (row[0], fingerprint, min(ids_by_label[label] - {None}, default=None))
        for row, fingerprint, label in zip(rows, fingerprints, labels)
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_popcount(radius):
    fingerprints = make_nearby_fingerprints(radius, 1500)
    actual = bit_planes.find_component_roots(
        np.array(fingerprints, np.uint64),
        np.full(len(fingerprints), len(fingerprints)),
        radius,
    )
    assert actual.tolist() == brute_force_clusters(fingerprints, radius)


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**9, 10**11])
def test_pairs_within_radius_share_a_bucket_in_at_least_one_table(n_fingerprints):
    masks = simhash.choose_table_masks(n_fingerprints, 4)
    rng = random.Random(0)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(3000)
    ]
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )
    assert (
        len(masks) <= 35
        and n_fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks)
        <= 2048
    )


def test_bucket_tiling_preserves_connected_components(spark, no_broadcasts):
    signed = np.sort(
        np.array(make_nearby_fingerprints(1, 600), np.uint64).view(np.int64)
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed.tolist()], "fingerprint bigint"
    )
    roots = connected_components(
        simhash.build_fingerprint_edges(fingerprints_df, 4, tile_rows=16)
    )
    expected = zip(
        signed.tolist(),
        signed[brute_force_clusters(signed.view(np.uint64), 4)].tolist(),
    )
    assert to_sorted_tuples(roots) == to_sorted_tuples(
        (node, root) for node, root in expected if node != root
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(100, 400)
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "node bigint, smaller bigint")
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 400), 999)
    ]
    assert to_sorted_tuples(roots) == to_sorted_tuples(expected)


def make_near_duplicate_rows():
    original = generate_text(1, 1500)
    variants = [
        (10 + n, original.replace(original.split()[50 * n], "changed", 1))
        for n in range(20)
    ]
    return [
        (5, original),
        (4, original.upper()),
        (None, original),
        *variants,
        (40, "a b"),
        (41, "A\tb"),
        *make_edge_case_rows(),
    ]


def test_clusters_match_brute_force(spark):
    actual = simhash.cluster_near_duplicates(
        documents(spark, make_near_duplicate_rows())
    ).collect()
    unsigned_rows = [(doc_id, signed % 2**64, root) for doc_id, signed, root in actual]
    assert to_sorted_tuples(unsigned_rows) == to_sorted_tuples(
        compute_expected_clusters(make_near_duplicate_rows())
    )
    assert sum(row.component_id == 4 for row in actual) > 15


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = documents(spark, make_near_duplicate_rows())
    deduplicated_df = simhash.drop_near_duplicates(docs)
    expected = {
        row
        for row, (doc_id, _, root) in zip(
            make_near_duplicate_rows(),
            compute_expected_clusters(make_near_duplicate_rows()),
        )
        if doc_id == root
    }
    assert deduplicated_df.dtypes == docs.dtypes and to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(expected)


def test_empty_input(spark):
    assert simhash.cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in compute_expected_clusters(rows)
    ]
    assert to_sorted_tuples(near_duplicates(spark, sample_dir)) == to_sorted_tuples(
        expected
    )
