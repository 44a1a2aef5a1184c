"""Near-duplicate detection using SimHash fingerprints and bit-sliced comparison.

When split into ``m`` blocks, fingerprints within Hamming distance ``r`` match on at least ``m - r`` blocks. Each
combination of that many blocks defines a hash table, so comparing only within buckets misses no pair.
Fingerprints are deduplicated before comparison, and oversized buckets are split into tiles to handle skew.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.llm import bit_planes
from vintagelake.llm.components import connected_components
from vintagelake.llm.dataflow import (
    lookup_join,
    salted_join,
    get_shuffle_partitions,
    store,
)
from vintagelake.llm.documents import iter_arrow_values, to_keyed_rows, to_keyed_texts

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

TILE_ROWS = 8192
_MEAN_BUCKET_ROWS = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its cluster.

    ASCII letters are lowercased, and each fingerprint bit is a majority vote over the XXH64 hashes of all shingles
    of ``shingle_words`` words; a shorter text is a single shingle. Fingerprints are connected when their Hamming
    distance is at most ``max_distance``.

    Null and blank texts have fingerprint zero and are clustered like any other. Long texts are not truncated, and a
    tied vote gives a zero bit. Clustering depends only on text, so duplicate rows share a cluster but a shared id
    does not connect rows. A cluster with only null ids has a null id. Other columns are ignored. Empty input
    returns no rows.
    """
    members = _assign_clusters(docs, shingle_words, max_distance)
    clusters = members.groupBy("root").agg(F.min("doc.doc_id").alias("component_id"))
    return salted_join(members, clusters, "root", ["doc"]).select(
        "doc.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by :func:`cluster_near_duplicates`.

    The row with the smallest ``doc_id`` is kept, with nulls sorted last. Ties are broken by text hash,
    then by the other columns.
    """
    doc_counts = (
        _assign_clusters(docs, shingle_words, max_distance)
        .groupBy("doc", "root")
        .count()
    )
    first_doc = F.min(F.struct(F.col("doc.doc_id").isNull(), "doc", "count"))
    canonical = store(
        doc_counts.groupBy("root")
        .agg(first_doc.alias("first"))
        .select("first.doc", "first.count")
    )

    rows = to_keyed_rows(docs)
    excluded_keys = store(
        doc_counts.join(canonical.filter("count = 1"), "doc", "left_anti").select("doc")
    )
    unique_rows = lookup_join(rows, excluded_keys, "doc", ["doc"], "left_anti")
    if (duplicate_keys := canonical.filter("count > 1").select("doc")).isEmpty():
        return unique_rows.select("row.*")
    row_number = F.row_number().over(
        Window.partitionBy("doc").orderBy(F.to_json("row"))
    )
    ranked_rows = lookup_join(
        rows, duplicate_keys, "doc", ["doc"], "left_semi"
    ).withColumn("place", row_number)
    return unique_rows.unionByName(
        ranked_rows.filter("place = 1").drop("place")
    ).select("row.*")


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and ``root``, the smallest fingerprint in its cluster."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in iter_arrow_values(texts)
            ],
            pa.int64(),
        )

    fingerprints = store(
        to_keyed_texts(docs).select("doc", fingerprint_udf("text").alias("fingerprint"))
    )
    roots = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = salted_join(fingerprints, roots, "fingerprint", ["doc"], "left")
    return store(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    majority_bits = (
        bit_planes.unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    )
    return int(np.packbits(majority_bits, bitorder="little").view("<i8")[0])


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``node, smaller`` edges with the same connectivity as all ``fingerprint`` pairs within ``max_distance``.

    Small buckets are batched into comparison groups (cells) of about ``tile_rows`` rows. Larger buckets are
    hash-partitioned into parts of that size, with one cell per pair of parts, so task size is independent of
    bucket size.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    distinct = store(fingerprints.select("fingerprint").distinct())
    n_distinct = distinct.count()
    masks = choose_table_masks(n_distinct, max_distance)
    n_cells = max(
        8 * get_shuffle_partitions(fingerprints), n_distinct * len(masks) // tile_rows
    )

    with_masks = distinct.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")
    )
    bucketed = with_masks.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    part_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    salted = lookup_join(
        bucketed,
        store(part_counts.filter("parts > 1")),
        "bucket",
        ["fingerprint"],
        "left",
    ).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), parts) AS own",
        "explode_outer(sequence(0, parts - 1)) AS other",
    )
    tile_key = "xxhash64(bucket, least(own, other), greatest(own, other))"
    cells = salted.filter("parts IS NULL OR own != other").selectExpr(
        "fingerprint",
        "bucket",
        f"if(parts IS NULL, pmod(bucket, {n_cells}), {tile_key}) AS cell",
    )

    def find_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("bucket")
        nodes = cell["fingerprint"].to_numpy()
        buckets = cell["bucket"].to_numpy()
        bucket_ends = np.searchsorted(buckets, buckets, side="right")
        roots = nodes[
            bit_planes.find_component_roots(
                nodes.view(np.uint64), bucket_ends, max_distance
            )
        ]
        non_root = nodes != roots
        return pa.table(
            {
                "node": np.maximum(nodes, roots)[non_root],
                "smaller": np.minimum(nodes, roots)[non_root],
            }
        )

    return cells.groupBy("cell").applyInArrow(find_edges, "node bigint, smaller bigint")


def choose_table_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks for the fewest hash tables that keep the mean bucket size small. Recall is unaffected."""
    target_bits = math.log2(max(n_fingerprints / _MEAN_BUCKET_ROWS, 1))
    n_blocks = max(max_distance + 1, math.ceil(64 * max_distance / (64 - target_bits)))
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()
