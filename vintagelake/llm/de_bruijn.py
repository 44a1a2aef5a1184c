"""Build the compacted de Bruijn graph of a corpus, restricted to repeated edges.

Every window of ``k`` words is an edge between its first and its last ``k - 1`` words, and a document is a walk
through the graph. Edges are compared by a short hash, so different windows may collide but equal ones always
match. Each window has a global coordinate, consecutive within a document, and a repeated edge's ID (``name``) is
the smallest coordinate at which it occurs. Edge IDs are therefore also consecutive along a non-branching path.

One row per window would be too expensive, so windows are shuffled in arrays: each task groups its documents into
chunks (``slab``), deduplicates the edges within each chunk and sends each one to its hash bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vintagelake.llm.dataflow import salted_join, get_shuffle_partitions, store
from vintagelake.llm.documents import KEY_TYPE, iter_arrow_values

EDGES_PER_CHUNK = 1 << 20
# Paths are also split at edge IDs that are multiples of this, which bounds the junctions joined to each walk.
_EDGES_PER_BLOCK = 256
_TEXT_BYTES_PER_BUCKET = 6 << 20
_COORDINATES_PER_PARTITION = 1 << 40
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_DOCUMENT_TYPE = pa.struct(
    {
        "doc": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "edges": pa.int64(),
    }
)
# Three message types share this schema. ``slab`` is the chunk's start coordinate; ``places`` are relative to it.
#   request to a bucket:    the edge ``hashes`` and their first positions in the chunk (``places``)
#   response from a bucket: the IDs (``names``) and ``places`` of the edges that also occur in other chunks
#   metadata (no bucket):   the chunk's ``documents``, and the ``places`` that duplicate ``earlier`` ones within it
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "slab": pa.int64(),
        "places": pa.list_(pa.int32()),
        "hashes": pa.list_(pa.int32()),
        "names": pa.list_(pa.int64()),
        "earlier": pa.list_(pa.int32()),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)


def find_path_traversals(
    texts_df: DataFrame,
    k: int,
    hash_bits: int = 32,
    edges_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Return ``doc, start, edges, path`` for each traversal of a repeated, non-branching path by a document (``doc, text``).

    A junction is a node at which some document enters or leaves a run of consecutive edge IDs. Joining
    the walks with the junctions splits them into paths that are always traversed end to end, so equal windows
    always have the same offset in the same path. ``hash_bits`` is the hash width used within a bucket.
    """
    walks_df = store(
        _find_repeated_walks(texts_df, k, hash_bits, edges_per_chunk)
    ).withColumn("block", F.expr(f"name DIV {_EDGES_PER_BLOCK}"))
    endpoints_df = walks_df.selectExpr(
        "block", "explode(array(name, name + edges)) AS junction"
    ).distinct()
    junctions_df = endpoints_df.groupBy("block").agg(
        F.sort_array(F.collect_list("junction")).alias("junctions")
    )
    traversals_df = salted_join(walks_df, junctions_df, "block", ["doc"]).selectExpr(
        "*",
        "explode(sequence(array_position(junctions, name), array_position(junctions, name + edges) - 1)) AS next",
    )
    return traversals_df.selectExpr(
        "doc",
        "int(start + junctions[next - 1] - name) AS start",
        "int(junctions[next] - junctions[next - 1]) AS edges",
        "junctions[next - 1] AS path",
    )


def _find_repeated_walks(
    texts_df: DataFrame, k: int, hash_bits: int, edges_per_chunk: int
) -> DataFrame:
    """Return runs of repeated edges with consecutive IDs as ``doc, start, edges, name``; ``start`` is a word offset."""
    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        4 * get_shuffle_partitions(texts_df), n_bytes // _TEXT_BYTES_PER_BUCKET
    )

    def emit_edge_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_start = TaskContext.get().partitionId() * _COORDINATES_PER_PARTITION
        for documents, hashes in _iter_chunks(batches, k, edges_per_chunk):
            buckets = (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
            edges = (
                buckets << np.uint64(32) | hashes & np.uint64((1 << hash_bits) - 1)
            ).view(np.int64)
            yield from _build_edge_messages(chunk_start, documents, edges).to_batches()
            chunk_start += len(hashes)

    # Sort so that a retried task produces the same chunks regardless of input row order.
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    messages_df = texts_df.sortWithinPartitions("doc").mapInArrow(
        emit_edge_messages, schema
    )
    routed_df = messages_df.withColumn(
        "bucket", F.coalesce("bucket", -1 - F.col("slab"))
    )
    responses_df = routed_df.groupBy("bucket").applyInArrow(
        _assign_shared_edge_ids, schema
    )
    return responses_df.groupBy("slab").applyInArrow(
        _assemble_walks, f"doc {KEY_TYPE}, start bigint, edges bigint, name bigint"
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], k: int, edges_per_chunk: int
) -> Iterator[tuple[list[dict], np.ndarray]]:
    """Yield chunks of whole documents with about ``edges_per_chunk`` windows in total, along with the window hashes."""
    documents, word_hashes, n_edges = [], [], 0
    for batch in batches:
        for doc, text in zip(
            iter_arrow_values(batch["doc"]), iter_arrow_values(batch["text"])
        ):
            if len(words := text.split()) >= k:
                word_hashes.append(
                    np.fromiter(
                        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
                    )
                )
                documents.append({"doc": doc, "edges": len(words) - k + 1})
                n_edges += len(words) - k + 1
            if n_edges >= edges_per_chunk:
                yield documents, _hash_windows(word_hashes, k)
                documents, word_hashes, n_edges = [], [], 0
    if documents:
        yield documents, _hash_windows(word_hashes, k)


def _hash_windows(documents: list[np.ndarray], k: int) -> np.ndarray:
    """Compute a polynomial hash of every ``k``-word window that does not cross a document boundary."""
    word_hashes = np.concatenate(documents)
    hashes = np.zeros(len(word_hashes) - k + 1, np.uint64)
    for offset in range(k):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    doc_indices = np.repeat(
        np.arange(len(documents), dtype=np.int32),
        [len(document) for document in documents],
    )
    return hashes[doc_indices[: len(hashes)] == doc_indices[k - 1 :]]


def _build_edge_messages(
    chunk_start: int, documents: list[dict], edges: np.ndarray
) -> pa.Table:
    positions = np.argsort(edges)
    starts, lengths = _find_runs(edges[positions])
    first_positions = np.minimum.reduceat(positions, starts)
    distinct_edges = edges[first_positions]
    requests = _collect_lists_by_key(
        "bucket",
        distinct_edges >> 32,
        places=first_positions,
        hashes=distinct_edges.astype(np.int32),
    )
    requests["slab"] = np.full(len(requests["bucket"]), chunk_start)

    first_seen = np.repeat(first_positions, lengths)
    is_duplicate = positions != first_seen
    metadata = {
        "slab": [chunk_start],
        "places": [positions[is_duplicate]],
        "earlier": [first_seen[is_duplicate]],
        "documents": [documents],
    }
    return pa.concat_tables(
        [_build_message_table(requests), _build_message_table(metadata)]
    )


def _assign_shared_edge_ids(messages: pa.Table) -> pa.Table:
    """Assign IDs to the edges in one bucket that occur in multiple chunks. Chunk metadata passes through unchanged."""
    if messages["documents"][0].is_valid:
        return messages
    hashes = _flatten_to_numpy(messages["hashes"])
    positions = _flatten_to_numpy(messages["places"])
    chunk_starts = np.repeat(
        messages["slab"].to_numpy(), pc.list_value_length(messages["places"]).to_numpy()
    )
    order = np.argsort(hashes)
    starts, lengths = _find_runs(hashes[order])
    edge_ids = np.empty(len(order), np.int64)
    edge_ids[order] = np.repeat(
        np.where(
            lengths > 1,
            np.minimum.reduceat((chunk_starts + positions)[order], starts),
            -1,
        ),
        lengths,
    )
    is_shared = edge_ids >= 0
    return _build_message_table(
        _collect_lists_by_key(
            "slab",
            chunk_starts[is_shared],
            places=positions[is_shared],
            names=edge_ids[is_shared],
        )
    )


def _assemble_walks(messages: pa.Table) -> pa.Table:
    """Resolve the ID of every repeated edge in one chunk and merge consecutive edges into walks."""
    metadata = messages.filter(pc.field("documents").is_valid())
    responses = messages.filter(pc.field("names").is_valid())
    doc_keys, n_edges = (
        pc.list_flatten(metadata["documents"]).combine_chunks().flatten()
    )
    doc_offsets = np.append(0, np.cumsum(n_edges))
    first_seen = _flatten_to_numpy(metadata["earlier"]).astype(np.int64)
    edge_ids = np.full(doc_offsets[-1], -1)
    edge_ids[first_seen] = metadata["slab"][0].as_py() + first_seen
    edge_ids[_flatten_to_numpy(responses["places"])] = _flatten_to_numpy(
        responses["names"]
    )
    edge_ids[_flatten_to_numpy(metadata["places"])] = edge_ids[first_seen]

    positions = np.flatnonzero(edge_ids >= 0)
    edge_ids = edge_ids[positions]
    doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
    ranks = np.arange(len(positions))
    starts, lengths = _find_runs(
        doc_indices, positions - ranks, edge_ids - ranks, edge_ids // _EDGES_PER_BLOCK
    )
    doc_indices = doc_indices[starts]
    return pa.table(
        {
            "doc": doc_keys.take(doc_indices),
            "start": positions[starts] - doc_offsets[doc_indices],
            "edges": lengths,
            "name": edge_ids[starts],
        }
    )


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which every column is constant."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def _collect_lists_by_key(
    key_col: str, keys: np.ndarray, **columns: np.ndarray
) -> dict:
    """Return one row per run of equal ``keys``, with each column's values for that run collected into a list."""
    starts, _ = _find_runs(keys)
    offsets = pa.array(np.append(starts, len(keys)), pa.int32())
    return {
        key_col: keys[starts],
        **{
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        },
    }


def _build_message_table(columns: dict) -> pa.Table:
    nulls = [None] * len(columns["slab"])
    return pa.table(
        {
            field.name: pa.array(columns.get(field.name, nulls)).cast(field.type)
            for field in _MESSAGE_SCHEMA
        }
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
