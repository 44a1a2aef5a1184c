"""Exact substring deduplication: remove long passages that already occur earlier in the corpus.

Repeated paths in the corpus's de Bruijn graph are candidate duplicates. Each path traversal is verified against
the source text at its offsets, and the earliest occurrence of each distinct passage is kept.
"""

import hashlib
import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.dataflow import salted_join, store
from vintagelake.llm.de_bruijn import EDGES_PER_CHUNK, find_path_traversals
from vintagelake.llm.documents import iter_arrow_values, to_keyed_texts

WINDOW_WORDS = 20

_WORD_AND_SPACING = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    hash_bits: int = 32,
    slab_edges: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, deduplicated ``text`` and ``removed`` word spans.

    A word and its trailing whitespace are removed if it is part of a sequence of ``window`` words that also starts
    earlier: in a document with a smaller ``doc_id``, or earlier in the same text. Matches are evaluated against the
    original input. ``hash_bits`` and ``slab_edges`` trade compute for memory and never change the result.

    Null texts are treated as empty, texts shorter than the window are unchanged, and long texts are not truncated.
    Null ids sort first, and different texts with the same id are ordered by hash. Rows with the same id and text
    count as one document and get the same result. Other columns are ignored. Empty input returns no rows.
    """
    if window < 1 or slab_edges < 1 or not 0 <= hash_bits <= 32:
        raise ValueError(
            "window and slab_edges must be at least 1, and hash_bits from 0 to 32"
        )
    texts = to_keyed_texts(docs)
    duplicates = _find_repeated_occurrences(
        texts, find_path_traversals(texts, window, hash_bits, slab_edges), window
    )
    span = F.struct(
        "start", (F.col("start") + F.col("edges") + window - 1).alias("end")
    )
    spans = duplicates.groupBy("doc").agg(F.collect_set(span).alias("spans"))

    @F.arrow_udf(
        "n_words bigint, n_removed bigint, text binary, removed array<struct<start: int, end: int>>"
    )
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        result_type = pa.struct(
            {
                "n_words": pa.int64(),
                "n_removed": pa.int64(),
                "text": pa.binary(),
                "removed": spans_type,
            }
        )
        return pa.array(
            map(
                _remove_spans,
                iter_arrow_values(texts),
                iter_arrow_values(starts),
                iter_arrow_values(ends),
            ),
            result_type,
            size=len(texts),
        )

    deduplicated = texts.join(spans, "doc", "left").select(
        "doc.doc_id", remove_spans_udf("text", "spans.start", "spans.end").alias("left")
    )
    return deduplicated.select("doc_id", "left.*").withColumn(
        "text", F.col("text").cast("string")
    )


def _find_repeated_occurrences(
    texts: DataFrame, traversals: DataFrame, window: int
) -> DataFrame:
    """Return the traversals whose exact word sequence occurs earlier in the corpus.

    A path maps to multiple distinct passages only on a hash collision. Some of its windows may still be true
    duplicates, so such a path is split into single edges that are checked individually.
    """
    digests = store(_with_passage_digest(texts, traversals, window))
    by_digest = digests.groupBy("path", "edges", "spelling").agg(
        F.min(F.struct("doc", "start")).alias("first")
    )
    first_occurrences = store(by_digest.select("path", "edges", "first.*"))
    duplicates = digests.join(first_occurrences, ["doc", "start"], "left_anti").select(
        "doc", "start", "edges"
    )

    collisions = (
        first_occurrences.filter("edges > 1")
        .groupBy("path")
        .count()
        .filter("count > 1")
        .select("path")
    )
    if collisions.isEmpty():
        return duplicates
    exploded = salted_join(digests, collisions, "path", ["doc"]).selectExpr(
        "*", "explode(sequence(0, edges - 1)) AS step"
    )
    single_edges = exploded.selectExpr(
        "doc", "start + step AS start", "1 AS edges", "path + step AS path"
    )
    return duplicates.union(_find_repeated_occurrences(texts, single_edges, window))


def _with_passage_digest(
    texts: DataFrame, traversals: DataFrame, window: int
) -> DataFrame:
    """Add a ``spelling`` column with a cryptographic digest of the words that each traversal covers."""

    def hash_passages(
        text: bytes, starts: list[int], edge_counts: list[int]
    ) -> list[bytes]:
        words = text.split()
        passages = (
            b" ".join(words[start : start + n_edges + window - 1])
            for start, n_edges in zip(starts, edge_counts)
        )
        return [
            hashlib.blake2b(passage, digest_size=16).digest() for passage in passages
        ]

    @F.arrow_udf("array<binary>")
    def hash_passages_udf(
        texts: pa.Array, starts: pa.Array, edge_counts: pa.Array
    ) -> pa.Array:
        digests = map(
            hash_passages,
            iter_arrow_values(texts),
            iter_arrow_values(starts),
            iter_arrow_values(edge_counts),
        )
        return pa.array(digests, pa.list_(pa.binary()), size=len(texts))

    by_document = traversals.groupBy("doc").agg(
        F.collect_set(F.struct("start", "edges", "path")).alias("visit")
    )
    hashed = texts.join(by_document, "doc").withColumn(
        "spelling", hash_passages_udf("text", "visit.start", "visit.edges")
    )
    return hashed.select("doc", F.inline(F.arrays_zip("visit", "spelling"))).select(
        "doc", "visit.*", "spelling"
    )


def _remove_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    if not starts:
        return len(text.split()), 0, text, []
    words = _WORD_AND_SPACING.findall(text)
    in_span = (
        np.cumsum(
            np.bincount(starts, minlength=len(words) + 1)
            - np.bincount(ends, minlength=len(words) + 1)
        )
        > 0
    )
    bounds = np.flatnonzero(np.diff(in_span, prepend=False)).tolist()
    remaining_text = b"".join(compress(words, (~in_span).tolist()))
    return (
        len(words),
        int(in_span.sum()),
        remaining_text,
        list(zip(bounds[::2], bounds[1::2])),
    )
