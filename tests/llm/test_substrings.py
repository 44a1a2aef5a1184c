import hashlib
import random
from collections import defaultdict

import pytest
import xxhash

from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from vintagelake.llm.de_bruijn import find_path_traversals
from vintagelake.llm.documents import to_keyed_texts
from vintagelake.llm.queries import read_table, repeated_passages
from vintagelake.llm.substrings import remove_repeated_passages


def brute_force_deduplicate(rows, window):
    """Return the ``doc_id``, word count, removed word count and remaining words for each row."""

    def sort_key(row):
        text_hash = int.from_bytes(
            xxhash.xxh64_digest((row[1] or "").encode(), 42), signed=True
        )
        return row[0] is not None, row[0], text_hash

    seen, results = set(), {}
    for row in sorted(set(rows), key=sort_key):
        words, removed = split_words(row[1]), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        results[row] = (
            row[0],
            len(words),
            len(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
    return [results[row] for row in rows]


def make_overlapping_rows(n_documents):
    """Build documents from slices of a few source texts, so that de Bruijn graph paths branch, merge and loop."""
    rng = random.Random(0)
    sources = [generate_text(seed, 400).split() for seed in range(3)] + [
        ["la"] * 400,
        ["to", "and", "fro"] * 130,
    ]
    rows = []
    for doc_id in rng.sample(range(n_documents), n_documents):
        segments = [
            rng.choice(sources)[rng.randrange(100) :][: rng.randint(1, 300)]
            for _ in range(3)
        ]
        rows.append(
            (doc_id, " ".join(word for segment in segments for word in segment))
        )
    return rows


def run_deduplication(docs, **options):
    rows = remove_repeated_passages(docs, **options).collect()
    return to_sorted_tuples(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    )


def test_deduplication_matches_brute_force_with_edge_cases(spark):
    rows = [
        *make_overlapping_rows(60),
        *make_edge_case_rows(),
        (1006, generate_text(904, 30) + " more"),
        (7000, generate_text(901, 40)),
    ]
    rows.append((7001, f"first {generate_text(902, 60_000)}"))
    assert run_deduplication(
        documents(spark, rows), slab_edges=2000
    ) == to_sorted_tuples(brute_force_deduplicate(rows, 20))


@pytest.mark.parametrize(("window", "hash_bits"), [(3, 0), (1, 3), (20, 8)])
def test_hash_collisions_do_not_affect_results(spark, no_broadcasts, window, hash_bits):
    rows = [
        *make_overlapping_rows(10),
        *((100 + seed, generate_text(seed, 60, 30)) for seed in range(10)),
    ]
    assert run_deduplication(
        documents(spark, rows), window=window, hash_bits=hash_bits
    ) == to_sorted_tuples(brute_force_deduplicate(rows, window))


def test_removes_only_true_duplicates_from_path_with_hash_collision(spark):
    words = [f"w{i}" for i in range(40)]
    traversals = find_path_traversals(
        to_keyed_texts(documents(spark, list(enumerate(words)))), 1, hash_bits=0
    ).collect()
    words_by_path = defaultdict(list)
    for traversal in traversals:
        words_by_path[traversal.path].append(words[traversal.doc.doc_id])
    (shared, *_), (word_a, word_b, *_), *_ = words_by_path.values()
    rows = [(1, f"{shared} {word_a}"), (2, f"{shared} {word_b}")]
    assert [
        traversal.edges
        for traversal in find_path_traversals(
            to_keyed_texts(documents(spark, rows)), 1, 0
        ).collect()
    ] == [2, 2]
    assert run_deduplication(documents(spark, rows), window=1, hash_bits=0) == [
        (1, 2, 0, [shared, word_a]),
        (2, 2, 1, [word_b]),
    ]


def test_paths_split_where_documents_converge_or_diverge(spark):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g"), (3, "x c d e y")]
    traversals = find_path_traversals(
        to_keyed_texts(documents(spark, rows)), 2
    ).collect()
    paths = defaultdict(set)
    for traversal in traversals:
        paths[traversal.path].add(
            (traversal.doc.doc_id, traversal.start, traversal.edges)
        )
    expected = [
        {(1, 0, 2), (2, 0, 2)},
        {(1, 2, 2), (2, 2, 2), (3, 1, 2)},
        {(1, 4, 2), (2, 4, 2)},
    ]
    assert sorted(paths.values(), key=min) == expected


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, "one\n\na b\tc two  a b c\nthree")]
    actual = (
        remove_repeated_passages(documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == ["a b c", "one\n\ntwo  three"]
    assert [tuple(span) for span in actual[1].removed] == [(1, 4), (5, 8)]


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = to_sorted_tuples(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (*row[:3], hashlib.sha256(" ".join(row[3]).encode()).hexdigest())
        for row in brute_force_deduplicate(rows, 20)
    ]
    assert to_sorted_tuples(repeated_passages(spark, sample_dir)) == to_sorted_tuples(
        expected
    )
