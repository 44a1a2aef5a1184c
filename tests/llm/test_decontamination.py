import hashlib
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_text,
)
from vintagelake.llm import decontamination
from vintagelake.llm.queries import benchmark_overlap, read_table

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_contamination(rows, items, window=13):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def make_contaminated_corpus():
    items = [
        (2, generate_text(1, 30)),
        (10, generate_text(1, 30)),
        (10, "Word"),
        (None, "ÉCOLE İstanbul"),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (5, "la " * 15),
        (5, "la " * 15),
        (6, generate_text(903, 50)),
        (7, " ".join(generate_text(902, 60_000).split()[-13:])),
    ]
    ngram_13, ngram_12 = (
        " ".join(generate_text(1, 30).split()[5 : 5 + n]) for n in (13, 12)
    )
    rows = [
        (1, f"{generate_text(2, 247)} {ngram_13.upper().replace(' ', '--')}"),
        (2, f"{generate_text(2, 248)} {ngram_13}"),
    ]
    return [*rows, (3, ngram_12), (4, "la " * 40), *make_edge_case_rows()], items


def test_contamination_matches_brute_force_on_edge_cases(spark):
    rows, items = make_contaminated_corpus()
    result = decontamination.measure_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert to_sorted_tuples(result.drop("matches")) == to_sorted_tuples(
        brute_force_contamination(rows, items)
    )
    assert to_sorted_tuples(
        result.filter("doc_id IN (1, 2, 3) AND contaminated").select("doc_id")
    ) == [(1,)]


def test_frequent_terms_without_broadcasts(spark, no_broadcasts):
    rows = [(seed, generate_text(seed, 150, 4)) for seed in range(30)]
    items = [(seed, generate_text(100 + seed, 4 + seed, 4)) for seed in range(8)]
    result = decontamination.measure_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA), window=6
    )
    assert to_sorted_tuples(result.drop("matches")) == to_sorted_tuples(
        brute_force_contamination(rows, items, 6)
    )


@pytest.mark.parametrize(
    ("slop", "wanted"), [(0, [1]), (1, [1, 2, 3]), (2, [1, 2, 3, 4])]
)
def test_proximity_search_allows_insertions_and_transpositions(spark, slop, wanted):
    texts = {
        1: "z a b c d",
        2: "a b z c d",
        3: "a c b d",
        4: "a b z z c d",
        5: "a b c",
        6: "b c d b c d",
    }
    index = decontamination.build_index(documents(spark, list(texts.items())))
    phrases = spark.createDataFrame(
        [("q", list("abcd"))], "item_id string, words array<string>"
    )
    matches = decontamination.search(index, phrases, slop).join(
        index.filter("key IS NOT NULL"), "doc"
    )
    assert sorted(row.key.doc_id for row in matches.collect()) == wanted


def test_saved_index_supports_phrase_search_and_contamination_checks(spark, tmp_path):
    rows = [
        (1, "A b, c a b"),
        (1, "A b, c a b"),
        (None, "x a b"),
        (2, None),
        (3, "b a"),
    ]
    decontamination.build_index(documents(spark, rows)).write.parquet(
        str(tmp_path / "index")
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    items = [(7, "a B"), (7, "a B"), (8, None)]
    matches = decontamination.find_phrases(index, documents(spark, items, ITEMS_SCHEMA))
    assert to_sorted_tuples(matches) == to_sorted_tuples(
        [(7, 1, 0, 2), (7, 1, 3, 2)] * 2 + [(7, None, 1, 2)]
    )
    contamination = decontamination.measure_contamination_from_index(
        index, documents(spark, items, ITEMS_SCHEMA)
    )
    assert to_sorted_tuples(contamination.drop("matches")) == to_sorted_tuples(
        brute_force_contamination(rows, items)
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows, items = make_contaminated_corpus()
    docs = documents(spark, rows)
    result = decontamination.drop_contaminated(
        docs, documents(spark, items, ITEMS_SCHEMA)
    )
    expected = [
        row
        for row, metrics in zip(rows, brute_force_contamination(rows, items))
        if not metrics[-1]
    ]
    assert result.dtypes == docs.dtypes and to_sorted_tuples(
        result.select("doc_id", "text")
    ) == to_sorted_tuples(expected)


def test_empty_corpus_or_benchmark(spark):
    rows = [(1, "a b")]
    assert decontamination.measure_contamination(
        documents(spark, []), documents(spark, rows, ITEMS_SCHEMA)
    ).isEmpty()
    result = decontamination.measure_contamination(
        documents(spark, rows), documents(spark, [], ITEMS_SCHEMA)
    )
    assert to_sorted_tuples(result) == [(1, 2, 0, [], [], False)]


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            *id_and_counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *id_and_counts, item_ids, contaminated in brute_force_contamination(
            rows, read_table(spark, sample_dir, "benchmark").collect()
        )
    ]
    assert to_sorted_tuples(benchmark_overlap(spark, sample_dir)) == to_sorted_tuples(
        expected
    ) and any(row[-1] for row in expected)
