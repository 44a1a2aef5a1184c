from collections import Counter

from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from vintagelake.llm import quality
from vintagelake.llm.queries import quality_verdicts, read_table


def compute_expected_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_match_brute_force(spark):
    rows = [
        (seed, generate_text(seed, 5 + 3 * seed, 3).replace(". ", ".\n"))
        for seed in range(40)
    ] + make_edge_case_rows()
    rows += [
        (50, "a|b #\n\n \n \na|b #\na|b #\r"),
        (51, "a b c d e " * 2 + generate_text(1, 40)),
        (52, "x " * 6),
    ]
    result = quality.evaluate_documents(documents(spark, rows))
    expected = to_sorted_tuples(
        (doc_id, *compute_expected_statistics(text)) for doc_id, text in rows
    )
    assert (
        to_sorted_tuples(result.select("doc_id", *quality.STATISTICS, "base_failed"))
        == expected
    )
    assert result.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_each_rule_removes_only_matching_lines(spark):
    valid_text = f"{generate_text(1, 60)}\n\n{generate_text(2, 60)} They read the privacy policy | twice!\n“Done?”\n完成。"
    invalid_lines = {
        "navigation": "Home | About us | Contact.",
        "boilerplate": "All rights reserved.",
        "excess_punctuation": "BUY!! NOW!! $$$",
        "no_punctuation": "latest posts by date",
    }
    rows = [
        (doc_id, f"{line}\n{valid_text}")
        for doc_id, line in enumerate(invalid_lines.values())
    ] + [(9, valid_text)]
    result = (
        quality.evaluate_documents(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.broken_rules for row in result] == [
        [rule] for rule in invalid_lines
    ] + [[]]
    assert all(row.kept and row.clean_text == valid_text for row in result)


def test_document_is_kept_unless_removed_text_exceeds_threshold(spark):
    valid_text = generate_text(1, 20)
    rows = [
        (extra_chars, f"{valid_text}\n{'x' * (len(valid_text) + extra_chars)}")
        for extra_chars in (1, 2)
    ]
    assert to_sorted_tuples(
        quality.evaluate_documents(documents(spark, rows)).select("doc_id", "kept")
    ) == [(1, True), (2, False)]
    single_rule_result = quality.evaluate_documents(
        documents(spark, rows), {"boilerplate": quality.is_boilerplate}
    )
    assert all(row.kept for row in single_rule_result.collect())


def test_cleaning_preserves_schema_and_duplicate_rows(spark):
    docs = documents(
        spark, [*make_edge_case_rows(), (1, f"Menu\n{generate_text(1, 30)}")]
    )
    cleaned = quality.clean_documents(docs)
    assert cleaned.dtypes == docs.dtypes
    expected = [
        row for row in make_edge_case_rows() if len(split_words(row[1])) >= 10
    ] + [(1, generate_text(1, 30))]
    assert to_sorted_tuples(cleaned.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )


def test_empty_input(spark):
    assert quality.evaluate_documents(documents(spark, [])).isEmpty()
    assert quality.clean_documents(documents(spark, [])).isEmpty()


def test_quality_verdicts_agree_with_sample_labels(spark, sample_dir):
    labelled_results = quality_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in labelled_results.filter("NOT base_failed").collect()
    )
    assert (
        confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]
        and confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
    )
