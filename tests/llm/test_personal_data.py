"""Tests for personal data (PII) detection. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_text,
)
from vintagelake.llm.personal_data import find_personal_data
from vintagelake.llm.queries import personal_data_spans, read_table


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 9 <= len(digits) <= 15,
    ),
}


def find_expected_spans(text):
    spans = [
        (kind, match.start(), match.end())
        for kind, (regex, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_identifiers(findings, rows):
    texts = dict(rows)
    spans = findings.documents.selectExpr("doc_id", "inline(spans)").filter(
        "kind = 'identifier'"
    )
    return {texts[span.doc_id][span.start : span.end] for span in spans.collect()}


def test_detected_spans_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "0255",
        "256",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "😀",
        "\n",
    ]
    fragments += ["+1 (555) 555-0100", "é", "(", "token=", "x9y8z7w6"]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(400)
    ] + make_edge_case_rows()
    result = find_personal_data(documents(spark, rows)).documents.collect()
    base_spans = [
        (
            row.doc_id,
            [
                (s.kind, s.start, s.end)
                for s in row.spans
                if s.kind in REFERENCE_DETECTORS
            ],
        )
        for row in result
    ]
    assert to_sorted_tuples(base_spans) == to_sorted_tuples(
        (doc_id, find_expected_spans(text)) for doc_id, text in rows
    )
    extra_spans = [
        (row, span)
        for row in result
        for span in row.spans
        if span.kind not in REFERENCE_DETECTORS
    ]
    assert extra_spans
    for row, span in extra_spans:
        assert [
            other
            for other in row.spans
            if other.start < span.end and span.start < other.end
        ] == [span]


def test_very_long_sequences_and_duplicate_rows(spark):
    rows = [
        (1, "7" * 300_000 + " a@b.example"),
        (2, "a@b" + ".c" * 100_000),
        (3, "1.1.1.1; " * 5000),
    ]
    rows += [(None, "x 1.1.1.1")] * 2
    result = find_personal_data(documents(spark, rows)).documents.collect()
    summary = to_sorted_tuples(
        (row.doc_id, len(row.spans), row.spans[-1].end) for row in result
    )
    assert summary == to_sorted_tuples(
        [
            (1, 1, 300_012),
            (2, 1, 200_003),
            (3, 5000, 44_998),
            (None, 1, 9),
            (None, 1, 9),
        ]
    )


def make_bootstrapping_rows():
    """Return rows that need two bootstrapping iterations.

    Email addresses seed the pattern ``reach _``, which matches badge ids. Those ids then seed ``badge _``,
    which matches one more identifier.
    """
    texts = [
        f"{generate_text(n, 5)} reach u{n}@mail.example {generate_text(n + 100, 5)}"
        for n in range(60)
    ]
    texts += [
        f"{generate_text(n + 200, 5)} reach B-{1000 + n} {generate_text(n + 300, 5)}"
        for n in range(12)
    ]
    texts += [
        f"{generate_text(n + 400, 5)} badge B-{1000 + n} {generate_text(n + 500, 5)}"
        for n in range(12)
    ]
    texts += ["Her badge 77/4410/X expired."]
    texts += [f"Built on 2024-01-{n:02d} again." for n in range(1, 29)] + [
        "Built on 10.0.0.1 again."
    ] * 300
    return list(enumerate(texts))


def test_high_confidence_patterns_discover_identifiers_iteratively(spark):
    rows = make_bootstrapping_rows()
    badge_ids = {f"B-{1000 + n}" for n in range(12)}
    assert (
        collect_identifiers(
            find_personal_data(documents(spark, rows), max_iterations=1), rows
        )
        == badge_ids
    )
    findings = find_personal_data(documents(spark, rows))
    assert collect_identifiers(findings, rows) == badge_ids | {"77/4410/X"}
    confidence = {row.pattern: row.confidence for row in findings.patterns.collect()}
    assert confidence["reach _"] > confidence["badge _"] and "on _" not in confidence


def test_explicit_seeds_and_labelled_secrets_without_broadcasts(spark, no_broadcasts):
    texts = [f"patient MRN{n:05d}" for n in range(10)] + [
        'Password: "hunter2024"',
        "order 20240101-7",
    ]
    rows = list(enumerate(texts))
    seeds = spark.createDataFrame([(f"mrn{n:05d}",) for n in range(8)], "value string")
    identifiers = collect_identifiers(
        find_personal_data(documents(spark, rows), seeds), rows
    )
    assert identifiers == {f"MRN{n:05d}" for n in range(10)} | {"hunter2024"}


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).documents.isEmpty()


def test_query_returns_counts_and_digest_of_validated_spans(spark, sample_dir):
    def build_expected_row(row):
        spans = find_expected_spans(row.text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        return (
            row.doc_id,
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS),
            digest,
        )

    expected = to_sorted_tuples(
        map(build_expected_row, read_table(spark, sample_dir, "documents").collect())
    )
    assert (
        to_sorted_tuples(personal_data_spans(spark, sample_dir).drop("spans"))
        == expected
    )
