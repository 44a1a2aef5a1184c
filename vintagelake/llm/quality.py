"""Line-level quality filtering: remove lines that violate a rule, then reject documents that lost too much text.

Each document is evaluated independently, so the operator runs in a single pass without a shuffle.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.evaluation import evaluate_once
from vintagelake.llm.documents import WORD_PATTERN, iter_arrow_values, null_to_empty

LineRule = Callable[[Column], Column]

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters that are rare in prose and frequent in markup and spam.
_SYMBOLS = "#*$%&|<>"
_SENTENCE_END_PATTERN = r"""[.!?…:][\p{Pf}\p{Pe}"']*+(?!\S)|[。！？।؟]"""
_MENU_SEPARATOR_PATTERN = r" [|>»›·•/](?!\S)"
# Common phrases in licence lines, cookie notices and site UI text, which appear on short standalone lines.
_BOILERPLATE_PATTERN = (
    r"all rights reserved|(?:licensed|released) under .*(?:licen[sc]e|cc[ -]by)|^(?:©|copyright (?:©|\(c\)|[0-9]))"
    r"|terms of (?:use|service)|privacy policy|cookie policy|uses? cookies|enable javascript|lorem ipsum"
    r"|subscribe to our|^(?:click here|read more|skip to|share this|sign in|log in)\b"
)
_MAX_BOILERPLATE_LINE_CHARS = 200


def lacks_punctuation(line: Column) -> Column:
    """Check whether the line has no sentence-ending punctuation."""
    return ~line.rlike(_SENTENCE_END_PATTERN)


def has_excess_punctuation(line: Column) -> Column:
    """Check whether the line has at least three symbols or exclamation marks, making up over 10% of its length."""
    n_symbols = F.regexp_count(line, F.lit(f"[{_SYMBOLS}!]"))
    return n_symbols > F.greatest(F.lit(2), F.length(line) / 10)


def is_navigation(line: Column) -> Column:
    """Detect menus and breadcrumbs: lines of delimited items that average three words or fewer."""
    n_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN))
    return line.rlike(_MENU_SEPARATOR_PATTERN) & (
        4 * n_separators + 3 >= F.regexp_count(line, F.lit(WORD_PATTERN))
    )


def is_boilerplate(line: Column) -> Column:
    """Detect short lines with a boilerplate phrase. Long lines are treated as prose that mentions the topic."""
    return (F.length(line) <= _MAX_BOILERPLATE_LINE_CHARS) & F.lower(line).rlike(
        _BOILERPLATE_PATTERN
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "excess_punctuation": has_excess_punctuation,
    "no_punctuation": lacks_punctuation,
}


def evaluate_documents(
    docs: DataFrame, rules: Mapping[str, LineRule] = LINE_RULES, max_loss: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept``, ``loss``, ``broken_rules`` and ``clean_text`` per row.

    Text is split on line feeds. A non-blank line is removed by the first of the ``rules`` that it violates,
    and ``loss`` is the fraction of characters in removed lines. ``base_failed`` flags a text with fewer than ten
    words, or with over 20% of its words in repeated 5-grams. A document is ``kept`` unless ``base_failed`` is
    true or its loss exceeds ``max_loss``. Statistics are computed before cleaning.

    Null and empty texts have no words and fail. Long texts are not truncated. Rows are evaluated independently,
    so null ids and duplicate rows are preserved. Other columns are ignored. Empty input returns no rows.
    """
    return _with_quality_result(docs.select("doc_id", "text"), rules, max_loss).select(
        "row.doc_id", "verdict.*"
    )


def clean_documents(
    docs: DataFrame, rules: Mapping[str, LineRule] = LINE_RULES, max_loss: float = 0.5
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with all their columns and the cleaned ``text``."""
    passed = _with_quality_result(docs, rules, max_loss).filter("verdict.kept")
    return passed.select(
        F.col("row").withField("text", F.col("verdict.clean_text")).alias("row")
    ).select("row.*")


def _with_quality_result(
    docs: DataFrame, rules: Mapping[str, LineRule], max_loss: float
) -> DataFrame:
    def evaluate_line(line: Column) -> Column:
        blank_case = F.when(~line.rlike(WORD_PATTERN), F.lit(None).cast("string"))
        violated_rule = reduce(
            lambda cases, name: cases.when(rules[name](line), name), rules, blank_case
        )
        return F.struct(line.alias("text"), violated_rule.alias("rule"))

    @F.arrow_udf("array<bigint>")
    def text_stats_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_stats(text) for text in iter_arrow_values(texts)],
            pa.list_(pa.int64()),
        )

    annotated = docs.select(
        F.struct("*").alias("row"),
        text_stats_udf(null_to_empty().cast("binary")).alias("counts"),
        F.transform(F.split(null_to_empty(), "\n"), evaluate_line).alias("lines"),
    )
    counts = {name: F.col("counts")[i] for i, name in enumerate(STATISTICS)}
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | too_repetitive
    removed_lines = F.filter("lines", lambda line: line.rule.isNotNull())
    loss = F.length(F.array_join(removed_lines.text, "")) / F.greatest(
        F.length("row.text"), F.lit(1)
    )
    result = F.struct(
        *(count.alias(name) for name, count in counts.items()),
        base_failed.alias("base_failed"),
        (~base_failed & (loss <= max_loss)).alias("kept"),
        loss.alias("loss"),
        F.array_sort(F.array_distinct(removed_lines.rule)).alias("broken_rules"),
        F.array_join(
            F.filter("lines", lambda line: line.rule.isNull()).text, "\n"
        ).alias("clean_text"),
    )
    return annotated.select("row", evaluate_once(result).alias("verdict"))


def _compute_text_stats(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(b"".join(words).decode(errors="replace"))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS.encode()))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    is_repeated = [ngram_counts[ngram] > 1 for ngram in ngrams]
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW, int))))
