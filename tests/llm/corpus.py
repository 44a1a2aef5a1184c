"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with intermediate or output columns, or that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "_salt",
    "_from",
    "part",
    "size",
    "count",
    "rate",
    "verdict",
    "root",
    "term",
    "a.b",
    "x y",
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of random words that contain no digits."""
    rng = random.Random(seed)
    words = [
        "".join("abcdefghij"[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == n_words - 1) for i, word in enumerate(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, unusual whitespace, duplicate rows and duplicate ids."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \n\t\x0b\r\x0c "),
        (None, generate_text(901, 40)),
        (None, None),
        (1004, generate_text(902, 60_000)),
        (1005, generate_text(903, 50)),
        (1005, generate_text(903, 50)),
        (1006, generate_text(904, 30)),
        (1006, generate_text(905, 30)),
        (-(2**63), "ÉCOLE İstanbul 😀 a b c\x1cd\x85e\x00 " + generate_text(906, 25)),
        (2**63 - 1, "Word"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, adding extra columns with conflicting names."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).checkpoint()


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
