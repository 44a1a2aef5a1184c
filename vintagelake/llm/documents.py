"""How documents are identified and handed to tasks."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of anything but ASCII white space: the same words as those of Python's ``bytes.split``.
WORD_PATTERN = r"\S+"

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def document_key() -> Column:
    """A row's identity and place in document order, as the column ``doc``.

    It is never null, and the text's hash tells apart and orders different texts under one id.
    """
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("doc")


def null_to_empty(name: str = "text") -> Column:
    """A string column with null read as the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc``, and ``text`` as UTF-8 bytes."""
    return docs.select(document_key(), null_to_empty().cast("binary").alias("text"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """``doc``, and the whole ``row`` as a struct, in which no name can clash with a working column."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def iter_arrow_values(values: pa.Array) -> Iterator:
    """An Arrow column's values one at a time, so that a batch of texts is not held twice."""
    return (value.as_py() for value in values)
