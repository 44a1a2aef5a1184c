"""Predefined queries: each applies one operator to a full table in ``data_dir`` and returns per-row results.

The tables are ``documents``, ``pages``, ``benchmark`` and ``conversations``, each stored as ``<name>.parquet``.
Long results are returned as digests, so that two runs can be compared without storing their texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.llm import (
    decontamination,
    extraction,
    mixing,
    personal_data,
    quality,
    sharding,
    simhash,
    substrings,
    token_records,
)
from vintagelake.llm.documents import WORD_PATTERN, null_to_empty
from vintagelake.storage.folder import Folder
from vintagelake.storage.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
N_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{Folder(spark, data_dir).pattern}/{name}.parquet")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, dropping the surrounding boilerplate."""
    texts = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_blocks", "n_main_blocks")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes the quality filter, and the line rules it violates."""
    results = quality.evaluate_documents(read_table(spark, data_dir, "documents"))
    return results.drop("clean_text").withColumn(
        "broken_rules", F.array_join("broken_rules", ",")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the validated matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).documents.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in personal_data.PII_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*personal_data.PII_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of the documents, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining words joined by spaces."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    remaining_text = F.array_join(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token records, then read them back and return a summary of each record."""
    return write_and_verify_tokens(read_table(spark, data_dir, "documents"))


def write_and_verify_tokens(
    docs: DataFrame,
    path: str | None = None,
    tokenizer_dir: str | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Write token records, sorted by id unless ``keep_order``, and read back ``doc_id, start, n_tokens, ids_crc32``.

    ``path`` defaults to a new folder under ``spark.checkpoint.dir``, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    path = path or scratch_folder(docs.sparkSession, "tokens").path
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_records.write_records(
        docs, path, tokenizer_file, END_ID, by_word=True, keep_order=keep_order
    )
    records = token_records.read_records(docs.sparkSession, path)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a digest of the matched item ids, and a contamination flag."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so they cannot be added incrementally."""
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(null_to_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
