"""Corpus pipeline from raw documents to token records: clean, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. Every stage except
the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.llm import decontamination, mixing, quality, simhash
from vintagelake.llm.dataflow import store
from vintagelake.llm.queries import read_table, write_and_verify_tokens

OUTPUT_SETTING = "spark.vintagelake.corpus.output"


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that fail the quality rules, including null and empty texts."""
    return quality.clean_documents(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Duplicate rows also cluster, as do texts with no words."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with benchmark items. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Copies keep their id."""
    return mixing.mix_sources(docs, numbered=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write one token record per row, then read back and summarize each. A null text yields only the EOS token.

    Records keep the shuffled order from the mix stage, since sorting by id would make a document's copies adjacent.
    Output goes to the new directory configured by :data:`OUTPUT_SETTING`, or under ``spark.checkpoint.dir`` if unset.
    """
    return write_and_verify_tokens(
        docs, spark.conf.get(OUTPUT_SETTING, None), keep_order=True
    )


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_records", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read.

    See each stage's operator for how it handles nulls, very long texts, duplicate rows and extra columns.
    The result is empty if the input is empty or every document is filtered out.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
