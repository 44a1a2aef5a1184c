"""Main-text extraction: a decision tree classifies each text block using its own and its two neighbours' features.

The features are the word counts and link densities of Kohlschütter, Fankhauser and Nejdl, "Boilerplate
Detection using Shallow Text Features" (2010), plus the region indicated by the markup. The fitted tree is
compiled into a single column expression, so pages are classified without a shuffle.
"""

import csv
from importlib import resources

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.llm.dataflow import store
from vintagelake.llm.documents import iter_arrow_values, null_to_empty
from vintagelake.llm.html_blocks import BLOCK_TYPE, text_blocks


def load_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the default training data: manually described and labelled blocks of typical page layouts."""
    lines = (
        (resources.files(__package__) / "labelled_blocks.csv").read_text().splitlines()
    )
    table = pa.Table.from_pylist(
        [
            {"position": position, **row}
            for position, row in enumerate(csv.DictReader(lines))
        ]
    )
    return spark.createDataFrame(table).selectExpr(
        "page", "position", "boolean(main)", "region", "int(words)", "int(link_words)"
    )


def train_block_tree(
    labelled_df: DataFrame, max_depth: int = 8
) -> DecisionTreeClassificationModel:
    """Fit the decision tree on the blocks of fully labelled pages (``page, position, main, region, words, link_words``)."""
    block = F.struct("position", "main", "region", "words", "link_words")
    pages_df = _with_article_flag(
        labelled_df.groupBy("page").agg(
            F.array_sort(F.collect_list(block)).alias("blocks")
        )
    )
    training_df = pages_df.select(
        "*", F.posexplode("blocks").alias("index", "block")
    ).select(
        F.col("block.main").cast("double").alias("label"),
        array_to_vector(F.array(*_build_features(F.col("index")))).alias("features"),
    )
    return DecisionTreeClassifier(maxDepth=max_depth, maxBins=128, seed=0).fit(
        store(training_df)
    )


def extract_main_text(
    pages_df: DataFrame, model: DecisionTreeClassificationModel | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_blocks`` and ``n_main_blocks`` for each page.

    The ``html`` is parsed in full. Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks are separated by a blank line. Null or empty HTML yields empty text, null IDs and URLs
    pass through, duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    root = (
        model or train_block_tree(load_labelled_blocks(pages_df.sparkSession))
    )._java_obj.rootNode()

    @F.arrow_udf(f"array<{BLOCK_TYPE}>")
    def parse_blocks(html: pa.Array) -> pa.Array:
        block_type = pa.struct(
            {
                "text": pa.string(),
                "words": pa.int32(),
                "link_words": pa.int32(),
                "region": pa.string(),
            }
        )
        return pa.array(
            map(text_blocks, iter_arrow_values(html)),
            pa.list_(block_type),
            size=len(html),
        )

    parsed_df = pages_df.select(
        "page_id",
        "url",
        parse_blocks(F.make_valid_utf8(null_to_empty("html"))).alias("blocks"),
    )
    classified_df = _with_article_flag(parsed_df).withColumn(
        "main",
        F.filter(
            "blocks", lambda _, index: _tree_to_condition(root, _build_features(index))
        ),
    )
    return classified_df.select(
        "page_id",
        "url",
        F.array_join("main.text", "\n\n").alias("text"),
        F.size("blocks").alias("n_blocks"),
        F.size("main").alias("n_main_blocks"),
    )


def _with_article_flag(pages_df: DataFrame) -> DataFrame:
    """Add ``has_article``. The ``explode`` stops the optimizer from inlining the array scan into the per-block expression."""
    return pages_df.withColumn(
        "has_article", F.explode(F.array(F.array_contains("blocks.region", "article")))
    )


def _build_features(index: Column) -> list[Column]:
    """Build the feature columns for the block at ``index``. Features of a missing neighbour default to zero."""
    prev_block, block, next_block = (
        F.get("blocks", index + offset) for offset in (-1, 0, 1)
    )
    text_features = [
        value
        for b in (block, prev_block, next_block)
        for value in (b.words, b.link_words / b.words)
    ]
    is_outside_article = (block.region == "furniture") | (
        F.col("has_article") & (block.region != "article")
    )
    return [
        F.coalesce(value.cast("double"), F.lit(0.0))
        for value in (*text_features, block.region == "article", is_outside_article)
    ]


def _tree_to_condition(node: JavaObject, features: list[Column]) -> Column:
    """Convert the subtree rooted at ``node`` into nested ``when``/``otherwise`` expressions."""
    if node.numDescendants() == 0:
        return F.lit(node.prediction() == 1)
    goes_left = features[node.split().featureIndex()] <= node.split().threshold()
    return F.when(goes_left, _tree_to_condition(node.leftChild(), features)).otherwise(
        _tree_to_condition(node.rightChild(), features)
    )
