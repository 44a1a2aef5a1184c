"""Split documents into contiguous, size-balanced shards using global prefix sums of their byte sizes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vintagelake.llm.dataflow import sort_by_document, store, with_partition_offsets
from vintagelake.llm.documents import to_keyed_rows, null_to_empty


def assign_shards(docs: DataFrame, n_shards: int, row_bytes: int = 8) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row, replacing any input columns with those names.

    ``size`` is the text's UTF-8 byte length plus ``row_bytes``. Rows are sorted by ``doc_id``, the total byte range
    is split into ``n_shards`` equal ranges, and each row is assigned to the one containing its midpoint. A shard
    deviates from its target size by at most the largest row. ``slot`` is the zero-based position within a shard.
    Texts are shuffled once, and no task has to process a whole shard.

    A null text counts as zero bytes. Null ids sort first, ties are broken by text hash, and duplicate rows get
    adjacent slots. Texts are never split, so a very long text, or too few rows, can leave a shard empty.
    Empty input returns no rows.
    """
    if n_shards < 1 or row_bytes < 1:
        raise ValueError("n_shards and row_bytes must be at least 1")
    size = F.octet_length(null_to_empty("row.text")).cast("bigint") + row_bytes
    with_sizes = sort_by_document(to_keyed_rows(docs)).select(
        "row", size.alias("size"), F.spark_partition_id().alias("part")
    )
    schema = StructType(
        [
            *with_sizes.schema,
            *StructType.fromDDL("rows_before bigint, bytes_before bigint"),
        ]
    )
    with_offsets = with_partition_offsets(
        store(with_sizes.mapInArrow(_add_running_totals, schema)), "size"
    )

    sharded = with_offsets.selectExpr(
        "row",
        "size",
        f"int(cast(2 * (part_amount + bytes_before) + size AS decimal(20)) * {n_shards} DIV (2 * total)) AS shard",
        "part_rows + rows_before AS number",
    )
    # Small enough to broadcast: one row per shard.
    shard_starts = F.broadcast(
        sharded.groupBy("shard").agg(F.min("number").alias("first"))
    )
    row = (
        F.col("row").withField("size", F.col("size")).withField("shard", F.col("shard"))
    )
    row_with_slot = row.withField("slot", F.col("number") - F.col("first"))
    return (
        sharded.join(shard_starts, "shard")
        .select(row_with_slot.alias("row"))
        .select("row.*")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write :func:`assign_shards` output to a new folder as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _add_running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the number of rows and bytes that precede each row in its partition."""
    n_rows = n_bytes = 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        indexed_batch = batch.append_column(
            "rows_before", pa.array(n_rows + np.arange(len(sizes)))
        )
        yield indexed_batch.append_column(
            "bytes_before", pa.array(n_bytes + np.cumsum(sizes) - sizes)
        )
        n_rows = n_rows + len(sizes)
        n_bytes = n_bytes + int(sizes.sum())
