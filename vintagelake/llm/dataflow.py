"""Helpers for materializing intermediate results, skew-resistant joins and prefix sums over partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.session import scoped_settings
from vintagelake.storage.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.vintagelake.lookup.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64

_STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(df: DataFrame) -> DataFrame:
    """Write a step's result under ``spark.checkpoint.dir``, free the step's shuffle files and read it back."""
    with scoped_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may be skewed on any join key, to a ``lookup_df`` with few rows per key.

    Rows with the same key are distributed across all partitions by a salt hashed from ``salt_cols``. Each lookup
    row is replicated only for the salts that occur with its key, so rare keys are not replicated. Salting by
    the join key alone has no effect, so that case falls back to a plain join, which scans ``df`` only once.
    """
    if list(salt_cols) == [on]:
        return df.join(lookup_df, on, how)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(4 * get_shuffle_partitions(df)))
    )
    salted_lookup_df = salted_df.select(on, "_salt").distinct().join(lookup_df, on)
    return salted_df.join(salted_lookup_df, [on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise fall back to :func:`salted_join`.

    The limit is 32 MiB unless the session sets ``spark.vintagelake.lookup.broadcastBytes``. Above it, inner and
    semi joins first drop most unmatched rows without a shuffle, using a Bloom filter that fits within the limit.
    Estimating the size takes an extra scan of ``lookup_df``, so it should already be materialized.
    """
    limit_bytes = int(
        df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT_BYTES)
        )
    )
    size_bytes, n_rows = lookup_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*")))), F.count("*")
    ).first()
    if (size_bytes or 0) + n_rows * _ROW_OVERHEAD_BYTES <= limit_bytes:
        return df.join(F.broadcast(lookup_df), on, how)
    n_words = limit_bytes // _ROW_OVERHEAD_BYTES
    # Equal keys of different types hash differently, and a filter with more keys than bits drops few rows.
    key_types_match = df.select(on).dtypes == lookup_df.select(on).dtypes
    if how in ("inner", "left_semi") and key_types_match and n_rows < 64 * n_words:
        df = apply_bloom_filter(df, lookup_df, on, n_words)
    return salted_join(df, lookup_df, on, salt_cols, how)


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: str, n_words: int
) -> DataFrame:
    """Keep the rows whose join key is in ``lookup_df``, plus some false positives, without shuffling ``df``.

    Each key's hash sets one bit in ``n_words`` 64-bit words, so the broadcast size is bounded for any lookup table.
    """
    word_index = F.expr(f"pmod(shiftright(xxhash64({on}), 6), {n_words})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({on}) & 63))")
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bitmap_df),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def with_partition_offsets(df: DataFrame, amount_col: str) -> DataFrame:
    """Add ``part_rows`` and ``part_amount``, summed over preceding partitions, and the grand ``total`` of ``amount_col``.

    ``part`` is the ID of the partition that wrote a materialized row, so the window functions
    and the broadcast handle only one row per partition.
    """
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    full_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = df.groupBy("part").agg(
        F.count("*").alias("rows"), F.sum(amount_col).alias("amount")
    )
    offsets_df = totals_df.select(
        "part",
        F.coalesce(F.sum("rows").over(preceding_window), F.lit(0)).alias("part_rows"),
        F.coalesce(F.sum("amount").over(preceding_window), F.lit(0)).alias(
            "part_amount"
        ),
        F.sum("amount").over(full_window).alias("total"),
    )
    return df.join(F.broadcast(offsets_df), "part")


def sort_by_document(keyed_df: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc``, breaking partitioning ties by source partition ID to avoid skew."""
    salted_df = keyed_df.withColumn("_from", F.spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        get_shuffle_partitions(keyed_df), "doc", "_from"
    )
    return partitioned_df.sortWithinPartitions("doc").drop("_from")
