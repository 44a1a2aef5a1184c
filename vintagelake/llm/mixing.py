"""Mix sources to target weights using Poisson sampling and a global shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.dataflow import lookup_join, get_shuffle_partitions, store
from vintagelake.llm.documents import to_keyed_rows, null_to_empty

COPIES_PER_BLOCK = 64


def compute_sampling_rates(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return ``n_docs``, ``size``, the target ``share`` of the mix and the required sampling ``rate`` per ``source``.

    Size is the total character count plus one per document. Shares are proportional to ``weights``, where unlisted
    sources get zero, or by default to size raised to ``exponent``: 1 keeps the original proportions and 0 weights
    all sources equally. The mix is ``epochs`` times the size of the input. Null is treated as its own source.
    """
    if epochs < 0 or min((weights or {}).values(), default=0) < 0:
        raise ValueError("epochs and weights must not be negative")
    weight = (
        F.pow("size", F.lit(exponent))
        if weights is None
        else _get_configured_weight(weights)
    )
    sizes_df = docs_df.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(F.length(null_to_empty()) + 1).alias("size")
    )
    sources_df = store(sizes_df.withColumn("weight", weight))
    # Sum as decimals so that the total, and therefore the sample, does not depend on summation order.
    total_size, total_weight = sources_df.agg(
        F.sum("size"), F.sum(F.col("weight").cast("decimal(38, 18)"))
    ).first()
    if total_size and not total_weight:
        raise ValueError("no source of these documents has a positive weight")
    share = F.col("weight") / float(total_weight or 1)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return sources_df.select(
        "source", "n_docs", "size", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    docs_df: DataFrame,
    rates_df: DataFrame | None = None,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Replicate each row a Poisson-distributed number of times, with its source's rate as the mean, then shuffle.

    ``rates_df`` has ``source`` and ``rate``, and defaults to :func:`compute_sampling_rates`. The result has the input
    columns and, if ``numbered``, a zero-based ``copy`` index and the ``shuffle_key`` by which it is globally sorted.
    These two overwrite input columns of the same name. Counts and order depend only on ``seed``, ``doc_id`` and
    ``text``, so the mix is deterministic across retries and partitionings.

    Rows with null IDs or null, empty or very long texts are sampled normally and left unchanged. Rows with the same
    ID and text each get the same number of copies. Sources without a rate are dropped. Empty input returns no rows.
    """
    rates_df = compute_sampling_rates(docs_df) if rates_df is None else rates_df
    n_partitions = get_shuffle_partitions(docs_df)
    with_source_df = to_keyed_rows(docs_df).withColumn("source", F.struct("row.source"))
    with_rate_df = lookup_join(
        with_source_df,
        rates_df.select(F.struct("source").alias("source"), "rate"),
        "source",
        ["doc"],
    )

    n_copies = poisson_quantile(
        _hash_to_unit_interval(F.xxhash64(F.lit(seed), "doc")), F.col("rate")
    )
    sampled_df = with_rate_df.select("doc", "row", n_copies.alias("count"))
    blocks_df = sampled_df.selectExpr(
        "*", f"explode(sequence(0, count, {COPIES_PER_BLOCK})) AS first"
    ).filter("first < count")
    if not rates_df.filter(F.col("rate") > COPIES_PER_BLOCK).isEmpty():
        # Repartition so that the few tasks reading a small, heavily upsampled source don't write all its copies.
        blocks_df = blocks_df.repartition(n_partitions, "doc", "first")
    last_copy = F.least(F.col("first") + COPIES_PER_BLOCK, F.col("count")) - 1
    copies_df = blocks_df.select(
        "doc", "row", F.explode(F.sequence("first", last_copy)).alias("copy")
    )

    # Shuffle keys are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    keyed_df = copies_df.withColumn(
        "shuffle_key", F.xxhash64(F.lit(seed), "doc", "copy")
    )
    partitioned_df = keyed_df.repartitionById(
        n_partitions,
        F.floor(_hash_to_unit_interval(F.col("shuffle_key")) * n_partitions).cast(
            "int"
        ),
    )
    numbered_row = (
        F.col("row")
        .withField("copy", F.col("copy"))
        .withField("shuffle_key", F.col("shuffle_key"))
    )
    shuffled_df = partitioned_df.sortWithinPartitions("shuffle_key")
    return (
        shuffled_df.select(numbered_row.alias("row")) if numbered else shuffled_df
    ).select("row.*")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    The probability mass is computed in log space, since P(X = 0) underflows for means above about 745.
    The search range is truncated where the remaining tail probability is below double precision.
    """

    def build_state(count: Column, log_mass: Column, prev_cdf: Column) -> Column:
        return F.struct(
            count.alias("count"),
            log_mass.alias("log_mass"),
            (prev_cdf + F.exp(log_mass)).alias("covered"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = build_state(count, acc.log_mass + F.log(mean / count), acc.covered)
        return F.when(acc.covered > probability, acc).otherwise(next_state)

    counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 10).cast("int"))
    return F.aggregate(
        counts, build_state(F.lit(0), -mean.cast("double"), F.lit(0.0)), update_state
    )["count"]


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a signed 64-bit hash monotonically to [0, 1)."""
    return F.shiftright(hash_value, 16) / 2.0**48 + 0.5


def _get_configured_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())),
    )
    source_weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )
