import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_sorted_tuples, documents, make_edge_case_rows
from vintagelake.llm import mixing

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 9000 + ["books"] * 1000 + [None] * 250
    return documents(
        spark,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )


def test_poisson_quantile_matches_direct_summation(spark):
    def compute_quantile(probability, mean):
        pmf = (
            (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
            if mean
            else [1]
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = [
        (u, mean)
        for u in (1e-9, 0.2, 0.5, 0.9, 1 - 1e-9)
        for mean in (0.0, 0.01, 1.0, 7.5, 2000.0)
    ]
    df = spark.createDataFrame(cases, "u double, mean double")
    result = df.withColumn("k", mixing.poisson_quantile(F.col("u"), F.col("mean")))
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (*case, compute_quantile(*case)) for case in cases
    )


def test_mix_has_target_weights_and_poisson_copy_counts(docs):
    rates = mixing.compute_sampling_rates(
        docs, {"web": 5, "books": 4, None: 1, "absent": 9}, epochs=2
    )
    mixed = mixing.mix_sources(docs, rates).collect()
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx(
        {"web": 10250, "books": 8200, None: 2050}, rel=0.06
    )
    copy_counts = np.bincount([row.doc_id for row in mixed], minlength=10250)[
        9000:10000
    ]
    assert copy_counts.var() == pytest.approx(8.2, rel=0.15)
    assert len({(row.doc_id, row["copy"]) for row in mixed}) == len(mixed)


def test_default_shares_are_proportional_to_sqrt_of_source_size(docs):
    shares = {
        row.source: row.share for row in mixing.compute_sampling_rates(docs).collect()
    }
    assert shares == pytest.approx({"web": 6 / 9, "books": 2 / 9, None: 1 / 9})


def test_output_is_globally_shuffled_and_reproducible(docs, no_broadcasts):
    rates = mixing.compute_sampling_rates(docs)
    mixed = mixing.mix_sources(docs, rates).collect()
    keys = [row.shuffle_key for row in mixed]
    ids = [row.doc_id for row in mixed]
    assert keys == sorted(keys) and abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.05
    unnumbered = mixing.mix_sources(docs.repartition(7), rates, numbered=False)
    assert (
        unnumbered.dtypes == docs.dtypes
        and [row.doc_id for row in unnumbered.collect()] == ids
    )
    assert [
        row.doc_id for row in mixing.mix_sources(docs, rates, seed=1).collect()
    ] != ids


def test_small_source_is_upsampled_to_target_size(spark):
    docs = documents(
        spark,
        [(0, "a", "rare"), *((doc_id, "a", "web") for doc_id in range(1, 5000))],
        SCHEMA,
    )
    mixed = mixing.mix_sources(
        docs, mixing.compute_sampling_rates(docs, {"rare": 1})
    ).collect()
    assert len(mixed) == pytest.approx(5000, rel=0.06)
    assert to_sorted_tuples(
        (row.doc_id, row["copy"]) for row in mixed
    ) == to_sorted_tuples((0, copy) for copy in range(len(mixed)))


def test_edge_case_rows_pass_through_unchanged(spark):
    docs = documents(
        spark, [(*row, None) for row in make_edge_case_rows()], SCHEMA
    ).withColumn("copy", F.lit("old"))
    mixed = mixing.mix_sources(docs, mixing.compute_sampling_rates(docs, epochs=12))
    assert (
        mixed.columns == [*docs.columns, "shuffle_key"]
        and dict(mixed.dtypes)["copy"] == "int"
    )
    copy_counts = Counter(to_sorted_tuples(mixed.drop("copy", "shuffle_key")))
    assert copy_counts.keys() == set(to_sorted_tuples(docs.drop("copy")))
    assert all(n % 2 == 0 for row, n in copy_counts.items() if row[0] == 1005)


def test_empty_input_and_zero_total_weight(spark, docs):
    assert mixing.mix_sources(documents(spark, [], SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="positive weight"):
        mixing.compute_sampling_rates(docs, {"absent": 1})
