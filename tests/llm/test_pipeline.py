import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_text,
)
from vintagelake.llm.dataflow import store
from vintagelake.llm.token_records import read_records
from vintagelake.session import scoped_settings


@pytest.fixture
def data_dir(spark, tmp_path):
    items = spark.createDataFrame(
        [(0, generate_text(7, 30))], "item_id bigint, text string"
    )
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def table(spark, rows):
    columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.expr("nullif(string(doc_id % 3), '0')"),
    }
    return documents(spark, rows).withColumns(
        {**columns, "n_chars": F.length("text").cast("bigint")}
    )


def test_each_stage_produces_expected_output(spark, data_dir):
    clean_rows = [(seed, generate_text(seed, 80)) for seed in range(100, 160)]
    dirty_rows = [
        (1, "BUY!! NOW!! " + generate_text(1, 30).replace(" ", "!! ")),
        (2, f"Home | Shop\n{generate_text(2, 80)}"),
    ]
    dirty_rows += [
        (3, generate_text(2, 80)),
        (4, f"{generate_text(4, 80)} {generate_text(7, 30)}"),
    ]
    results = [table(spark, [*clean_rows, *dirty_rows, *make_edge_case_rows()])]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    _, cleaned, deduplicated, decontaminated, mixed, records = (
        to_sorted_tuples(result.select("doc_id")) for result in results
    )
    retained_ids = [
        (doc_id,)
        for doc_id in (*range(100, 160), 2, None, 1004, 1005, 1006, 1006, -(2**63))
    ]
    assert cleaned == to_sorted_tuples([*retained_ids, (3,), (4,), (1005,)])
    assert deduplicated == to_sorted_tuples(
        [*retained_ids, (4,)]
    ) and decontaminated == to_sorted_tuples(retained_ids)
    assert to_sorted_tuples(
        results[3].filter("doc_id = 2").select("text", "n_chars")
    ) == [(generate_text(2, 80), len(generate_text(2, 80)))]
    assert (
        set(mixed) <= set(retained_ids)
        and len(mixed) > len(set(mixed))
        and records == mixed
    )

    written_ids = [row.doc_id for row in results[-1].orderBy("start").collect()]
    assert written_ids == [row.doc_id for row in results[-2].collect()]
    assert list(filter(None, written_ids)) != sorted(filter(None, written_ids))


def test_writes_records_to_configured_output_dir(spark, data_dir):
    with scoped_settings(spark, {corpus_pipeline.OUTPUT_SETTING: f"{data_dir}/tokens"}):
        corpus_pipeline.tokenize(spark, table(spark, [(1, None)]), data_dir)
    assert to_sorted_tuples(read_records(spark, f"{data_dir}/tokens").drop("ids")) == [
        (1, 0, 1)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_fully_filtered_input_yields_no_records(spark, data_dir, rows):
    table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir)
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
