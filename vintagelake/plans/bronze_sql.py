"""Load bronze with Spark SQL and reconcile the result against the DataFrame implementation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vintagelake.datasets import DATASETS, POPULATION, Dataset
from vintagelake.functions.text import literal, quoted
from vintagelake.operators.combine import union_all
from vintagelake.operators.rules import get_violations_by_file, report_violations
from vintagelake.operators.spread import repartition_by_key
from vintagelake.plans import intake
from vintagelake.plans.sql_forms import bronze_statement
from vintagelake.session import cached, run_concurrently
from vintagelake.storage.lake import Lake
from vintagelake.storage.table import Progress
from vintagelake.streaming.runner import process_available_batches


def load(
    landed: Lake,
    target: Lake,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    strict: bool = False,
    batch_bytes: int | None = None,
) -> int:
    """Stream new files from ``landed`` into the bronze layer of ``target`` using each dataset's SQL statement.

    Headers are skipped without validation. A file with any invalid row is rejected and recorded in the audit table
    ``<dataset>_sql_rejections``. In strict mode it raises ``RuleViolation`` instead, and no table changes.
    Returns the number of rows written by this call.
    """
    intake.enqueue_files(landed, target, datasets, batch_bytes)

    def load_dataset(dataset: Dataset) -> int:
        table = target.bronze(dataset)
        append_batch = partial(_append_batch, landed, target, dataset, strict)
        row_counts = []
        table.create()
        process_available_batches(
            intake.stream_files(target, dataset),
            table,
            lambda batch, progress: row_counts.append(append_batch(batch, progress)),
        )
        return sum(row_counts)

    rows_written = run_concurrently(
        landed.spark, (partial(load_dataset, dataset) for dataset in datasets)
    )
    run_concurrently(
        landed.spark, (target.bronze(dataset).release for dataset in datasets)
    )
    return sum(rows_written)


def compare_tables(
    sql_lake: Lake,
    dataframe_lake: Lake,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    expected_rows: int | None = None,
) -> DataFrame:
    """Return each implementation's total and unmatched row counts per bronze table.

    The comparison is null-safe and matches duplicates one-to-one. ``expected_rows`` is the combined row count
    of both lakes. Passing it avoids an upfront count and only affects partition sizing.
    """

    def read_tagged_rows(lake: Lake, dataset: Dataset, flag_column: str) -> DataFrame:
        column_exprs = (
            (
                f"to_json({quoted(column)})"
                if column in dataset.nested_types
                else quoted(column)
            )
            for column in dataset.bronze_columns
        )
        values_expr = f"array({', '.join(column_exprs)}) AS texts"
        return (
            lake.bronze(dataset)
            .read()
            .selectExpr(
                f"{literal(dataset.name)} AS table_name",
                values_expr,
                f"1 AS {flag_column}",
            )
        )

    table_names_df = sql_lake.spark.range(1).select(
        F.explode(F.lit([dataset.name for dataset in datasets])).alias("table_name")
    )
    lakes_by_flag = {"in_sql": sql_lake, "in_program": dataframe_lake}
    combined_df = union_all(
        [
            table_names_df,
            *(
                read_tagged_rows(lake, dataset, flag)
                for flag, lake in lakes_by_flag.items()
                for dataset in datasets
            ),
        ]
    )
    # Duplicates are rare, so partial aggregation before the shuffle would only waste memory. Rows with the same
    # file and first column share a partition, which improves shuffle compression.
    partition_key = F.expr("hash(element_at(texts, 1), element_at(texts, -1))")
    partitioned_df = repartition_by_key(
        combined_df.withColumn("part", partition_key),
        "part",
        expected_rows=expected_rows,
    )
    counts_df = partitioned_df.groupBy("part", "table_name", "texts").agg(
        *(F.count(flag).alias(flag) for flag in lakes_by_flag)
    )
    return counts_df.groupBy("table_name").agg(
        F.expr("sum(in_sql) AS sql_rows"),
        F.expr("sum(in_program) AS program_rows"),
        F.expr("sum(greatest(in_sql - in_program, 0)) AS only_sql"),
        F.expr("sum(greatest(in_program - in_sql, 0)) AS only_program"),
    )


def _append_batch(
    landed: Lake,
    lake: Lake,
    dataset: Dataset,
    strict: bool,
    batch: DataFrame,
    progress: Progress,
) -> int:
    rejections_table = lake.audit(f"{dataset.name}_sql_rejections")
    metrics = Observation()
    with cached(intake.read_files(landed, dataset, batch)) as raw_df:
        # Each stream has its own session, so this temp view is not visible to other loads.
        raw_df.createOrReplaceTempView(f"landed_{dataset.name}")
        validated_df = raw_df.sparkSession.sql(bronze_statement(dataset))
        staged_rejections = rejections_table.draft(get_violations_by_file(validated_df))
        report_violations(f"bronze {dataset.name}", staged_rejections.rows, strict)
        valid_df = validated_df.join(
            staged_rejections.rows, "source_file", "left_anti"
        ).select(*map(quoted, dataset.bronze_columns))
        lake.bronze(dataset).append(
            valid_df.observe(metrics, F.count("*").alias("count")), progress, hold=True
        )
        rejections_table.append(staged_rejections, progress)
    return metrics.get["count"]
