"""Data quality queries: rule violations and cross-row consistency checks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.analytics import consistency, rule_metrics
from vintagelake.datasets import (
    ALL_DATA,
    LOOKUP_DATASETS,
    OBSERVATION_DATASETS,
    SERIES,
    Dataset,
)
from vintagelake.functions.codes import QUARTERS
from vintagelake.operators.combine import union_all
from vintagelake.plans import gate, observations
from vintagelake.queries.inputs import Inputs, sized_for_history
from vintagelake.session import run_concurrently, tuned
from vintagelake.storage.lake import Lake


@tuned
def update_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only full-history files with no invalid rows; return each file's validation result and published row count."""
    lake = Lake.scratch(spark)
    table = lake.bronze(ALL_DATA)
    all_data_df = Inputs(spark, data_dir).table("all_data")
    validation_df = gate.publish_clean_files(
        all_data_df, ALL_DATA.rules, table, lake.audit("all_data_updates")
    )
    published_counts_df = (
        table.read().groupBy("source_file").agg(F.count("*").alias("published_rows"))
    )
    return validation_df.join(published_counts_df, "source_file", "left").fillna(
        {"published_rows": 0}
    )


@tuned
def observation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid observation rows, and quarantine and return the invalid ones with all the rules they violate."""
    lake = Lake.scratch(spark)

    def publish_and_quarantine(dataset: Dataset, df: DataFrame) -> DataFrame:
        quarantine_table = lake.audit(f"{dataset.name}_quarantine")
        return gate.publish_clean_rows(
            df, dataset.rules, lake.bronze(dataset), quarantine_table
        ).selectExpr(
            f"'{dataset.name}' AS dataset",
            "source_file",
            *observations.KEY,
            "value",
            "broken_rules",
        )

    tables = Inputs(spark, data_dir).delivered(OBSERVATION_DATASETS)
    return union_all(
        run_concurrently(
            spark,
            (
                partial(publish_and_quarantine, dataset, df)
                for dataset, df in tables.items()
            ),
        )
    )


def observation_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and files that violate each rule in the two observation tables."""
    return rule_metrics.count_violations_by_dataset(
        Inputs(spark, data_dir).delivered(OBSERVATION_DATASETS)
    )


def dimension_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each rule in the series table and the seven lookup tables."""
    return rule_metrics.count_violations_by_dataset(
        Inputs(spark, data_dir).delivered([SERIES, *LOOKUP_DATASETS])
    ).drop("failing_files")


def population_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshots and records that violate each population rule."""
    return rule_metrics.count_population_violations(
        Inputs(spark, data_dir).table("population_snapshots")
    )


def missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that would have no label in gold, and count the series and observations that use them."""
    inputs = Inputs(spark, data_dir)
    return consistency.find_missing_labels(inputs.releases(), inputs.lookups())


def series_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series whose code columns do not match the codes embedded in the series ID."""
    return consistency.find_code_mismatches(Inputs(spark, data_dir).series())


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' declared year range with its published quarters and count the gaps."""
    inputs = Inputs(spark, data_dir)
    return consistency.compute_coverage(inputs.releases(), inputs.series())


def current_vs_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations that differ between the recent-years and full-history files."""
    inputs = Inputs(spark, data_dir)
    return consistency.find_value_mismatches(
        observations.get_current_values(inputs.releases("current_data")),
        inputs.observations(),
    )


def annual_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years in which an index series' annual average differs from its quarterly mean by more than 0.01."""
    return consistency.find_annual_average_mismatches(
        Inputs(spark, data_dir).observations()
    )


@sized_for_history
def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers among well-formed quarterly values, such as those with a misplaced decimal point."""
    return consistency.find_outliers(Inputs(spark, data_dir).observations(QUARTERS))
