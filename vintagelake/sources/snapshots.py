"""Read and validate the population service's JSON snapshots, one document per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vintagelake.datasets import POPULATION, POPULATION_FIELDS
from vintagelake.functions.documents import STRICT_JSON_OPTIONS, reparse_rejected_json
from vintagelake.functions.evaluation import evaluate_once
from vintagelake.functions.text import to_sql_literals, quoted
from vintagelake.operators.rules import decode_rule_names, violation_bits
from vintagelake.sources.landed import list_files
from vintagelake.storage.folder import Folder


def landed_files(landing_folder: Folder) -> DataFrame:
    """Recursively list the non-empty JSON files under ``landing_folder``."""
    return list_files(landing_folder, F.lit(POPULATION.name)).filter(
        "endswith(source_file, '.json') AND file_size > 0"
    )


def parse_snapshots(documents_df: DataFrame) -> DataFrame:
    """Parse documents into bronze rows with the declared nested schema.

    A document that doesn't match the schema (an unknown top-level key or a value of the wrong shape) is
    preserved in full in ``_rescued_data``. Document size and nesting depth do not affect the outcome.
    """
    schema_ddl = ", ".join(
        f"{quoted(column)} {data_type}"
        for column, data_type in POPULATION.nested_types.items()
    )
    parsed_json = F.from_json(
        "text",
        f"{schema_ddl}, misfit string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )
    is_fully_parsed = f"""parsed.misfit IS NULL
        AND array_size(array_except(json_object_keys(text), array({to_sql_literals(POPULATION.columns)}))) = 0"""
    parsed_df = (
        documents_df.withColumn("parsed", evaluate_once(parsed_json))
        .withColumn(
            "refused", evaluate_once(F.expr(f"if({is_fully_parsed}, NULL, text)"))
        )
        .withColumn(
            "reparsed",
            evaluate_once(
                reparse_rejected_json(F.col("refused"), StructType.fromDDL(schema_ddl))
            ),
        )
        .withColumn(
            "parsed", F.coalesce("reparsed", F.col("parsed").dropFields("misfit"))
        )
    )
    matches_schema = "(refused IS NULL OR reparsed IS NOT NULL) AND exists(parsed.data, record -> record IS NULL) IS NOT TRUE"
    return parsed_df.selectExpr(
        *(f"parsed.{quoted(column)}" for column in POPULATION.columns),
        f"if({matches_schema}, NULL, text) AS _rescued_data",
        "source_file",
    )


def validate_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return one validation result per parsed file: its column list and ``broken_rules`` (empty if valid)."""
    return snapshots_df.withColumn("bits", violation_bits(POPULATION.rules)).select(
        "source_file",
        F.lit(",".join(POPULATION_FIELDS)).alias("expected"),
        F.array_join("columns", ",").alias("actual"),
        decode_rule_names("bits", POPULATION.rules).alias("broken_rules"),
    )
