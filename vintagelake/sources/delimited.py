"""Read and validate tab-delimited files.

Lines end in LF or CRLF, empty lines are skipped, the first line is the header, quotes are literal
and an empty field is null. Spark's CSV reader differs on several of these points, so files are read
in line-aligned chunks, which also lets multiple tasks read one large file in parallel.
"""

import re
from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.datasets import Dataset, is_dataset_file
from vintagelake.functions.evaluation import evaluate_once
from vintagelake.functions.stamps import strip_timestamp_suffix
from vintagelake.functions.text import literal, to_sql_literals, quoted
from vintagelake.operators.rules import rule_bits, violation_bits
from vintagelake.sources.landed import list_files
from vintagelake.storage.folder import Folder

HEADER_RULE = "header_matches"


class HeaderPolicy(Enum):
    """How strictly a file's header must match the expected schema for the file to load."""

    EXACT = "exact"
    ADDITIVE = "additive"
    IGNORED = "ignored"


def landed_files(landing_folder: Folder, datasets: Sequence[Dataset]) -> DataFrame:
    """List the landed files of the datasets and their slices. False matches are filtered out downstream."""
    dataset_matches = (
        F.when(
            F.col("path").rlike(rf"\A{re.escape(dataset.file_type)}(\z|\.[0-9])"),
            dataset.name,
        )
        for dataset in datasets
    )
    return list_files(landing_folder, F.explode(F.array(*dataset_matches)))


def split_lines(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into one row per ``line``, excluding the header and line endings.

    Every chunk yields at least one line, possibly empty. ``block`` and ``id`` give the line order.
    """
    return chunks_df.selectExpr(
        "* EXCEPT (text)",
        r"posexplode(split(replace(text, '\r\n', '\n'), '\n')) AS (id, line)",
    )


def validate_lines(
    lines_df: DataFrame,
    dataset: Dataset,
    header_policy: HeaderPolicy = HeaderPolicy.EXACT,
) -> DataFrame:
    """Add each data line's field count (``width``) and rule violation bitmask (``bits``), both null for empty lines."""
    mismatch_op = "<" if header_policy is HeaderPolicy.ADDITIVE else "!="
    # Prefix the input columns to avoid name collisions with the dataset's columns.
    prefixed_columns = [f"_{column}" for column in lines_df.columns]
    split_df = lines_df.toDF(*prefixed_columns).selectExpr(
        "*", r"split(nullif(_line, ''), '\t') AS _fields"
    )
    parsed_df = split_df.selectExpr(
        "*",
        *_declared_field_exprs(dataset).values(),
        f"if(size(_fields) {mismatch_op} {len(dataset.columns)}, _line, NULL) AS _rescued_data",
    )
    bits = F.when(F.expr("_fields IS NOT NULL"), violation_bits(dataset.rules))
    return parsed_df.select(*prefixed_columns, F.array_size("_fields"), bits).toDF(
        *lines_df.columns, "width", "bits"
    )


def validate_files(
    chunks_df: DataFrame, dataset: Dataset, header_policy: HeaderPolicy
) -> DataFrame:
    """Return one validation result per file: its header, line counts and ``broken_rules`` (empty if valid).

    Lines are pre-aggregated map-side, so a task shuffles one row per file and kind of line. The header is a
    grouping key in the first aggregation, since aggregating a string would make Spark sort all lines.
    """
    lines_df = split_lines(chunks_df).selectExpr(
        "source_file", "if(id = 0, header, NULL) AS header", "line"
    )
    file_stats_df = (
        validate_lines(lines_df, dataset, header_policy)
        .groupBy("source_file", "header", "width", "bits")
        .count()
        .groupBy("source_file")
        .agg(
            F.expr("if(min(header) = max(header), min(header), NULL) AS header"),
            F.expr("sum(if(bits IS NULL, 0, count)) AS line_count"),
            F.expr("sum(if(bits != 0, count, 0)) AS bad_lines"),
            F.expr("bit_or(bits) AS bits"),
            F.expr("min(width) AS narrowest"),
            F.expr("max(width) AS widest"),
        )
        .withColumn(
            "modelled",
            evaluate_once(is_dataset_file([dataset], strip_timestamp_suffix())),
        )
        .filter("modelled")
    )
    violation_conditions = {
        name: f"bits & {bit} != 0" for name, bit in rule_bits(dataset.rules).items()
    }
    if header_policy is HeaderPolicy.ADDITIVE:
        width_mismatch = "narrowest != size(names) OR widest != size(names)"
        violation_conditions |= {
            HEADER_RULE: "drift = 'breaking'",
            "no_rescued_data": f"{width_mismatch} OR {violation_conditions['no_rescued_data']}",
        }
    elif header_policy is HeaderPolicy.EXACT:
        violation_conditions |= {HEADER_RULE: "drift != 'none'"}
    broken_rules_sql = ", ".join(
        f"if({violation_conditions[name]}, {literal(name)}, NULL)"
        for name in sorted(violation_conditions)
    )
    return (
        file_stats_df.selectExpr("*", f"{header_names('header')} AS names")
        .selectExpr("*", f"{_schema_drift_sql(dataset)} AS drift")
        .selectExpr(
            "source_file",
            f"{literal(','.join(dataset.header))} AS expected",
            "array_join(names, ',') AS actual",
            "drift",
            f"if(drift = 'additive', slice(names, {len(dataset.header) + 1}, size(names)), array()) AS added_columns",
            "line_count",
            "bad_lines",
            f"array_compact(array({broken_rules_sql})) AS broken_rules",
        )
    )


def parse_data_rows(
    chunks_df: DataFrame,
    accepted_files_df: DataFrame,
    dataset: Dataset,
    added_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse the data lines of files that passed validation into bronze rows, with ``added_columns`` last."""
    field_exprs = {
        **_declared_field_exprs(dataset),
        "_rescued_data": "string(NULL) AS _rescued_data",
    }
    select_exprs = [
        field_exprs.get(column, column) for column in dataset.bronze_columns
    ]
    for name in added_columns:
        index = f"int(nullif(array_position(added_columns, {literal(name)}), 0)) + {len(dataset.columns) - 1}"
        alias = f"added {name}" if name in dataset.bronze_columns else name
        select_exprs.append(f"nullif(get(_fields, {index}), '') AS {quoted(alias)}")
    # Spark estimates the size of uncached chunks from the file listing, so an inner join would broadcast their text.
    valid_chunks_df = chunks_df.join(accepted_files_df, "source_file", "left_semi")
    if added_columns:
        valid_chunks_df = valid_chunks_df.join(
            accepted_files_df.select("source_file", "added_columns"),
            "source_file",
            "left",
        )
    lines_df = split_lines(valid_chunks_df).filter("line != ''")
    return lines_df.selectExpr("*", r"split(line, '\t') AS _fields").selectExpr(
        *select_exprs
    )


def header_names(header_expr: str) -> str:
    """Build SQL that splits a header into trimmed, lowercase names, since the publisher pads or capitalises some."""
    return rf"transform(split({header_expr}, '\t'), name -> lower(trim(name)))"


def _declared_field_exprs(dataset: Dataset) -> dict[str, str]:
    return {
        name: f"nullif(get(_fields, {index}), '') AS {quoted(name)}"
        for index, name in enumerate(dataset.columns)
    }


def _schema_drift_sql(dataset: Dataset) -> str:
    expected = f"array({to_sql_literals(dataset.header)})"
    return f"""CASE WHEN names = {expected} THEN 'none'
                    WHEN slice(names, 1, {len(dataset.header)}) = {expected}
                         AND names = array_distinct(array_remove(names, '')) THEN 'additive'
                    ELSE 'breaking' END"""
