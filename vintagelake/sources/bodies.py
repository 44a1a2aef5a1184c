"""Validate the contents of downloaded tab-delimited files before landing or loading them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.datasets import DELIMITED_DATASETS, is_dataset_file, resolve_dataset
from vintagelake.sources.delimited import header_names
from vintagelake.sources.downloads import get_downloaded_versions

_HEADER_PATTERN = r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


def extract_header(body_column: str = "body") -> Column:
    """Extract header names from a column holding a file's full text, or null if the file has no non-empty line."""
    return F.expr(
        header_names(
            f"nullif(regexp_extract({body_column}, r'{_HEADER_PATTERN}', 1), '')"
        )
    )


def check_headers(downloads_df: DataFrame) -> DataFrame:
    """Return ``expected`` and ``actual`` headers and a ``passed`` flag per downloaded version of a delimited dataset.

    Bodies are truncated to the header line before versions are selected, to avoid shuffling full file contents.
    """
    delimited_df = downloads_df.filter(is_dataset_file(DELIMITED_DATASETS))
    headers_df = get_downloaded_versions(
        delimited_df.withColumn("body", F.regexp_extract("body", _HEADER_PATTERN, 0))
    )
    return headers_df.withColumns(
        {"declared": resolve_dataset(), "names": extract_header()}
    ).selectExpr(
        "source_file",
        "declared.name AS dataset",
        "array_join(declared.header, ',') AS expected",
        "array_join(names, ',') AS actual",
        "names <=> declared.header AS passed",
    )


def find_malformed_lines(downloads_df: DataFrame) -> DataFrame:
    """Find data lines with the wrong field count in downloaded versions, returning any extra fields as ``rescued``."""
    return (
        get_downloaded_versions(
            downloads_df.filter(is_dataset_file(DELIMITED_DATASETS))
        )
        .withColumn("expected_fields", F.size(resolve_dataset()["header"]))
        .selectExpr(
            "*",
            r"posexplode(array_remove(split(replace(body, '\r\n', '\n'), '\n'), '')) AS (index, line)",
        )
        .selectExpr(
            "*",
            r"octet_length(line) - octet_length(replace(line, '\t', '')) + 1 AS actual_fields",
        )
        .filter("index > 0 AND actual_fields != expected_fields")
        .selectExpr(
            "source_file",
            "bigint(index + 1) AS line_no",
            "expected_fields",
            "actual_fields",
            r"get(split(line, '\t', expected_fields + 1), expected_fields) AS rescued",
        )
    )
