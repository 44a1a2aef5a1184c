"""Schemas and readers for the nine input tables of a data folder, each stored as ``<name>.parquet``."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.datasets import ALL_DATA, CURRENT_DATA, POPULATION, SERIES
from vintagelake.session import get_parallelism
from vintagelake.storage.dense import read_dense
from vintagelake.storage.folder import Folder
from vintagelake.storage.lake import STATE_SCHEMA
from vintagelake.storage.scratch import materialize, scratch_folder

_FETCH_SCHEMA = "url string, fetched_at timestamp, http_status int"

SCHEMAS = {
    # Raw rows of delivered file versions, before validation and cleaning.
    "all_data": f"{ALL_DATA.bronze_schema}, landed_at timestamp",
    "current_data": f"{CURRENT_DATA.bronze_schema}, landed_at timestamp",
    "series_catalog": f"{SERIES.bronze_schema}, landed_at timestamp",
    "population_snapshots": f"{POPULATION.bronze_schema}, landed_at timestamp",
    "code_lookups": (
        "kind string, code string, label string, abbr string, display_level string, selectable string, "
        "sort_sequence string, _rescued_data string, source_file string, landed_at timestamp"
    ),
    # Inputs to the sync jobs: the stored state and the HTTP responses.
    "ingest_state": STATE_SCHEMA,
    "listing_pages": f"listing_id bigint, {_FETCH_SCHEMA}, html string",
    "downloads": f"download_id bigint, file_name string, last_modified timestamp, {_FETCH_SCHEMA}, body string",
    "api_responses": f"response_id bigint, {_FETCH_SCHEMA}, body string",
}


def read_table(folder: Folder, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if name in (ALL_DATA.name, CURRENT_DATA.name):
        return read_dense([folder / f"{name}.parquet"], SCHEMAS[name])
    return folder.spark.read.schema(SCHEMAS[name]).parquet(
        f"{folder.pattern}/{name}.parquet"
    )


def stream_table(
    folder: Folder, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files, oldest first, in micro-batches of about ``batch_bytes``."""
    reader = folder.spark.readStream.schema(SCHEMAS[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # Use a glob pattern so that the path can be either a single file or a folder.
    return reader.parquet(f"{folder.pattern}/{{{name}.parquet}}")


def replay_in_order(
    folder: Folder, name: str, order_by: Sequence[str], batch_bytes: int
) -> Iterator[DataFrame]:
    """Replay an unsorted table as a stream, in ascending ``order_by`` ranges of about ``batch_bytes``.

    Yields the same stream after each range is appended. The caller should process all available data each time.
    """
    num_ranges = math.ceil((folder / f"{name}.parquet").size() / batch_bytes)
    if num_ranges <= 1:
        yield stream_table(folder, name)
        return
    parallelism = get_parallelism(folder.spark)
    salted_df = read_table(folder, name).withColumn("_from", F.spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        num_ranges * parallelism, *order_by, "_from"
    ).drop("_from")
    staged_df = materialize(
        partitioned_df.withColumn(
            "_range", F.expr(f"spark_partition_id() DIV {parallelism}")
        ),
        "_range",
    )
    stream_folder = scratch_folder(folder.spark, "arrivals")
    for range_index in range(num_ranges):
        range_df = staged_df.filter(F.col("_range") == range_index).drop("_range")
        range_df.write.parquet(f"{stream_folder.path}/{name}.parquet", mode="append")
        yield stream_table(stream_folder, name)
