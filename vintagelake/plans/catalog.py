"""Register a lake's tables as SQL views and report their row counts."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.text import literal, quoted
from vintagelake.operators.combine import union_all
from vintagelake.session import run_concurrently
from vintagelake.storage.folder import Folder
from vintagelake.storage.lake import LAYERS, Lake


def create_views(lake: Lake, layers: Sequence[str] = LAYERS) -> dict[str, DataFrame]:
    """Create a ``<layer>_<name>`` temp view over the current version of each table in ``layers``."""
    views = {
        f"{layer}_{name}": table.read()
        for layer in layers
        for name, table in lake.tables(layer).items()
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def set_up(lake: Lake, prefix: str = "") -> Lake:
    """Initialize a lake with one catalog schema per layer. Later refreshes register their tables there."""
    register(lake.set_up(), prefix)
    return lake


def register(lake: Lake, prefix: str = "") -> None:
    """Register the tables and their descriptions in the session catalog as ``<prefix><layer>.<name>``.

    With a shared metastore, other sessions can then query them without this library. Each entry is a view
    pinned to the table's current version. The prefix is persisted in the lake, and every refresh updates the views.
    """
    ddl_statements = []
    for layer in LAYERS:
        # A view-only database still needs a location. Use an empty one so dropping the database deletes no data.
        database = quoted(prefix + layer)
        location = literal(f"{lake.root.path}/catalog/{layer}")
        lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        for name, table in lake.tables(layer).items():
            view = f"{database}.{quoted(name)}"
            comment = literal(table.pointer().description)
            ddl_statements.append(
                f"CREATE OR REPLACE VIEW {view} COMMENT {comment} AS {table.select_statement()}"
            )
    run_concurrently(
        lake.spark, (partial(lake.spark.sql, statement) for statement in ddl_statements)
    )
    if f"prefix={prefix}" not in _registrations_folder(lake).names():
        _registrations_folder(lake).add_text(f"prefix={prefix}", "")


def refresh_views(lake: Lake) -> None:
    """Update all views created by :func:`register` to the current table versions."""
    for name in _registrations_folder(lake).names():
        register(lake, name.removeprefix("prefix="))


def count_rows(
    lake: Lake, layers: Sequence[str] = ("bronze", "silver", "gold")
) -> DataFrame:
    """Return ``layer``, ``table_name`` and ``row_count`` for each table in ``layers``, computed in a single job."""
    tables = [
        (layer, name, table)
        for layer in layers
        for name, table in lake.tables(layer).items()
    ]
    table_metadata = pa.Table.from_pylist(
        [
            {"number": index, "layer": layer, "table_name": name}
            for index, (layer, name, _) in enumerate(tables)
        ],
        pa.schema(
            {"number": pa.int32(), "layer": pa.string(), "table_name": pa.string()}
        ),
    )
    metadata_df = lake.spark.createDataFrame(table_metadata)
    tagged_dfs = (
        table.read().selectExpr(f"{index} AS number", "1 AS one")
        for index, (*_, table) in enumerate(tables)
    )
    counts_df = (
        union_all([metadata_df.selectExpr("number", "0 AS one"), *tagged_dfs])
        .groupBy("number")
        .agg(F.sum("one").alias("n"))
    )
    return metadata_df.join(counts_df, "number").selectExpr(
        "layer", "table_name", "n AS row_count"
    )


def _registrations_folder(lake: Lake) -> Folder:
    return lake.root / "catalog/registered"
