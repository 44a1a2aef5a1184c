"""Queue landed files for the bronze streams without collecting file names on the driver.

New files are recorded in manifests, one Parquet file per batch, stored with the table's stream checkpoint.
The stream reads those manifests, so the driver tracks one entry per batch regardless of the file count.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.datasets import POPULATION, Dataset
from vintagelake.operators.combine import union_all
from vintagelake.operators.timeline import Timeline
from vintagelake.session import run_concurrently
from vintagelake.sources import delimited, snapshots
from vintagelake.sources.landed import FILE_SCHEMA, read_chunks, read_whole_files
from vintagelake.storage.folder import Folder
from vintagelake.storage.lake import Lake
from vintagelake.storage.scratch import materialize
from vintagelake.storage.table import Progress
from vintagelake.streaming.runner import default_batch_bytes

_OLDEST_FIRST = Timeline(
    ["dataset"], ["modified_ns", "path"], "modified_ns DIV 1000000000"
)


def enqueue_files(
    landed: Lake,
    target: Lake,
    datasets: Sequence[Dataset],
    batch_bytes: int | None = None,
) -> None:
    """Enqueue new files from ``landed`` for the bronze layer of ``target``, in batches of about ``batch_bytes``."""
    # Split the default size across datasets, since the streams run concurrently and each caches its batch.
    batch_bytes = batch_bytes or max(
        default_batch_bytes(landed.spark) // len(datasets), 1
    )
    files_df = _list_landed_files(landed, datasets)
    if enqueued_dfs := [
        read_enqueued_files(target, dataset)
        for dataset in datasets
        if _manifests_folder(target, dataset).exists()
    ]:
        # Force a sort-merge join: file names compress so well that Spark could otherwise auto-broadcast them.
        files_df = files_df.join(
            union_all(enqueued_dfs).hint("merge"), ["dataset", "path"], "left_anti"
        )
    new_files_df = materialize(files_df)
    bytes_by_dataset = dict(new_files_df.groupBy("dataset").sum("file_size").collect())
    if not bytes_by_dataset:
        return
    # Write all datasets' manifests in one job. Stage them inside the lake so a rename can publish them.
    staging_folder = target.root / f"bronze/_lists/{uuid.uuid4().hex}"
    dataset_ids = {name: index for index, name in enumerate(bytes_by_dataset, 1)}
    dataset_id_column = F.array_position(F.lit(list(dataset_ids)), F.col("dataset"))
    manifests_df = _assign_batches(
        new_files_df, bytes_by_dataset, batch_bytes
    ).withColumn("owner", dataset_id_column)
    manifests_df.repartition("owner", "batch").write.parquet(
        staging_folder.path, partitionBy=["owner", "batch"]
    )

    def publish_manifests(dataset: Dataset) -> None:
        (staging_folder / f"owner={dataset_ids[dataset.name]}").move_to(
            _manifests_folder(target, dataset).create() / staging_folder.name
        )

    run_concurrently(
        landed.spark,
        (
            partial(publish_manifests, dataset)
            for dataset in datasets
            if dataset.name in bytes_by_dataset
        ),
    )


def read_enqueued_files(target: Lake, dataset: Dataset) -> DataFrame:
    """Return all files enqueued for a bronze table since its last reset, whether loaded or not."""
    reader = target.spark.read.schema(FILE_SCHEMA)
    return reader.parquet(
        _manifests_folder(target, dataset).create().pattern, recursiveFileLookup=True
    )


def stream_files(target: Lake, dataset: Dataset) -> DataFrame:
    """Return the same files as :func:`read_enqueued_files`, as a streaming DataFrame."""
    # With the default maxFileAge, an old manifest could be skipped or read twice.
    reader = target.spark.readStream.schema(FILE_SCHEMA).options(
        maxFilesPerTrigger=1, maxFileAge="36500d"
    )
    return reader.parquet(
        _manifests_folder(target, dataset).create().pattern, recursiveFileLookup=True
    )


def has_later_batches(enqueued_df: DataFrame, progress: Progress) -> bool:
    """Return whether :func:`read_enqueued_files` found any files beyond the batch identified by ``progress``.

    Each batch reads one manifest, and batch IDs start at 0.
    """
    [batch_id] = progress.values()
    return len(enqueued_df.inputFiles()) > batch_id + 1


def read_files(landed: Lake, dataset: Dataset, files: DataFrame) -> DataFrame:
    """Read ``files`` as text chunks, or as whole documents for the population dataset."""
    if dataset is POPULATION:
        return read_whole_files(files, landed.landed_responses)
    return read_chunks(files, landed.landed_files)


def _assign_batches(
    files: DataFrame, bytes_by_dataset: Mapping[str, int], batch_bytes: int
) -> DataFrame:
    """Assign each file a ``batch`` within its dataset. Only datasets larger than ``batch_bytes`` are sorted."""
    large_datasets = [
        name for name, size in bytes_by_dataset.items() if size > batch_bytes
    ]
    offsets_df = files.withColumn("before", F.lit(0))
    if large_datasets:
        is_large = F.col("dataset").isin(large_datasets)
        cumulative_df = _OLDEST_FIRST.with_earlier_sum(
            offsets_df.filter(is_large), "file_size", "before"
        )
        offsets_df = (
            cumulative_df
            if len(large_datasets) == len(bytes_by_dataset)
            else cumulative_df.unionByName(offsets_df.filter(~is_large))
        )
    return offsets_df.selectExpr(*files.columns, f"before DIV {batch_bytes} AS batch")


def _list_landed_files(lake: Lake, datasets: Sequence[Dataset]) -> DataFrame:
    listing_dfs = (
        [snapshots.landed_files(lake.landed_responses)]
        if POPULATION in datasets
        else []
    )
    if delimited_datasets := [
        dataset for dataset in datasets if dataset is not POPULATION
    ]:
        listing_dfs.append(
            delimited.landed_files(lake.landed_files, delimited_datasets)
        )
    return union_all(listing_dfs)


def _manifests_folder(target: Lake, dataset: Dataset) -> Folder:
    """Return the dataset's manifest folder, raising if the checkpoint has offsets but no manifests.

    Offsets alone do not identify the loaded files, so resuming would ingest them all again.
    """
    checkpoint = target.bronze(dataset).stream_checkpoint
    manifests = checkpoint / "lists"
    if not manifests.exists() and (checkpoint / "offsets").names():
        raise RuntimeError(
            f"bronze {dataset.name} was loaded without file lists; run a full refresh once"
        )
    return manifests
