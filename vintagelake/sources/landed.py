"""List and read landed files on the executors.

Spark's file readers collect every file's status on the driver, repeatedly for a stream, and the landing area
gains a small file with each retained version. Here the listing is a DataFrame that can be filtered and joined.
"""

import io
import math
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.session import get_parallelism, get_max_partition_bytes
from vintagelake.sources.landing import open_filesystem
from vintagelake.storage.folder import Folder

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_SCHEMA = "dataset string, path string, source_file string, file_size bigint, modified_ns bigint"

# Each chunk is a single column value, so it is kept much smaller than a task's total input.
PIECE_BYTES = 2**20

_MIN_TASK_BYTES = 2**18
_FILES_PER_BATCH = 10_000

_FILE_ARROW_SCHEMA = pa.schema(
    {
        "dataset": "string",
        "path": "string",
        "source_file": "string",
        "file_size": "int64",
        "modified_ns": "int64",
    }
)
_CHUNK_ARROW_SCHEMA = pa.schema(
    {"source_file": "string", "block": "int64", "header": "binary", "text": "binary"}
)


def list_files(folder: Folder, dataset: Column) -> DataFrame:
    """Recursively list the non-hidden files under ``folder``, with ``path`` relative to it.

    ``dataset`` is evaluated on the ``path`` of each top-level entry. Entries for which it is null are skipped.
    """
    root = folder.path

    def list_root_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry_batch in batched(
            _list_visible_entries(*open_filesystem(root)), _FILES_PER_BATCH
        ):
            yield pa.record_batch({"path": [entry.base_name for entry in entry_batch]})

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_filesystem(root)
        rows = (
            (
                entry["dataset"],
                file.path.removeprefix(f"{base_path}/"),
                file.base_name,
                file.size,
                file.mtime_ns,
            )
            for batch in batches
            for entry in batch.to_pylist()
            for file in _walk_files(
                filesystem, filesystem.get_file_info(f"{base_path}/{entry['path']}")
            )
        )
        for row_batch in batched(rows, _FILES_PER_BATCH):
            yield pa.record_batch(list(zip(*row_batch)), schema=_FILE_ARROW_SCHEMA)

    entries_df = folder.spark.range(1, numPartitions=1).mapInArrow(
        list_root_entries, "path string"
    )
    matched_df = entries_df.withColumn("dataset", dataset).filter("dataset IS NOT NULL")
    return matched_df.repartition(get_parallelism(folder.spark), "path").mapInArrow(
        list_partition_files, FILE_SCHEMA
    )


def read_whole_files(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Return the ``source_file`` and ``text`` of each file from :func:`list_files`, skipping missing files."""
    ranges_df = files_df.selectExpr(
        "path", "source_file", "0L AS block", "bigint(NULL) AS block_end"
    )
    return _read(
        ranges_df.repartition(_estimate_task_count(files_df)), folder, has_header=False
    ).select("source_file", "text")


def read_chunks(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Like :func:`read_whole_files`, but read line-aligned chunks so that a large file is split across tasks.

    ``header`` is the file's first non-empty line without its line ending, or null if there is none. ``text`` holds
    the subsequent lines that start in the chunk. ``block`` is a zero-based byte offset that orders a file's chunks.
    """
    chunk_bytes = min(PIECE_BYTES, get_max_partition_bytes(files_df.sparkSession))
    ranges_df = files_df.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(file_size - 1, 0), {chunk_bytes}L)) AS block",
    ).selectExpr(
        # A file may be corrected after it was listed, so its last chunk reads to the current end of the file.
        "path",
        "source_file",
        "block",
        f"if(block + {chunk_bytes} < file_size, block + {chunk_bytes}, NULL) AS block_end",
    )
    return _read(
        ranges_df.repartition(_estimate_task_count(files_df)), folder, has_header=True
    )


def _estimate_task_count(files_df: DataFrame) -> int:
    spark = files_df.sparkSession
    total_bytes = files_df.agg(F.sum("file_size")).first()[0] or 1
    return max(
        math.ceil(total_bytes / get_max_partition_bytes(spark)),
        min(get_parallelism(spark), math.ceil(total_bytes / _MIN_TASK_BYTES)),
    )


def _read(ranges_df: DataFrame, folder: Folder, has_header: bool) -> DataFrame:
    root = folder.path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_filesystem(root)
        rows, buffered_bytes = [], 0
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            try:
                file = io.BufferedReader(
                    filesystem.open_input_file(f"{base_path}/{chunk['path']}")
                )
            except FileNotFoundError:
                continue
            with file:
                header = _read_first_line(file) if has_header else None
                text = _read_lines_in_range(file, chunk["block"], chunk["block_end"])
            rows.append((chunk["source_file"], chunk["block"], header, text))
            buffered_bytes += len(header or b"") + len(text)
            if buffered_bytes >= PIECE_BYTES or len(rows) == _FILES_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_ARROW_SCHEMA)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_ARROW_SCHEMA)

    chunks_df = ranges_df.mapInArrow(
        read_partition, "source_file string, block bigint, header binary, text binary"
    )
    return chunks_df.selectExpr(
        "source_file", "block", "string(header) AS header", "string(text) AS text"
    )


def _list_visible_entries(
    filesystem: fs.FileSystem, path: str
) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries, skipping hidden ones and those that Hadoop is still copying."""
    for entry in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if not entry.base_name.startswith((".", "_")) and not entry.base_name.endswith(
            "._COPYING_"
        ):
            yield entry


def _walk_files(filesystem: fs.FileSystem, entry: fs.FileInfo) -> Iterator[fs.FileInfo]:
    if entry.is_file:
        yield entry
    elif entry.type == fs.FileType.Directory:
        for child in _list_visible_entries(filesystem, entry.path):
            yield from _walk_files(filesystem, child)


def _read_first_line(file: io.BufferedReader) -> bytes | None:
    lines = (
        line[:-1].removesuffix(b"\r") if line.endswith(b"\n") else line for line in file
    )
    return next(filter(None, lines), None)


def _read_lines_in_range(file: io.BufferedReader, start: int, end: int | None) -> bytes:
    """Read the remaining lines whose first byte is in the range ``[start, end)``."""
    if start > file.tell():
        file.seek(start - 1)
        file.readline()
    if end is None:
        return file.read()
    return (
        file.read(end - 1 - file.tell()) + file.readline() if file.tell() < end else b""
    )
