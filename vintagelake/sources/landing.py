"""Write rows as individual files from the executors.

Spark's built-in writers generate their own file names, but the audit trail needs exact names and bytes.
Every file is written under a hidden temporary name and then renamed, so readers never see a partial
file and task retries are idempotent.
"""

import hashlib
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vintagelake.storage.folder import Folder

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WRITE_RESULT_SCHEMA = pa.schema(
    [("landed_bytes", pa.int64()), ("sha256", pa.string()), ("error", pa.string())]
)


def write_files(df: DataFrame, folder: Folder) -> DataFrame:
    """Write each row's ``body`` as UTF-8 to ``landed_path`` under ``folder``.

    Returns the rows with ``body`` replaced by the write result: ``landed_bytes`` and ``sha256`` of the stored
    file, or ``error`` on failure. ``landed_path`` becomes the written path, with colons escaped, or null if
    the write failed or the path or body is missing. Existing files are not overwritten.

    The writes run lazily when the result is evaluated, so materialize the result before using it.
    """
    root = folder.path
    passthrough_df = df.drop("body")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_filesystem(root)
        for batch in batches:
            write_results = [
                (
                    _write_with_checksum(
                        filesystem, f"{base_path}/{path}", body.as_buffer()
                    )
                    if path and body.is_valid
                    else {}
                )
                for path, body in zip(batch["landed_path"].to_pylist(), batch["body"])
            ]
            passthrough_batch = batch.drop_columns("body")
            columns = [
                *passthrough_batch.columns,
                *pa.RecordBatch.from_pylist(
                    write_results, _WRITE_RESULT_SCHEMA
                ).columns,
            ]
            yield pa.RecordBatch.from_arrays(
                columns, [*passthrough_batch.schema.names, *_WRITE_RESULT_SCHEMA.names]
            )

    schema = StructType(
        [
            *passthrough_df.schema,
            *StructType.fromDDL("landed_bytes bigint, sha256 string, error string"),
        ]
    )
    results_df = df.withColumn("landed_path", _escape_colons("landed_path")).mapInArrow(
        write_partition, schema
    )
    return results_df.selectExpr(
        *(
            (
                "if(sha256 IS NULL, NULL, landed_path) AS landed_path"
                if column == "landed_path"
                else column
            )
            for column in results_df.columns
        )
    )


def rewrite_files(lines_df: DataFrame, order_by: Sequence[str], folder: Folder) -> None:
    """Overwrite each ``landed_path`` under ``folder`` with its ``line`` rows, sorted by ``order_by``.

    Lines stream from Spark's sort to the file, so no file has to fit in memory.
    """
    root = folder.path

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_filesystem(root)
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for path, file_rows in groupby(rows, key=itemgetter(0)):
            _write_atomically(
                filesystem,
                f"{base_path}/{path}",
                (f"{line}\n".encode() for _, line in file_rows),
            )
            yield pa.record_batch({"landed_path": [path]})

    sorted_df = lines_df.repartition("landed_path").sortWithinPartitions(
        "landed_path", *order_by
    )
    sorted_df.select("landed_path", "line").mapInArrow(
        rewrite_partition, "landed_path string"
    ).count()


def open_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, _, path = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _escape_colons(path_column: str) -> Column:
    """Percent-encode colons, since Hadoop cannot glob a folder in which any name contains one."""
    return F.regexp_replace(
        F.regexp_replace(path_column, "%(?=3A|25)", "%25"), ":", "%3A"
    )


def _write_with_checksum(
    filesystem: fs.FileSystem, path: str, content: pa.Buffer
) -> dict:
    try:
        if filesystem.get_file_info(path).is_file:
            with filesystem.open_input_file(path) as existing_file:
                content = existing_file.read_buffer()
        else:
            _write_atomically(filesystem, path, [content])
    except (OSError, pa.ArrowInvalid) as error:
        return {"error": str(error)}
    return {"landed_bytes": len(content), "sha256": hashlib.sha256(content).hexdigest()}


def _write_atomically(
    filesystem: fs.FileSystem, path: str, chunks: Iterable[bytes | pa.Buffer]
) -> None:
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, path)
