"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from vintagelake.session import is_local
from vintagelake.storage.dense import read_dense
from vintagelake.storage.folder import Folder


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new, unused folder under the session's ``spark.checkpoint.dir``.

    Only a local session, whose tasks share one machine, may leave that setting out.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vintagelake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *partition_by: str, dense: bool = False) -> DataFrame:
    """Write rows to shared scratch space and read them back.

    The result is computed once, survives executor loss and has a measured size for join planning.
    Set ``dense`` for highly compressed data to read it back in smaller partitions.
    """
    folder = scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(folder.path, partitionBy=partition_by or None)
    if dense:
        return read_dense([folder], rows.schema)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.pattern)
