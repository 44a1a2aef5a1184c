"""Read highly compressed (dense) Parquet data, such as observations, in small partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vintagelake.session import (
    TUNING_SETTINGS,
    get_setting_bytes,
    get_max_partition_bytes,
    clone_session,
)
from vintagelake.storage.folder import Folder

# About a million observations, which use roughly 150 MB of memory while a task sorts them for deduplication.
TASK_BYTES = 4 * 2**20

# The same rows are about four times larger in a shuffle.
SHUFFLE_TASK_BYTES = 4 * TASK_BYTES


def read_dense(folders: Sequence[Folder], schema: StructType | str) -> DataFrame:
    """Read ``folders`` in partitions of at most :data:`TASK_BYTES`, or one row group if that is larger.

    Spark splits a scan using the execution-time settings of the session that defined it. A large table is therefore
    defined in a separate session, so the limit applies whenever the result is used and affects no other table.
    """

    def scan(session: SparkSession) -> DataFrame:
        return session.read.schema(schema).parquet(
            *(folder.pattern for folder in folders)
        )

    spark = folders[0].spark
    df = scan(spark)
    total_bytes = sum(folder.size() for folder in folders)
    if (
        min(
            get_max_partition_bytes(spark),
            total_bytes / spark.sparkContext.defaultParallelism,
        )
        <= TASK_BYTES
    ):
        return df
    scan_session = clone_session(
        spark, {**TUNING_SETTINGS, "spark.sql.files.maxPartitionBytes": str(TASK_BYTES)}
    )
    # A union inherits the session of its left side, which is empty here and is optimized away.
    return df.limit(0).union(scan(scan_session))


def shuffle_settings(folder: Folder) -> dict[str, str]:
    """Return settings that keep shuffle partitions of ``folder`` as small as its scan partitions; none for small inputs."""
    spark = folder.spark
    num_tasks = folder.size() // TASK_BYTES
    if num_tasks < spark.sparkContext.defaultParallelism:
        return {}
    partitions_key = "spark.sql.shuffle.partitions"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    return {
        partitions_key: str(max(int(spark.conf.get(partitions_key)), 2 * num_tasks)),
        advisory_size_key: str(
            min(get_setting_bytes(spark, advisory_size_key), SHUFFLE_TASK_BYTES)
        ),
    }
