"""Spark session setup, scoped settings and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates far more classes than the default cache size of 100, and many are reused across tables.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

TUNING_SETTINGS = {
    # An observation compresses to about five bytes, so even a partition well under 1 MB justifies its own task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Split join partitions skewed by a hot key (a file or code), even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results are the same in any other session."""
    builder = SparkSession.builder.appName("vintagelake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_tuning((builder.master(master) if master else builder).getOrCreate())


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply defaults for performance settings that are not explicitly set. They do not affect results."""
    for key, value in _get_missing_tuning(spark).items():
        spark.conf.set(key, value)
    return spark


def tuned(job: Callable[..., T]) -> Callable[..., T]:
    """Decorate a job to run with the :func:`apply_tuning` settings and restore the session's config afterwards."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> T:
        with scoped_settings(spark, _get_missing_tuning(spark)):
            return job(spark, *args, **kwargs)

    return wrapper


def _get_missing_tuning(spark: SparkSession) -> dict[str, str]:
    parallelism = str(get_parallelism(spark))
    # Cap listing parallelism: Spark would use one task per directory, and the landing zone has one per file name.
    defaults = {
        **TUNING_SETTINGS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = parallelism
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's target parallelism, even if dynamic allocation has started only a few executors."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as ``64m``, in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext, copying the SQL config and applying ``settings`` as overrides."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame inside a ``with`` block. Lineage is preserved, so blocks are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Every action runs to completion even if another fails; the first failure in submission order is then raised.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
