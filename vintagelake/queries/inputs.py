"""Input tables in a data directory, and the cleaned views shared across queries."""

from collections.abc import Callable, Sequence
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession

from vintagelake.datasets import (
    ALL_DATA,
    CURRENT_DATA,
    POPULATION,
    SERIES,
    Dataset,
    is_dataset_file,
)
from vintagelake.functions.codes import PERIODS
from vintagelake.plans import (
    lookups,
    observations,
    populations,
    responses,
    silver,
    sync,
)
from vintagelake.session import run_concurrently, scoped_settings
from vintagelake.sources.downloads import get_downloaded_versions
from vintagelake.sources.tables import read_table, replay_in_order, stream_table
from vintagelake.storage.dense import shuffle_settings
from vintagelake.storage.folder import Folder
from vintagelake.storage.lake import Lake
from vintagelake.storage.scratch import materialize
from vintagelake.storage.table import Table
from vintagelake.streaming.runner import default_batch_bytes

TABLE_NAMES = {
    ALL_DATA: "all_data",
    CURRENT_DATA: "current_data",
    SERIES: "series_catalog",
    POPULATION: "population_snapshots",
}


def sized_for_history(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Tune the shuffle settings of a query with unordered output to the size of its ``all_data`` table.

    Settings only take effect at execution time, so if any are overridden, the result is materialized before they are restored.
    """

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        settings = shuffle_settings(Folder(spark, data_dir) / "all_data.parquet")
        with scoped_settings(spark, settings):
            result_df = query(spark, data_dir, *args, **kwargs)
            return materialize(result_df) if settings else result_df

    return wrapper


class Inputs:
    """Reader for the input tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.folder = Folder(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        return read_table(self.folder, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.folder, name, default_batch_bytes(self.folder.spark))

    def replay(
        self, name: str, order_by: Sequence[str], job: Callable[[DataFrame], Table]
    ) -> Table:
        """Replay a table through an order-dependent streaming job, in size-limited batches ordered by ``order_by``."""
        for stream_df in replay_in_order(
            self.folder, name, order_by, default_batch_bytes(self.folder.spark)
        ):
            result = job(stream_df)
        return result

    def delivered(self, datasets: Sequence[Dataset]) -> dict[Dataset, DataFrame]:
        """Return each dataset's unvalidated rows, with its bronze column names."""
        tables = {
            dataset: self.table(name)
            for dataset, name in TABLE_NAMES.items()
            if dataset in datasets
        }
        if len(tables) < len(datasets):
            tables |= lookups.split(
                self.table("code_lookups"), "_rescued_data", "source_file"
            )
        return {dataset: tables[dataset] for dataset in datasets}

    def downloaded(self, datasets: Sequence[Dataset]) -> DataFrame:
        """Return the successfully downloaded file versions for the given datasets."""
        return get_downloaded_versions(
            self.table("downloads").filter(is_dataset_file(datasets))
        )

    def land_all(self, lake: Lake, fetch_filter: Column | str = "true") -> None:
        """Land downloaded file versions and population API responses, optionally filtered on ``fetched_at``."""
        land_files = partial(
            sync.land_versions,
            lake,
            get_downloaded_versions(self.table("downloads")).filter(fetch_filter),
        )
        land_responses = partial(
            responses.land_responses,
            lake,
            self.table("api_responses").filter(fetch_filter),
        )
        run_concurrently(lake.spark, [land_files, land_responses])

    def releases(self, name: str = "all_data") -> DataFrame:
        """Return the valid, typed observation rows from all versions."""
        return observations.releases(self.table(name))

    def observations(self, periods: Sequence[str] = PERIODS) -> DataFrame:
        """Return the current full-history observations. Pass ``periods`` to avoid deduplicating unneeded periods."""
        return observations.get_current_values(self.releases(), periods=periods)

    def lookups(self) -> DataFrame:
        return lookups.get_current_lookups(self.table("code_lookups"))

    def populations(self) -> DataFrame:
        return populations.get_current_records(self.table("population_snapshots"))

    def series(self) -> DataFrame:
        return silver.from_delivered(SERIES, self.table("series_catalog"))
