"""The data lake layout: four layers, a landing area and audit tables under a single root."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vintagelake.datasets import OBSERVATION_DATASETS, Dataset
from vintagelake.storage.folder import Folder
from vintagelake.storage.scratch import scratch_folder
from vintagelake.storage.table import Table

LAYERS = ("raw", "bronze", "silver", "gold")

# Operational logs and quarantine tables, which belong to no layer.
AUDIT = "audit"

STATE_SCHEMA = (
    "file_name string, last_modified timestamp, size_bytes bigint, url string"
)


class Lake:
    """Resolves the folders and tables of a lake. Nothing is created until it is set up or written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return an empty lake in the session's shared scratch space."""
        return cls(spark, scratch_folder(spark, "lake").path)

    def set_up(self) -> Lake:
        """Create the layers, the landing folders and the state table if they don't already exist."""
        for folder in (
            *(self.root / layer for layer in LAYERS),
            self.landed_files,
            self.landed_populations,
        ):
            folder.create()
        self.ingest_state.create()
        return self

    @property
    def landed_files(self) -> Folder:
        """Landing folder for all retained versions of the publisher's files, as ``<file name>/<file name>_<timestamp>``."""
        return self.root / "raw/landing/files"

    @property
    def landed_responses(self) -> Folder:
        """Landing folder for population service responses, which are stored in subfolders."""
        return self.root / "raw/landing/service"

    @property
    def landed_populations(self) -> Folder:
        return self.landed_responses / "population"

    @property
    def ingest_state(self) -> Table:
        return Table(
            self.root / "raw/ingest_state",
            STATE_SCHEMA,
            "Each file as of its last successful download",
        )

    @property
    def landing_log(self) -> Table:
        """Audit log of every attempt to land one of the publisher's files."""
        return self.audit(
            "file_landings", "file_name string, landed_path string, landed_bytes bigint"
        )

    @property
    def response_log(self) -> Table:
        """Audit log of the outcome of every population service response."""
        return self.audit(
            "response_landings",
            "response_id bigint, outcome string, source_file string",
        )

    def bronze(self, dataset: Dataset) -> Table:
        description = f"Every loaded version of the {dataset.description}, as delivered"
        folder = self.root / f"bronze/{dataset.name}"
        return Table(
            folder,
            dataset.bronze_schema,
            description,
            dense=dataset in OBSERVATION_DATASETS,
        )

    def silver(self, dataset: Dataset) -> Table:
        description = f"The {dataset.description}, cleaned and typed, from the newest version of each key"
        # Observations keep their version timestamp so that new ones can be merged incrementally.
        hidden_columns = ["stamp"] if dataset in OBSERVATION_DATASETS else []
        folder = self.root / f"silver/{dataset.name}"
        return Table(
            folder,
            description=description,
            hidden=hidden_columns,
            dense=dataset in OBSERVATION_DATASETS,
        )

    def audit(self, name: str, schema: str | None = None) -> Table:
        return Table(self.root / f"{AUDIT}/{name}", schema)

    def table(self, layer: str, name: str, description: str = "") -> Table:
        return Table(self.root / f"{layer}/{name}", description=description)

    def tables(self, layer: str) -> dict[str, Table]:
        """Return the published tables in a layer, keyed by name."""
        candidates = {
            name: self.table(layer, name) for name in (self.root / layer).names()
        }
        return {name: table for name, table in candidates.items() if table.exists()}
