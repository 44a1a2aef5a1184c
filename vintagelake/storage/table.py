"""Parquet tables with atomic commits.

Overwriting a Parquet folder leaves a corrupt table if the job fails midway. Instead, Spark writes every
change to a new folder, which becomes visible only when a small versioned manifest references it. Readers
see either the old or the new snapshot. Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vintagelake.functions.text import quoted
from vintagelake.operators.combine import union_all
from vintagelake.operators.latest import deduplicate_by_key
from vintagelake.operators.upsert import align_to_schema, build_cast_exprs
from vintagelake.storage.dense import read_dense
from vintagelake.storage.folder import Folder

# Maps each input to the last batch ID or version committed to a table.
Progress = Mapping[str, int]

_MANIFEST_NAME = "{:010d}.json"

# An upsert triggers compaction once a table has more folders than this.
MAX_FOLDERS = 12


@dataclass(frozen=True)
class TableManifest:
    """Metadata for one version of a table.

    Attributes:
        generation: incremented on a full refresh, which also discards the table's streaming progress.
        folders: the Parquet folders visible to readers.
        held: pending folders, appended but not visible until released. Their schema is ``held_schema``.
        restarting: whether the pending folders will replace the visible ones instead of being appended.
        key: the upsert key columns, if any. A row in a later folder supersedes earlier rows with the same key.
        hidden: stored columns that are not exposed to readers.
    """

    version: int = 0
    generation: int = 0
    description: str = ""
    schema: dict | None = None
    folders: Sequence[str] = ()
    held: Sequence[str] = ()
    held_schema: dict | None = None
    restarting: bool = False
    key: Sequence[str] = ()
    hidden: Sequence[str] = ()
    progress: Progress = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return StructType.fromJson(self.schema).names if self.schema else []

    def released(self) -> TableManifest:
        """Return the manifest that results from publishing the pending rows."""
        if not self.held_schema:
            return self
        folders = [*(() if self.restarting else self.folders), *self.held]
        published = replace(
            self, version=self.version + 1, schema=self.held_schema, folders=folders
        )
        return replace(published, held=(), held_schema=None, restarting=False)

    def includes(self, progress: Progress | None) -> bool:
        """Return whether these batches or input versions are already committed, e.g. when replayed after a restart."""
        return bool(progress) and all(
            self.progress.get(name, -1) >= version for name, version in progress.items()
        )


@dataclass
class StagedWrite:
    """Data written to storage that can be read and validated before, or without, being committed to its table."""

    table: Table
    folder: str
    schema: StructType

    @cached_property
    def rows(self) -> DataFrame:
        return self.table.scan([self.folder], self.schema)


class Table:
    """A versioned table that supports replace, append and upsert. Before its first write, reads use ``schema``.

    A ``dense`` table has a high row count per byte, so it is read in smaller partitions.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str | None = None,
        description: str = "",
        hidden: Sequence[str] = (),
        dense: bool = False,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.description = description
        self.hidden = hidden
        self.dense = dense
        self._declared = schema
        self._pointers = folder / "pointers"

    def pointer(self) -> TableManifest:
        """Return the current manifest. Versions are contiguous, so a binary search avoids listing the full history."""
        upper_bound = 1
        while self.exists(upper_bound):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda v: not self.exists(v),
        )
        return self.pointer_at(first_missing - 1)

    def pointer_at(self, version: int) -> TableManifest:
        return (
            TableManifest(
                **json.loads(self._pointers.read_text(_MANIFEST_NAME.format(version)))
            )
            if version
            else TableManifest()
        )

    def exists(self, version: int = 1) -> bool:
        return (self._pointers / _MANIFEST_NAME.format(version)).exists()

    @property
    def stream_checkpoint(self) -> Folder:
        """The checkpoint location (offsets and state) of the stream that writes to this table."""
        return self.folder / f"stream-{self.pointer().generation}"

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        manifest = self.pointer()
        return (
            self.rows_at(manifest).drop(*manifest.hidden)
            if manifest.hidden
            else self.rows_at(manifest)
        )

    def rows_at(
        self, manifest: TableManifest, since: TableManifest = TableManifest()
    ) -> DataFrame:
        """Read the rows in ``manifest`` that were written after ``since``, including hidden columns."""
        schema = self._schema(manifest)
        previous_folders = set(since.folders)
        folders = [
            folder for folder in manifest.folders if folder not in previous_folders
        ]
        if not manifest.key or len(folders) < 2:
            return self.scan(folders, schema)
        # The first folder is the large base. Only filter it with an anti join, so small upserts don't shuffle it.
        unchanged_df = self.scan(folders[:1], schema).join(
            self.scan(folders[1:], schema), list(manifest.key), "left_anti"
        )
        return self._latest(manifest, folders[1:]).unionByName(unchanged_df)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Look up rows by the full or partial keys in ``keys_df``. The result includes hidden columns."""
        manifest = self.pointer()
        return (
            self._latest(manifest, manifest.folders, keys_df)
            if manifest.folders
            else self.rows_at(manifest)
        )

    def scan(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read all rows from the given data folders."""
        schema = schema or self._schema(self.pointer())
        if not folders:
            return self.spark.range(0).selectExpr(*build_cast_exprs(schema)).limit(0)
        if self.dense:
            return read_dense(
                [self.folder / f"data/{name}" for name in folders], schema
            )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder.pattern}/data/{name}" for name in folders)
        )

    def select_statement(self) -> str:
        """Build a SQL query that reads the current snapshot, for use in a catalog view."""
        manifest = self.pointer()
        schema = self._schema(manifest)
        visible_schema = StructType(
            [column for column in schema if column.name not in manifest.hidden]
        )
        columns = ", ".join(map(quoted, visible_schema.names))

        def build_source_sql(folder: str) -> str:
            return f"parquet.{quoted(f'{self.folder.pattern}/data/{folder}')} WITH (mergeSchema = true)"

        if not manifest.folders:
            return f"SELECT {', '.join(build_cast_exprs(visible_schema))} LIMIT 0"
        if len(manifest.folders) == 1:
            return f"SELECT {columns} FROM {build_source_sql(manifest.folders[0])}"
        if not manifest.key:
            return f"SELECT {columns} FROM {build_source_sql('{' + ','.join(manifest.folders) + '}')}"
        layers = (
            f"SELECT {columns}, {n} AS _layer FROM {build_source_sql(folder)}"
            for n, folder in enumerate(manifest.folders)
        )
        latest = f"max_by(struct({columns}), _layer) AS latest"
        key = ", ".join(map(quoted, manifest.key))
        return f"SELECT latest.* FROM (SELECT {latest} FROM ({' UNION ALL '.join(layers)}) GROUP BY {key})"

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._point(
                TableManifest(), schema=self._schema(TableManifest()).jsonValue()
            )

    def draft(self, rows: DataFrame) -> StagedWrite:
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.folder.path}/data/{name}")
        return StagedWrite(self, name, rows.schema)

    def replace(
        self, rows: DataFrame | StagedWrite, progress: Progress | None = None
    ) -> StagedWrite:
        """Replace the table's contents with ``rows``."""
        staged = rows if isinstance(rows, StagedWrite) else self.draft(rows)
        self._point(
            self.pointer(),
            progress,
            schema=staged.schema.jsonValue(),
            folders=[staged.folder],
        )
        return staged

    def append(
        self,
        rows: DataFrame | StagedWrite,
        progress: Progress | None = None,
        *,
        hold: bool = False,
    ) -> StagedWrite:
        """Append rows, unless ``progress`` shows that they are already committed.

        New columns are added to the schema and are null in existing rows. With ``hold``, the rows stay
        pending and are not visible until :meth:`release`.
        """
        staged = rows if isinstance(rows, StagedWrite) else self.draft(rows)
        manifest = self.pointer()
        if not manifest.includes(progress):
            base_manifest = manifest.released() if hold else manifest
            base_schema = (
                self._schema(base_manifest)
                if base_manifest.schema or self._declared
                else StructType()
            )
            schema = StructType(
                [
                    *base_schema,
                    *(
                        column
                        for column in staged.schema
                        if column.name not in base_schema.names
                    ),
                ]
            )
            if hold:
                self._point(
                    manifest,
                    progress,
                    held_schema=schema.jsonValue(),
                    held=[*manifest.held, staged.folder],
                )
            else:
                self._point(
                    manifest,
                    progress,
                    schema=schema.jsonValue(),
                    folders=[*manifest.folders, staged.folder],
                )
        return staged

    def upsert(
        self,
        rows: DataFrame | StagedWrite,
        key: Sequence[str],
        progress: Progress | None = None,
    ) -> StagedWrite:
        """Insert or update rows by ``key``, which must be unique and non-null in ``rows``.

        Only the incoming rows are written, as a delta folder. Deltas are compacted periodically, and the whole
        table is rewritten only once they reach a quarter of the base (first) folder's row count.
        """
        manifest = self.pointer()
        schema = self._schema(manifest)
        staged = (
            rows
            if isinstance(rows, StagedWrite)
            else self.draft(align_to_schema(rows, schema))
        )
        new_manifest = replace(
            manifest,
            key=list(key),
            schema=schema.jsonValue(),
            folders=[*manifest.folders, staged.folder],
        )
        base_folder, *delta_folders = new_manifest.folders
        if len(new_manifest.folders) > MAX_FOLDERS:
            if (
                4 * self.scan(delta_folders, schema).count()
                < self.scan([base_folder], schema).count()
            ):
                delta_folders = [
                    self.draft(self._latest(new_manifest, delta_folders)).folder
                ]
            else:
                base_folder = self.draft(self.rows_at(new_manifest)).folder
                delta_folders = []
        self._point(new_manifest, progress, folders=[base_folder, *delta_folders])
        return staged

    def release(self) -> None:
        """Publish all pending rows."""
        manifest = self.pointer()
        if manifest.held_schema:
            self._point(replace(manifest.released(), version=manifest.version))

    def filter_held(self, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Filter each pending folder with ``filter_fn``. Published rows are unaffected."""
        manifest = self.pointer()
        if manifest.held:
            schema = self._schema(manifest.released())
            self._point(
                manifest,
                held=[
                    self.draft(filter_fn(self.scan([name], schema))).folder
                    for name in manifest.held
                ],
            )

    def start_over(
        self, folders: Sequence[str] = (), progress: Progress | None = None
    ) -> None:
        """Start a full refresh: a new generation with the declared schema, ``folders`` and no streaming progress.

        Readers see the previous snapshot until :meth:`release`.
        """
        manifest = self.pointer()
        new_manifest = replace(
            manifest, generation=manifest.generation + 1, progress={}, restarting=True
        )
        self._point(
            new_manifest,
            progress,
            held=folders,
            held_schema=self._schema(TableManifest()).jsonValue(),
        )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned data folders, which can be expired once no job or reader is running."""
        manifest = self.pointer()
        referenced_folders = {*manifest.folders, *manifest.held}
        data_folder = self.folder / "data"
        return [
            f"{data_folder.path}/{name}"
            for name in data_folder.names()
            if name not in referenced_folders
        ]

    def _latest(
        self,
        manifest: TableManifest,
        folders: Sequence[str],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key, with later ``folders`` taking precedence."""
        schema = self._schema(manifest)
        rows = union_all(
            self.scan([name], schema).selectExpr("*", f"{n} AS _layer")
            for n, name in enumerate(folders)
        )
        if keys_df is not None:
            rows = rows.join(keys_df, keys_df.columns, "left_semi")
        latest_df = (
            deduplicate_by_key(rows, manifest.key, ["_layer"])
            if len(folders) > 1
            else rows
        )
        return latest_df.selectExpr(*map(quoted, schema.names))

    def _schema(self, manifest: TableManifest) -> StructType:
        if manifest.schema:
            return StructType.fromJson(manifest.schema)
        if self._declared:
            return StructType.fromDDL(self._declared)
        raise FileNotFoundError(f"no table has been published in {self.folder.path}")

    def _point(
        self, current: TableManifest, progress: Progress | None = None, **changes
    ) -> None:
        new_manifest = replace(
            current,
            version=current.version + 1,
            description=self.description or current.description,
            hidden=self.hidden or current.hidden,
            progress={**current.progress, **(progress or {})},
            **changes,
        )
        self._pointers.add_text(
            _MANIFEST_NAME.format(new_manifest.version),
            json.dumps(asdict(new_manifest)),
        )
