"""A directory-backed table store with atomic writes.

Spark writes each DataFrame to a new directory, ``<root>/<table>/write=<id>``. The write is then committed
by a small manifest, ``<root>/_manifests/<version>.json``, that lists each table's current directories.
Readers use the latest manifest, so partial writes from failed jobs are never visible, and
replacing a table does not delete files that may still be in use.
"""

import copy
import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Literal, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgestar.session import PARQUET_OPTIONS, run_concurrently, new_temp_path
from lodgestar.sources.files import Folder, to_json
from lodgestar.sources.literals import create_empty_df

WriteMode = Literal["append", "replace", "replace_partitions"]

# By default, Spark writes JSON timestamps with only millisecond precision.
WRITE_OPTIONS = {
    "parquet": PARQUET_OPTIONS,
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "ignoreNullFields": "true",
    },
}

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PUBLISH_LOCK = threading.Lock()


class MissingTableError(LookupError):
    """The table has never been written."""


class ConcurrentWriteError(RuntimeError):
    """Another job modified a table during this write. Nothing was committed."""


@dataclass(frozen=True)
class TableEntry:
    """A table's manifest entry. ``notes`` holds metadata that must be committed atomically with the data."""

    schema: str
    file_format: str
    folders: list[str]
    notes: dict[str, Any] = field(default_factory=dict)

    def row_type(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))


class TableStore:
    """Manages the tables under ``root``, which defaults to a new path in the session's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, root or new_temp_path(spark, "tables"))
        self.root = self.folder.path
        self._draft: dict[str, TableEntry] | None = None
        # Snapshots and transactions share these two objects with their parent store.
        self._last_version = [0]
        self._own_paths: set[str] = set()

    def __contains__(self, name: str) -> bool:
        return name in self._entries()

    def names(self) -> list[str]:
        return sorted(self._entries())

    def require(self, *names: str) -> None:
        """Raise ``MissingTableError`` if any of the given tables does not exist."""
        missing = sorted(set(names) - self._entries().keys())
        if missing:
            raise MissingTableError(f"{self.root} lacks {', '.join(missing)}")

    def paths(self, name: str) -> list[str]:
        """Return a table's current data directories, for tools that read the files directly."""
        return [f"{self.root}/{name}/{folder}" for folder in self._entry(name).folders]

    def obsolete_paths(self) -> list[str]:
        """Return unreferenced data directories from replaced, failed or uncommitted writes.

        They are safe to delete only while no job is reading or writing the store.
        """
        obsolete = []
        for name, entry in sorted(self._entries().items()):
            referenced = {
                *entry.folders,
                *(folder.partition("/")[0] for folder in entry.folders),
            }
            for write_dir in self.folder.names(f"{name}/write=*"):
                partition_dirs = (
                    self.folder.names(f"{name}/{write_dir}/*=*")
                    if write_dir in referenced
                    else ()
                )
                folders = (
                    write_dir,
                    *(
                        f"{write_dir}/{partition_dir}"
                        for partition_dir in partition_dirs
                    ),
                )
                obsolete += [
                    f"{self.root}/{name}/{folder}"
                    for folder in folders
                    if folder not in referenced
                ]
        return obsolete

    def obsolete_manifests(self) -> list[str]:
        """Return all manifests except the latest, oldest first. Delete them in this order."""
        return [
            f"{self.root}/_manifests/{name}"
            for name in self.folder.names("_manifests/*.json")[:-1]
        ]

    def free_own_obsolete(self) -> list[str]:
        """Delete obsolete directories written by this instance and return the remaining obsolete paths."""
        obsolete = self.obsolete_paths()
        owned_paths = {
            path
            for path in obsolete
            if {path, path.rpartition("/")[0]} & self._own_paths
        }
        for path in owned_paths:
            Folder(self.spark, path).delete()
        return [path for path in obsolete if path not in owned_paths]

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later writes don't affect the returned DataFrame."""
        entry = self._entry(name)
        schema = entry.row_type()
        if not entry.folders:
            return create_empty_df(self.spark, schema)
        base_path = f"{self.root}/{name}"
        reader = (
            self.spark.read.format(entry.file_format)
            .schema(schema)
            .option("basePath", base_path)
        )
        return reader.load(
            [f"{base_path}/{folder}" for folder in entry.folders]
        ).select(*schema.names)

    def notes(self, name: str) -> dict[str, Any]:
        entry = self._entries().get(name)
        return entry.notes if entry else {}

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist, so it can be read before its first write."""
        with self.transaction() as txn:
            txn._draft.setdefault(name, TableEntry(schema.json(), "parquet", []))

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: WriteMode = "replace",
        *,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        compression: str | None = None,
        measures: Sequence[Column] = (),
        aside: str | None = None,
    ) -> dict[str, Any]:
        """Write ``df`` and return the ``row_count`` and ``measures`` observed during the write.

        ``replace_partitions`` overwrites only the partitions present in ``df``. ``compression``
        overrides the format's default codec.

        ``aside`` names a side-output struct column excluded from the table schema. When set, rows with a null
        partition value are also excluded, and their structs, if any, are returned as a DataFrame under ``aside``.
        """
        with self.transaction() as txn:
            is_incremental = name in txn and mode != "replace"
            schema = (df.drop(aside) if aside else df).schema
            has_rows = is_incremental and txn._entry(name).folders
            if (
                has_rows
                and txn._entry(name).row_type().simpleString() != schema.simpleString()
            ):
                raise ValueError(
                    f"the new rows of {name} have other columns than the stored ones"
                )
            observation = Observation()
            df = df.observe(
                observation,
                F.count(partition_by if aside else "*").alias("row_count"),
                *measures,
            )
            if sort_by:
                df = df.sortWithinPartitions(*sort_by)
            folder = f"write=w{uuid.uuid4().hex}"
            path = f"{self.root}/{name}/{folder}"
            options = WRITE_OPTIONS[file_format] | (
                {"compression": compression} if compression else {}
            )
            df.write.save(path, file_format, partitionBy=partition_by, **options)
            self._own_paths.add(path)
            metrics = observation.get

            if partition_by:
                partition_dirs = self.folder.names(f"{name}/{folder}/*=*")
                if (
                    aside
                    and (null_partition_dir := f"{partition_by}={NULL_PARTITION}")
                    in partition_dirs
                ):
                    partition_dirs.remove(null_partition_dir)
                    reader = self.spark.read.format(file_format).schema(
                        df.select(aside).schema
                    )
                    metrics["aside"] = reader.load(
                        f"{path}/{null_partition_dir}"
                    ).select(f"{aside}.*")
                new_folders = [
                    f"{folder}/{partition_dir}" for partition_dir in partition_dirs
                ]
            else:
                new_folders = [folder] if metrics["row_count"] else []
            entry = TableEntry(schema.json(), file_format, new_folders)
            txn._draft[name] = (
                _merge_table_entries(txn._entry(name), entry, mode)
                if is_incremental
                else entry
            )
        return metrics

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.write(name, df)
        return self.read(name)

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite several tables in one transaction and return their row counts."""
        with self.transaction() as txn:
            results = run_concurrently(
                self.spark, lambda name: txn.write(name, tables[name]), tables
            )
        return {name: metrics["row_count"] for name, metrics in zip(tables, results)}

    def truncate(self, *names: str) -> None:
        """Truncate the tables and clear their notes, skipping missing tables. Data files are not deleted."""
        with self.transaction() as txn:
            for name in filter(txn.__contains__, names):
                txn._draft[name] = replace(txn._entry(name), folders=[], notes={})

    def partitions(self, name: str) -> dict[str, list[str]]:
        """Map partition values to directories relative to the store root. The key is "" if unpartitioned."""
        folders_by_partition = defaultdict(list)
        for folder in self._entry(name).folders:
            folders_by_partition[_parse_partition_value(folder)].append(
                f"{name}/{folder}"
            )
        return dict(folders_by_partition)

    def drop_partitions(self, name: str, values: Collection[str]) -> None:
        """Drop partitions from a table. Data files are not deleted."""
        with self.transaction() as txn:
            entry = txn._entry(name)
            retained_folders = [
                folder
                for folder in entry.folders
                if _parse_partition_value(folder) not in values
            ]
            txn._draft[name] = replace(entry, folders=retained_folders)

    def annotate(self, name: str, **notes: Any) -> None:
        """Update a table's ``notes`` metadata. Overwriting the table clears it."""
        with self.transaction() as txn:
            entry = txn._entry(name)
            txn._draft[name] = replace(
                entry, notes=entry.notes | json.loads(to_json(notes))
            )

    def snapshot(self) -> Self:
        """Return a point-in-time view of the store for consistent reads across tables."""
        snapshot = copy.copy(self)
        snapshot._draft = self._entries()
        return snapshot

    @contextmanager
    def transaction(self) -> Iterator[Self]:
        """Yield a snapshot whose writes are committed atomically when the block exits without error."""
        txn = self.snapshot()
        base_entries = txn._entries()
        yield txn
        changes = {
            name: entry
            for name, entry in txn._draft.items()
            if entry != base_entries.get(name)
        }
        if changes:
            with _PUBLISH_LOCK:
                self._publish(changes, base_entries)

    def manifest_path(self) -> str | None:
        """Return the path of the latest manifest, or None if nothing has been committed."""
        version = self._version()
        return f"{self.root}/{_manifest_name(version)}" if version else None

    def _version(self) -> int:
        """Return the latest manifest version, probing forward from the cached one to avoid repeated listings."""
        version = self._last_version[0]
        if not self.folder.exists(_manifest_name(version)):
            version = self.folder.highest_number("_manifests/*.json")
        while self.folder.exists(_manifest_name(version + 1)):
            version += 1
        self._last_version[0] = version
        return version

    def _manifest(self, version: int) -> dict[str, TableEntry]:
        tables = (
            json.loads(self.folder.read_text(_manifest_name(version)))["tables"]
            if version
            else {}
        )
        return {name: TableEntry(**entry) for name, entry in tables.items()}

    def _entries(self) -> dict[str, TableEntry]:
        return (
            self._manifest(self._version())
            if self._draft is None
            else dict(self._draft)
        )

    def _entry(self, name: str) -> TableEntry:
        self.require(name)
        return self._entries()[name]

    def _publish(
        self, changes: dict[str, TableEntry], base_entries: dict[str, TableEntry]
    ) -> None:
        if self._draft is not None:
            _check_write_conflicts(changes, base_entries, self._draft)
            self._draft.update(changes)
            return
        committed = False
        while not committed:
            version = self._version()
            current_entries = self._manifest(version)
            _check_write_conflicts(changes, base_entries, current_entries)
            tables = {
                name: asdict(entry)
                for name, entry in (current_entries | changes).items()
            }
            committed = self.folder.create_text(
                _manifest_name(version + 1), to_json({"tables": tables})
            )


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _merge_table_entries(
    existing_entry: TableEntry, new_entry: TableEntry, mode: WriteMode
) -> TableEntry:
    retained_folders = existing_entry.folders
    if mode == "replace_partitions":
        replaced = set(map(_parse_partition_value, new_entry.folders))
        retained_folders = [
            folder
            for folder in retained_folders
            if _parse_partition_value(folder) not in replaced
        ]
    return replace(
        new_entry,
        folders=retained_folders + new_entry.folders,
        notes=existing_entry.notes,
    )


def _check_write_conflicts(
    changes: dict[str, TableEntry],
    base_entries: dict[str, TableEntry],
    current_entries: dict[str, TableEntry],
) -> None:
    conflicts = sorted(
        name for name in changes if base_entries.get(name) != current_entries.get(name)
    )
    if conflicts:
        raise ConcurrentWriteError(
            f"another job changed {', '.join(conflicts)} in the meantime"
        )
