"""Parquet tables with atomic, exactly-once incremental loads.

A load writes new directories and never modifies existing ones. It becomes visible when a small
commit file, which lists the current directories and the applied loads, is moved into place. A
failure before that leaves the previous state readable, and a retry after it is detected as a
duplicate. Use a single writer per store.
"""

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from handover.storage.folder import Folder, generate_unique_name

_DATA_DIR = "data"


@dataclass
class _Commit:
    """Snapshot of a store's full state after a load."""

    number: int = 0
    load_ids: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)


class TableStore:
    """A set of named tables under one root directory that are committed atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    @property
    def notes(self) -> dict[str, Any]:
        """Key-value metadata committed alongside the tables."""
        return self._latest_commit().notes

    def has_applied(self, load_id: str) -> bool:
        """Return whether a load with this ID has been committed."""
        return load_id in self._latest_commit().load_ids

    def read(self, table_name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        commit = self._latest_commit()
        if table_name not in commit.folders:
            raise LookupError(
                f"no table {table_name!r} has been committed to {self.folder.root}"
            )
        return self.scan(
            commit.folders[table_name], StructType.fromJson(commit.schemas[table_name])
        )

    def scan(self, keys: list[str], schema: StructType) -> DataFrame:
        """Read the Parquet directories at `keys` with the given schema."""
        return self.spark.read.schema(schema).parquet(*map(self.folder.uri, keys))

    @contextmanager
    def load(self, load_id: str | None = None) -> Iterator["Load"]:
        """Open a transaction that commits atomically if the block exits without an exception."""
        commit = self._latest_commit()
        if load_id in commit.load_ids:
            raise ValueError(f"load {load_id!r} has already been applied")
        if load_id is not None:
            commit.load_ids.append(load_id)
        commit.number += 1
        with self.folder.staging() as staging_dir:
            yield Load(self, commit, staging_dir)
            self.folder.write_json(f"{staging_dir}/commit.json", asdict(commit))
            self.folder.move(f"{staging_dir}/commit.json", _commit_key(commit.number))

    def compact(self, table_name: str) -> None:
        """Compact a table's appended data into a single directory of larger files."""
        with self.load() as load:
            load.replace(table_name, self.read(table_name))

    def obsolete_folders(self) -> list[str]:
        """Return data directory URIs unreferenced by the latest commit, for a retention job."""
        active_keys = {
            key for keys in self._latest_commit().folders.values() for key in keys
        }
        return sorted(
            map(self.folder.uri, set(self.folder.children(_DATA_DIR)) - active_keys)
        )

    def _latest_commit(self) -> _Commit:
        """Return the latest commit, or an empty one for a new store.

        Commits are numbered consecutively from 1, so exponential search avoids a directory listing.
        """

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_commit_key(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            _Commit(**self.folder.read_json(_commit_key(latest_version)))
            if latest_version
            else _Commit()
        )


class Load:
    """An open transaction on a store. Reads include its own uncommitted writes."""

    def __init__(self, store: TableStore, commit: _Commit, staging_dir: str):
        self._store = store
        self._commit = commit
        self._staging = staging_dir
        self.notes = commit.notes

    def read(self, table_name: str, like: DataFrame) -> DataFrame:
        """Read a table with the schema of `like`. The result is empty if it doesn't exist yet."""
        folders = self._commit.folders.get(table_name)
        return self._store.scan(folders, like.schema) if folders else like.limit(0)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise `df` for reuse. The staged data is only available until the load ends."""
        return self._write(f"{self._staging}/{generate_unique_name()}", df)

    def replace(self, table_name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return a DataFrame over the written files."""
        self._commit.folders.pop(table_name, None)
        return self.append(table_name, df)

    def append(self, table_name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table and return a DataFrame over the newly written files."""
        key = f"{_DATA_DIR}/{table_name}-{generate_unique_name()}"
        self._commit.folders.setdefault(table_name, []).append(key)
        self._commit.schemas[table_name] = df.schema.jsonValue()
        return self._write(key, df)

    def _write(self, key: str, df: DataFrame) -> DataFrame:
        df.write.parquet(self._store.folder.uri(key))
        return self._store.scan([key], df.schema)


def _commit_key(version: int) -> str:
    return f"commits/{version:010d}.json"
