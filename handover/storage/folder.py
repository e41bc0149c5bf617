"""File operations under a root URI, using the session's Hadoop configuration and credentials.

Only paths and small JSON documents pass through the driver. Executors read and write the data.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, TypeVar
from uuid import uuid4

from pyspark.sql import SparkSession

STAGING_DIR = "_staging"
REPLACED_DIR = "_replaced"
_MAX_CONCURRENT_CALLS = 16

Item = TypeVar("Item")
Result = TypeVar("Result")


def generate_unique_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:16]}"


def concurrently(call: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """Apply `call` to each item in a thread pool to overlap file system I/O."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(call, items))


class Folder:
    """A Hadoop FileSystem wrapper for a root URI. Keys are paths relative to the root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        apache = spark._jvm.org.apache
        self._hadoop_path = apache.hadoop.fs.Path
        self._apache = apache
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.uri("")).getFileSystem(self._conf)

    def uri(self, key: str) -> str:
        """Return the full URI of a key, for Spark readers and writers."""
        return f"{self.root}/{key}"

    def exists(self, key: str) -> bool:
        """Return whether a file or directory exists at the key."""
        return self._fs.exists(self._path(key))

    def is_file(self, key: str) -> bool:
        """Return whether a file exists at the key."""
        return self._fs.isFile(self._path(key))

    def make(self, key: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._fs.mkdirs(self._path(key))

    def children(self, key: str) -> Iterator[str]:
        """Yield the keys of a directory's direct children, skipping marker and hidden files."""
        path = self._path(key)
        if self._fs.isDirectory(path):
            for status in self._fs.listStatus(path):
                name = status.getPath().getName()
                if not name.startswith(("_", ".")):
                    yield f"{key}/{name}"

    def read_json(self, key: str) -> Any:
        """Read a small JSON document."""
        stream = self._fs.open(self._path(key))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, key: str, document: Any) -> None:
        """Write a small JSON document on a single line. Fails if the file already exists."""
        stream = self._fs.create(self._path(key), False)
        try:
            stream.write(bytearray(json.dumps(document) + "\n", "utf-8"))
        finally:
            stream.close()

    def set_modified(self, key: str, epoch_millis: int) -> None:
        """Set a file's modification time, which streaming file sources use for ordering."""
        self._fs.setTimes(self._path(key), epoch_millis, -1)

    def copy(self, source: str, target: str) -> None:
        """Copy a small file."""
        file_util = self._apache.hadoop.fs.FileUtil
        source_path = self._path(source)
        target_path = self._path(target)
        file_util.copy(self._fs, source_path, self._fs, target_path, False, self._conf)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(self.uri(target))
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {self.uri(source)} to {self.uri(target)}")

    def install(self, staged_by_target: Mapping[str, str]) -> None:
        """Move staged output to its target keys in order, rolling back all moves on error.

        Existing data is archived under `_replaced`. The last target is archived first and written
        last, so it acts as a commit marker: if it exists, all other targets are complete.
        """
        archive_dir = f"{REPLACED_DIR}/{generate_unique_name()}"
        moves = [
            (key, f"{archive_dir}/{key}")
            for key in reversed(list(staged_by_target))
            if self.exists(key)
        ]
        moves += [(source, key) for key, source in staged_by_target.items()]
        completed_moves = []
        try:
            for source, target in moves:
                self.move(source, target)
                completed_moves.append((source, target))
        except BaseException:
            for source, target in reversed(completed_moves):
                self.move(target, source)
            raise

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the key of a new staging directory, which is deleted on exit."""
        key = f"{STAGING_DIR}/{generate_unique_name()}"
        self.make(key)
        try:
            yield key
        finally:
            self._fs.delete(self._path(key), True)

    def _path(self, key: str):
        return self._hadoop_path(self.uri(key))
