"""Read and create small, immutable files on any file system that Spark supports."""

import json
import re
import threading
import uuid
from collections.abc import Iterable, Mapping
from copy import deepcopy
from functools import lru_cache
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

# A local rename overwrites its target, so serialize publishing across threads in this process.
_PUBLISH_LOCK = threading.Lock()


class Folder:
    """A directory on a Hadoop file system, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._file_system = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._file_system.makeQualified(location).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self / name))

    def subfolders(self, name: str) -> list[str]:
        """Return the sorted names of the directories directly under `name`."""
        if not self.has(name):
            return []
        entries = self._file_system.listStatus(self._hadoop_path(self / name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_json(self, name: str) -> dict[str, Any]:
        stream = self._file_system.open(self._hadoop_path(self / name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        target_path = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _PUBLISH_LOCK:
            published = not self.has(name) and self._file_system.rename(
                temp_path, target_path
            )
        if not published:
            error_type = FileExistsError if self.has(name) else OSError
            raise error_type(f"Could not add {self / name}")

    def add_json(self, name: str, records: Iterable[Mapping[str, Any]]) -> None:
        """Create a file with one JSON object per line."""
        self.add_text(name, "".join(to_json(record) + "\n" for record in records))


def path_of(uri: str) -> str:
    """Convert a file URI reported by Spark to the path format used by `Folder`."""
    return unquote(uri).replace(":///", ":/", 1)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_json(value: Any) -> str:
    """Serialize a value to JSON, with dates and timestamps in the ISO format that Spark reads."""
    return json.dumps(value, default=lambda dt: dt.isoformat())


class Journal:
    """An append-only directory of JSON documents, versioned from 1. The latest one is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._read_json = lru_cache(maxsize=4)(self.folder.read_json)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def last_number(self) -> int:
        """Return the latest version, or 0 if none. Exponential search avoids listing files."""
        low, high = 0, 1
        while self.folder.has(self._name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.folder.has(self._name(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, version: int) -> dict[str, Any]:
        """Return the document at `version`, or an empty dict for version 0."""
        return deepcopy(self._read_json(self._name(version))) if version else {}

    def latest(self) -> dict[str, Any]:
        return self.read(self.last_number())

    def try_add(self, version: int, document: Mapping[str, Any]) -> bool:
        """Write the document as `version`. Return False if another writer created it first."""
        try:
            self.folder.add_json(self._name(version), [document])
        except FileExistsError:
            return False
        return True

    def add(self, document: Mapping[str, Any], version_field: str = "number") -> int:
        """Append the document as the next available version, recorded in `version_field`."""
        while True:
            version = self.last_number() + 1
            if self.try_add(version, {version_field: version, **document}):
                return version
