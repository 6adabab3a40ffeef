"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

import atexit
import re
import uuid
from collections import defaultdict
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

# Entries created by this process, keyed by parent folder. Only these may be deleted.
_claimed_names: defaultdict[str, set[str]] = defaultdict(set)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that `location` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


class Folder:
    """A folder on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(path)
        self.location: str = self._root.toString()

    def _child(self, name: str):
        return self._path(self._root, name)

    @property
    def uri_path(self) -> str:
        """The percent-encoded path component of the folder's URI."""
        return self._root.toUri().getRawPath()

    def glob(self, pattern: str) -> str:
        """Return the fully qualified glob for entries whose name matches `pattern`."""
        return f"{escape_glob(self.location)}/{pattern}"

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(self.glob(pattern))) or ()

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._root)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim_name(self, prefix: str) -> str:
        """Generate a unique subfolder name and register it as owned by this process."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _claimed_names[self.location].add(name)
        return name

    def claimed_names(self) -> list[str]:
        return sorted(_claimed_names[self.location])

    def remove_claimed(self, name: str) -> None:
        """Delete a folder claimed by this process, or one of its subfolders."""
        if name.partition("/")[0] not in _claimed_names[self.location] or ".." in name:
            raise PermissionError(
                f"{self.location}/{name} was not made by this process"
            )
        self._fs.delete(self._child(name), True)
        _claimed_names[self.location].discard(name)

    def add_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the process exits."""
        name = self.claim_name(prefix)
        self._fs.mkdirs(self._child(name))

        @atexit.register
        def remove_if_jvm_alive() -> None:
            with suppress(Py4JError, ConnectionError):
                self.remove_claimed(name)

        return self._child(name).toString()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._path(
            self._child(name).getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.location}/{name}")
