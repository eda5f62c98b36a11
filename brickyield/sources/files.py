"""Folder operations for any file system that Spark supports."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

ADDED_SUBFOLDERS = "added-*"

_COMMIT_MARKER = "_COMMITTED"
_COMMITTED_PATH_PATTERN = re.compile(rf"/([0-9]+-[0-9a-f]{{32}})/{_COMMIT_MARKER}")


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._java = spark._jvm
        self._hadoop_path = self._class("org.apache.hadoop.fs.Path")
        self._files = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._at()).toString()

    def exists(self) -> bool:
        """Return whether the folder exists or, for a glob, whether any path matches."""
        return bool(self._files.globStatus(self._at()))

    def matches(self) -> list[str]:
        """Expand the folder's path as a glob and return the matching paths."""
        return [
            match.getPath().toString()
            for match in self._files.globStatus(self._at()) or []
        ]

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._at())

    def child_until_exit(self, prefix: str) -> str:
        """Create a unique subfolder that is deleted on application exit, and return its path."""
        name = self._new_child(prefix)
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a unique subfolder, yield its name and delete it when the context exits."""
        name = self._new_child(prefix)
        try:
            yield name
        finally:
            self._files.delete(self._at(name), True)

    def commit(self, version: int, write_fn: Callable[[str], None]) -> str:
        """Write a new versioned subfolder with `write_fn`, mark it committed and return its path.

        Readers only see the data once the commit marker exists, so the write is atomic even on
        object stores. An interrupted write leaves an uncommitted subfolder that readers ignore.
        """
        name = f"{version:010d}-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{name}")
        self._files.create(self._at(f"{name}/{_COMMIT_MARKER}")).close()
        return f"{self.path}/{name}"

    def commit_note(self, version: int, text: str) -> str:
        """Commit a subfolder containing a small text file, and return its path."""

        def write_note(path: str) -> None:
            with closing(self._files.create(self._hadoop_path(f"{path}/note"))) as file:
                file.write(text.encode())

        return self.commit(version, write_note)

    def note(self, path: str) -> str:
        """Read the text from a subfolder written by `commit_note`."""
        with closing(self._files.open(self._hadoop_path(f"{path}/note"))) as file:
            return file.readAllBytes().decode()

    def commits(self) -> dict[int, str]:
        """Return the committed subfolder paths keyed by version, in ascending order."""
        markers = self._files.globStatus(self._at(f"*/{_COMMIT_MARKER}"))
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(markers)
        # Convert the listing to one string so it reaches Python in a single Py4J call.
        listing = self._class("scala.runtime.ScalaRunTime").stringOf(paths)
        names = sorted(_COMMITTED_PATH_PATTERN.findall(listing))
        return {int(name.partition("-")[0]): f"{self.path}/{name}" for name in names}

    def add_subfolder(self, write_fn: Callable[[str], None]) -> None:
        """Write to a hidden staging folder, then expose it to file streams with a single rename."""
        with self.temporary_child("_incoming") as staging_name:
            write_fn(f"{self.path}/{staging_name}/rows")
            name = ADDED_SUBFOLDERS.replace("*", uuid.uuid4().hex)
            if not self._files.rename(self._at(f"{staging_name}/rows"), self._at(name)):
                raise OSError(f"Could not add {name} to {self.path}")

    def _new_child(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        return name

    def _class(self, name: str) -> JavaClass:
        return getattr(self._java, name)

    def _at(self, relative_path: str = "") -> JavaObject:
        return self._hadoop_path(f"{self.path}/{relative_path}")
