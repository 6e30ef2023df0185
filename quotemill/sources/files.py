"""File operations that Spark's writers lack, for any file system that Spark supports.

There is deliberately no delete operation: the library leaves superseded output in place.
"""

import json
import posixpath
import re
from datetime import datetime, timezone
from pathlib import PurePosixPath
from uuid import uuid4

import pyarrow.fs
from pyspark.sql import SparkSession

from quotemill.session import register_module_by_value

register_module_by_value(__name__)

COMMITS_DIR = "_commits"


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def resolve_arrow_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path for use in Python tasks."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(path)
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._system.makeQualified(root).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder exists at the relative path ``name``."""
        return self._system.exists(self._at(name))

    def is_empty(self, name: str) -> bool:
        """Return whether ``name`` is an empty folder."""
        return not self._system.listStatusIterator(self._at(name)).hasNext()

    def size(self, name: str) -> int:
        """Return the total size in bytes of the files under ``name``."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def subfolders(self) -> list[str]:
        """List the names of the immediate subfolders."""
        children = self._system.listStatus(self._at("."))
        return [child.getPath().getName() for child in children if child.isDirectory()]

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as ``data/*/*.json``."""
        statuses = self._system.globStatus(
            self._path_class(f"{escape_glob(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in statuses or [])
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        self._system.mkdirs(self._at(posixpath.dirname(target) or "."))
        if self.exists(target) or not self._system.rename(
            self._at(source), self._at(target)
        ):
            raise FileExistsError(f"cannot move {source} to {target} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{unique_name()}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")


class CommitLog:
    """A log of versioned JSON entries in ``_commits``; the latest entry holds the current state.

    Data is written to new folders first and becomes visible atomically when an entry references
    it. A log supports one writer at a time and any number of readers.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        entries = folder.matching(f"{COMMITS_DIR}/*.json")
        self._known_version = int(PurePosixPath(entries[-1]).stem) if entries else 0

    def latest(self) -> dict:
        """Return the latest entry with its ``version``, or ``{"version": 0}`` for an empty log."""
        version = self._known_version
        while self._folder.exists(self._name(version + 1)):
            version += 1
        self._known_version = version
        if version == 0:
            return {"version": 0}
        return json.loads(self._folder.read_text(self._name(version)))

    def commit(self, base_entry: dict, **changes) -> None:
        """Commit a copy of ``base_entry`` with ``changes`` applied as the next version.

        Raises ``FileExistsError`` if another writer has already committed that version, to avoid
        a lost update.
        """
        entry = base_entry | changes | {"version": base_entry["version"] + 1}
        self._folder.write_text(
            self._name(entry["version"]), json.dumps(entry, indent=1)
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"{COMMITS_DIR}/{version:012d}.json"
