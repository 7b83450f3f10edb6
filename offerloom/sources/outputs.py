"""Versioned outputs: each write publishes a new version instead of overwriting the previous one."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from offerloom.sources.folders import Folder

VERSION_COLUMN = "stored_version"
COMMIT_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Version:
    """A numbered version folder and its commit metadata (``notes``)."""

    name: str
    path: str
    notes: dict


class VersionedOutput:
    """A folder of numbered versions, each visible only once its commit marker is written.

    A job that fails mid-write leaves an uncommitted folder, which readers ignore. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def _numbers(self) -> list[int]:
        names = self.folder.names()
        return sorted(
            int(name.split("=")[1])
            for name in names
            if name.startswith(f"{VERSION_COLUMN}=")
        )

    def history(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for number in reversed(self._numbers()):
            name = f"{VERSION_COLUMN}={number}"
            if self.folder.holds(f"{name}/{COMMIT_MARKER}"):
                yield Version(
                    name,
                    f"{self.folder.path}/{name}",
                    self.folder.read_note(f"{name}/{COMMIT_MARKER}"),
                )

    def latest(self) -> Version:
        """Return the latest published version."""
        for version in self.history():
            return version
        raise FileNotFoundError(f"nothing has been published in {self.folder.path}")

    @contextmanager
    def publishing(self, **metadata) -> Iterator[Version]:
        """Yield the next version to write to, and commit it if the block succeeds."""
        name = f"{VERSION_COLUMN}={max(self._numbers(), default=0) + 1}"
        version = Version(name, f"{self.folder.path}/{name}", metadata)
        yield version
        self.folder.write_note(f"{name}/{COMMIT_MARKER}", version.notes)
