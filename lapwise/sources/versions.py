"""Immutable, versioned output directories.

Every write to a table or export goes to a new numbered subdirectory, such as ``000002-append``,
which becomes visible only once its commit marker is written. As a result, a job can read the data
it replaces, an interrupted job leaves the previous data readable, and nothing is ever deleted. Each
directory supports only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrameWriter, SparkSession

from lapwise.sources.filesystem import FileSystem

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
MERGE = "merge"

_COMPLETE = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(
    rf"(\d+)-({REPLACE}|{APPEND}|{UPSERT}|{MERGE})(?:-in(\d+))?(?:-batch(\d+))?"
)


class UnreadableFolderError(RuntimeError):
    """Raised when a directory has entries that are not versions and must not be treated as empty."""


@dataclass(frozen=True)
class Version:
    """Metadata for one write: its number, path, write mode, bucket count and streaming batch id."""

    number: int
    path: str
    mode: str
    buckets: int | None = None
    batch: int | None = None


class VersionedFolder:
    """A directory that stores each version in a numbered subdirectory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self.files = FileSystem(spark, self.path)

    def live(self) -> list[Version]:
        """Return the committed versions from the latest replace onward, oldest first."""
        live_versions = []
        for version in reversed(self._started()):
            if self._is_complete(version):
                live_versions.append(version)
                if version.mode == REPLACE:
                    break
        return live_versions[::-1]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given streaming batch has been committed."""
        return any(self._is_complete(v) for v in self._started() if v.batch == batch_id)

    def write(
        self,
        writer: DataFrameWriter,
        mode: str,
        batch_id: int | None = None,
        num_buckets: int | None = None,
    ) -> None:
        """Write and commit the next version."""
        with self.next_version(mode, batch_id, num_buckets) as path:
            writer.mode("errorifexists").save(path)

    @contextmanager
    def next_version(
        self, mode: str, batch_id: int | None = None, num_buckets: int | None = None
    ) -> Iterator[str]:
        """Yield the path of the next version and commit it if the block succeeds."""
        number = max((version.number for version in self._started()), default=0) + 1
        path = f"{self.path}/{number:06d}-{mode}"
        path += "" if num_buckets is None else f"-in{num_buckets}"
        path += "" if batch_id is None else f"-batch{batch_id}"
        yield path
        self.files.create_text(f"{path}/{_COMPLETE}")

    def _is_complete(self, version: Version) -> bool:
        return self.files.exists(f"{version.path}/{_COMPLETE}")

    def _started(self) -> list[Version]:
        versions = []
        for name in self.files.children(self.path):
            if match := _VERSION_NAME_PATTERN.fullmatch(name):
                number, mode, *optional_groups = match.groups()
                num_buckets, batch_id = (
                    None if group is None else int(group) for group in optional_groups
                )
                versions.append(
                    Version(
                        int(number), f"{self.path}/{name}", mode, num_buckets, batch_id
                    )
                )
            elif not name.startswith(("_", ".")):
                raise UnreadableFolderError(
                    f"{self.path} holds {name!r}, which is not a version"
                )
        return sorted(versions, key=lambda version: version.number)
