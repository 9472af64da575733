"""Versioned output directories with atomic commits.

Each write goes to a new subdirectory and becomes visible only once its commit marker exists. An interrupted run
therefore leaves the previous version active, a job can read the table it is overwriting, and nothing is ever deleted.
Each output supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import SparkSession

from subtally.workspace import Folder


class VersionKind(StrEnum):
    """The contents of a version: a full snapshot, appended rows, upserted rows, or compacted upserts."""

    FULL = "full"
    ADDED = "added"
    CHANGES = "changes"
    MERGED = "merged"


_VERSION_NAME_PATTERN = re.compile(
    rf"/([0-9]+)-({'|'.join(VersionKind)})(?:-batch([0-9]+))?(?:-after([0-9]+))?\Z"
)
_COMMIT_MARKER = "_PUBLISHED"


@dataclass(frozen=True, order=True)
class Version:
    """Metadata for one write, with an optional streaming micro-batch ID.

    If ``after`` is set, this version supersedes all versions between that number and its own.
    """

    number: int
    path: str
    kind: VersionKind
    batch: int | None
    after: int | None


class VersionStore:
    """Manages the versions of the output at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._folder = Folder(spark, self.path)

    def current(self, without_batch: int | None = None) -> list[Version]:
        """Return the active versions, full snapshot first, keeping the last committed attempt of each micro-batch.

        Versions are scanned newest first. Superseded versions are skipped by directory name and never opened.
        """
        active_versions: list[Version] = []
        seen_batches = {without_batch}
        for version in reversed(self._started()):
            is_stale_attempt = (
                version.batch is not None and version.batch in seen_batches
            )
            if is_stale_attempt or (
                active_versions and _supersedes(active_versions[0], version)
            ):
                continue
            if Folder(self._spark, version.path).holds(_COMMIT_MARKER):
                active_versions.insert(0, version)
                seen_batches.add(version.batch)
                if version.kind is VersionKind.FULL:
                    break
        return active_versions

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        active_versions = self.current()
        if not active_versions:
            raise FileNotFoundError(f"Nothing has been published at {self.path}.")
        return active_versions[-1].path

    def superseded(self) -> list[str]:
        """Return the directories that neither new readers nor a restarted stream need, for retention cleanup."""
        active_versions = self.current()
        if not active_versions:
            return []
        retained_versions = {
            *active_versions,
            *self.current(without_batch=active_versions[-1].batch),
        }
        return [
            version.path
            for version in self._started()
            if version < active_versions[-1] and version not in retained_versions
        ]

    @contextmanager
    def publishing(
        self,
        kind: VersionKind = VersionKind.FULL,
        batch: int | None = None,
        after: int | None = None,
    ) -> Iterator[str]:
        """Yield the next version's directory and commit it if the block exits without an exception."""
        version_number = (
            max((version.number for version in self._started()), default=0) + 1
        )
        suffix = "".join(
            f"-{name}{value}"
            for name, value in (("batch", batch), ("after", after))
            if value is not None
        )
        version_dir = f"{self.path}/{version_number:06d}-{kind}{suffix}"
        yield version_dir
        Folder(self._spark, version_dir).create_marker(_COMMIT_MARKER)

    def _started(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.search, self._folder.glob("*"))
        )
        return sorted(
            Version(
                int(match[1]),
                match.string,
                VersionKind(match[2]),
                match[3] and int(match[3]),
                match[4] and int(match[4]),
            )
            for match in matches
        )


def _supersedes(newer: Version, older: Version) -> bool:
    if newer.after is not None:
        return older.number > newer.after
    return newer.kind is VersionKind.MERGED and older.kind is not VersionKind.FULL
