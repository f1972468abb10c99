"""Batch labels and versioned directories, used to detect retries and make writes idempotent."""

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession

from tillstream import files

_VERSION_NAME_PATTERN = re.compile(r"version=(\d+)-(complete|changes|since\d+)-(.+)")


@dataclass(frozen=True)
class Batch:
    """A single write. `label` is its idempotency key: the same label implies the same rows.

    `number` is the streaming batch id. `may_be_retry` is false when the label is known to be
    new, which lets database sinks skip the lookup.
    """

    label: str = field(default_factory=lambda: uuid4().hex)
    number: int | None = None
    may_be_retry: bool = True


@dataclass(frozen=True)
class Version:
    """A committed subdirectory. It supersedes the earlier versions numbered `since` or higher."""

    number: int
    since: int
    label: str
    path: str

    @classmethod
    def named(cls, match: re.Match, base_path: str) -> Self:
        """Parse a version from a matched subdirectory name."""
        number, kind, label = match.groups()
        since = {"complete": 0, "changes": number}.get(kind, kind.removeprefix("since"))
        return cls(int(number), int(since), label, f"{base_path}/{match[0]}")


class VersionLog:
    """A single-writer log of numbered subdirectories, each committed atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: list[files.WrittenFolder] = []

    def versions(self) -> list[Version]:
        """List all versions, oldest first."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, files.list_folder(self.spark, self.path)
        )
        return [Version.named(match, self.path) for match in matches if match]

    def live(self) -> list[Version]:
        """List the versions that have not been superseded, oldest first."""
        live_versions = []
        for version in self.versions():
            while live_versions and live_versions[-1].number >= version.since:
                live_versions.pop()
            live_versions.append(version)
        return live_versions

    @cached_property
    def next_number(self) -> int:
        """The next version number. Looked up only once, since there is a single writer."""
        return max((version.number for version in self.versions()), default=-1) + 1

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has already been written."""
        return batch.may_be_retry and any(
            version.label == batch.label for version in self.versions()
        )

    def add(
        self, batch: Batch, write_fn: Callable[[str], object], since: int | None = None
    ) -> None:
        """Write the next version with `write_fn`, superseding those numbered `since` or higher."""
        kind = {None: "changes", 0: "complete"}.get(since, f"since{since}")
        version_path = (
            f"{self.path}/version={self.next_number:010d}-{kind}-{batch.label}"
        )
        self._written.append(files.write_once(self.spark, version_path, write_fn))
        self.next_number += 1

    def remove_superseded(self) -> None:
        """Delete the superseded versions that this instance wrote."""
        live_paths = {version.path for version in self.live()}
        for folder in self._written:
            if folder.path not in live_paths:
                folder.remove()
        self._written = [
            folder for folder in self._written if folder.path in live_paths
        ]
