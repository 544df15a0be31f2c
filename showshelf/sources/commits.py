"""Atomic writes on a plain file system.

Spark's overwrite mode deletes the target directory before writing, so a failed job loses the data.
Here each write goes to a new versioned subdirectory and is committed by adding a small manifest.
Nothing is deleted, so concurrent readers are unaffected. Assumes one writer per directory at a
time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from showshelf.sources.folders import Folder

_MANIFEST_FILE = "_manifest.json"
_VERSION_DIGITS = 10
_TAG_PATTERN = re.compile(r"[\w.-]+", re.ASCII)


def generate_run_tag() -> str:
    """Generate a unique run tag from the current UTC time and a random suffix."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Commit:
    """A committed write. ``commit[key]`` returns a metadata value from its manifest."""

    folder: str
    facts: Mapping[str, Any]

    def __getitem__(self, key: str) -> Any:
        return self.facts[key]

    @property
    def name(self) -> str:
        """The commit's directory name: its version number and optional tag."""
        return self.folder.rpartition("/")[2]

    @property
    def tag(self) -> str | None:
        """The tag of the run or batch that wrote this commit, if any."""
        return self.name.partition("-")[2] or None


class CommitLog:
    """An append-only log of versioned writes under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def attempts(self, tag: str | None = None) -> Iterator[str]:
        """List committed and uncommitted write names, newest first, optionally filtered by tag."""
        if tag is not None and not _TAG_PATTERN.fullmatch(tag):
            raise ValueError(
                f"a tag holds only letters, digits, '_', '.' and '-': {tag!r}"
            )
        return self._folder.names(
            "[0-9]" * _VERSION_DIGITS + (f"-{tag}" if tag else "*")
        )

    def named(self, name: str) -> Commit | None:
        """Return the commit called ``name``, or ``None`` if it has no manifest."""
        manifest = self._folder.read_text(f"{name}/{_MANIFEST_FILE}")
        return (
            None
            if manifest is None
            else Commit(f"{self.path}/{name}", json.loads(manifest))
        )

    def finished(self, tag: str | None = None) -> Iterator[Commit]:
        """Iterate over committed writes, newest first, optionally filtered by tag."""
        return filter(None, map(self.named, self.attempts(tag)))

    def find(self, tag: str | None = None) -> Commit | None:
        """Return the latest commit, optionally filtered by tag, or ``None`` if there is none."""
        return next(self.finished(tag), None)

    def latest(self, tag: str | None = None) -> Commit:
        """Return the latest commit, optionally filtered by tag, or raise ``FileNotFoundError``."""
        if (commit := self.find(tag)) is None:
            raise FileNotFoundError(f"nothing has been written in full to {self.path}")
        return commit

    def add(
        self,
        write_fn: Callable[[str], Mapping[str, Any] | None],
        tag: str | None = None,
    ) -> Commit:
        """Call ``write_fn`` with a new version directory and commit the metadata it returns.

        ``tag`` identifies the run or batch. If it is already committed, the write is skipped,
        which makes restarts and replayed batches idempotent.
        """
        if tag is not None and (existing_commit := self.find(tag)):
            return existing_commit
        version = int(next(self.attempts(), "0")[:_VERSION_DIGITS]) + 1
        name = str(version).zfill(_VERSION_DIGITS) + (f"-{tag}" if tag else "")
        metadata = write_fn(f"{self.path}/{name}") or {}
        self._folder.write_text(f"{name}/{_MANIFEST_FILE}", json.dumps(metadata))
        return Commit(f"{self.path}/{name}", metadata)


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, str] | None = None
) -> tuple[DataFrame, Observation]:
    """Observe the row count and named SQL aggregates in the same pass that writes ``df``."""
    observation = Observation()
    metric_exprs = {"rows": "count(*)", **(metrics or {})}
    columns = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in metric_exprs.items()
    )
    return df.observe(observation, *columns), observation
