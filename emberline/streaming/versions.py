"""Versioned output directories with atomic commits."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from emberline.sources.folders import Folder

_PREFIX = "version-"


class VersionedFolder:
    """Writes each version to a staging directory and commits it by renaming, like streaming checkpoint files."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._folder = Folder(spark, root)
        self._written: list[str] = []

    def latest(self) -> int | None:
        names = self._folder.children()
        return max(
            (
                int(name.removeprefix(_PREFIX))
                for name in names
                if name.startswith(_PREFIX)
            ),
            default=None,
        )

    def path(self, version: int | str) -> str:
        """Return a version's directory. Pass ``"*"`` for a glob matching all committed versions."""
        return f"{self._root}/{_PREFIX}{version}"

    @contextmanager
    def staged(self, name: str) -> Iterator[str]:
        """Yield a staging path and rename it to the subdirectory ``name`` if the block succeeds."""
        staging_name = f"staging-{uuid.uuid4().hex}"
        yield f"{self._root}/{staging_name}"
        self._folder.rename_child(staging_name, name)

    @contextmanager
    def commit(self, version: int) -> Iterator[str]:
        """Yield a staging path and commit it as ``version`` if the block succeeds."""
        with self.staged(f"{_PREFIX}{version}") as path:
            yield path
        self._written.append(f"{_PREFIX}{version}")

    def prune(self, keep: int) -> None:
        """Delete the versions written by this instance, except for the latest ``keep``."""
        while len(self._written) > keep:
            self._folder.remove_child(self._written.pop(0))
