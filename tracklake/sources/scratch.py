"""Scratch directories under the cluster's shared checkpoint directory, where files survive executor loss.

This is the only module that deletes anything, and it deletes only the uniquely named directories
that it created during the same application.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from tracklake.sources.storage import locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "short_lived", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory. Only local mode may leave that unset and use a temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracklake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tracklake/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


class TemporaryFolder:
    """A temporary directory deleted on application exit, or earlier if created within :func:`short_lived_folders`."""

    def __init__(self, spark: SparkSession):
        self.path = new_scratch_path(spark, "step")
        self._files, self._location = locate(spark, self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
        if (temp_folders := _scoped_temp_folders.get()) is not None:
            temp_folders.append(self)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


@contextmanager
def short_lived_folders() -> Iterator[None]:
    """Delete the temporary directories created in the block on exit, so long-running jobs do not leak them."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()
