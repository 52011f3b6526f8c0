"""File access for Python tasks, which use Arrow file systems instead of Hadoop's."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TaskFileSystem:
    """Configuration a task needs to open Spark paths. Credentials come from the task's environment."""

    s3_endpoint: str | None = None

    @classmethod
    def of(cls, spark: SparkSession) -> TaskFileSystem:
        return cls(spark.conf.get("spark.hadoop.fs.s3a.endpoint", None))

    @staticmethod
    def reach(path: str) -> bool:
        """Return whether Arrow supports the path's URI scheme."""
        return urlsplit(path).scheme in ("", "file", "s3", "s3a", "gs", "hdfs")

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a path to an Arrow file system and the path within it."""
        scheme = urlsplit(path).scheme
        fs_path = path.removeprefix(f"{scheme}:").removeprefix("//")
        if scheme in ("", "file"):
            return fs.LocalFileSystem(), fs_path
        if scheme in ("s3", "s3a"):
            return fs.S3FileSystem(endpoint_override=self.s3_endpoint), fs_path
        return fs.FileSystem.from_uri(quote(path, safe=":/@="))
