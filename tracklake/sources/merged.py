"""Keyed merge-on-read Parquet tables that stay readable while batches of changes are merged."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tracklake.sources import storage
from tracklake.sources.lake import Lake
from tracklake.sources.small_tables import create_empty_df

COMPACTION_FACTOR = 4


class MergedTable:
    """A merge-on-read table whose contents are ``combine`` applied to all merged batches.

    ``combine`` reduces rows by key and must give the same result when applied incrementally.
    Most merges write only their own batch. Every 4th also compacts it with the previous three,
    every 16th with the previous fifteen, and so on. Read amplification (directories opened) and
    write amplification (rewrites per row) therefore grow logarithmically with the batch count. The
    trade-off is that reads must combine those directories, so the table must be read through this class.

    Each merge writes to a new directory, which is visible only once its commit marker exists under
    ``_merged``. An interrupted merge therefore leaves the table unchanged and is safe to retry.
    Assumes a single writer at a time.
    """

    def __init__(
        self,
        lake: Lake,
        folder: str,
        columns: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.spark = lake.spark
        self.path = lake.path(folder)
        self._columns = columns
        self._combine = combine

    def merged_batches(self) -> list[str]:
        """Return the labels of the merged batches in commit order."""
        return [_parse_version_label(version) for version in self._versions()]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally filtered to rows that match ``keys_df``."""
        active_versions = _get_active_versions(self._versions())
        df = self._rows(active_versions)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi").select(*df.columns)
        return self._combine(df) if len(active_versions) > 1 else df

    def read_unmerged(self) -> DataFrame:
        """Scan the active versions without combining them, for key lookups. A key may appear in every version."""
        return self._rows(_get_active_versions(self._versions()))

    def append(self, df: DataFrame) -> None:
        """Merge a batch under a generated label. Use this for tables where replaying a batch is idempotent."""
        self.merge(len(self._versions()), df)

    def merge(self, label: object, df: DataFrame) -> bool:
        """Merge a batch unless its label is already committed. Return whether the batch was new."""
        if str(label) in self.merged_batches():
            return False
        self._combine(df).write.mode("overwrite").parquet(self._batch_folder(label))
        self._commit(label)
        return True

    def merge_backlog(self, labels: Sequence[str], batches_df: DataFrame) -> None:
        """Write several new batches in a single pass, then commit them in order.

        Each row of ``batches_df`` must have its batch's ``label``, and each batch must already be combined.
        """
        writer = batches_df.write.partitionBy("label").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(f"{self.path}/batches")
        for label in labels:
            storage.make_folder(self.spark, self._batch_folder(label))
            self._commit(label)

    def superseded_folders(self) -> list[str]:
        """List the directories that new readers no longer need, for the storage retention policy to expire."""
        versions = self._versions()
        all_folders = {
            *map(self._folder, versions),
            *map(self._batch_folder, map(_parse_version_label, versions)),
        }
        return sorted(
            all_folders - set(map(self._folder, _get_active_versions(versions)))
        )

    def _commit(self, label: object) -> None:
        """Commit a written batch, first compacting it with earlier versions if compaction is due."""
        versions = self._versions()
        version_num = len(versions) + 1
        version = f"{version_num:010d}.{label}"
        if versions_to_compact := _get_active_versions(
            versions, after=version_num - _get_batch_span(version_num)
        ):
            df = self._rows(versions_to_compact, self._batch_folder(label))
            self._combine(df).write.mode("overwrite").parquet(self._folder(version))
        storage.write_text(self.spark, f"{self.path}/_merged/{version}", "")

    def _versions(self) -> list[str]:
        """List the committed versions as ``<number>.<label>``."""
        return storage.list_names(self.spark, f"{self.path}/_merged")

    def _batch_folder(self, label: object) -> str:
        return f"{self.path}/batches/label={label}"

    def _folder(self, version: str) -> str:
        version_num, _, label = version.partition(".")
        return (
            f"{self.path}/folds/{version_num}"
            if _get_batch_span(int(version_num)) > 1
            else self._batch_folder(label)
        )

    def _rows(self, versions: list[str], *extra_folders: str) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, self._columns)
        return self.spark.read.schema(self._columns).parquet(
            *map(self._folder, versions), *extra_folders
        )


def _parse_version_label(version: str) -> str:
    return version.partition(".")[2]


def _get_batch_span(version_num: int) -> int:
    """Return how many batches a version covers: the largest power of ``COMPACTION_FACTOR`` that divides its number."""
    return (
        COMPACTION_FACTOR * _get_batch_span(version_num // COMPACTION_FACTOR)
        if version_num % COMPACTION_FACTOR == 0
        else 1
    )


def _get_active_versions(versions: list[str], after: int = 0) -> list[str]:
    """Return the versions that together cover each batch beyond the first ``after`` exactly once."""
    active_versions, version_num = [], len(versions)
    while version_num > after:
        active_versions.append(versions[version_num - 1])
        version_num -= _get_batch_span(version_num)
    return active_versions
