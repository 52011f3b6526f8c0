"""The data lake and its date-partitioned tables, whose partitions are overwritten independently."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from tracklake.sources import storage
from tracklake.sources.scratch import new_scratch_path
from tracklake.sources.small_tables import create_empty_df

log = logging.getLogger(__name__)

# The approx_top_k sketch is exact below this many distinct values, about 270 years of daily partitions.
_MAX_COUNTED_FOLDERS = 100_000
_MIRROR_FILE = "usage/mirror.json"


@dataclass(frozen=True)
class TableSpec:
    """Location, schema and file format of a date-partitioned table.

    ``columns`` is a DDL schema without ``run_date``. ``split_by`` declares a second partition
    column, such as ``"batch bigint"``, that divides each date into subpartitions.
    """

    folder: str
    columns: str
    file_format: str = "parquet"
    split_by: str | None = None

    @property
    def names(self) -> list[str]:
        """The names of the columns stored in the data files."""
        return StructType.fromDDL(self.columns).names

    def with_columns(self, columns: str) -> TableSpec:
        """Return a spec with extra columns prepended. Readers using the original spec do not see them."""
        return replace(self, columns=f"{columns}, {self.columns}")

    def parsed(self, columns: str) -> TableSpec:
        """Return a spec that reads this text table as JSON Lines with the given schema."""
        return replace(self, columns=columns, file_format="json")


@dataclass(frozen=True)
class Lake:
    """A data lake on any Hadoop file system. A ``{layer}`` placeholder in the root gives each layer its own bucket."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Lake:
        """Return the lake at ``root``, defaulting to a new, empty lake in the shared checkpoint directory."""
        return cls(spark, root.rstrip("/") if root else new_scratch_path(spark, "lake"))

    def mirror(self, root: str | None) -> Lake:
        """Return the usage tables' mirror at ``root``, falling back to the last saved root, then ``usage/mirror``.

        The root is persisted in the lake so that jobs run without it still keep the mirror in sync.
        """
        if root:
            self.write_json(_MIRROR_FILE, {"root": root})
        elif storage.exists(self.spark, self.path(_MIRROR_FILE)):
            root = self.read_json(_MIRROR_FILE)["root"]
        return Lake.at(self.spark, root or self.path("usage/mirror"))

    def path(self, folder: str) -> str:
        """Resolve ``<layer>/<subpath>`` to a full path."""
        if "{layer}" not in self.root:
            return f"{self.root}/{folder}"
        layer, _, subpath = folder.partition("/")
        return f"{self.root.replace('{layer}', layer)}/{subpath}"

    def table(self, spec: TableSpec) -> DatePartitionedTable:
        """Return the date-partitioned table for a spec, whether or not it has been written yet."""
        return DatePartitionedTable(self.spark, self.path(spec.folder), spec)

    def report(
        self, name: str, findings_df: DataFrame, days: Iterable[date] = ()
    ) -> dict[date, int]:
        """Write findings as date-partitioned JSON Lines under ``reports/<name>`` and return row counts by date."""
        spec = TableSpec(
            f"reports/{name}", findings_df.drop("run_date").schema.toDDL(), "json"
        )
        return self.table(spec).replace_days(findings_df, days)

    def publish(self, folder: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table and read it back."""
        df.write.mode("overwrite").parquet(self.path(folder))
        return self.spark.read.schema(df.schema).parquet(self.path(folder))

    def write_json(self, file: str, value: dict) -> None:
        """Write a small dict, such as model weights, to a single JSON file."""
        storage.write_text(self.spark, self.path(file), json.dumps(value, indent=2))

    def read_json(self, file: str) -> dict:
        """Read a file written by :meth:`write_json`."""
        return json.loads(storage.read_text(self.spark, self.path(file)))


class DatePartitionedTable:
    """A table stored in ``run_date=<day>`` partitions. A date written with no rows has an empty partition."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self._spec = spec
        # Maps each partition column to its data type.
        self._levels = dict(
            column_ddl.split()
            for column_ddl in ("run_date date", spec.split_by)
            if column_ddl
        )

    def days(self) -> list[date]:
        """List the dates that have a partition."""
        return [
            _parse_partition_date(name)
            for name in storage.list_names(self.spark, self.path)
            if name.startswith("run_date=")
        ]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given dates (default: all), listing only their partitions. A missing partition is an error."""
        return self._read(
            [f"run_date={day}" for day in (self.days() if days is None else days)]
        )

    def read_parts(self, partitions: Iterable[tuple[date, object]]) -> DataFrame:
        """Read the given (date, value) subpartitions without listing the others. Missing ones are treated as empty."""
        _, subpartition_col = self._levels
        folders = (
            f"run_date={day}/{subpartition_col}={value}" for day, value in partitions
        )
        return self._read(
            [
                folder
                for folder in folders
                if storage.exists(self.spark, f"{self.path}/{folder}")
            ]
        )

    def _read(self, partition_names: list[str]) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in sorted(set(partition_names))]
        reader = self.spark.read.schema(self._spec.columns).option(
            "basePath", self.path
        )
        df = (
            reader.load(paths, format=self._spec.file_format)
            if paths
            else self._no_rows()
        )
        # Spark infers partition columns from file paths, so they are missing if all directories are empty.
        has_partition_cols = "run_date" in df.columns
        partition_exprs = [
            f"CAST({name if has_partition_cols else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in self._levels.items()
        ]
        return df.selectExpr(*partition_exprs, *self._spec.names)

    def read_written(self, days: Iterable[date]) -> DataFrame:
        """Like :meth:`read`, but treat missing partitions as empty."""
        return self.read(set(days) & set(self.days()))

    def replace_days(
        self, df: DataFrame, days: Iterable[date] = (), order: Sequence[Column] = ()
    ) -> dict[date, int]:
        """Overwrite the partition for each date in ``df`` or ``days`` and return row counts by date.

        Other partitions are left unchanged. Each file is sorted by ``order``.
        """
        row_counts = dict(
            sorted(
                (dict.fromkeys(days, 0) | self._write(df, "run_date", order)).items()
            )
        )
        for day, row_count in row_counts.items():
            self._close(f"{self.path}/run_date={day}", row_count)
        return row_counts

    def clear_days(self, days: Iterable[date]) -> None:
        """Truncate the partition for each date, creating it if it does not exist."""
        for day in days:
            self._blank(f"{self.path}/run_date={day}")

    def replace_parts(
        self, df: DataFrame, partitions: Iterable[tuple[date, object]] = ()
    ) -> list[date]:
        """Overwrite each (date, value) subpartition in ``df`` or ``partitions`` and return the affected dates."""
        _, subpartition_col = self._levels
        row_counts = {
            f"run_date={day}/{subpartition_col}={value}": 0 for day, value in partitions
        }
        row_counts |= self._write(
            df,
            f"'run_date=' || run_date || '/{subpartition_col}=' || {subpartition_col}",
            (),
        )
        for folder, row_count in sorted(row_counts.items()):
            self._close(f"{self.path}/{folder}", row_count)
        return sorted(set(map(_parse_partition_date, row_counts)))

    def add_to_parts(self, df: DataFrame) -> list[tuple[date, int]]:
        """Append to integer-keyed subpartitions and return their keys. Not idempotent: a rerun duplicates rows."""
        _, subpartition_col = self._levels
        row_counts = self._write(
            df, f"run_date || '/' || {subpartition_col}", (), mode="append"
        )
        return [
            (_parse_partition_date(key), int(key.partition("/")[2]))
            for key in row_counts
        ]

    def _write(
        self,
        df: DataFrame,
        partition_expr: str,
        order: Sequence[Column],
        mode: str = "overwrite",
    ) -> dict:
        """Write the partitions in ``df``, counting rows per value of ``partition_expr`` in the same pass."""
        observation = Observation()
        counts_col = expr(
            f"approx_top_k({partition_expr}, {_MAX_COUNTED_FOLDERS}, {_MAX_COUNTED_FOLDERS})"
        )
        (
            df.observe(
                observation, counts_col.alias("counts"), count("*").alias("rows")
            )
            .sortWithinPartitions(*self._levels, *order)
            .selectExpr(*self._levels, *self._spec.names)
            .write.partitionBy(*self._levels)
            .option("partitionOverwriteMode", "dynamic")
            .save(self.path, format=self._spec.file_format, mode=mode)
        )
        row_counts = dict(observation.get["counts"])
        if (
            len(row_counts) >= _MAX_COUNTED_FOLDERS
            or sum(row_counts.values()) != observation.get["rows"]
        ):
            raise RuntimeError(
                f"the rows in {self.path} lack a day, or fill too many folders at once to be counted"
            )
        return row_counts

    def _close(self, folder: str, row_count: int) -> None:
        """Log the write and truncate a partition that got no rows, as dynamic overwrite would leave stale data."""
        if row_count == 0:
            self._blank(folder)
        log.info("wrote %d rows to %s", row_count, folder)

    def _blank(self, folder: str) -> None:
        if storage.list_names(self.spark, folder):
            self._no_rows().write.save(
                folder, format=self._spec.file_format, mode="overwrite"
            )
        else:
            storage.make_folder(self.spark, folder)

    def _no_rows(self) -> DataFrame:
        return create_empty_df(self.spark, self._spec.columns)


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.removeprefix("run_date=").partition("/")[0])
