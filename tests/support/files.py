"""Helpers for reading job output files without Spark."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq


def list_data_files(directory: str) -> list[Path]:
    """List data files recursively, sorted by path. Every write generates new file names."""
    return sorted(Path(directory).rglob("part-*"))


def read_json_lines(directory: str) -> list:
    return [
        json.loads(line)
        for file in list_data_files(directory)
        for line in file.read_bytes().splitlines()
    ]


def read_parquet_rows(directory: str) -> list[dict]:
    """Read Parquet rows in storage order."""
    return [
        row
        for file in list_data_files(directory)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
