"""SparkSession creation and configuration tuned for the tracklake jobs."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TEXT_BATCH_BYTES = 1 << 20
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming micro-batches and graph iterations repeat the same plans; these settings let them reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tracklake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    conf = dict(DEFAULT_SETTINGS)
    if local_match := re.fullmatch(r"local\[(?:\*|(\d+))\]", master or ""):
        conf |= get_local_mode_settings(int(local_match[1] or os.cpu_count()))
    builder = SparkSession.builder.appName(app_name).config(
        map=conf | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_local_mode_settings(cores: int) -> dict[str, str]:
    """Return settings that use all cores on small inputs. Parsing 1 MB of compressed responses takes about a second."""
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Skip local .crc sidecar files, since Parquet pages have their own checksums.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, which are valid JSON, when parsing variants. The last value is kept.

    This setting affects results, so jobs apply it to the session they receive.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at about 1 MB, unless the session has a lower limit. Larger rows are not split.

    By default, a batch of long strings reaches 64 MB, and a worker holds several. Spark reads the limit at
    execution time, so it is left set on the session.
    """
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_ARROW_BATCH_SETTING).lower()
    ).groups()
    if int(number) * 1024 ** "bkmgtp".index(unit or "b") > TEXT_BATCH_BYTES:
        spark.conf.set(_ARROW_BATCH_SETTING, TEXT_BATCH_BYTES)


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Use RocksDB instead of on-heap state for new streaming queries, unless a provider is already configured."""
    for key, value in _ROCKSDB_STATE_STORE_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))


def get_object_store_settings(endpoint: str) -> dict[str, str]:
    """Return settings that point ``s3a://`` paths at a self-hosted, S3-compatible object store.

    Credentials are resolved by Hadoop's provider chain, so they never pass through job code.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(
            not endpoint.startswith("http://")
        ).lower(),
    }
