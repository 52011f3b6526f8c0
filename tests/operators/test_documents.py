"""Test that Python worker memory use for JSON text is independent of partition size. All data is synthetic."""

import pyarrow as pa
import pytest

from tracklake.operators import documents
from tracklake.operators.workers import map_batches

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_LIMIT_CASES = pytest.mark.parametrize(
    ("setting", "most_bytes"), [("64MB", 1_200_000), ("256k", 400_000)]
)


@pytest.fixture
def texts(spark):
    """Return a DataFrame with 20 MB of JSON text in a single partition."""
    return spark.range(0, 400, 1, 1).selectExpr(
        "id", "to_json(array(repeat('x', 50000) || id)) AS text"
    )


@BATCH_LIMIT_CASES
def test_explode_json_entries_limits_batch_size(
    texts, configure, monkeypatch, setting, most_bytes
):
    def check_batch_size(batch):
        if batch.nbytes > most_bytes:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_bounded_batches(df, func, columns):
        return map_batches(
            df, lambda batches: func(map(check_batch_size, batches)), columns
        )

    configure(BATCH_SETTING, setting)
    monkeypatch.setattr(documents, "map_batches", map_bounded_batches)
    entries = documents.explode_json_entries(texts, "text", ["id"])
    assert entries.collect() == [
        (row_id, 1, f'"{"x" * 50000}{row_id}"') for row_id in range(400)
    ]


@BATCH_LIMIT_CASES
def test_with_entry_count_limits_batch_size(
    texts, configure, monkeypatch, setting, most_bytes
):
    configure(BATCH_SETTING, setting)
    monkeypatch.setattr(
        documents, "_count_entries", lambda batch: pa.array([batch.nbytes] * len(batch))
    )
    batch_sizes = [
        size
        for (size,) in documents.with_entry_count(texts, "text")
        .select("entries")
        .collect()
    ]
    assert len(batch_sizes) == 400 and max(batch_sizes) <= most_bytes
