import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import edge_case_rows
from tests.support import plain
from tests.support.compare import assert_same_rows
from tracklake.llm.jobs import token_records
from tracklake.llm.record_files import (
    CorruptRecordError,
    Record,
    ShardReader,
    ShardWriter,
    masked_checksum,
)
from tracklake.llm.subwords import BYTE_BPE, resolve_vocabulary_path
from tracklake.llm.token_output import read_token_records, write_token_records


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(BYTE_BPE))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


@pytest.fixture
def shard(tmp_path) -> str:
    with ShardWriter(path := str(tmp_path / "shard")) as writer:
        for i in range(20):
            writer.append(
                Record(i or None, np.arange(i, dtype="<u2" if i % 2 else "<u4"))
            )
    return path


def test_writes_all_documents_sorted_by_id(spark, sample_source, encode):
    docs = sorted(
        (doc["doc_id"], encode(doc["text"]))
        for doc in plain.read_table(sample_source, "documents")
    )
    offsets = accumulate((len(ids) // 4 for _, ids in docs), initial=0)
    expected = [
        (doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), offset in zip(docs, offsets)
    ]
    records = token_records(spark, sample_source).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
    assert_same_rows(records.collect(), expected)


def test_edge_case_rows_round_trip_and_orphan_files_are_ignored(
    spark, awkward, tmp_path, encode
):
    output_dir = tmp_path / "an export 100%"
    manifest = write_token_records(awkward, str(output_dir), shards=4).collect()
    (output_dir / "shard-000000-failed.records").write_bytes(b"torn")
    records = (
        read_token_records(spark, str(output_dir)).orderBy("shard", "record").collect()
    )

    assert len(manifest) > 1
    assert_same_rows(
        [(row.doc_id, bytes(row.ids)) for row in records],
        [(r[0], encode(r[1])) for r in edge_case_rows()],
    )
    assert [row.doc_id for row in records] == [
        -6,
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        2**63 - 1,
        None,
        None,
    ]
    assert [row.start for row in records] == [
        0,
        *accumulate(row.n_tokens for row in records[:-1]),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_records(awkward, str(output_dir))


def test_empty_input_writes_no_shards(spark, no_documents, tmp_path):
    assert write_token_records(no_documents, str(tmp_path)).count() == 0
    assert read_token_records(spark, str(tmp_path)).count() == 0


def test_frame_layout_matches_documented_format(shard):
    length = struct.pack("<Q", 10)
    payload = struct.pack("<q?B", 0, False, 4)
    frame = length + masked_checksum(length) + payload + masked_checksum(payload)
    assert Path(f"{shard}.records").read_bytes().startswith(frame)
    assert np.fromfile(f"{shard}.index", "<u8")[:2].tolist() == [0, len(frame)]
    assert masked_checksum(b"") == struct.pack("<I", 0xA282EAD8)


def test_index_supports_shuffled_reads(shard):
    with ShardReader(shard) as reader:
        lengths = [len(record.ids) for record in reader.shuffled(seed=1)]
        assert (
            lengths
            != sorted(lengths)
            == [len(record.ids) for record in reader]
            == list(range(20))
        )
        assert reader[-1].doc_id == 19 and reader[3].ids.tolist() == [0, 1, 2]


@pytest.mark.parametrize("place", [0, 9, 15, 24, -1])
def test_detects_bit_flip(shard, place):
    # Corrupt the length, its checksum, the payload, its checksum, or the last byte of the file.
    content = bytearray(Path(f"{shard}.records").read_bytes())
    content[place] ^= 1
    Path(f"{shard}.records").write_bytes(content)
    with ShardReader(shard) as reader, pytest.raises(CorruptRecordError):
        list(reader)


def test_detects_truncated_file(shard):
    path = Path(f"{shard}.records")
    path.write_bytes(path.read_bytes()[:26])
    with pytest.raises(CorruptRecordError):
        ShardReader(shard)
