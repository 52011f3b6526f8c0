"""Binary file format for token sequences, with a reader for training loops that have no Spark session.

A shard consists of two little-endian files. ``<shard>.records`` holds one frame per sequence::

    payload length: uint64 | length checksum: uint32 | payload | payload checksum: uint32

A payload is ``doc_id: int64 | has_id: uint8 | bytes per token: uint8 | token ids``. Checksums are masked
CRC-32 (rotated and offset), because the plain CRC of bytes that contain their own CRC is a constant.
``<shard>.index`` holds each frame's offset followed by the size of the records file, all as uint64, to
support random access.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tracklake.sources.task_files import TaskFileSystem

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")
_MASK_OFFSET = 0xA282EAD8
_BUFFER_BYTES = 1 << 20


class CorruptRecordError(ValueError):
    """Raised when a frame is truncated, fails a checksum or does not match the index."""


class Record(NamedTuple):
    """A token sequence whose ``ids`` are little-endian unsigned integers of any uniform width."""

    doc_id: int | None
    ids: np.ndarray


def masked_checksum(data: bytes) -> bytes:
    """Return the four-byte masked CRC-32 written after a length or payload."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack((((crc >> 15) | (crc << 17)) + _MASK_OFFSET) & 0xFFFFFFFF)


class ShardWriter:
    """Appends frames to a new shard. The index is written last, so its presence marks the shard as complete."""

    def __init__(self, shard: str, files: TaskFileSystem = TaskFileSystem()):
        self._files, self._path = files.locate(shard)
        self._stream = self._files.open_output_stream(
            f"{self._path}.records", buffer_size=_BUFFER_BYTES
        )
        self._offsets = array("Q", [0])

    def __enter__(self) -> ShardWriter:
        return self

    def append(self, record: Record) -> None:
        header = _HEADER.pack(
            record.doc_id or 0, record.doc_id is not None, record.ids.itemsize
        )
        payload = header + record.ids.tobytes()
        length = _LENGTH.pack(len(payload))
        frame = b"".join(
            [length, masked_checksum(length), payload, masked_checksum(payload)]
        )
        self._stream.write(frame)
        self._offsets.append(self._offsets[-1] + len(frame))

    def __exit__(self, exc_type, *_) -> None:
        self._stream.close()
        if exc_type is None:
            with self._files.open_output_stream(f"{self._path}.index") as index_stream:
                index_stream.write(np.asarray(self._offsets, "<u8").tobytes())


class ShardReader:
    """Reads a shard's records by index, sequentially or shuffled. Every read verifies both checksums."""

    def __init__(self, shard: str, files: TaskFileSystem = TaskFileSystem()):
        self._files, self._path = files.locate(shard)
        with self._files.open_input_stream(f"{self._path}.index") as index_stream:
            self._offsets = np.frombuffer(index_stream.read(), "<u8").tolist()
        self._file = self._files.open_input_file(f"{self._path}.records")
        if self._offsets[-1:] != [self._file.size()]:
            self._file.close()
            raise CorruptRecordError(
                f"{self._path}.records does not have the size that its index states"
            )

    def __enter__(self) -> ShardReader:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def __getitem__(self, index: int) -> Record:
        index = range(len(self))[index]
        return self._unframe(
            self._file.read_at(self._frame_size(index), self._offsets[index]), index
        )

    def __iter__(self) -> Iterator[Record]:
        with self._files.open_input_stream(
            f"{self._path}.records", buffer_size=_BUFFER_BYTES
        ) as stream:
            for index in range(len(self)):
                yield self._unframe(stream.read(self._frame_size(index)), index)

    def shuffled(self, seed: int) -> Iterator[Record]:
        """Yield each record once, in a random order determined by ``seed``."""
        return (
            self[index] for index in np.random.default_rng(seed).permutation(len(self))
        )

    def _frame_size(self, index: int) -> int:
        return self._offsets[index + 1] - self._offsets[index]

    def _unframe(self, frame: bytes, index: int) -> Record:
        payload = frame[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
        length = _LENGTH.pack(len(payload))
        if not (
            frame.startswith(length + masked_checksum(length))
            and frame.endswith(masked_checksum(payload))
        ):
            raise CorruptRecordError(
                f"record {index} of {self._path}.records is damaged"
            )
        doc_id, has_id, bytes_per_token = _HEADER.unpack_from(payload)
        return Record(
            doc_id if has_id else None,
            np.frombuffer(payload, f"<u{bytes_per_token}", offset=_HEADER.size),
        )
