"""Shard file format for token ids: blocks of fixed-width, bit-packed integers.

All numbers are little-endian. A shard has the following layout:

    blocks           `block_ids` token ids each (the last may have fewer), `width` bits per id, LSB first
    block offsets    int64: the byte offset of each block, followed by the end of the last
    block checksums  uint32: the CRC-32 of each block
    document ids     int64, ascending; documents with a null id come first and have no entry
    document offsets int64: the token offset of each document, followed by the total token count
    trailer          magic, width, block_ids, and the counts of blocks, documents and non-null document ids

The index is stored at the end so a shard can be written sequentially, as object stores require.
"""

from __future__ import annotations

import struct
import zlib
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from grainwise.llm.tasks import sizes_to_bounds

IDS_PER_BLOCK = 1 << 14

_MAGIC = b"GWTOKEN1"
_TRAILER = struct.Struct("<8sIIQQQ")


def bit_width_for_vocabulary(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every token id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def _id_byte_overlaps(width: int) -> list[tuple[int, int, int]]:
    """Return (id slot, byte index, bit offset of the byte within the id) for each overlap when 8 ids fill `width` bytes."""
    return [
        (slot, byte, 8 * byte - slot * width)
        for slot in range(8)
        for byte in range(slot * width // 8, ((slot + 1) * width + 7) // 8)
    ]


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack token ids at `width` bits each, zero-padded to a byte boundary."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"id {ids.max()} does not fit in {width} bits")
    slots = (
        np.pad(ids.astype(np.uint32, copy=False), (0, -len(ids) % 8))
        .reshape(-1, 8)
        .T.copy()
    )
    packed = np.zeros((width, slots.shape[1]), np.uint8)
    for slot, byte, shift in _id_byte_overlaps(width):
        packed[byte] |= (
            slots[slot] >> shift if shift >= 0 else slots[slot] << -shift
        ).astype(np.uint8)
    return packed.T.tobytes()[: (len(ids) * width + 7) // 8]


def unpack_bits(data: bytes, width: int, count: int) -> np.ndarray:
    """Unpack the first `count` token ids from the output of `pack_bits` as unsigned 32-bit integers."""
    packed = (
        np.pad(np.frombuffer(data, np.uint8), (0, -len(data) % width))
        .reshape(-1, width)
        .T.copy()
    )
    slots = np.zeros((8, packed.shape[1]), np.uint32)
    for slot, byte, shift in _id_byte_overlaps(width):
        byte_values = packed[byte].astype(np.uint32)
        slots[slot] |= byte_values << shift if shift >= 0 else byte_values >> -shift
    slots &= (1 << width) - 1
    return slots.T.ravel()[:count]


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


class ShardWriter:
    """Writes documents to a new shard. Input must be sorted by ascending document id, nulls first."""

    def __init__(self, path: str, width: int) -> None:
        filesystem, fs_path = _resolve_filesystem(path)
        self._stream = filesystem.open_output_stream(fs_path, compression=None)
        self._width = width
        self._waiting = np.zeros(0, np.uint32)
        self._block_sizes: list[int] = []
        self._checksums: list[int] = []
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.n_tokens = 0

    def append(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and the token count of each."""
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(lengths)
        self.n_tokens += len(ids)
        buffered_ids = np.concatenate([self._waiting, ids])
        flush_count = len(buffered_ids) - len(buffered_ids) % IDS_PER_BLOCK
        self._write_blocks(buffered_ids[:flush_count])
        self._waiting = buffered_ids[flush_count:]

    def _write_blocks(self, ids: np.ndarray) -> None:
        packed = memoryview(pack_bits(ids, self._width))
        block_bytes = IDS_PER_BLOCK * self._width // 8
        for start in range(0, len(packed), block_bytes):
            block = packed[start : start + block_bytes]
            self._block_sizes.append(len(block))
            self._checksums.append(zlib.crc32(block))
        self._stream.write(packed)

    def finish(self) -> np.ndarray:
        """Flush buffered tokens, write the index, close the file, and return the non-null document ids."""
        self._write_blocks(self._waiting)
        doc_ids = np.concatenate(self._doc_ids)
        lengths = np.concatenate(self._lengths)
        index = (
            sizes_to_bounds(self._block_sizes),
            self._checksums,
            doc_ids,
            sizes_to_bounds(lengths),
        )
        with self._stream as stream:
            for values, dtype in zip(index, ("<i8", "<u4", "<i8", "<i8"), strict=True):
                stream.write(np.asarray(values, dtype).tobytes())
            counts = (len(self._checksums), len(lengths), len(doc_ids))
            stream.write(_TRAILER.pack(_MAGIC, self._width, IDS_PER_BLOCK, *counts))
        return doc_ids


class ShardReader:
    """Random-access reader for one shard, for Spark tasks and training data loaders. Use as a context manager."""

    def __init__(self, path: str) -> None:
        filesystem, fs_path = _resolve_filesystem(path)
        self._path = path
        self._file = filesystem.open_input_file(fs_path)
        trailer_offset = self._file.size() - _TRAILER.size
        trailer = self._file.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.startswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{path} is not a complete token shard")
        _, self.width, self._block_ids, num_blocks, num_docs, num_doc_ids = (
            _TRAILER.unpack(trailer)
        )
        self._file.seek(
            trailer_offset
            - 8 * (num_blocks + 1 + num_doc_ids + num_docs + 1)
            - 4 * num_blocks
        )
        self._block_offsets = np.frombuffer(
            self._file.read(8 * (num_blocks + 1)), "<i8"
        )
        self._checksums = np.frombuffer(self._file.read(4 * num_blocks), "<u4")
        self._named = np.frombuffer(self._file.read(8 * num_doc_ids), "<i8")
        self.bounds = np.frombuffer(self._file.read(8 * (num_docs + 1)), "<i8")
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(num_docs - num_doc_ids, pa.int64()), pa.array(self._named)]
        )

    def __enter__(self) -> ShardReader:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`. Only the blocks covering that range are read and checksummed."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"{self._path} has no ids {start} to {stop}")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        offsets = (
            self._block_offsets[start_block : stop_block + 1]
            - self._block_offsets[start_block]
        )
        data = memoryview(
            self._file.read_at(int(offsets[-1]), int(self._block_offsets[start_block]))
        )
        for block, (begin, end) in enumerate(
            zip(offsets, offsets[1:], strict=False), start_block
        ):
            if zlib.crc32(data[begin:end]) != self._checksums[block]:
                raise ValueError(f"block {block} of {self._path} is damaged")
        base_offset = start_block * self._block_ids
        return unpack_bits(data, self.width, stop - base_offset)[start - base_offset :]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this `doc_id`."""
        doc_index = int(np.searchsorted(self._named, doc_id))
        if doc_index == len(self._named) or self._named[doc_index] != doc_id:
            raise KeyError(doc_id)
        doc_index += self.doc_ids.null_count
        return self.ids(self.bounds[doc_index], self.bounds[doc_index + 1])
