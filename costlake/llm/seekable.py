"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any ``zstd`` tool can still decompress the whole file. It
stores each frame's compressed size, decompressed size and the low 32 bits of its content's XXH64.
"""

import os
import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and layouts from the format spec. Metadata is stored in a regular skippable frame.
_METADATA_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFile(ValueError):
    """Raised when a file's seek table or one of its frames is corrupt."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Writes frames to a stream incrementally, keeping only the seek table in memory."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._table = bytearray()
        self.size = 0

    def add_frame(self, content: bytes) -> None:
        self._add(self._compressor.compress(content), content)

    def add_note(self, metadata: bytes) -> None:
        """Write ``metadata`` with its own checksum in a frame that decompressors skip."""
        payload = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._add(_SKIPPABLE_HEADER.pack(_METADATA_MAGIC, len(payload)) + payload, b"")

    def finish(self) -> None:
        footer = _FOOTER.pack(
            len(self._table) // _ENTRY.size, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        body = bytes(self._table) + footer
        self._write(_SKIPPABLE_HEADER.pack(_TABLE_MAGIC, len(body)) + body)

    def _add(self, frame: bytes, content: bytes) -> None:
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))
        self._write(frame)

    def _write(self, data: bytes) -> None:
        self._stream.write(data)
        self.size += len(data)


class SeekableReader:
    """Loads a file's seek table, then reads frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        stream.seek(0, os.SEEK_END)
        footer_offset = stream.tell() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(footer_offset, _FOOTER.size))
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFile("the file does not end in a seek table with checksums")
        table_offset = footer_offset - n_frames * _ENTRY.size
        entries = np.frombuffer(
            self._read(table_offset, n_frames * _ENTRY.size), "<u4"
        ).reshape(-1, 3)
        self._sizes, self.content_sizes, self._checksums = entries.astype(np.int64).T
        self._offsets = np.cumsum(self._sizes) - self._sizes
        if self._sizes.sum() != table_offset - _SKIPPABLE_HEADER.size:
            raise CorruptFile("the seek table does not add up to the file's size")

    def frames(self, start: int, stop: int) -> list[bytes]:
        """Fetch frames ``[start, stop)`` in one read and return their verified contents."""
        data = memoryview(
            self._read(self._offsets[start], self._sizes[start:stop].sum())
        )
        contents = []
        for index, size in enumerate(self._sizes[start:stop].tolist(), start=start):
            content = self._decompress(data[:size])
            data = data[size:]
            if _checksum(content) != self._checksums[index]:
                raise CorruptFile(f"frame {index} fails its checksum")
            contents.append(content)
        return contents

    def note(self, index: int) -> bytes:
        frame = self._read(self._offsets[index], self._sizes[index])
        return self._decompress(frame[_SKIPPABLE_HEADER.size :])

    def _decompress(self, frame: bytes | memoryview) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as exc:
            raise CorruptFile(str(exc)) from exc

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFile("the file is too short")
        self._stream.seek(int(offset))
        return self._stream.read(int(size))
