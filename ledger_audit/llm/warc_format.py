"""Parse WARC record framing (ISO 28500) inside tasks, for uncompressed or per-record gzipped files."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

RECORD_END = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_FIELDS = re.compile(
    rb"WARC/1\.[01]\r\n(?:(?:[^\r\n:]++:|[ \t])[^\r\n]*+\r\n)*+"
)
_CONTENT_LENGTH = re.compile(
    rb"\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r", re.IGNORECASE
)
_READ_AHEAD, _FIRST_READ = 1 << 22, 1 << 12


class Record(NamedTuple):
    fields: bytes
    block: bytes
    successor: int


class Archive:
    """Buffered random-access reader for a single WARC file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._buffer, self._buffer_start = b"", 0
        self._is_compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC

    def candidates(self, start: int, stop: int) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each well-formed record that starts in the given range.

        Records embedded in another record's payload also match, and cannot be distinguished using nearby bytes.
        """
        magic = _GZIP_MAGIC if self._is_compressed else _PLAIN_MAGIC
        for match in re.finditer(
            re.escape(magic), self._read(start, stop - start + len(magic) - 1)
        ):
            offset = start + match.start()
            if record := self.record(offset, with_block=False):
                yield offset, record.successor

    def record(self, offset: int, with_block: bool = True) -> Record | None:
        """Return the record at ``offset``, or None if no complete record starts there."""
        if self._is_compressed:
            return self._inflate(offset)
        read_size = _FIRST_READ
        while (
            _is_partial_header(data := self._read(offset, read_size))
            and len(data) == read_size
        ):
            read_size *= 2
        if not (frame := _parse_record_frame(data)):
            return None
        fields, start, stop = frame
        if self._read(offset + stop, len(RECORD_END), ahead=with_block) != RECORD_END:
            return None
        block = self._read(offset + start, stop - start) if with_block else b""
        return Record(fields, block, offset + stop + len(RECORD_END))

    def _inflate(self, offset: int) -> Record | None:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        data = b""
        read_size = _FIRST_READ
        while not decompressor.eof:
            chunk = self._read(offset, read_size)
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
            frame = _parse_record_frame(data)
            exceeds_frame = frame and len(data) > frame[2] + len(RECORD_END)
            if (
                not chunk
                or exceeds_frame
                or not data.startswith(_PLAIN_MAGIC[: len(data)])
            ):
                return None
            offset = offset + len(chunk)
            read_size = 2 * read_size
        if not frame or data[frame[2] :] != RECORD_END:
            return None
        fields, start, stop = frame
        return Record(fields, data[start:stop], offset - len(decompressor.unused_data))

    def _read(self, offset: int, size: int, ahead: bool = True) -> bytes:
        size = min(size, self.size - offset)
        if size <= 0:
            return b""
        if (
            not self._buffer_start
            <= offset
            <= self._buffer_start + len(self._buffer) - size
        ):
            if not ahead:
                return self._file.read_at(size, offset)
            self._buffer = self._file.read_at(
                min(size + _READ_AHEAD, self.size - offset), offset
            )
            self._buffer_start = offset
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + size
        ]


def _is_partial_header(data: bytes) -> bool:
    """Return whether ``data`` could be a truncated WARC header."""
    header_match = _HEADER_FIELDS.match(data)
    return header_match is not None and b"\n" not in data[header_match.end() :]


def _parse_record_frame(data: bytes) -> tuple[bytes, int, int] | None:
    """Return the leading header fields and the content block's start and end offsets, or None if there is no valid header."""
    header_match = _HEADER_FIELDS.match(data)
    length_match = (
        header_match
        and data.startswith(b"\r\n", header_match.end())
        and _CONTENT_LENGTH.search(header_match[0])
    )
    return (
        (
            header_match[0],
            header_match.end() + 2,
            header_match.end() + 2 + int(length_match[1]),
        )
        if length_match
        else None
    )
