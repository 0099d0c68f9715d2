"""Encode WARC records as gzip members and read those that start in a byte range of an archive."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

# Magic bytes of a deflate-compressed gzip member and of a WARC record.
GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
# Maximum size of a stored (uncompressed) deflate block.
MAX_STORED_BLOCK_BYTES = 65_535
INFLATE_STEP, READ_AHEAD = 2**13, 2**18


@dataclass(frozen=True)
class GzipMember:
    """A WARC record at bytes ``start`` to ``end`` of an archive. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record as a gzip member, omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )
    return gzip.compress(record, compresslevel=4, mtime=0)


class ArchiveSplit:
    """Buffered reader for bytes ``start`` to ``end`` of an archive, reading beyond as needed."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file, self.size = file, file.size()
        self.start, self.end = start, min(end, self.size)
        self._buffer = bytearray(file.read_at(self.end - start, start))

    def members(self, skip_damaged: bool = False) -> Iterator[GzipMember]:
        """Yield the records that start in this split. Each record belongs to exactly one split."""
        position = self._boundary(self.start, self.end) if self.start else 0
        stop = self._boundary(self.end, self.size) if position < self.end else position
        while position < stop:
            if member := self._decode(position):
                yield member
                position = member.end
            elif skip_damaged:
                position = self._candidate(position + 1, stop)
            else:
                raise ValueError(f"no valid WARC record at byte {position}")

    def _boundary(self, position: int, limit: int) -> int:
        """Return the first record offset in ``[position, limit)``, or ``limit`` if there is none.

        A payload may itself be an archive, whose members then appear verbatim in the outer one. A
        candidate is therefore accepted only if it starts a run of valid members that is longer
        than a stored deflate block or reaches the end of the file.
        """
        while (position := self._candidate(position, limit)) < limit:
            valid_end = position
            min_end = min(position + MAX_STORED_BLOCK_BYTES + 1, self.size)
            while valid_end < min_end and (member := self._decode(valid_end)):
                valid_end = member.end
            if valid_end >= min_end:
                break
            position = valid_end + 1
        return position

    def _candidate(self, position: int, limit: int) -> int:
        while position < limit:
            index = self._read(position, INFLATE_STEP + len(GZIP_MAGIC)).find(
                GZIP_MAGIC
            )
            if index >= 0:
                return min(position + index, limit)
            position += INFLATE_STEP
        return limit

    def _decode(self, start: int) -> GzipMember | None:
        """Decode the member at ``start``; return None on a bad checksum, WARC header or length."""
        inflater = zlib.decompressobj(wbits=31)
        record = bytearray()
        position = start
        while not inflater.eof:
            chunk = self._read(position, INFLATE_STEP)
            position += len(chunk)
            try:
                record += inflater.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not WARC_MAGIC.startswith(record[: len(WARC_MAGIC)]):
                return None
        header, _, body = bytes(record).partition(BLANK_LINE)
        lines = (
            line.partition(":")
            for line in header.decode(errors="replace").split("\r\n")[1:]
        )
        fields = {name.lower(): value.strip() for name, _, value in lines}
        length = fields.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != BLANK_LINE:
            return None
        return GzipMember(
            start, position - len(inflater.unused_data), fields, body[: int(length)]
        )

    def _read(self, position: int, count: int) -> bytearray:
        buffer_end = self.start + len(self._buffer)
        if buffer_end < min(position + count, self.size):
            self._buffer += self.file.read_at(
                min(READ_AHEAD, self.size - buffer_end), buffer_end
            )
        return self._buffer[position - self.start : position - self.start + count]
