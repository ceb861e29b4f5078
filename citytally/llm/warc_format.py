"""Read and write WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping

from pyarrow import fs

_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_START = re.compile(rb"\x1f\x8b\x08")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_CRLF_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 8 * 2**10
_MAX_HEADER_BYTES = 4 * 2**20


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset do not form a complete, valid record."""


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def format_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record, omitting None fields and percent-encoding header control characters."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": len(block)}.items():
        if value is not None:
            lines.append(
                _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", f"{name}: {value}")
            )
    record = b"".join(["\r\n".join(lines).encode(), _CRLF_CRLF, block, _CRLF_CRLF])
    if not compressed:
        return record
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _parse_record_bounds(data: bytes) -> tuple[int, int]:
    """Return the block start and record end offsets. `data` must contain the full header."""
    block_start = data.find(_CRLF_CRLF) + len(_CRLF_CRLF)
    length_match = _RECORD_START.match(data) and _CONTENT_LENGTH.search(
        data, 0, block_start
    )
    if not length_match:
        raise InvalidRecordError("no record header")
    return block_start, block_start + int(length_match[1]) + len(_CRLF_CRLF)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields, keyed by lowercase name, and the payload without HTTP headers."""
    block_start, end = _parse_record_bounds(record)
    if end != len(record) or not record.endswith(_CRLF_CRLF):
        raise InvalidRecordError("the record does not end where its length says")
    header = _FOLDED_LINE.sub(" ", record[:block_start].decode(errors="replace"))
    pairs = (line.split(":", 1) for line in header.split("\r\n") if ":" in line)
    fields = {name.lower(): value.strip(" \t") for name, value in pairs}
    block = record[block_start : -len(_CRLF_CRLF)]
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(_CRLF_CRLF)[2]
    return fields, block


class ArchiveSplit:
    """A byte range of an archive, buffered in a single read. Records may extend past `stop`."""

    def __init__(self, uri: str, start: int, stop: int):
        filesystem, path = locate(uri)
        self._file = filesystem.open_input_file(path)
        self._compressed = path.endswith(".gz")
        self._size = self._file.size()
        self.start, self.stop = start, min(stop, self._size)
        self._held = self._file.read_at(
            min(stop + _CHUNK_BYTES, self._size) - start, start
        )

    def close(self) -> None:
        """Close the underlying file."""
        self._file.close()

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        buffer_offset = offset - self.start
        if buffer_offset + size <= len(self._held):
            return self._held[buffer_offset : buffer_offset + size]
        return self._file.read_at(size, offset)

    def _inflate(self, offset: int) -> Iterator[tuple[bytes, int]]:
        """Decompress the gzip member at `offset`, yielding each chunk and the next file offset."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            chunk = self._read(offset, _CHUNK_BYTES)
            if not chunk:
                raise InvalidRecordError("the file ends within a record")
            try:
                content = decompressor.decompress(chunk)
            except zlib.error as error:
                raise InvalidRecordError(str(error)) from error
            offset += len(chunk) - len(decompressor.unused_data)
            yield content, offset

    def candidates(self) -> list[int]:
        """Return the offsets in this split that match the WARC or gzip magic bytes."""
        magic = _MEMBER_START if self._compressed else _RECORD_START
        offsets = (self.start + match.start() for match in magic.finditer(self._held))
        return [offset for offset in offsets if offset < self.stop]

    def successor(self, offset: int) -> int:
        """Return the offset following the record at `offset`, without retaining its block."""
        if self._compressed:
            return max(chunk_end for _, chunk_end in self._inflate(offset))
        size = _CHUNK_BYTES
        while (
            _CRLF_CRLF not in (prefix := self._read(offset, size))
            and size < _MAX_HEADER_BYTES
        ):
            size *= 8
        end = offset + _parse_record_bounds(prefix)[1]
        if end > self._size:
            raise InvalidRecordError("the file ends within a record")
        return end

    def record(self, offset: int) -> tuple[bytes, int]:
        """Return the record at `offset` and the offset of the next record."""
        if self._compressed:
            chunks, chunk_ends = zip(*self._inflate(offset))
            return b"".join(chunks), chunk_ends[-1]
        end = self.successor(offset)
        return self._read(offset, end - offset), end
