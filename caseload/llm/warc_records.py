"""Random access to WARC records in uncompressed or per-record gzip archives."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyarrow import fs

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_FIELD = re.compile(rb"([\w!#$%&'*+.^`|~-]+):(.*)\r\n")
_MAGIC_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_SCAN_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_INFLATE_BYTES = 8 << 10


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, content block, next record offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    def split_http(self) -> tuple[str | None, bytes]:
        """Split the block into HTTP header and payload. The header is None for non-HTTP blocks."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return header.decode(errors="replace"), payload


class Archive:
    """An open WARC archive on an Arrow file system that supports range reads."""

    def __init__(self, uri: str):
        file_system, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        file = file_system.open_input_file(path)
        self._size = file.size()
        self._compressed = _GZIP_MAGIC.match(file.read_at(_MAGIC_BYTES, 0)) is not None
        file.seek(0)
        self._file = io.BufferedReader(file, _BUFFER_BYTES)

    def close(self) -> None:
        self._file.close()

    def magic_offsets(self, start: int, stop: int) -> Iterator[int]:
        """Yield the offsets in ``[start, stop)`` where magic bytes suggest a record may start."""
        magic = _GZIP_MAGIC if self._compressed else _VERSION_LINE
        for chunk_start in range(start, stop, _SCAN_BYTES):
            size = min(_SCAN_BYTES, stop - chunk_start)
            self._file.seek(chunk_start)
            matches = magic.finditer(self._file.read(size + _MAGIC_BYTES))
            yield from (
                chunk_start + match.start() for match in matches if match.start() < size
            )

    def record_at(self, offset: int, with_block: bool) -> Record | None:
        """Parse the record at ``offset``, or return None if no well-formed record starts there."""
        self._file.seek(offset)
        if not self._compressed:
            return _parse_record(self._file, self._size, with_block)
        member = self._inflate()
        record = _parse_record(io.BytesIO(member), len(member), with_block)
        if record is None or record.successor != len(member):
            return None
        return record._replace(successor=self._file.tell())

    def _inflate(self) -> bytes:
        """Decompress the current gzip member. Return empty bytes if it is invalid or truncated."""
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        try:
            while not decompressor.eof and (data := self._file.read(_INFLATE_BYTES)):
                chunks.append(decompressor.decompress(data))
        except zlib.error:
            return b""
        self._file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
        return b"".join(chunks) if decompressor.eof else b""


def _parse_record(file: BinaryIO, size: int, with_block: bool) -> Record | None:
    if not _VERSION_LINE.match(file.read(_MAGIC_BYTES)):
        return None
    fields, name = {}, None
    while (line := file.readline()) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        elif match := _FIELD.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        else:
            return None

    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    content_length = int(fields["content-length"])
    next_offset = file.tell() + content_length + len(_BLANK_LINE)
    if next_offset > size:
        return None
    block = file.read(content_length) if with_block else b""
    file.seek(next_offset - len(_BLANK_LINE))
    return (
        Record(fields, block, next_offset)
        if file.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )
