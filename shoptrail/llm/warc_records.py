"""Encoding and parsing of WARC 1.1 records (ISO 28500), uncompressed or with one gzip member per record."""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import Any, BinaryIO

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with the "sl" extra field, where crawlers store a member's compressed and uncompressed sizes.
_SIZED_GZIP_HEADER = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00sl\x08\x00"
)
_SIZES = struct.Struct("<II")

_READ_BYTES = 1 << 16
_HEADER_READ_BYTES = 512
_MAX_LINE_BYTES = 1 << 24


def encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Encode a start line and the non-null headers, terminated by an empty line."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
        "",
    ]
    return _LINE_END.join(
        line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in lines
    )


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Compress a record into a gzip member with its size in the header, so readers can seek past it."""
    record = (
        encode_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + 2 * _LINE_END
    )
    deflated = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    sizes = _SIZES.pack(
        len(_SIZED_GZIP_HEADER) + len(deflated) + 2 * _SIZES.size, len(record)
    )
    return (
        _SIZED_GZIP_HEADER
        + sizes
        + deflated
        + _SIZES.pack(zlib.crc32(record), len(record))
    )


def read_headers(
    stream: BinaryIO, limit: int = _MAX_LINE_BYTES
) -> tuple[dict[str, str], int]:
    """Read up to an empty line or `limit` bytes. Return the headers by lower-case name and the number of bytes read."""
    headers, name, bytes_read = {}, "", 0
    while True:
        line = stream.readline(limit - bytes_read)
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            return headers, bytes_read
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")


class ContentBlock:
    """A record's content block, read lazily from the underlying stream."""

    def __init__(self, stream: BinaryIO, length: int):
        self._stream, self.left = stream, length

    def read_http_head(self) -> tuple[str, dict[str, str]]:
        start_line = self._stream.readline(self.left)
        headers, bytes_read = read_headers(self._stream, self.left - len(start_line))
        self.left -= len(start_line) + bytes_read
        return start_line.decode(errors="replace").strip(), headers

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        if len(data) < size:
            raise ValueError("The archive ends inside a record")
        self.left -= size
        return data

    def skip(self) -> None:
        if self.left and self._stream.seekable():
            self._stream.seek(self.left - 1, io.SEEK_CUR)
            self.left = 1
        while self.left:
            self.read(min(self.left, _READ_BYTES))


def scan_records(
    file: BinaryIO,
    file_name: str,
    visitor: Callable[[int, dict[str, str], ContentBlock], Any],
) -> Iterator[Any]:
    """Yield `visitor(offset, headers, block)` for each record, skipping any content the visitor leaves unread.

    Skipping costs one seek in an uncompressed file or for a gzip member with a size header. Other members
    must be decompressed to find their end. A corrupt record, or a fully read one that fails its checksum,
    raises a ValueError that includes its offset and `file_name`.
    """
    source = io.BufferedReader(file, _READ_BYTES)
    file_size = source.seek(0, io.SEEK_END)
    offset = source.seek(0)
    try:
        while prefix := source.read(len(_SIZED_GZIP_HEADER) + _SIZES.size):
            source.seek(offset)
            is_compressed = prefix.startswith(_GZIP_MAGIC)
            stream = (
                io.BufferedReader(_GzipMemberReader(source), _HEADER_READ_BYTES)
                if is_compressed
                else source
            )
            has_size_header = (
                prefix[:4] == _SIZED_GZIP_HEADER[:4]
                and prefix[10:16] == _SIZED_GZIP_HEADER[10:]
            )
            while start_line := stream.readline(_MAX_LINE_BYTES):
                if start_line.isspace():
                    continue
                offset = offset if is_compressed else source.tell() - len(start_line)
                headers = read_headers(stream)[0]
                if (
                    not start_line.startswith(b"WARC/")
                    or not headers.get("content-length", "").isdigit()
                ):
                    raise ValueError("Not a WARC record")
                block = ContentBlock(stream, int(headers["content-length"]))
                yield visitor(offset, headers, block)
                if has_size_header and block.left:
                    if (
                        not offset
                        < source.seek(
                            offset
                            + _SIZES.unpack_from(prefix, len(_SIZED_GZIP_HEADER))[0]
                        )
                        <= file_size
                    ):
                        raise ValueError("The archive ends inside a record")
                    break
                block.skip()
            offset = source.tell()
    except (ValueError, zlib.error) as error:
        raise ValueError(
            f"Damaged record at byte {offset} of {file_name}: {error}"
        ) from error


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. At EOF, `source` is positioned immediately after the member."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                4 * _HEADER_READ_BYTES
            )
            if not compressed:
                raise ValueError("The archive ends inside a record")
            data = self._inflater.decompress(compressed, len(buffer))
            self._source.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        return len(data)
