"""Serialisation and parsing of WARC records (ISO 28500), with content blocks read lazily.

Each record is written as its own gzip member. The member length is stored in the gzip `sl` (skip length) extra field
used by crawlers, so a reader can skip a content block without decompressing it.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

Headers = dict[str, str]

_LINE_END = b"\r\n"
_VERSION_PREFIX = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with a single extra field, `sl`. The member length and uncompressed record length follow this prefix.
_MEMBER_HEADER_PREFIX = _GZIP_MAGIC + struct.pack(
    "<BBIBBH2sH", zlib.DEFLATED, gzip.FEXTRA, 0, 0, 255, 12, b"sl", 8
)
_SKIP_LENGTHS = struct.Struct("<II")

# Buffer sizes in bytes for header decompression and file reads, respectively.
_HEADER_STEP, _FILE_STEP = 512, 1 << 14
_MAX_LINE_BYTES = 1 << 24

_GZIP_DEFLATE_PREFIX = _GZIP_MAGIC + bytes([zlib.DEFLATED])
_SEARCH_STEP = 1 << 20
# Maximum size of a stored (uncompressed) DEFLATE block.
_STORED_BLOCK_BYTES = 65_535


class WarcError(ValueError):
    """Raised when a WARC file is invalid or truncated."""


def encode_record(
    headers: Iterable[tuple[str, str]], block: bytes, compression_level: int
) -> bytes:
    """A record as a gzip member, with Content-Length added. Line breaks in headers are percent-encoded."""
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers
    ]
    record = (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + 2 * _LINE_END
    )
    compressed = zlib.compress(record, compression_level, wbits=-zlib.MAX_WBITS)
    lengths = _SKIP_LENGTHS.pack(
        len(_MEMBER_HEADER_PREFIX) + len(compressed) + 2 * _SKIP_LENGTHS.size,
        len(record),
    )
    return (
        _MEMBER_HEADER_PREFIX
        + lengths
        + compressed
        + _SKIP_LENGTHS.pack(zlib.crc32(record), len(record))
    )


def read_records(
    file: io.BufferedReader,
) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a callable that reads its content block.

    The callable is only valid until the iterator advances. Unread blocks are skipped without decompression, unless the
    file is compressed without member lengths.
    """
    while prefix := file.read(len(_MEMBER_HEADER_PREFIX) + _SKIP_LENGTHS.size):
        position = file.seek(-len(prefix), io.SEEK_CUR)
        if length := _member_length(prefix):
            member = io.BufferedReader(_GzipMemberReader(file), _HEADER_STEP)
            if headers := _read_headers(member):
                yield headers, lambda: _validate_block(
                    member.read()[: _block_length(headers)], headers
                )
            file.seek(position + length - 1)
            if not file.read(1):
                raise WarcError("the file ends within a record")
        else:
            yield from _read_stream(
                gzip.GzipFile(fileobj=file) if prefix.startswith(_GZIP_MAGIC) else file
            )
            return


def open_byte_range(file: io.BufferedReader, start: int, end: int) -> io.BufferedReader:
    """Return a reader over the records that begin in the byte range [`start`, `end`), for use with `read_records`.

    Adjacent ranges resolve to the same record boundary, so each record is read exactly once. Archives that are
    uncompressed or compressed as a single stream are not splittable and are assigned to the range starting at 0.
    """
    is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    size = file.seek(0, io.SEEK_END)
    if is_compressed:
        split_start = _find_next_record_boundary(file, start, end) if start else 0
        split_end = (
            _find_next_record_boundary(file, end, size)
            if split_start < end
            else split_start
        )
    else:
        split_start = size if start else 0
        split_end = size
    file.seek(split_start)
    return io.BufferedReader(_BoundedReader(file, split_end), _FILE_STEP)


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (status line and headers) and its raw body."""
    head, _, body = block.partition(2 * _LINE_END)
    return head.decode("latin-1"), body


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at the current file position, verifying its checksum on reaching the end."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_FILE_STEP)
            if decompressed := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                raise WarcError("the file ends within a record")
        return 0

    def finish(self) -> None:
        """Decompress the rest of the member and seek to the first byte after it."""
        while self.read(_FILE_STEP):
            pass
        self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)


class _BoundedReader(io.RawIOBase):
    """A file wrapper that reports EOF at byte offset `end`."""

    def __init__(self, file: io.BufferedReader, end: int) -> None:
        self._file, self._end = file, end

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        return self._file.readinto(buffer[: max(0, self._end - self._file.tell())])


def _find_next_record_boundary(file: BinaryIO, start: int, end: int) -> int:
    """Return the first offset in [`start`, `end`) where a record's gzip member begins, or `end` if there is none."""
    for offset in range(start, end, _SEARCH_STEP):
        file.seek(offset)
        chunk = file.read(
            min(_SEARCH_STEP, end - offset) + len(_GZIP_DEFLATE_PREFIX) - 1
        )
        for match in re.finditer(_GZIP_DEFLATE_PREFIX, chunk):
            if _is_record_boundary(file, offset + match.start()):
                return offset + match.start()
    return end


def _is_record_boundary(file: BinaryIO, position: int) -> bool:
    """Check whether consecutive valid WARC gzip members from `position` span more than a stored block or reach EOF.

    A nested archive barely compresses, so its members may appear verbatim, but never for more than one stored block.
    """
    scan_limit = min(position + _STORED_BLOCK_BYTES, file.seek(0, io.SEEK_END) - 1)
    file.seek(position)
    try:
        while file.tell() <= scan_limit:
            member = _GzipMemberReader(file)
            if member.read(len(_VERSION_PREFIX)) != _VERSION_PREFIX:
                return False
            member.finish()
    except (WarcError, zlib.error):
        return False
    return True


def _member_length(prefix: bytes) -> int | None:
    """Return the member length from the `sl` field, or None. Ignores MTIME, XFL and OS, which vary between writers."""
    is_member = (
        len(prefix) == len(_MEMBER_HEADER_PREFIX) + _SKIP_LENGTHS.size
        and prefix[:4] == _MEMBER_HEADER_PREFIX[:4]
    )
    has_lengths = (
        is_member
        and prefix[10 : len(_MEMBER_HEADER_PREFIX)] == _MEMBER_HEADER_PREFIX[10:]
    )
    return (
        _SKIP_LENGTHS.unpack_from(prefix, len(_MEMBER_HEADER_PREFIX))[0]
        if has_lengths
        else None
    )


def _read_stream(stream: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    while (headers := _read_headers(stream)) is not None:
        block_end = stream.tell() + _block_length(headers)
        yield headers, lambda: _validate_block(
            stream.read(_block_length(headers)), headers
        )
        stream.seek(block_end)
        if not stream.readline(_MAX_LINE_BYTES):
            raise WarcError("the file ends within a record")


def _read_headers(stream: BinaryIO) -> Headers | None:
    """Parse the next record's headers, unfolding continuation lines and joining repeated headers with commas."""
    lines = iter(lambda: stream.readline(_MAX_LINE_BYTES), b"")
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(_VERSION_PREFIX):
        raise WarcError(f"expected a record, found {version[:40]!r}")
    headers, name = {}, None
    for line in lines:
        text = line.decode(errors="replace").strip(" \t\r\n")
        if not text:
            if not headers.get("content-length", "").isdecimal():
                raise WarcError("a record has no Content-Length")
            return headers
        if line.startswith((b" ", b"\t")) and name:
            headers[name] += f" {text}"
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.lstrip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    raise WarcError("the file ends within the headers of a record")


def _block_length(headers: Headers) -> int:
    return int(headers["content-length"])


def _validate_block(block: bytes, headers: Headers) -> bytes:
    if len(block) < _block_length(headers):
        raise WarcError("the file ends within a record")
    return block
