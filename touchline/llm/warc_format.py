"""Low-level WARC (ISO 28500) support: encode individual records and scan archives by record header."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

COMPRESSION_LEVEL = 4
# Guards against decompression bombs: a few kilobytes from a malicious site could otherwise exhaust a task's memory.
MAX_BODY_BYTES = 2**28

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose extra field "sl" holds the member's compressed and uncompressed sizes. Other readers ignore it.
_MEMBER_HEADER_FORMAT = "<4sIBBH2sHII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_MEMBER_PREFIX = _GZIP_MAGIC + b"\x08"
_MEMBER_PREFIX_WITH_EXTRA = _MEMBER_PREFIX + b"\x04"
_HEADER_READ_BYTES = 512
_MAX_HEADER_LINE_BYTES = 2**24
_VERSION_PREFIX = b"WARC/"
_RECORD_END = b"\r\n\r\n"
_SEARCH_BYTES = 2**20
# Size limit of a deflate stored block. An archive nested in a payload never appears verbatim for longer than this.
_STORED_BLOCK_BYTES = 2**16
# Bytes of consecutive valid records required in an uncompressed file to confirm they aren't nested in a payload.
_PLAIN_PROOF_BYTES = 2**24


class Record(NamedTuple):
    """A record's headers, keyed by lowercase name, and a lazy block reader that is valid until the scan advances."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member. Line breaks in header values are percent-encoded."""
    fields = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
    )
    uncompressed = b"".join([header_text.encode(), block, b"\r\n\r\n"])
    body = zlib.compress(
        uncompressed, COMPRESSION_LEVEL, -zlib.MAX_WBITS
    ) + struct.pack("<II", zlib.crc32(uncompressed), len(uncompressed))
    size = _MEMBER_HEADER_BYTES + len(body)
    return (
        struct.pack(
            _MEMBER_HEADER_FORMAT,
            _MEMBER_PREFIX_WITH_EXTRA,
            0,
            0,
            255,
            12,
            b"sl",
            8,
            size,
            len(uncompressed),
        )
        + body
    )


def scan_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzipped archive, raising an error on corrupt or truncated records.

    Unread blocks are skipped by seeking in uncompressed files and in gzip members that declare their size. In other
    gzip files they must be decompressed to find their end, but are neither retained nor parsed.
    """
    end, start = file.seek(0, io.SEEK_END), 0
    while start < end:
        size = _read_declared_size(file, start, end)
        file.seek(start)
        if size is None:
            yield from _iter_records(
                gzip.GzipFile(fileobj=file, mode="rb") if _is_gzipped(file) else file
            )
            return
        if record := _read_next_record(
            io.BufferedReader(_GzipMemberReader(file), _HEADER_READ_BYTES)
        ):
            yield record
        start += size


def section(file: BinaryIO, start: int, stop: int) -> io.RawIOBase:
    """Return the records that start in the byte range ``[start, stop)`` as a standalone archive.

    Adjacent splits cover every record exactly once, regardless of the split offsets. An archive gzipped as a single
    member isn't splittable and belongs to its first split. If an uncompressed archive is split inside a payload that
    is itself an uncompressed archive and continues for over 16 MiB, the preceding split ends mid-record and raises an
    error when read.
    """
    end = file.seek(0, io.SEEK_END)
    file.seek(0)
    find_boundary = _find_next_member if _is_gzipped(file) else _find_next_plain_record
    first_offset = find_boundary(file, start, stop, end) if start else 0
    return _FileSlice(
        file,
        first_offset,
        first_offset if first_offset == stop else find_boundary(file, stop, end, end),
    )


def split_http(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's status (``None`` for a request) and body, decoding chunked, gzip and deflate data."""
    header_bytes, _, body = block.partition(b"\r\n\r\n")
    first_line, *lines = header_bytes.lower().split(b"\r\n")
    version, status, *_ = *first_line.split(), b"", b""
    fields = dict(b"".join(line.split()).partition(b":")[::2] for line in lines)
    if fields.get(b"transfer-encoding") == b"chunked":
        body = _decode_chunked_body(body)
    if fields.get(b"content-encoding") in (b"gzip", b"x-gzip", b"deflate"):
        body = _decompress_body(body)
    return (
        int(status)
        if version.startswith(b"http/") and status.isdigit() and len(status) == 3
        else None
    ), body


def _decompress_body(body: bytes) -> bytes:
    """Decompress gzip, zlib or raw deflate data. Return it unchanged if that fails or exceeds ``MAX_BODY_BYTES``."""
    for wbits in (zlib.MAX_WBITS + 32, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            inflater = zlib.decompressobj(wbits)
            decompressed = inflater.decompress(body, MAX_BODY_BYTES)
            if inflater.eof:
                return decompressed
    return body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Some crawlers decode it but keep the header; such a body is returned unchanged."""
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)


def _is_gzipped(file: BinaryIO) -> bool:
    """Check for the gzip magic number at the current file position without advancing it."""
    magic = file.read(len(_GZIP_MAGIC))
    file.seek(-len(magic), io.SEEK_CUR)
    return magic == _GZIP_MAGIC


def _find_next_member(file: BinaryIO, start: int, stop: int, end: int) -> int:
    """Return the offset of the first gzipped record in ``[start, stop)``, or ``stop`` if there is none."""
    candidates = _find_marker_offsets(file, _MEMBER_PREFIX, start, stop)
    return next(
        (offset for offset in candidates if _has_valid_member_chain(file, offset, end)),
        stop,
    )


def _find_next_plain_record(file: BinaryIO, start: int, stop: int, end: int) -> int:
    """Return the offset of the first uncompressed record in ``[start, stop)``, or ``stop`` if there is none.

    Records nested in a payload are rejected because their chain breaks at the outer record's terminator.
    """
    terminator_size, visited = len(_RECORD_END), set()
    for offset in _find_marker_offsets(
        file,
        _RECORD_END + _VERSION_PREFIX,
        max(start - terminator_size, 0),
        stop - terminator_size,
    ):
        position = boundary = offset + terminator_size
        while position is not None and position not in visited:
            if position >= min(boundary + _PLAIN_PROOF_BYTES, end):
                return boundary
            visited.add(position)
            position = _find_plain_record_end(file, position, end)
    return stop


def _find_plain_record_end(file: BinaryIO, start: int, end: int) -> int | None:
    """Return the end offset of the record at ``start``, or ``None`` if no correctly terminated record starts there."""
    file.seek(start)
    if file.read(len(_VERSION_PREFIX)) != _VERSION_PREFIX:
        return None
    file.seek(start)
    try:
        length = int(_read_next_record(file).headers["content-length"])
    except ValueError:
        return None
    file.seek(min(file.tell() + length, end))
    return file.tell() if file.read(len(_RECORD_END)) == _RECORD_END else None


def _find_marker_offsets(
    file: BinaryIO, marker: bytes, start: int, stop: int
) -> Iterator[int]:
    """Yield the offsets in ``[start, stop)`` at which ``marker`` starts."""
    for offset in range(start, stop, _SEARCH_BYTES):
        file.seek(offset)
        chunk = file.read(min(_SEARCH_BYTES, stop - offset) + len(marker) - 1)
        yield from (
            offset + match.start() for match in re.finditer(re.escape(marker), chunk)
        )


def _has_valid_member_chain(file: BinaryIO, start: int, end: int) -> bool:
    """Check that valid gzip members, each starting a record, run from ``start`` to EOF or past a stored block."""
    position = start
    while position < min(start + _STORED_BLOCK_BYTES, end):
        file.seek(position)
        reader = io.BufferedReader(_GzipMemberReader(file), _HEADER_READ_BYTES)
        try:
            if reader.read(len(_VERSION_PREFIX)) != _VERSION_PREFIX:
                return False
            position = reader.raw.find_end()
        except (EOFError, zlib.error):
            return False
    return True


def _read_declared_size(file: BinaryIO, start: int, end: int) -> int | None:
    """Return the declared size of the gzip member at ``start`` if it ends at EOF or another member, else ``None``."""
    file.seek(start)
    header = file.read(_MEMBER_HEADER_BYTES)
    if len(header) < _MEMBER_HEADER_BYTES:
        return None
    prefix, *_, subfield_id, _, size, _ = struct.unpack(_MEMBER_HEADER_FORMAT, header)
    if (prefix, subfield_id) != (_MEMBER_PREFIX_WITH_EXTRA, b"sl") or not len(
        header
    ) < size <= end - start:
        return None
    file.seek(start + size)
    return size if file.read(len(_GZIP_MAGIC)) in (_GZIP_MAGIC, b"") else None


def _iter_records(stream: BinaryIO) -> Iterator[Record]:
    while record := _read_next_record(stream):
        block_end = stream.tell() + int(record.headers["content-length"])
        yield record
        stream.seek(block_end)
        if not stream.readline(_MAX_HEADER_LINE_BYTES):
            raise EOFError("The archive ends within a record")


def _read_next_record(stream: BinaryIO) -> Record | None:
    lines = iter(lambda: stream.readline(_MAX_HEADER_LINE_BYTES), b"")
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(_VERSION_PREFIX):
        raise ValueError(f"A record begins with {version[:20]!r}")
    headers, name = {}, ""
    for line in lines:
        if not (text := line.decode(errors="replace").strip()):
            break
        if name and line[0] in b" \t":
            headers[name] += f" {text}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("A record has no Content-Length")

    def read_block() -> bytes:
        block = stream.read(length := int(headers["content-length"]))
        if len(block) < length:
            raise EOFError("The archive ends within a record")
        return block

    return Record(headers, read_block)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the current file position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS + 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(len(buffer), _HEADER_READ_BYTES)
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not decompressed and not compressed:
                raise EOFError("The archive ends within a record")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)

    def find_end(self) -> int:
        """Decompress and discard the rest of the member, and return its end offset in the file."""
        while self.read(_STORED_BLOCK_BYTES):
            pass
        return self._file.tell() - len(self._inflater.unused_data)


class _FileSlice(io.RawIOBase):
    """A seekable, read-only view of the byte range ``[start, stop)`` of a file."""

    def __init__(self, file: BinaryIO, start: int, stop: int):
        self._file = file
        self._start = start
        self._size = stop - start
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        self._file.seek(self._start + self._position)
        content = self._file.read(min(len(buffer), self._size - self._position))
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)
