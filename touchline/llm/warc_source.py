"""The ``warc`` Spark data source for reading and writing web archives.

The reader groups file splits into partitions and supports filter pushdown on header columns. Pushed filters are
evaluated on each record's headers before its block is read. Files pruned by a filter on ``file`` are never opened.
Read options:

- ``pushFilters`` (default false). Spark 4.1 applies the most recently pushed filters to every scan of a loaded Python
  source, so enable this only when all scans share the same filters, as ``read_records`` ensures.
- ``payloads`` (default true). If false, ``payload`` and ``http_status`` are null and no blocks are decoded.
- ``partitionBytes`` (default 128 MiB). Smaller files share a partition, and larger ones are split at record boundaries.

The writer appends gzipped files to a directory. A task rolls over to a new file at ``fileBytes`` (default 1 GiB).
"""

import base64
import io
import operator
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.warc_format import (
    Record,
    encode_record,
    scan_records,
    section,
    split_http,
)
from touchline.sources.files import resolve_arrow_path

PARTITION_BYTES = 128 * 2**20
TARGET_FILE_BYTES = 2**30

# Maps each header column to its WARC header name.
HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
# ``headers`` holds all record headers, keyed by lowercase name. ``payload`` is the dechunked, decompressed body for
# HTTP messages and the whole block otherwise. A SHA-1 in ``payload_digest`` is lowercase hex without a prefix.
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["file", *HEADER_NAMES], pa.string())
    | {"content_length": pa.int64(), "headers": pa.map_(pa.string(), pa.string())}
    | {"http_status": pa.int32(), "payload": pa.binary()}
)

_FILTERABLE_COLUMNS = {"file", "content_length", *HEADER_NAMES}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, options: value in options
    or (None if None in options else False),
}
_NULL_AWARE_FILTERS = (api.IsNull, api.IsNotNull, api.EqualNullSafe)
_BATCH_BYTES = 4 * 2**20
_BYTES_PER_ROW = 1_024
_BUFFER_BYTES = 2**20
_BASE32_SHA1, _HEX_SHA1 = (
    re.compile(pattern, re.IGNORECASE | re.ASCII)
    for pattern in ("[a-z2-7]{32}", "[0-9a-f]{40}")
)


class FileSplit(NamedTuple):
    """A file split covering the records that start in the byte range ``[start, stop)``."""

    path: str
    start: int
    stop: int

    @property
    def size(self) -> int:
        return self.stop - self.start


class WarcDataSource(api.DataSource):
    """A data source with one row per record of a ``.warc`` or ``.warc.gz`` file, or of all those under a directory."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        with_payloads = self.options.get("payloads", "true").lower() == "true"
        takes_filters = self.options.get("pushFilters", "false").lower() == "true"
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        return WarcReader(
            self.options["path"],
            schema.names,
            with_payloads,
            partition_bytes,
            takes_filters,
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are never overwritten; use the mode append")
        return WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", TARGET_FILE_BYTES))
        )


class WarcReader(api.DataSourceReader):
    """Reads the requested columns of the records that match the pushed filters."""

    def __init__(
        self,
        path: str,
        columns: list[str],
        with_payloads: bool,
        partition_bytes: int,
        takes_filters: bool,
    ):
        self._path = path
        self._partition_bytes = partition_bytes
        self._schema = pa.schema(map(RECORD_SCHEMA.field, columns))
        self._with_payloads = with_payloads and not {
            "payload",
            "http_status",
        }.isdisjoint(columns)
        self._filterable = _FILTERABLE_COLUMNS if takes_filters else ()
        self._filters = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = [
            condition
            for condition in filters
            if _get_filter_column(condition) in self._filterable
        ]
        return [
            condition
            for condition in filters
            if _get_filter_column(condition) not in self._filterable
        ]

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack file splits into partitions, largest first. Return one empty partition if there are no files."""
        groups, remaining_bytes = [], 0
        for split in sorted(self._stretches(), key=lambda split: (-split.size, split)):
            if not groups or split.size > remaining_bytes:
                groups.append([])
                remaining_bytes = self._partition_bytes
            groups[-1].append(split)
            remaining_bytes -= split.size
        return [api.InputPartition(splits) for splits in groups or [[]]]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(self._rows, partition.value))
        for batch in _batch_by_size(
            _BATCH_BYTES,
            rows,
            lambda row: _BYTES_PER_ROW + len(row.get("payload", b"")),
        ):
            yield pa.RecordBatch.from_pylist(list(batch), self._schema)

    def _files(self) -> list[fs.FileInfo]:
        file_system, path = resolve_arrow_path(self._path)
        if (path_info := file_system.get_file_info(path)).is_file:
            return [path_info]
        entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            file
            for file in entries
            if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
        ]

    def _stretches(self) -> Iterator[FileSplit]:
        file_filters = [
            condition
            for condition in self._filters
            if _get_filter_column(condition) == "file"
        ]
        split_bytes = self._partition_bytes
        for file in self._files():
            if all(
                _evaluate_filter(condition, {"file": file.path})
                for condition in file_filters
            ):
                yield from (
                    FileSplit(file.path, offset, min(offset + split_bytes, file.size))
                    for offset in range(0, file.size, split_bytes)
                )

    def _rows(self, split: FileSplit) -> Iterator[dict]:
        path, start, stop = split
        with resolve_arrow_path(self._path)[0].open_input_file(path) as raw:
            try:
                archive = section(io.BufferedReader(raw, _BUFFER_BYTES), start, stop)
                for record in scan_records(io.BufferedReader(archive, _BUFFER_BYTES)):
                    row = _extract_header_columns(record) | {"file": path}
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        yield (
                            row | _extract_block_columns(record)
                            if self._with_payloads
                            else row
                        )
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(
                    f"The archive {path} can't be read: {error}"
                ) from error


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """The files written by a completed task, still under temporary names that readers ignore."""

    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows with any of the ``RECORD_SCHEMA`` columns except ``file`` and ``content_length``.

    Files get their final names only on job commit, so output from failed or duplicate task attempts is never read.
    If a row has an ``http_status``, an HTTP response header is prepended to its payload.
    """

    UNFINISHED = ".unfinished"

    def __init__(self, folder: str, file_bytes: int):
        self._folder = folder
        self._file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, folder = resolve_arrow_path(self._folder)
        file_system.create_dir(folder)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        members = (_encode_row(row) for chunk in chunks for row in chunk.to_pylist())
        message = WarcCommitMessage([])
        for file_members in _batch_by_size(self._file_bytes, members, len):
            message.paths.append(
                f"{folder}/{uuid.uuid4().hex}.warc.gz{self.UNFINISHED}"
            )
            with file_system.open_output_stream(
                message.paths[-1], None, _BUFFER_BYTES
            ) as file:
                file.writelines(file_members)
        return message

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, folder = resolve_arrow_path(self._folder)
        file_system.create_dir(folder)
        for path in chain.from_iterable(message.paths for message in messages):
            file_system.move(path, path.removesuffix(self.UNFINISHED))

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            resolve_arrow_path(self._folder)[0].delete_file(path)


def _batch_by_size(
    limit: int, items: Iterator, size: Callable[[object], int]
) -> Iterator[Iterator]:
    """Group consecutive items into batches, ending each batch once its total size reaches or exceeds ``limit``."""

    def iter_batch(first: object) -> Iterator:
        total = 0
        for item in chain([first], items):
            yield item
            total += size(item)
            if total >= limit:
                return

    return map(iter_batch, items)


def _get_filter_column(condition: api.Filter) -> str | None:
    """Return the column a filter references, or ``None`` if :func:`_evaluate_filter` doesn't support the filter."""
    if isinstance(condition, api.Not):
        return _get_filter_column(condition.child)
    return (
        ".".join(condition.attribute)
        if isinstance(condition, (*_COMPARISONS, *_NULL_AWARE_FILTERS))
        else None
    )


def _evaluate_filter(condition: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, with ``None`` for unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if isinstance(condition, _NULL_AWARE_FILTERS):
        return (value is None) == isinstance(condition, api.IsNull)
    return (
        None
        if value is None or condition.value is None
        else _COMPARISONS[type(condition)](value, condition.value)
    )


def _extract_header_columns(record: Record) -> dict:
    row = {
        column: record.headers.get(name.lower())
        for column, name in HEADER_NAMES.items()
    }
    algorithm, _, digest = (row["payload_digest"] or "").partition(":")
    if algorithm.lower() == "sha1":
        is_base32 = _BASE32_SHA1.fullmatch(digest)
        row["payload_digest"] = (
            base64.b32decode(digest, casefold=True).hex()
            if is_base32
            else digest.lower()
        )
    return row | {
        "content_length": int(record.headers["content-length"]),
        "headers": record.headers,
    }


def _extract_block_columns(record: Record) -> dict:
    is_http = record.headers.get("content-type", "").startswith("application/http")
    status, payload = (
        split_http(record.read_block()) if is_http else (None, record.read_block())
    )
    return {"http_status": status, "payload": payload}


def _encode_row(row: dict) -> bytes:
    payload = row.get("payload") or b""
    status = row.get("http_status")
    if _HEX_SHA1.fullmatch(digest := row.get("payload_digest") or ""):
        row["payload_digest"] = (
            "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
        )
    if status is not None:
        row["content_type"] = "application/http; msgtype=response"
        payload = (
            f"HTTP/1.1 {status} \r\nContent-Length: {len(payload)}\r\n\r\n".encode()
            + payload
        )
    column_headers = {
        name: row[column]
        for column, name in HEADER_NAMES.items()
        if row.get(column) is not None
    }
    reserved_names = {"content-length", *map(str.lower, column_headers)}
    extra_headers = {
        name: value
        for name, value in row.get("headers") or []
        if name.lower() not in reserved_names
    }
    return encode_record(
        column_headers
        | {name: value for name, value in extra_headers.items() if value is not None},
        payload,
    )
