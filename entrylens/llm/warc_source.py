"""The `warc` Spark data source for reading and writing web archives.

Paths can be local paths or URIs supported by pyarrow (file, hdfs, s3, gs), and must be accessible from all executors.
"""

import gzip
import io
import operator
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from entrylens.llm.warc_format import (
    Headers,
    WarcError,
    encode_record,
    open_byte_range,
    read_records,
    split_http,
)
from entrylens.llm.workers import ship_package

# Standard WARC headers exposed as dedicated columns.
HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}

_HEADER_FIELDS = {
    **dict.fromkeys([*HEADER_NAMES, "file"], pa.string()),
    "content_length": pa.int64(),
}
_BLOCK_FIELDS = {"http_headers": pa.string(), "payload": pa.binary()}
_FIELDS = {
    **_HEADER_FIELDS,
    "other_headers": pa.map_(pa.string(), pa.string()),
    **_BLOCK_FIELDS,
}

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, values: value in values
    or (None if None in values else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}

_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20
_PARTITION_BYTES = 16 << 20
_FILE_BYTES = 128 << 20

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    payloads: bool = True,
    headers: Sequence[str] = (),
    **options: object,
) -> DataFrame:
    """Read a WARC file, or the `.warc` and `.warc.gz` files under a directory, as one row per record.

    The schema has the `HEADER_NAMES` columns (null for missing headers), `file`, `content_length`, and
    `other_headers`, keyed by lowercase name. If `payloads` is true, the content block is included as `http_headers`
    and `payload`. Each extra header in `headers` becomes a snake_case string column, such as `warc_ip_address`.

    Predicates in `where` on header columns are pushed down and evaluated before the content block is read.
    Files pruned by a predicate on `file` are never opened. Returns an empty DataFrame if there are no files.

    Options: `partition_bytes`, the size limit for packing files into one partition; `split_bytes`, the approximate
    split size for large files with per-record compression; and `skip_damaged`, to keep a split's records up to the
    point of corruption instead of failing.
    """
    _register_data_source(spark)
    fields = {
        name: dtype
        for name, dtype in _FIELDS.items()
        if payloads or name not in _BLOCK_FIELDS
    }
    fields |= {
        name: pa.string() for name in map(_column_name, headers) if name not in _FIELDS
    }
    reader = (
        spark.read.format("warc")
        .schema(from_arrow_schema(pa.schema(fields)))
        .options(**options)
    )
    if where is None:
        return reader.load(path)
    # Spark 4.1 applies the most recently pushed filters to every scan of the same `load`. The generator blocks
    # pushdown of downstream filters, so all scans push the same ones.
    return (
        reader.option("push_filters", True)
        .load(path)
        .where(where)
        .select(F.inline(F.array(F.struct("*"))))
    )


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append compressed WARC files to a directory, one record per row. Accepts any subset of the `read_warc` columns.

    Null headers are omitted and null payloads are written as empty. Files stay hidden until all tasks succeed, so
    task retries do not create duplicates. Options: `file_bytes`, the file rollover size, and the zlib `level`.
    """
    _register_data_source(records.sparkSession)
    records.write.format("warc").mode("append").options(**options).save(path)


class WarcDataSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(pa.schema(_FIELDS))

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            _to_absolute_path(self.options["path"]),
            to_arrow_schema(schema),
            partition_bytes=int(self.options.get("partition_bytes", _PARTITION_BYTES)),
            split_bytes=int(self.options.get("split_bytes", _FILE_BYTES)),
            skip_damaged=self.options.get("skip_damaged", "false").lower() == "true",
            takes_filters=self.options.get("push_filters", "false").lower() == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added; use the mode append")
        file_bytes = int(self.options.get("file_bytes", _FILE_BYTES))
        level = int(self.options.get("level", 3))
        return WarcWriter(_to_absolute_path(self.options["path"]), file_bytes, level)


class _FileSplit(NamedTuple):
    path: str
    start: int
    end: int

    @property
    def size(self) -> int:
        return self.end - self.start


@dataclass
class WarcReader(api.DataSourceReader):
    path: str
    schema: pa.Schema
    partition_bytes: int
    split_bytes: int
    skip_damaged: bool
    takes_filters: bool
    filters: tuple[api.Filter, ...] = ()

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        pushdown_columns = (
            [*_HEADER_FIELDS, *self._further_headers()] if self.takes_filters else []
        )
        self.filters = tuple(
            predicate
            for predicate in filters
            if _get_filter_column(predicate) in pushdown_columns
        )
        return [predicate for predicate in filters if predicate not in self.filters]

    def partitions(self) -> list[api.InputPartition]:
        """Plan partitions from file sizes alone, largest first, splitting large files and bin-packing small ones."""
        file_filters = [
            predicate
            for predicate in self.filters
            if _get_filter_column(predicate) == "file"
        ]
        files = (
            file
            for file in _list_archives(self.path)
            if all(
                _evaluate_filter(predicate, {"file": file.path})
                for predicate in file_filters
            )
        )
        splits = (
            split for file in files for split in _split_file(file, self.split_bytes)
        )
        groups, group_bytes = [[]], 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if group_bytes and group_bytes + split.size > self.partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.size
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for split in partition.value:
            for row in self._rows(*split):
                rows.append(row)
                batch_bytes += len(row.get("payload", b""))
                if len(rows) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _further_headers(self) -> list[str]:
        return [name for name in self.schema.names if name not in _FIELDS]

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict]:
        include_block = not _BLOCK_FIELDS.keys().isdisjoint(self.schema.names)
        extra_columns = self._further_headers()
        with io.BufferedReader(
            fs.FileSystem.from_uri(self.path)[0].open_input_file(path), 1 << 20
        ) as file:
            try:
                for headers, read_block in read_records(
                    open_byte_range(file, start, end)
                ):
                    row = _header_row(headers, path, extra_columns)
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self.filters
                    ):
                        yield (
                            row | _block_row(read_block(), row["content_type"])
                            if include_block
                            else row
                        )
            except (WarcError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                if not self.skip_damaged:
                    raise WarcError(f"{path} is damaged: {error}") from error


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(api.DataSourceArrowWriter):
    path: str
    file_bytes: int
    level: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = fs.FileSystem.from_uri(self.path)
        filesystem.create_dir(output_dir)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        gzip_members = (
            _encode_row(row, self.level)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        file_names = []
        for first_member in gzip_members:
            file_names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{output_dir}/.{file_names[-1]}", compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self.file_bytes and (
                    member := next(gzip_members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = fs.FileSystem.from_uri(self.path)
        filesystem.create_dir(output_dir)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")


def _register_data_source(spark: SparkSession) -> None:
    """Register the data source and enable filter pushdown, which Spark requires for Python sources that accept filters."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if spark not in _registered_sessions:
        spark.dataSource.register(WarcDataSource)
        _registered_sessions.add(spark)


def _to_absolute_path(path: str) -> str:
    return path if ":/" in path else os.path.abspath(path)


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = fs.FileSystem.from_uri(path)
    if (file := filesystem.get_file_info(root)).is_file:
        return [file]

    def is_archive(file: fs.FileInfo) -> bool:
        is_hidden = any(
            name.startswith((".", "_"))
            for name in file.path.removeprefix(root).split("/")
        )
        return (
            file.is_file and file.path.endswith((".warc", ".warc.gz")) and not is_hidden
        )

    return list(
        filter(
            is_archive, filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        )
    )


def _split_file(file: fs.FileInfo, split_bytes: int) -> list[_FileSplit]:
    num_splits = (
        max(1, round(file.size / split_bytes)) if file.path.endswith(".gz") else 1
    )
    offsets = (file.size * index // num_splits for index in range(num_splits + 1))
    return [_FileSplit(file.path, start, end) for start, end in pairwise(offsets)]


def _column_name(header: str) -> str:
    return header.lower().replace("-", "_")


def _get_filter_column(predicate: api.Filter) -> str | None:
    """Return the column a filter references, or None if `_evaluate_filter` does not support the filter."""
    if isinstance(predicate, api.Not):
        return _get_filter_column(predicate.child)
    return (
        predicate.attribute[0]
        if type(predicate) in (*_COMPARISONS, api.IsNull, api.IsNotNull)
        else None
    )


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL three-valued logic."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _header_row(headers: Headers, path: str, extra_columns: Sequence[str]) -> dict:
    other_headers = dict(headers)
    row = {
        column: other_headers.pop(name.lower(), None)
        for column, name in HEADER_NAMES.items()
    }
    if extra_columns:
        values_by_column = {
            _column_name(name): value for name, value in headers.items()
        }
        row |= {column: values_by_column.get(column) for column in extra_columns}
    return row | {
        "file": path,
        "content_length": int(other_headers.pop("content-length")),
        "other_headers": other_headers,
    }


def _block_row(block: bytes, content_type: str | None) -> dict:
    is_http = (content_type or "").lower().startswith("application/http")
    return dict(zip(_BLOCK_FIELDS, split_http(block) if is_http else (None, block)))


def _encode_row(row: dict, level: int) -> bytes:
    headers = [(name, row.get(column)) for column, name in HEADER_NAMES.items()] + (
        row.get("other_headers") or []
    )
    http_headers = (
        b""
        if row.get("http_headers") is None
        else f"{row['http_headers']}\r\n\r\n".encode("latin-1", "replace")
    )
    non_null_headers = [(name, value) for name, value in headers if value is not None]
    return encode_record(
        non_null_headers, http_headers + (row.get("payload") or b""), level
    )
