"""Entry-log files: entries as varint-length-prefixed binary messages.

Each file is a sequence of ``<varint length><message>`` records.  A message
is an entry in protocol-buffer wire format::

    Entry    { 1: Edit edit, 2: Key key }
    Edit     { 1: bool replay, 2: repeated Cell cells }
    Cell     { 1: bytes row, 2: bytes family, 3: bytes qualifier, 4: uint64 timestamp,
               5: enum type, 6: bytes value }
    Key      { 1: bytes region, 2: bytes table name, 3: int64 sequence id, 4: int64 write time,
               5: repeated ClusterId cluster_ids }
    ClusterId { 1: uint64 least significant bits, 2: uint64 most significant bits }

Only the first cluster id is written, and no family set.

Writing is distributed: entries are range-partitioned on (region, sequence
id), so a region holding a large share of the log is cut across tasks and
each file covers a contiguous run of it; every task writes its own files straight to the target folder through
Arrow's file systems, starting a new file past ``max_file_bytes``.  A file is
written under a temporary name and renamed when complete, and its name
depends only on the task's partition and file number, so a retried task
replaces its own output.  Reading loads one file per row with Spark's
``binaryFile`` source and decodes it in an Arrow-batched map.  Either way a
task holds ``BLOCK_ENTRIES`` decoded entries at a time, however large its files.
"""

from __future__ import annotations

import sys
import uuid
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark import cloudpickle
from pyspark.sql import functions as F

# Wire codes of the five cell types.
CELL_TYPE_CODES = {"Put": 4, "Delete": 8, "DeleteFamilyVersion": 10, "DeleteColumn": 12, "DeleteFamily": 14}
CELL_TYPE_NAMES = {v: k for k, v in CELL_TYPE_CODES.items()}

ENTRY_SCHEMA = ("table_name string, region string, seq bigint, write_time bigint, cluster_id string, "
                "replay boolean, cells array<struct<row:binary,family:string,qualifier:binary,ts:bigint,"
                "type:string,value:binary>>")
FILE_SCHEMA = "path string, entries bigint, bytes bigint"
DEFAULT_MAX_FILE_BYTES = 64 << 20
BLOCK_ENTRIES = 1000
SUFFIX = ".entries"
MASK64 = (1 << 64) - 1

# The Arrow tasks below call this module's codec; shipping it by value lets
# executors run them without the package installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ------------------------------------------------------------------ wire format


def _varint(n: int) -> bytes:
    n &= MASK64
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _tag(field: int, wire: int) -> bytes:
    return _varint((field << 3) | wire)


def _bytes_field(field: int, payload: bytes) -> bytes:
    return _tag(field, 2) + _varint(len(payload)) + payload


def _int_field(field: int, value: int) -> bytes:
    return _tag(field, 0) + _varint(value)


def _cluster_id(text: str) -> bytes:
    u = uuid.UUID(text).int
    return _int_field(1, u & MASK64) + _int_field(2, u >> 64)


def encode_entry(e: dict) -> bytes:
    """One entry message from a dict with the ``ENTRY_SCHEMA`` fields."""
    cells = b"".join(_bytes_field(2, b"".join([
        _bytes_field(1, bytes(c["row"])), _bytes_field(2, c["family"].encode("utf-8")),
        _bytes_field(3, bytes(c["qualifier"])), _int_field(4, c["ts"]),
        _int_field(5, CELL_TYPE_CODES[c["type"]]), _bytes_field(6, bytes(c["value"]))])) for c in e["cells"] or [])
    edit = _int_field(1, 1 if e["replay"] else 0) + cells
    key = (_bytes_field(1, e["region"].encode("utf-8")) + _bytes_field(2, e["table_name"].encode("utf-8"))
           + _int_field(3, e["seq"]) + _int_field(4, e["write_time"]))
    if e.get("cluster_id"):
        key += _bytes_field(5, _cluster_id(e["cluster_id"]))
    return _bytes_field(1, edit) + _bytes_field(2, key)


def _read_varint(buf: bytes, i: int) -> tuple[int, int]:
    shift, n = 0, 0
    while True:
        b = buf[i]
        i += 1
        n |= (b & 0x7F) << shift
        if not b & 0x80:
            return n, i
        shift += 7


def _fields(buf: bytes):
    """(field, value) pairs of a message; length-delimited values as bytes, varints as ints."""
    i = 0
    while i < len(buf):
        key, i = _read_varint(buf, i)
        field, wire = key >> 3, key & 7
        if wire == 0:
            value, i = _read_varint(buf, i)
        elif wire == 2:
            size, i = _read_varint(buf, i)
            value, i = buf[i:i + size], i + size
        elif wire == 1:
            value, i = int.from_bytes(buf[i:i + 8], "little"), i + 8
        elif wire == 5:
            value, i = int.from_bytes(buf[i:i + 4], "little"), i + 4
        else:
            raise ValueError(f"unsupported wire type {wire}")
        yield field, value


def _signed(n: int) -> int:
    return n - (1 << 64) if n >= 1 << 63 else n


def decode_entry(buf: bytes) -> dict:
    out = {"table_name": None, "region": None, "seq": None, "write_time": None, "cluster_id": None,
           "replay": False, "cells": []}
    for field, value in _fields(buf):
        if field == 1:
            for f, v in _fields(value):
                if f == 1:
                    out["replay"] = bool(v)
                elif f == 2:
                    cell = {"row": b"", "family": "", "qualifier": b"", "ts": None, "type": None, "value": b""}
                    for cf, cv in _fields(v):
                        if cf == 1:
                            cell["row"] = bytes(cv)
                        elif cf == 2:
                            cell["family"] = bytes(cv).decode("utf-8")
                        elif cf == 3:
                            cell["qualifier"] = bytes(cv)
                        elif cf == 4:
                            cell["ts"] = _signed(cv)
                        elif cf == 5:
                            cell["type"] = CELL_TYPE_NAMES.get(cv)
                        elif cf == 6:
                            cell["value"] = bytes(cv)
                    out["cells"].append(cell)
        elif field == 2:
            for f, v in _fields(value):
                if f == 1:
                    out["region"] = bytes(v).decode("utf-8")
                elif f == 2:
                    out["table_name"] = bytes(v).decode("utf-8")
                elif f == 3:
                    out["seq"] = _signed(v)
                elif f == 4:
                    out["write_time"] = _signed(v)
                elif f == 5 and out["cluster_id"] is None:
                    bits = dict(_fields(v))
                    out["cluster_id"] = str(uuid.UUID(int=(bits.get(2, 0) << 64) | bits.get(1, 0)))
    return out


def delimited(messages) -> bytes:
    return b"".join(_varint(len(m)) + m for m in messages)


def split_delimited(data: bytes | memoryview):
    i = 0
    while i < len(data):
        size, i = _read_varint(data, i)
        yield data[i:i + size]
        i += size


def decoded_blocks(data: bytes | memoryview):
    """The entries of a file in lists of ``BLOCK_ENTRIES``, each decoded when it is asked for."""
    messages = split_delimited(data)
    while block := [decode_entry(bytes(m)) for m in islice(messages, BLOCK_ENTRIES)]:
        yield block


# ------------------------------------------------------------------ files


def _filesystem(path: str):
    """Arrow file system and path inside it for a local path or a file-system URI."""
    from pyarrow import fs
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def write_entry_log(entries: DataFrame, path: str, files: int, max_file_bytes: int = DEFAULT_MAX_FILE_BYTES
                    ) -> DataFrame:
    """Write entries (``ENTRY_SCHEMA`` columns plus ``cluster_ids`` or ``cluster_id``) under ``path``.

    Returns one row per file written (``path, entries, bytes``), computed when
    the returned DataFrame is evaluated.
    """
    if "cluster_id" not in entries.columns:
        entries = entries.withColumn("cluster_id", F.try_element_at("cluster_ids", F.lit(1)))
    laid = (entries.select("table_name", "region", "seq", "write_time", "cluster_id", "replay", "cells")
            .repartitionByRange(files, "region", "seq").sortWithinPartitions("region", "seq"))
    root = path.rstrip("/")

    def write(batches):
        from pyspark import TaskContext
        filesystem, base = _filesystem(root)
        filesystem.create_dir(base, recursive=True)
        part = TaskContext.get().partitionId()
        written, out, size, count = [], None, 0, 0

        def finish():
            name = f"part-{part:05d}-{len(written):05d}{SUFFIX}"
            out.close()
            filesystem.move(f"{base}/.{name}.tmp", f"{base}/{name}")
            written.append((f"{root}/{name}", count, size))

        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ENTRIES):
                for e in batch.slice(start, BLOCK_ENTRIES).to_pylist():
                    record = delimited([encode_entry(e)])
                    if out is not None and size + len(record) > max_file_bytes:
                        finish()
                        out, size, count = None, 0, 0
                    if out is None:
                        out = filesystem.open_output_stream(f"{base}/.part-{part:05d}-{len(written):05d}{SUFFIX}.tmp", buffer_size=1 << 20)
                    out.write(record)
                    size, count = size + len(record), count + 1
        if out is not None:
            finish()
        yield pa.RecordBatch.from_pylist([{"path": p, "entries": n, "bytes": b} for p, n, b in written],
                                         schema=pa.schema([("path", pa.string()), ("entries", pa.int64()),
                                                           ("bytes", pa.int64())]))

    return laid.mapInArrow(write, FILE_SCHEMA)


def read_entry_log(spark: SparkSession, path: str) -> DataFrame:
    """Every entry of every entry-log file under ``path`` (one file per row, decoded in Arrow batches)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}")
             .option("recursiveFileLookup", "true").load(path).select("content"))
    out_schema = spark.createDataFrame([], ENTRY_SCHEMA).schema
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(out_schema)

    def decode(batches):
        for batch in batches:
            for content in batch.column("content"):
                for block in decoded_blocks(memoryview(content.as_buffer()).cast("B")):
                    yield pa.RecordBatch.from_pylist(block, schema=arrow_schema)

    return files.mapInArrow(decode, out_schema)
