"""Token sequences as length-delimited binary records with a separate offset index.

A record is framed like a TFRecord: the payload's length (8 bytes), the length's masked CRC-32C,
the payload, the payload's masked CRC-32C, all little-endian.  The payload is the token ids of
one document, two or four bytes each.  The index is a Parquet table with one row per record, so a
trainer can read documents in any order: seek to ``offset`` in ``file`` and read one frame.

Every task writes files under names of its own and reports them through the index.  When an executor is
lost and its task runs again, the index names only the files of the attempt that succeeded.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.bpe import encoder_of
from cellar.session import run_folder

INDEX_SCHEMA = "doc_id bigint, part int, file string, offset bigint, n_bytes bigint, width int, n_tokens bigint, start_in_part bigint"
_HEAD, _TAIL = struct.Struct("<QI"), struct.Struct("<I")
_POLYNOMIAL = 0x82F63B78
_LANE = 256
#: Bytes fetched from a file at once when reading records back.
READ_BYTES = 8 << 20


def _crc_tables() -> tuple[np.ndarray, list[list[int]]]:
    """The byte table of CRC-32C, and tables that move a checksum past ``_LANE`` zero bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(_POLYNOMIAL), table >> 1)
    moved = np.concatenate([np.arange(256, dtype=np.uint32) << np.uint32(s) for s in (0, 8, 16, 24)])
    for _ in range(_LANE):
        moved = table[moved & 0xFF] ^ (moved >> np.uint32(8))
    return table, [moved[i:i + 256].tolist() for i in range(0, 1024, 256)]


_TABLE, _MOVE = _crc_tables()


def masked_crcs(payloads: list[bytes]) -> list[int]:
    """Masked CRC-32C of many payloads, computed over lanes of bytes side by side.

    A checksum is linear in the message, and leading zeros leave it unchanged when it starts at zero.
    """
    lanes = [-(-max(len(p), 4) // _LANE) for p in payloads]
    ends = np.cumsum(lanes)
    data = np.zeros(int(ends[-1]) * _LANE if payloads else 0, dtype=np.uint8)
    for payload, end in zip(payloads, ends.tolist()):
        if payload:
            first = end * _LANE - len(payload)
            data[first:end * _LANE] = np.frombuffer(payload, dtype=np.uint8)
            data[first:first + 4] ^= 0xFF
    columns = data.reshape(-1, _LANE).T.copy()
    crc = np.zeros(columns.shape[1], dtype=np.uint32)
    for column in columns:
        crc = _TABLE[(crc ^ column) & 0xFF] ^ (crc >> np.uint32(8))
    parts, (m0, m1, m2, m3) = crc.tolist(), _MOVE
    out = []
    for payload, count, end in zip(payloads, lanes, ends.tolist()):
        c = 0
        for part in parts[end - count:end]:
            c = m0[c & 255] ^ m1[c >> 8 & 255] ^ m2[c >> 16 & 255] ^ m3[c >> 24] ^ part
        c = c ^ 0xFFFFFFFF if payload else 0
        out.append(((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF)
    return out


def _frames(payloads: list[bytes]) -> Iterator[bytes]:
    lengths = [struct.pack("<Q", len(p)) for p in payloads]
    for payload, head, a, b in zip(payloads, lengths, masked_crcs(lengths), masked_crcs(payloads)):
        yield head + _TAIL.pack(a) + payload + _TAIL.pack(b)


def _open(uri: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri)


def write_records(docs: DataFrame, tokenizer: Broadcast, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode ``text`` of ``docs(doc_id, text)``, append ``end_id``, write record files in ascending ``doc_id`` order.

    Returns the stored index.  Null text is empty, so its record holds the end id alone; an empty table gives an
    empty index.  Rows with the same id are written one after the other, in order of their text.
    """
    spark = docs.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder or run_folder(spark, "records"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = str(files.makeQualified(path).toString())
    files.mkdirs(files.makeQualified(path))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = encoder_of(tokenizer), TaskContext.get().partitionId()
        width = 2 if max(encoder.size - 1, end_id) < 1 << 16 else 4
        uri = f"{root}/part-{part:06d}-{uuid.uuid4().hex}.records"
        system, file = _open(uri)
        offset = start = 0
        with system.open_output_stream(file) as out:
            for batch in batches:
                for n in range(0, len(batch), 1000):
                    some = batch.iloc[n:n + 1000]
                    ids = [np.append(np.frombuffer(x, dtype="<u4"), end_id) for x in encoder.encode(some["text"].tolist())]
                    frames = [*_frames([x.astype(f"<u{width}").tobytes() for x in ids])]
                    out.write(b"".join(frames))
                    counts, sizes = np.array([len(x) for x in ids]), np.array([len(x) for x in frames])
                    yield pd.DataFrame({
                        "doc_id": some["doc_id"].to_numpy(), "part": part, "file": uri, "offset": offset + np.cumsum(sizes) - sizes,
                        "n_bytes": sizes, "width": width, "n_tokens": counts, "start_in_part": start + np.cumsum(counts) - counts})
                    offset, start = offset + int(sizes.sum()), start + int(counts.sum())

    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    index = f"{root}/index"
    ordered.mapInPandas(write, INDEX_SCHEMA).write.parquet(index)
    return spark.read.schema(INDEX_SCHEMA).parquet(index)


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all records before this one, over all files in order."""
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return index.join(totals, "part").withColumn("start", F.col("base") + F.col("start_in_part"))


def _read_file(uri: str, rows: pd.DataFrame) -> Iterator[list[bytes]]:
    """Payloads of a file's records, in row order, checked, a bounded number of bytes at a time."""
    system, file = _open(uri)
    offsets, sizes = rows["offset"].tolist(), rows["n_bytes"].tolist()
    with system.open_input_file(file) as source:
        at = 0
        while at < len(rows):
            stop = at + 1
            while (stop < len(rows) and offsets[stop] == offsets[stop - 1] + sizes[stop - 1]
                   and offsets[stop] + sizes[stop] - offsets[at] <= READ_BYTES):
                stop += 1
            block = source.read_at(offsets[stop - 1] + sizes[stop - 1] - offsets[at], offsets[at])
            frames = [block[o - offsets[at]:o - offsets[at] + s] for o, s in zip(offsets[at:stop], sizes[at:stop])]
            heads, payloads = [_HEAD.unpack_from(x) for x in frames], [x[12:-4] for x in frames]
            if ([(len(p), c) for p, c in zip(payloads, masked_crcs([x[:8] for x in frames]))] != heads
                    or masked_crcs(payloads) != [_TAIL.unpack_from(x, len(x) - 4)[0] for x in frames]):
                raise ValueError(f"damaged record in {uri} between bytes {offsets[at]} and {offsets[at] + len(block)}")
            yield payloads
            at = stop


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` rows name: the rows with ``ids``, little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, rows in batch.sort_values(["file", "offset"]).groupby("file", sort=False):
                at = 0
                for payloads in _read_file(uri, rows):
                    some = rows.iloc[at:at + len(payloads)]
                    at += len(payloads)
                    yield some.assign(ids=[np.frombuffer(p, dtype=f"<u{w}").astype("<u4").tobytes()
                                           for p, w in zip(payloads, some["width"])])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInPandas(read, f"{fields}, ids binary")
