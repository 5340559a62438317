"""Remove long strings that occur more than once in a corpus, by sorting suffixes a bucket at a time.

A suffix matters here by its first LENGTH bytes, its window.  Each window belongs to the bucket of
its anchor, the 32-byte string in it with the smallest hash, so equal windows always share a bucket, and
neighbouring windows mostly do.  Anchors that occur once end the search for their windows.  The others travel as
slices of text, a few bytes per suffix, and equal slices count once.

Buckets are sorted a bounded block at a time.  Most ties are longer than a few bytes, so they are
resolved by ranks that a difference cover sample got beforehand: modulo 7, any two positions reach positions of
the cover {0, 1, 3} by the same step of less than 7 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.workers import release_memory
from cellar.session import run_folder

LENGTH = 200
GRAM = 32
#: Bytes of slices sorted together; only a single larger bucket exceeds it.
BLOCK_BYTES = 1 << 20
#: Documents that a worker cuts into slices together.
DOCS_AT_ONCE = 500
CYCLE, COVER = 7, (0, 1, 3)
#: For two positions modulo 7, the step (4 to 10 bytes) by which both reach the cover.
_STEPS = {(i, j): next(s for s in range(4, 4 + CYCLE) if (i + s) % CYCLE in COVER and (j + s) % CYCLE in COVER)
          for i in range(CYCLE) for j in range(i, CYCLE)}
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_LAST_SIX = np.uint64(2 ** 48 - 1)  # bytes of a big-endian word


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _FACTOR
    return x ^ (x >> np.uint64(29))


def anchor_runs(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's hash, the first and the last window's start."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes, span, factor = data.astype(np.uint64) + np.uint64(1), 1, np.array([_FACTOR])
    while span < GRAM:
        hashes = hashes[:-span] * factor + hashes[span:]
        span, factor = 2 * span, factor * factor
    hashes = _mixed(hashes)
    # The smallest hash of a window, the leftmost of equal ones; its place is kept in the low bits.
    least, width, wanted = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64), 1, length - GRAM + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    anchor = (least & _LOW).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return hashes[anchor[first]].view(np.int64), first, np.append(first[1:], len(anchor)) - 1


def _classes(*keys: np.ndarray) -> np.ndarray:
    """Numbers that are equal where all keys are."""
    number = keys[0]
    for key in keys[1:]:
        a, b = (np.unique(k, return_inverse=True)[1] for k in (number, key))
        number = a * (int(b.max(initial=0)) + 1) + b
    return np.unique(number, return_inverse=True)[1]


def repeated_windows(text: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which of the windows at ``starts`` equal another one of them.

    A window's first 10 bytes and last 6 are compared as they are; ranks of the cover sample compare the rest.
    """
    if len(starts) < 2:
        return np.zeros(len(starts), dtype=bool)
    padded = np.append(text, np.zeros(length + 16, dtype=np.uint8))
    words = np.ndarray(len(padded) - 7, dtype=">u8", buffer=padded, strides=(1,))
    cover = np.flatnonzero(np.isin(np.arange(len(text) + CYCLE * 2) % CYCLE, COVER))
    place = np.zeros(len(text) + length + 3 * CYCLE, dtype=np.int64)  # of a position in the sample
    place[cover] = np.arange(len(cover))
    rank, covered, wanted = np.unique(words[cover].astype(np.uint64), return_inverse=True)[1], 8, length - 10
    while covered < wanted:  # two ranks side by side, overlapping where need be, rank a longer string
        shift = min(covered, wanted - covered) // CYCLE * CYCLE
        if not shift:
            break
        beyond = cover + shift
        after = np.where(beyond < cover[-1], place[beyond], 0)
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[after], return_inverse=True)[1]
        covered += shift
    ends = (words[starts + 8].astype(np.uint64) & ~_LAST_SIX) | (words[starts + length - 8].astype(np.uint64) & _LAST_SIX)
    edges = _classes(words[starts].astype(np.uint64), ends)
    keys, top = edges * (int(rank.max()) + 1), np.zeros(len(starts), dtype=bool)
    members = [np.flatnonzero(starts % CYCLE == i) for i in range(CYCLE)]
    for (i, j), step in _STEPS.items():
        a = keys[members[i]] + rank[place[starts[members[i]] + step]]
        if i == j:
            _, back, counts = np.unique(a, return_inverse=True, return_counts=True)
            top[members[i][counts[back] > 1]] = True
        else:
            b = keys[members[j]] + rank[place[starts[members[j]] + step]]
            top[members[i][np.isin(a, b)]] = True
            top[members[j][np.isin(b, a)]] = True
    return top


def _sort_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Byte ranges of each slice that repeated windows cover; whole buckets make up a block."""

    def block(rows: list) -> pd.DataFrame:
        sizes = np.array([len(r.slice) for r in rows])
        ends = np.cumsum(sizes)
        windows = sizes - LENGTH + 1
        of = np.repeat(np.arange(len(rows)), windows)
        starts = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
        found = repeated_windows(np.frombuffer(b"".join(r.slice for r in rows), dtype=np.uint8), starts + (ends - sizes)[of])
        of, starts = of[found], starts[found]
        new = np.append(True, (of[1:] != of[:-1]) | (starts[1:] != starts[:-1] + 1))[:len(of)]
        last = np.append(new[1:], True)[:len(of)]
        return pd.DataFrame({"anchor": [rows[i].anchor for i in of[new]], "hash": [rows[i].hash for i in of[new]],
                             "start": starts[new], "stop": starts[last] + LENGTH})

    kept, size = [], 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            if size > BLOCK_BYTES and row.anchor != kept[-1].anchor:
                yield block(kept)
                kept, size = [], 0
            kept.append(row)
            size += len(row.slice)
    if kept:
        yield block(kept)
    del kept
    release_memory()


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _few(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, few at a time, as one row can turn into very many."""
    for batch in batches:
        for n in range(0, len(batch), DOCS_AT_ONCE):
            yield batch.iloc[n:n + DOCS_AT_ONCE]
        release_memory()


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _few(batches):
        found = [anchor_runs(_bytes(text)) for text in batch["text"]]
        anchor, first, last = (np.concatenate(x) for x in zip(*found))
        yield pd.DataFrame({"anchor": anchor, "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found]),
                            "first": first, "last": last})


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _few(batches):
        columns = {c: np.concatenate(batch[c].to_list()) for c in ("anchor", "first")}
        slices = [data[i:j + LENGTH] for text, first, last in zip(batch["text"], batch["first"], batch["last"])
                  for data in [text.encode("utf-8", "surrogatepass")] for i, j in zip(first.tolist(), last.tolist())]
        yield pd.DataFrame({**columns, "doc_id": np.repeat(batch["doc_id"].to_numpy(), batch["first"].map(len)), "slice": slices})


def _cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """What is left of texts without the bytes between ``starts`` and ``stops``, or without any if they are copies."""
    columns = ["text", "copied", "starts", "stops"]
    for batch in _few(pd.concat(series, axis=1, keys=columns) for series in batches):
        rows = []
        for text, copied, starts, stops in zip(*(batch[c] for c in columns)):
            data = _bytes(text)
            edge = np.zeros(len(data) + 1, dtype=np.int64)
            if copied:
                edge[[0, -1]] = 1, -1
            elif starts is not None:
                np.add.at(edge, starts, 1)
                np.add.at(edge, stops, -1)
            gone = np.cumsum(edge[:-1]) > 0
            kept = data[~gone].tobytes()
            spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0
            rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of a 200-byte string that also starts elsewhere in the corpus.

    ``docs`` holds unique ``doc_id`` and ``text``, read as UTF-8.  Null text is empty.  Strings do not cross documents, and all are judged on
    the input.  Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs removed), ``kept_sha256`` of the remaining bytes and ``kept_text``, in which parts of
    characters cut in two are dropped.
    """
    return with_repeats_removed(docs.select("doc_id", "text"), "found").select("doc_id", "found.*")


def with_repeats_removed(docs: DataFrame, name: str) -> DataFrame:
    """All columns of ``docs`` and what :func:`remove_repeats` tells about each text, as a struct in a new column ``name``."""
    spark, root = docs.sparkSession, run_folder(docs.sparkSession, "suffixes")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Copies of a whole text count once as a place where its strings start, and lose all bytes themselves.
    digests = stored(texts.filter(F.octet_length("text") >= LENGTH).select("doc_id", F.md5("text").alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")).filter("copies > 1")
    copies = stored(digests.join(groups, "digest").select("doc_id", (F.col("doc_id") != F.col("rep")).alias("other")), "copies")
    others = copies.filter("other").select("doc_id")

    runs = stored(texts.join(others, "doc_id", "left_anti").mapInPandas(_runs, "anchor bigint, doc_id bigint, first int, last int"), "runs")
    again = runs.groupBy("anchor").count().filter("count > 1").select("anchor")
    live = runs.join(again, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))
    live = live.select("doc_id", "runs.anchor", "runs.first", "runs.last")
    slices = stored(texts.join(live, "doc_id").mapInPandas(_slices, "anchor bigint, doc_id bigint, first int, slice binary")
                    .withColumn("hash", F.xxhash64("slice")), "slices")

    distinct = slices.groupBy("anchor", "hash").agg(F.count("*").alias("n"), F.first("slice").alias("slice"))
    sorted_ = distinct.select("anchor", "hash", "slice").repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        _sort_buckets, "anchor bigint, hash bigint, start int, stop int")
    places = slices.select("anchor", "hash", "doc_id", "first", F.length("slice").alias("size"))
    whole = places.join(places.groupBy("anchor", "hash").count().filter("count > 1").select("anchor", "hash"), ["anchor", "hash"])
    ranges = whole.select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("size")).alias("stop")).union(
        places.join(sorted_, ["anchor", "hash"]).select("doc_id", F.col("first") + F.col("start"), F.col("first") + F.col("stop")))
    of_doc = stored(ranges.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("ranges")), "ranges")
    marked = copies.select("doc_id", F.lit(True).alias("copied")).join(of_doc, "doc_id", "full").select("doc_id", F.struct("copied", "ranges").alias(name))
    found = docs.join(marked, "doc_id", "left")
    mark = F.col(name)
    cut = F.pandas_udf(_cut, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text string")
    return found.withColumn(name, cut(F.coalesce("text", F.lit("")), F.coalesce(mark["copied"], F.lit(False)), mark["ranges"]["start"], mark["ranges"]["stop"]))
