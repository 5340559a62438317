"""Exact top-k search by inner product, a block of documents at a time.

Documents lie in ranges of blocks.  A block keeps a forward index (its documents' term weights) and
each term's largest and smallest weight, which bound every score in it.  A query visits a range's
blocks from the highest bound down and stops when the bound falls below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.session import run_folder

BLOCK, BLOCKS_IN_RANGE, QUERIES_IN_BATCH = 512, 16, 512
_EXACT = 2.0 ** 53


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def pack(df: DataFrame, rows: int) -> DataFrame:
    """Pack ``id, weights array<bigint>`` into rows of at most ``rows`` vectors: ``ids, n, width, weights``."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []

        def out(part: pd.DataFrame) -> pd.DataFrame:
            width = max(map(len, part["weights"]))
            matrix = np.zeros((len(part), width), dtype=np.int64)
            for row, weights in zip(matrix, part["weights"]):
                row[: len(weights)] = weights
            return pd.DataFrame({"ids": [part["id"].to_numpy(np.int64).tobytes()], "n": len(part), "width": width, "weights": [matrix.tobytes()]})

        for batch in batches:
            kept.append(batch)
            if sum(map(len, kept)) >= rows:
                whole = pd.concat(kept)
                full = len(whole) // rows * rows
                yield from (out(whole.iloc[i:i + rows]) for i in range(0, full, rows))
                kept = [whole.iloc[full:]]
        if sum(map(len, kept)):
            yield out(pd.concat(kept))

    return df.mapInPandas(packed, "ids binary, n int, width int, weights binary")


def _matrix(weights: bytes, n: int, width: int) -> np.ndarray:
    return np.frombuffer(weights, dtype=np.int64).reshape(n, width)


def _best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores, rows))
    rows, scores, ids = rows[order], scores[order], ids[order]
    first = np.searchsorted(rows, rows)
    keep = np.arange(len(rows)) - first < k
    return rows[keep], scores[keep], ids[keep]


def search_range(queries: np.ndarray, query_ids: np.ndarray, docs: np.ndarray, doc_ids: np.ndarray, k: int) -> tuple:
    """Top k of one range of documents for a batch of queries: rows, scores and ids."""
    width = min(queries.shape[1], docs.shape[1])  # terms that only one side has add nothing
    queries, docs = queries[:, :width], docs[:, :width]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(docs).max(initial=0)) * width
    if largest < _EXACT:  # then floating point is exact, and fast
        queries, docs = queries.astype(np.float64), docs.astype(np.float64)
    blocks = [slice(i, i + BLOCK) for i in range(0, len(docs), BLOCK)]
    highest, lowest = (np.stack([f(docs[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    kth = np.full(len(queries), -np.inf if docs.dtype == np.float64 else np.iinfo(np.int64).min, dtype=docs.dtype)
    found = (np.empty(0, np.int64), np.empty(0, docs.dtype), np.empty(0, np.int64))
    for step in range(len(blocks)):
        at = order[:, step]
        open_ = bounds[np.arange(len(queries)), at] >= kth
        if not open_.any():
            break
        new = [found]
        for b in np.unique(at[open_]).tolist():
            rows = np.flatnonzero(open_ & (at == b))
            scores, ids = queries[rows] @ docs[blocks[b]].T, doc_ids[blocks[b]]
            most = min(k + 1, scores.shape[1])  # one more, as a query may meet itself
            least = np.maximum(np.partition(scores, -most, axis=1)[:, -most], kth[rows])
            r, c = np.nonzero(scores >= least[:, None])
            other = ids[c] != query_ids[rows[r]]
            r, c = r[other], c[other]
            new.append(_best(rows[r], scores[r, c], ids[c], k))
        found = _best(*(np.concatenate(x) for x in zip(*new)), k)
        counts = np.bincount(found[0], minlength=len(queries))
        full = np.flatnonzero(counts == k)
        kth[full] = found[1][np.cumsum(counts)[full] - 1]
    return found


def top_k(docs: DataFrame, queries: DataFrame, k: int, near: list[str] | None = None) -> DataFrame:
    """The k documents with the highest inner product for each query: ``query_id, rank, id, score``.

    Both tables hold ``id bigint, weights array<bigint>``; ids are unique within a table, and a query does not find the document with its own
    id.  Ties go to the smaller id, and a query with fewer than k other documents gets them all.  Vectors that are null, empty or hold
    nulls take no part.  ``near`` names columns of ``docs`` along which similar documents lie, which tightens the bounds.
    """
    spark, root = docs.sparkSession, run_folder(docs.sparkSession, "topk")
    usable = F.col("weights").isNotNull() & (F.size("weights") > 0) & F.forall("weights", lambda x: x.isNotNull())
    ordered = docs.filter(usable).repartitionByRange(*(near or []), "id").sortWithinPartitions(*(near or []), "id")
    pack(ordered.select("id", "weights"), BLOCK * BLOCKS_IN_RANGE).write.parquet(f"{root}/ranges")
    pack(queries.filter(usable).select("id", "weights"), QUERIES_IN_BATCH).write.parquet(f"{root}/queries")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                asked = np.frombuffer(row.q_ids, dtype=np.int64)
                rows, scores, ids = search_range(_matrix(row.q_weights, row.q_n, row.q_width), asked,
                                                 _matrix(row.weights, row.n, row.width), np.frombuffer(row.ids, dtype=np.int64), k)
                yield pd.DataFrame({"query_id": asked[rows], "id": ids, "score": scores.astype(np.int64)})

    asked = spark.read.parquet(f"{root}/queries")
    asked = asked.select([F.col(c).alias(f"q_{c}") for c in asked.columns])
    # Each row holds hundreds of queries or thousands of documents: every query batch meets every range once.
    found = spark.read.parquet(f"{root}/ranges").crossJoin(asked).mapInPandas(search, "query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
