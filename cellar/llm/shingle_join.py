"""Near-duplicate texts: all pairs whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

Every set is ordered by a hash of its n-grams.  Two sets that overlap enough share a known number of
n-grams among the first third of each (the prefix), so only prefixes are indexed.

1. Texts with equal sets become one.  Texts with too few prefix n-grams that occur elsewhere drop out.
2. Texts with the same first or last n-gram are compared with one of them.  This joins most members of a large
   group of copies with few comparisons.
3. Texts whose n-grams mostly occur nowhere else drop out, however many share one passage.  The rest form blocks of
   alike texts with inverted lists.  A text goes once to each block that shares enough of its rarest n-grams.
4. T-occurrence search finds the links to a block's texts.  It merges the short inverted lists with a heap, looks
   candidates up in the long ones by binary search (DivideSkip), and keeps those with the required overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge
from itertools import groupby
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.components import connected_components
from cellar.session import run_folder

WORDS = 5
PERCENT = 80
#: N-grams in a block of inverted lists, and texts that one task compares with it.
BLOCK_GRAMS, ASKING = 1 << 16, 1 << 8
#: How much a step of the heap merge costs against a binary search; more leaves more lists to the merge.
MERGE_COST = 0.001
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)
_BYTES = np.random.default_rng(7).integers(0, 2 ** 64, 256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct n-grams of words; one for the whole text if it has fewer words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), dtype=np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1])) if len(data) else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, np.uint64)
    kept = np.flatnonzero(inside)
    first = np.searchsorted(kept, starts)
    place = (np.arange(len(kept)) - np.repeat(first, np.diff(np.append(first, len(kept))))).astype(np.uint64)
    word = _mixed(np.add.reduceat(_mixed(_BYTES[data[kept]] + place * _MIX[0]), first))
    size = min(words, len(word))
    whole = np.full(len(word) - size + 1, np.uint64(size))
    for n in range(size):
        whole = _mixed(whole * _MIX[0] + word[n:len(word) - size + 1 + n])
    return np.unique(whole)


def extra(size: int) -> int:
    """How many n-grams two linked sets must share within their prefixes, if ``size`` is the smaller one's."""
    return 1 + size // 10


def prefix_length(size: int) -> int:
    return min(size, size - -(-PERCENT * size // 100) + extra(size))


def divide_skip(lists: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that occur in at least ``least`` of the sorted lists, and in how many.

    The longest lists, fewer than ``least``, are left out of the heap merge and searched for each candidate instead.
    """
    lists = sorted((numbers for numbers in lists if len(numbers)), key=len, reverse=True)
    if len(lists) < least:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    n_long = min(least - 1, int(least / (MERGE_COST * log(len(lists[0]) + 1, 2) + 1)))
    merged = [(number, sum(1 for _ in same)) for number, same in groupby(merge(*(numbers.tolist() for numbers in lists[n_long:])))]
    found, counts = np.array([m for m in merged if m[1] >= least - n_long], dtype=np.int64).reshape(-1, 2).T
    for numbers in lists[:n_long] if len(found) else []:
        counts = counts + (numbers[np.minimum(np.searchsorted(numbers, found), len(numbers) - 1)] == found)
    return found[counts >= least], counts[counts >= least]


class _Block:
    """Inverted lists of some sets: for each n-gram, the places of the sets that hold it."""

    def __init__(self, rows: list):
        self.docs, self.components = (np.array([getattr(r, c) for r in rows], dtype=np.int64) for c in ("doc", "component"))
        self.sizes = np.array([len(r.grams) for r in rows])
        grams, places = np.concatenate([r.grams for r in rows]), np.repeat(np.arange(len(rows)), self.sizes)
        order = np.argsort(grams, kind="stable")
        self.grams, self.places = grams[order], places[order]

    def links(self, component: int, grams: np.ndarray) -> np.ndarray:
        """Linked sets of higher components, one of each."""
        from_, to = (np.searchsorted(self.grams, grams, side).tolist() for side in ("left", "right"))
        found, both = divide_skip([self.places[i:j] for i, j in zip(from_, to)], -(-PERCENT * len(grams) // 100))
        linked = found[(100 * both >= PERCENT * (len(grams) + self.sizes[found] - both)) & (self.components[found] > component)]
        return self.docs[linked[np.unique(self.components[linked], return_index=True)[1]]]


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between blocks and the texts that ask them; a block's own rows come before those."""
    place, rows, block = None, [], None
    for batch in batches:
        pairs: list[tuple[int, int]] = []
        for row in batch.itertuples(index=False):
            if (row.top, row.part, row.share) != place:
                place, rows, block = (row.top, row.part, row.share), [], None
            if not row.asks:
                rows.append(row)
            else:
                block = block or _Block(rows)
                pairs += [(row.doc, b) for b in block.links(row.component, row.grams).tolist()]
        yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    def linked(x: np.ndarray, y: np.ndarray) -> bool:
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= PERCENT * (len(x) + len(y) - both)
    return pd.Series([linked(x, y) for x, y in zip(a, b)], dtype=bool)


def similar_texts(docs: DataFrame) -> DataFrame:
    """Groups of linked texts: ``doc_id, n_shingles, component_id`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id that links lead to.  Null, empty and blank texts have no n-grams and link with nothing.
    Ids are unique.  The text is read once for all documents and once more for those that may have a partner.
    """
    spark, root = docs.sparkSession, run_folder(docs.sparkSession, "shingles")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            sums = [(int(np.add.reduce(s)), int(np.bitwise_xor.reduce(_mixed(s)))) if len(s) else (0, 0) for s in sets]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": [len(s) for s in sets], "key": [f"{x:x}.{y:x}" for x, y in sums],
                                "prefix": [s[:prefix_length(len(s))].view(np.int64) for s in sets]})

    docs = docs.select("doc_id", "text")
    found = stored(docs.mapInPandas(prefixes, "doc_id bigint, n bigint, key string, prefix array<bigint>"), "prefixes")
    equal = stored(found.filter("n > 0").groupBy("n", "key").agg(F.min("doc_id").alias("rep")), "equal")

    postings = (found.join(equal.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
                .select(F.col("doc_id").alias("doc"), "n", F.size("prefix").alias("size"), F.explode("prefix").alias("gram")).repartition("gram"))
    shared = postings.groupBy("gram").count().filter("count > 1").select("gram")
    shared = stored(postings.join(shared, "gram", "left_semi"), "shared")
    # A partner may be smaller by a fifth.
    least = F.floor(F.lit(1) + F.floor(F.ceil(F.col("n") * PERCENT / 100) / 10)).cast("int")
    likely = stored(shared.groupBy(F.col("doc").alias("doc_id"), "n", "size").count().filter(F.col("count") >= least)
                    .select("doc_id", (F.col("size") - F.col("count")).alias("own")), "likely")

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({"doc": batch["doc_id"], "first": [int(s[:1].view(np.int64)[0]) for s in sets],
                                "last": [int(s[-1:].view(np.int64)[0]) for s in sets], "grams": [s.view(np.int64) for s in sets]})

    sets = stored(docs.join(likely.select("doc_id"), "doc_id", "left_semi").mapInPandas(whole, "doc bigint, first bigint, last bigint, grams array<bigint>"), "sets")

    def links(pairs: DataFrame) -> DataFrame:
        grams = sets.select(F.col("doc").alias("a"), F.col("grams").alias("grams_a"))
        pairs = pairs.join(grams, "a").join(grams.toDF("b", "grams_b"), "b")
        return pairs.filter(F.pandas_udf(_linked, "boolean")("grams_a", "grams_b")).select("a", "b")

    # A text with few n-grams of its own is closest to what its copies have in common.
    ends = (sets.select("doc", F.explode(F.array("first", "last")).alias("gram"))
            .join(likely.withColumnRenamed("doc_id", "doc"), "doc"))
    heads = ends.groupBy("gram").agg(F.min(F.struct("own", "doc")).getField("doc").alias("b"))
    near = stored(links(ends.join(heads, "gram").select(F.col("doc").alias("a"), "b").filter("a != b").distinct()), "near")
    joined = connected_components(near).withColumnRenamed("node", "doc")

    # All n-grams of these texts: four fifths must occur in another one.  The rarest come first in a new prefix.
    grams = sets.select("doc", F.size("grams").alias("n"), F.explode("grams").alias("gram")).repartition("gram")
    common = grams.join(grams.groupBy("gram").agg(F.count("*").alias("length")).filter("length > 1"), "gram")
    rarest, whole_text = Window.partitionBy("doc").orderBy("length", "gram"), Window.partitionBy("doc")
    required = F.ceil(F.col("n") * PERCENT / 100)
    common = common.withColumn("found", F.count("*").over(whole_text)).withColumn("place", F.col("n") - F.col("found") + F.row_number().over(rarest))
    lists = stored(common.filter((F.col("found") >= required) & (F.col("place") <= F.col("n") - required + 1 + F.floor(F.col("n") / 10)))
                   .select("doc", "n", "gram"), "lists")
    lists = lists.join(joined, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    open_ = (lists.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("gram"))
    lists = stored(lists.join(open_, "gram"), "open")

    # Texts with the same most common n-gram lie in the same blocks.  A text asks the blocks that share enough of its prefix.
    tops = common.groupBy("doc").agg(F.max(F.struct("length", "gram")).getField("gram").alias("top"), F.first("n").alias("n"))
    tops = stored(tops.join(lists.select("doc", "component").distinct(), "doc"), "tops")
    parts = tops.groupBy("top").agg(F.ceil(F.sum("n") / BLOCK_GRAMS).alias("parts"))
    placed = stored(tops.join(parts, "top").select("doc", "component", "top", F.pmod(F.xxhash64("doc"), "parts").alias("part")), "placed")
    holds = lists.select("doc", "gram").join(placed, "doc").groupBy("gram", "top", "part").agg(F.max("component").alias("high"))
    asked = (lists.select("gram", F.col("doc"), "component", least.alias("least")).join(holds, "gram").filter("component < high")
             .groupBy("doc", "component", "least", "top", "part").count().filter("count >= least"))
    asked = stored(asked.select("doc", "component", "top", "part"), "asked")
    shares = asked.groupBy("top", "part").agg(F.ceil(F.count("*") / ASKING).alias("shares"))
    own = placed.join(shares, ["top", "part"]).withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)))
    asking = asked.join(shares, ["top", "part"]).withColumn("share", F.pmod(F.xxhash64("doc"), "shares"))
    columns = ["top", "part", "share", "asks", "doc", "component"]
    search = own.withColumn("asks", F.lit(False)).select(columns).union(asking.withColumn("asks", F.lit(True)).select(columns))
    rest = stored(search.join(sets.select("doc", "grams"), "doc").repartition("top", "part", "share")
                  .sortWithinPartitions("top", "part", "share", "asks").mapInPandas(_search, "a bigint, b bigint"), "rest")
    groups = connected_components(near.union(rest))
    group = equal.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select("n", "key", F.coalesce("component", "rep").alias("component"))
    return found.drop("prefix").join(group, ["n", "key"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
