"""Shards that hardly change when more are added: jump consistent hashing with DataFrame functions only.

A key draws a chain of ever higher shard numbers from a generator that it seeds.  With n shards it lies in the last number below n.  So no
table of ranges is kept, and an added shard takes its even share of the keys from all others while no key moves between those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.numbering import number_rows
from cellar.session import run_folder

#: The generator is key = key * MULTIPLIER + 1 modulo 2**64, as in the published algorithm.
MULTIPLIER = 2862933555777941757
#: Draws before the rare longer chains are told apart; on average a chain has about ln(shards) + 1.
USUAL_DRAWS = 40
# Spark's integers stop at overflow, so a 64-bit number is kept in parts of 22, 22 and 20 bits.
_LOW, _HIGH = (1 << 22) - 1, (1 << 20) - 1
_M0, _M1, _M2 = MULTIPLIER & _LOW, MULTIPLIER >> 22 & _LOW, MULTIPLIER >> 44


def _draw(state: Column) -> Column:
    """Go on to the next shard number of the chain."""
    k0, k1, k2 = state["k0"], state["k1"], state["k2"]
    p0 = k0 * _M0 + 1
    p1 = F.shiftright(p0, 22) + k0 * _M1 + k1 * _M0
    p2 = F.shiftright(p1, 22) + k0 * _M2 + k1 * _M1 + k2 * _M0
    n1, n2 = p1.bitwiseAND(_LOW), p2.bitwiseAND(_HIGH)
    high = F.shiftleft(n2, 11) + F.shiftright(n1, 11)  # the upper 31 bits
    after = ((state["after"] + 1) * (F.lit(2.0 ** 31) / (high + 1))).cast("bigint")
    return F.struct(p0.bitwiseAND(_LOW).alias("k0"), n1.alias("k1"), n2.alias("k2"), state["after"].alias("shard"), after.alias("after"))


def jump_hash(key: Column, shards: int) -> Column:
    """Shard of a ``bigint`` key among ``shards``, and among one more: ``struct<shard int, grown_shard int>``."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def chain(state: Column, draws: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(draws)), state, lambda s, _: F.when(s["after"] < shards, _draw(s)).otherwise(s))

    start = F.struct(key.bitwiseAND(_LOW).alias("k0"), F.shiftright(key, 22).bitwiseAND(_LOW).alias("k1"),
                     F.shiftright(key, 44).bitwiseAND(_HIGH).alias("k2"), F.lit(-1).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("after"))
    ends = F.array(chain(start, min(shards, USUAL_DRAWS)))
    if shards > USUAL_DRAWS:
        ends = F.transform(ends, lambda s: F.when(s["after"] < shards, chain(s, shards)).otherwise(s))
    return F.transform(ends, lambda s: F.struct(
        s["shard"].cast("int").alias("shard"), F.when(s["after"] == shards, shards).otherwise(s["shard"]).cast("int").alias("grown_shard")))[0]


def write_shards(docs: DataFrame, shards: int, folder: str | None = None) -> DataFrame:
    """Write ``docs(doc_id bigint, text)`` into one folder per shard and return them as read back.

    Columns: ``shard``; ``slot``, the row's place in its shard, from 0 without gaps; ``grown_shard``, where it would lie with one more shard; and
    ``document``, a struct of all columns of ``docs``, so their names clash with nothing.  Only ``doc_id`` and the number of shards decide on the shard, so
    repeated ids share one.  Rows without an id are placed by their text.  Slots follow a hash of the id, which mixes neighbours.
    A shard is written by many tasks if it is large.
    """
    key = F.coalesce("doc_id", F.xxhash64("text"))
    placed = docs.select(jump_hash(key, shards).alias("place"), F.xxhash64(key).alias("mixed"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    rows = placed.select("place.shard", "place.grown_shard", "mixed", "document", F.monotonically_increasing_id().alias("row"))
    numbered = number_rows(rows, "slot", [F.col("mixed"), F.col("row")], folder or run_folder(docs.sparkSession, "shards"), groups=("shard",))
    return numbered.select("shard", "slot", "grown_shard", "document")
