"""Groups of near-duplicate vectors: an exact range join in a metric space.

On unit vectors, cosine >= c means distance <= r = sqrt(2 - 2c).  Pivots of the same label cut its vectors into cells of
nearest pivot.  If x lies in cell p and y within r of it, the triangle inequality gives
d(y, p) <= d(y, home of y) + 2r, so y is copied to every cell that satisfies this and each cell joins
by itself.  Vectors travel in packed tiles, so a cell that holds most rows spreads over many tasks.

Copies cost more than comparisons, which are matrix products.  So the number of pivots follows the number of vectors, and a label that fits into
one cell has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.components import connected_components
from cellar.llm.topk import is_usable
from cellar.session import run_folder

#: Vectors to a pivot, on average; more where this would make over ``MOST_PIVOTS``, which every task holds.
CELL = 4096
MOST_PIVOTS = 4096
TILE = 512
#: Vectors copied to their cells and handed on together.
STEP = 512
#: Tiles of one cell are filled by this many tasks.
SPREAD = 8
_SLACK = 1e-6  # for rounding in distances; only widens what is copied


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _pivots(reps: DataFrame) -> dict[tuple[str, int], np.ndarray]:
    """Pivots by label and length of vector; a hash of the id chooses them, so large labels have more.  They decide on speed only."""
    share = 1 / max(CELL, 2 * reps.count() / MOST_PIVOTS)
    drawn = reps.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("label", "vector").limit(MOST_PIVOTS)
    found: dict[tuple[str, int], list] = {}
    for label, vector in drawn.collect():
        found.setdefault((label, len(vector)), []).append(vector)
    return {key: _unit(np.array(vectors)) for key, vectors in found.items() if len(vectors) > 1}


def _cells(reps: DataFrame, pivots: dict[tuple[str, int], np.ndarray], radius: float) -> DataFrame:
    """One row per vector and cell it belongs to or is copied to."""

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, width), rows in batch.groupby(["label", batch["vector"].map(len)], sort=False):
                near = pivots.get((label, width))
                if near is None:
                    yield rows.assign(cell=0, home=True)
                    continue
                for n in range(0, len(rows), STEP):
                    some = rows.iloc[n:n + STEP]
                    distance = np.sqrt(np.maximum(2 - 2 * _unit(np.stack(some["vector"].to_list())) @ near.T, 0))
                    home, copied = distance.argmin(axis=1), distance <= distance.min(axis=1)[:, None] + 2 * radius + _SLACK
                    for cell in np.flatnonzero(copied.any(axis=0)):
                        yield some[copied[:, cell]].assign(cell=np.int32(cell), home=home[copied[:, cell]] == cell)

    return reps.mapInPandas(cells, "label string, id bigint, copies bigint, vector array<double>, cell int, home boolean")


def _tiles(members: DataFrame) -> DataFrame:
    """Pack the vectors of each cell into tiles, vectors at home apart from copied ones."""
    keys = ["label", "width", "cell", "home"]

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, width, cell, home), rows in batch.groupby(keys, sort=False):
                for n in range(0, len(rows), TILE):
                    part = rows.iloc[n:n + TILE]
                    yield pd.DataFrame({"label": [label], "width": width, "cell": cell, "home": home,
                                        "ids": [part["id"].to_numpy(np.int64).tobytes()], "copies": [part["copies"].to_numpy(np.int64).tobytes()],
                                        "vectors": [np.stack(part["vector"].to_list()).astype(np.float64).tobytes()]})

    spread = members.withColumn("width", F.size("vector")).repartition(*keys, F.pmod(F.xxhash64("id"), F.lit(SPREAD)))
    return spread.sortWithinPartitions(*keys).mapInPandas(
        tiles, "label string, width int, cell int, home boolean, ids binary, copies binary, vectors binary")


def _join_tiles(least: float):
    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links of each vector at home, as a count and as one edge to the smallest id of its group in the two tiles."""
        for batch in batches:
            for row in batch.itertuples():
                a, b, copies = (np.frombuffer(x, dtype=np.int64) for x in (row.ids, row.b_ids, row.b_copies))
                va, vb = (np.frombuffer(x, dtype=np.float64).reshape(-1, row.width) for x in (row.vectors, row.b_vectors))
                norms = np.sqrt((va * va).sum(axis=1))[:, None] * np.sqrt((vb * vb).sum(axis=1))
                linked = (va @ vb.T / norms >= least) & (a[:, None] != b)
                i, j = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                if not len(i):
                    continue
                linked, a, b = linked[np.ix_(i, j)], a[i], b[j]
                low_a, low_b, before = a, b, None
                while before is None or (before != low_a).any():
                    before = low_a
                    low_b = np.minimum(low_b, np.where(linked, low_a[:, None], np.iinfo(np.int64).max).min(axis=0))
                    low_a = np.minimum(low_a, np.where(linked, low_b, np.iinfo(np.int64).max).min(axis=1))
                yield pd.DataFrame({"id": np.concatenate([a, b]), "to": np.concatenate([low_a, low_b]),
                                    "n_links": np.concatenate([linked @ copies[j], np.zeros(len(b), np.int64)])})
    return joined


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label with cosine >= ``least_cosine``: ``id, n_links, component_id, kept``.

    ``vectors`` holds ``id bigint, label, vector array<float or double>`` with unique ids.  There is one row per input row.
    Vectors with a null label, null or empty vectors, vectors of zeros and those with null or non-finite components link with nothing;
    nor do vectors of different lengths.  Equal vectors are compared once, as one vector with a number of copies.
    """
    spark, root = vectors.sparkSession, run_folder(vectors.sparkSession, "vectors")
    every = vectors.select("id", F.col("label").cast("string").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    usable = every.filter(F.col("label").isNotNull() & is_usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    groups = usable.groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    groups.write.parquet(f"{root}/groups")
    groups = spark.read.parquet(f"{root}/groups")
    reps = groups.select("label", F.col("rep").alias("id"), "copies", "vector")
    members = _cells(reps, _pivots(reps), float(np.sqrt(2 - 2 * least_cosine)))
    _tiles(members).write.parquet(f"{root}/tiles")
    tiles = spark.read.parquet(f"{root}/tiles")
    others = tiles.select("label", "width", "cell", *[F.col(c).alias(f"b_{c}") for c in ("ids", "copies", "vectors")])
    tiles.filter("home").drop("copies").join(others, ["label", "width", "cell"]).mapInPandas(
        _join_tiles(least_cosine), "id bigint, to bigint, n_links bigint").write.parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy(F.col("id").alias("rep")).agg(F.sum("n_links").alias("linked"))
    groups = (groups.join(counts, "rep", "left").join(components.withColumnRenamed("node", "rep"), "rep", "left")
              .select("label", "vector", "copies", F.coalesce("linked", F.lit(0)).alias("linked"), F.coalesce("component", "rep").alias("component")))
    return (every.join(groups, ["label", "vector"], "left")
            .select("id", F.coalesce(F.col("linked") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))
