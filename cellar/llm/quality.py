"""Quality classification by co-training two views of a document.

One classifier reads the text's content: its words and pairs of words, shares of characters, and how often words and lines repeat.
The other reads metadata: source, language and layout.  Both start from the labelled documents.  In each
round, each gives the other the unlabelled documents it is surest of, as pseudo-labels.  In the end both are calibrated
on labelled documents that neither was fitted on, and their joint odds score every document.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.session import run_folder

#: At most this many labelled documents are used for fitting and calibration.
LABELLED = 10_000
ROUNDS, PSEUDO_LABELS = 3, 200
#: Only documents to which a view gives at least this chance become pseudo-labels.
SURE = 0.9
_WORDS = 128  # buckets for words and pairs of words
_SYMBOLS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
_NAMES = 32  # buckets for names of sources and of languages
_SCHEMA = "doc_id bigint, content array<float>, metadata array<float>"


def content_view(text: str) -> list[float]:
    """Hashed words and pairs of words, shares of symbols, digits, capitals and white space, word length, and shares of distinct words and lines."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    counts, size = np.bincount(data, minlength=256), max(len(data), 1)
    words, lines = text.split(), text.splitlines()
    shares = [counts[_SYMBOLS], [counts[48:58].sum(), counts[65:91].sum(), counts[97:123].sum(), counts[[9, 10, 13, 32]].sum(), counts[128:].sum()]]
    grams = Counter(words) + Counter(zip(words, words[1:]))
    hashed = np.bincount([zlib.crc32("\n".join(g).encode("utf-8", "replace") if isinstance(g, tuple) else g.encode("utf-8", "replace")) % _WORDS for g in grams],
                         weights=[*grams.values()], minlength=_WORDS) if grams else np.zeros(_WORDS)
    return [*np.sqrt(np.concatenate([hashed / max(2 * len(words), 1), *(np.asarray(x) / size for x in shares)])).tolist(), min(size / max(len(words), 1), 50) / 10,
            len(set(words)) / max(len(words), 1), len(set(lines)) / max(len(lines), 1), float(not words)]


def metadata_view(source: str | None, lang: str | None, text: str) -> list[float]:
    """Source and language by name, size and number of lines."""
    names = [0.0] * (2 * _NAMES)
    names[zlib.crc32((source or "").encode()) % _NAMES] = 1.0
    names[_NAMES + zlib.crc32((lang or "").encode()) % _NAMES] = 1.0
    lines = text.count("\n") + 1
    return [*names, np.log1p(len(text)) / 10, np.log1p(lines) / 10, np.log1p(len(text) / lines) / 10]


def views(docs: DataFrame) -> DataFrame:
    """Both views of ``docs(doc_id, text, source, lang)``; null text is empty."""

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "content": [content_view(t) for t in batch["text"]],
                                "metadata": [metadata_view(*x) for x in zip(batch["source"], batch["lang"], batch["text"])]})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("source").cast("string").alias("source"),
                       F.col("lang").cast("string").alias("lang")).mapInPandas(features, _SCHEMA)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def _odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def score_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, rounds: int = ROUNDS) -> DataFrame:
    """Score every document: ``doc_id, content_score, metadata_score, score, kept`` (score of 0.5 or more).

    ``docs`` holds unique ``doc_id`` with ``text, source, lang``; ``labels`` holds ``doc_id, quality`` (0 or 1; null labels are ignored, and of repeated
    ones the lowest counts).  Without labels of both kinds there is nothing to learn: all scores are 0.5 and all documents are kept.
    """
    spark, root = docs.sparkSession, run_folder(docs.sparkSession, "quality")
    views(docs).withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{root}/views")
    seen = spark.read.parquet(f"{root}/views")
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # Only ids and odds are shuffled. The views are long, so just those of the chosen documents are fetched, by their place.
    drawn = (seen.select("doc_id", "place").join(known, "doc_id").select("place", "quality", F.xxhash64("doc_id").alias("draw"), "doc_id")
             .orderBy("draw", "doc_id").limit(labelled).drop("doc_id"))
    sample = seen.join(F.broadcast(drawn), "place").toPandas().sort_values(["draw", "doc_id", "place"], ignore_index=True)
    y = sample["quality"].to_numpy(np.float64)
    if len(set(y)) < 2:
        half = F.lit(0.5)
        return seen.select("doc_id", half.alias("content_score"), half.alias("metadata_score"), half.alias("score"), F.lit(True).alias("kept"))
    x = [np.stack(sample[v].to_list()).astype(np.float64) for v in ("content", "metadata")]
    held = np.arange(len(y)) % 4 == 0 if min(np.bincount(y[::4].astype(int), minlength=2)) else np.ones(len(y), bool)
    fitted = ~held if not held.all() and len(set(y[~held])) == 2 else np.ones(len(y), bool)
    data = [[x[v][fitted], y[fitted]] for v in (0, 1)]
    models = [fit_logistic(*d) for d in data]
    used: list[int] = []
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(models)

        def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """Each view's odds of the documents that it is sure of."""
            for batch in batches:
                if len(batch):
                    for v, name in enumerate(("content", "metadata")):
                        odds = _odds(np.stack(batch[name].to_list()), shared.value[v])
                        sure = np.abs(odds) >= np.log(SURE / (1 - SURE))
                        yield pd.DataFrame({"doc_id": batch["doc_id"], "place": batch["place"], "view": v, "kind": (odds > 0).astype(int), "odds": np.abs(odds)})[sure]

        rank = F.row_number().over(Window.partitionBy("view", "kind").orderBy(F.desc("odds"), "doc_id", "place"))
        fresh = seen.filter(~F.col("doc_id").isin(used)) if used else seen
        surest = (fresh.mapInPandas(judged, "doc_id bigint, place bigint, view int, kind int, odds double").join(known.select("doc_id"), "doc_id", "left_anti")
                  .withColumn("rank", rank).filter(F.col("rank") <= PSEUDO_LABELS).select("place", "view", "kind", "rank"))
        best = seen.join(F.broadcast(surest), "place").toPandas().sort_values(["view", "kind", "rank"], ignore_index=True)
        if not len(best):
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            taught = best[best["view"] == teacher]
            if len(taught):
                data[pupil][0] = np.vstack([data[pupil][0], np.stack(taught[("content", "metadata")[pupil]].to_list())])
                data[pupil][1] = np.append(data[pupil][1], taught["kind"])
        used += best["doc_id"].unique().tolist()
        models = [fit_logistic(*d) for d in data]
    scales = [fit_logistic(_odds(x[v][held], models[v])[:, None], y[held], penalty=1e-2) for v in (0, 1)]
    shared = spark.sparkContext.broadcast((models, scales))

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                models, scales = shared.value
                odds = [_odds(_odds(np.stack(batch[name].to_list()), models[v])[:, None], scales[v]) for v, name in enumerate(("content", "metadata"))]
                # A view that tells little has odds near the base rate; both together count it once.
                base = np.log(y.mean() / (1 - y.mean()))
                chance = [1 / (1 + np.exp(-o)) for o in (*odds, sum(odds) - base)]
                yield pd.DataFrame({"doc_id": batch["doc_id"], "content_score": chance[0], "metadata_score": chance[1], "score": chance[2]})

    return seen.mapInPandas(scores, "doc_id bigint, content_score double, metadata_score double, score double").withColumn("kept", F.col("score") >= 0.5)
