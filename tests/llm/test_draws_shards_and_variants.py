"""Importance resampling, sharding and spelling variants against direct versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellar.llm import resampling, sharding, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 0.5, 7, "x") for i, t in rows], "doc_id bigint, text string, score double, shard int, word string").repartition(3)


TEXTS = [(1, "The old mill\nstood by the river\nThe old mill"), (2, "the river, the old mill"), (3, None), (4, ""), (5, "\n\n ,. \n"), (6, "Été\nété 日本"), (7, "the"),
         (8, "long " * 3000 + "\n" + "end"), (9, "the old mill\nstood by the river"), (9, "the old mill\nstood by the river"), (None, "no id here\nat all")]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_count_of_all_runs(spark, longest):
    wanted, buckets, seed = ["the river by the mill", None, "old\nmill"], 50, 5

    def features(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return [zlib.crc32(" ".join(words[i:i + k]).encode()) % buckets for k in range(1, longest + 1) for i in range(len(words) - k + 1)], len(words)

    s, t = (Counter(b for x in texts for b in features(x)[0]) for texts in ([x for _, x in TEXTS], wanted))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows, able = [], []
    for i, text in TEXTS:
        found, words = features(text)
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
        if words >= 3:
            able.append(rows[-1])
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0] or 0))[:len(able) * 50 // 100], 1):
        row[4] = rank
    target = spark.createDataFrame([(x,) for x in wanted], "text string")
    got = resampling.resample(documents(spark, TEXTS), target, longest, buckets, percent=50, least_words=3, seed=seed)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(repr, map(list, got.collect()))) == sorted(map(repr, rows))


def test_resampling_of_empty_tables(spark):
    docs = documents(spark, TEXTS)
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0), least_words=1).filter("rank IS NOT NULL").count() == 0  # a tenth of 8 documents with words
    assert resampling.resample(docs, docs.limit(0), least_words=1, percent=100).filter("rank IS NOT NULL").count() == 8


def jump(key: int, shards: int) -> int:
    """The published algorithm."""
    bucket, after, key = -1, 0, key % 2 ** 64
    while after < shards:
        bucket, key = after, (key * 2862933555777941757 + 1) % 2 ** 64
        after = int((bucket + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return bucket


@pytest.mark.parametrize("shards", [1, 24, 1000])
def test_shards_are_those_of_the_published_algorithm(spark, shards):
    keys = [0, 1, -1, 2 ** 63 - 1, -2 ** 63, *(random.Random(3).getrandbits(64) - 2 ** 63 for _ in range(200))]
    got = spark.createDataFrame([(k,) for k in keys], "k bigint").select("k", sharding.jump_hash(F.col("k"), shards).alias("p")).select("k", "p.*")
    assert [tuple(r) for r in got.collect()] == [(k, jump(k, shards), jump(k, shards + 1)) for k in keys]


def test_written_shards_hold_every_row_once_in_gapless_slots(spark, tmp_path):
    rows = [*TEXTS, *[(i, f"text {i}") for i in range(100, 400)], *[(500, "again")] * 50]
    docs = documents(spark, rows)
    got = sharding.write_shards(docs, 7, str(tmp_path / "shards")).collect()
    assert Counter(tuple(r["document"]) for r in got) == Counter(tuple(r) for r in docs.collect())
    for shard in range(7):
        own = [r for r in got if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    assert all(r["shard"] == jump(r["document"]["doc_id"], 7) for r in got if r["document"]["doc_id"] is not None)
    assert all(r["grown_shard"] in (r["shard"], 7) for r in got)
    assert sharding.write_shards(docs.limit(0), 7).count() == 0
    with pytest.raises(ValueError):
        sharding.write_shards(docs, 0)


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_sorted_scan_finds_all_pairs():
    for seed in range(60):
        rng = random.Random(seed)
        words = sorted({"".join(rng.choices("abç", k=rng.randint(0, 6))) for _ in range(60)})
        want = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit_apart(words[i], words[j])]
        got = [*spelling.near_in_sorted(words)]
        assert [(i, j) for i, j, _ in got] == want
        assert all(words[i][:n] == words[j][:n] and words[i][n:n + 1] != words[j][n:n + 1] for i, j, n in got)


@pytest.mark.parametrize("longest_list", [5000, 3])
def test_near_words_equal_all_pairs(spark, monkeypatch, longest_list):
    monkeypatch.setattr(spelling, "LONGEST_LIST", longest_list)
    rng = random.Random(1)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(250)} | {"a" * 400, "a" * 399, "a" * 200 + "b" + "a" * 199}
    got = spelling.near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n bigint")).collect()
    assert Counter(map(tuple, got)) == Counter((a, b, len(b)) for a in words for b in words if one_edit_apart(a, b))


def test_variants_lead_to_the_last_form(spark):
    counts = {"receive": 2000, "recieve": 3, "receeve": 30, "receeva": 3, "separate": 5, "seperate": 5, "onlyonce": 1, "short": 99}
    rows = [(1, " ".join(w for w, n in counts.items() for _ in range(n)).replace("short", "Short,")), (2, None), (3, ""), (4, "ÉTÉ")]
    runs = spelling.letter_runs(documents(spark, rows))
    assert {r["run"] for r in runs.filter("doc_id = 4").collect()} == {"ÉtÉ"}  # only A to Z change
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(runs).collect()}
    assert got == {"receive": (None, "receive", 2000, 1, None), "recieve": ("receeve", "receive", 3, 1, 30), "receeve": ("receive", "receive", 30, 3, 2000),
                   "receeva": ("receeve", "receive", 3, 1, 30), "separate": (None, "separate", 5, 1, None), "seperate": (None, "seperate", 5, 1, None)}
    assert spelling.spelling_variants(runs.limit(0)).count() == 0
