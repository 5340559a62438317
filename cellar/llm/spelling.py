"""Group spelling variants: words one edit apart, led back to the form that is written most.

Two words one edit apart agree outside a short gap that holds the edit.  So every word is filed under what lies outside each of its gaps, and the
words filed together are compared by the rest.  They are scanned in sorted order with one row of the edit matrix per letter.  Neighbours in the list share their
first letters, so the rows of these are kept.  As only one edit is allowed, three cells of a row matter, and once all three exceed it, the scan
skips every word that begins with the same letters.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.session import run_folder

#: Letters of the Latin-1 range and the two signs among them.
LETTERS = "A-Za-zÀ-ÿ"
#: Words scanned as one list; longer lists are split by cutting words into more gaps.
LONGEST_LIST = 5000


def letter_runs(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """Maximal runs of at least ``least_length`` letters in ``docs(doc_id, text)``, A-Z in lower case: ``doc_id, run``, one row per occurrence."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{least_length},}})"), 1)
    return docs.select("doc_id", F.explode(runs).alias("run")).withColumn("run", F.translate("run", string.ascii_uppercase, string.ascii_lowercase))


def near_in_sorted(words: list[str]) -> Iterator[tuple[int, int, int]]:
    """Pairs of positions in a sorted list of distinct words that are exactly one edit apart, with the length of their shared beginning."""
    shared = [0] * (len(words) + 1)  # letters a word shares with the one before it
    for i in range(1, len(words)):
        a, b = words[i - 1], words[i]
        n = 0
        while n < len(a) and n < len(b) and a[n] == b[n]:
            n += 1
        shared[i] = n
    for q, query in enumerate(words):
        size, i, known = len(query), q + 1, 0
        rows = [(9, 0, 1 if size else 9)]  # after d letters: cost of matching them to the query's first d - 1, d and d + 1 letters
        common = size  # letters that the query shares with words[i]
        while i < len(words):
            common, known = min(common, shared[i]), min(known, shared[i])
            del rows[known + 1:]
            word = words[i]
            x, y, z = rows[known]
            while known < len(word) and (x <= 1 or y <= 1 or z <= 1):
                letter, known = word[known], known + 1
                x = 1 if known == 1 else min(x + (letter != query[known - 2]), y + 1) if known <= size + 1 else 9
                y = min(y + (letter != query[known - 1]), z + 1, x + 1) if known <= size else 9
                z = min(z + (letter != query[known]), y + 1) if known < size else 9
                rows.append((x, y, z))
            if x > 1 and y > 1 and z > 1:
                i += 1
                while i < len(words) and shared[i] >= known:
                    common = min(common, shared[i])
                    i += 1
                continue
            if abs(len(word) - size) <= 1 and (x, y, z)[size - len(word) + 1] == 1:
                yield q, i, common
            i += 1


def _file(words: DataFrame, gaps: int) -> DataFrame:
    """File ``words(word, n)`` under all but one of their gaps: ``head, tail, least, start, stop, middle, n``.

    ``least`` is the length of the shorter word of the pairs to be found, so a word is filed for its own length and for one less.  Gaps are counted on
    that length, from the left up to the gap and from the right behind it.
    """
    size = F.length("word")
    filed = words.select("word", "n", F.explode(F.array(size - 1, size)).alias("least")).filter("least > 0")
    pieces = F.least(F.lit(gaps), "least")
    filed = filed.withColumn("pieces", pieces).withColumn("gap", F.explode(F.sequence(F.lit(0), pieces - 1)))
    filed = filed.withColumn("start", F.expr("gap * least div pieces").cast("int")).withColumn("stop", F.expr("(gap + 1) * least div pieces").cast("int"))
    behind = F.col("least") - F.col("stop")
    return filed.select(F.substring("word", F.lit(1), F.col("start")).alias("head"), F.substring("word", size - behind + 1, behind).alias("tail"), "least", "start", "stop",
                        F.substring("word", F.col("start") + 1, size - behind - F.col("start")).alias("middle"), "n")


def _pairs(lists: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both directions of every pair; the gap that holds the first difference reports it, so each comes once."""
    for batch in lists:
        found = []
        for row in batch.itertuples(index=False):
            middles, counts, gap = [e["middle"] for e in row.entries], [e["n"] for e in row.entries], row.stop - row.start
            for i, j, common in near_in_sorted(middles):
                if min(len(middles[i]), len(middles[j])) == gap and (common < gap or row.stop == row.least):
                    a, b = (row.head + middles[k] + row.tail for k in (i, j))
                    found += [(a, b, counts[j]), (b, a, counts[i])]
        yield pd.DataFrame(found, columns=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Ordered pairs of distinct ``words(word, n)`` that differ by one inserted, deleted or replaced code point: ``word, near, near_n``.

    Words are filed under more gaps until every list is short or its gap is a single letter, when it can only hold words that differ in one letter.
    """
    gaps, keys = 2, ["least", "start", "stop", "head", "tail"]
    while not _file(words, gaps).filter("stop - start > 1").groupBy(keys).count().filter(F.col("count") > LONGEST_LIST).isEmpty():
        gaps *= 2
    lists = _file(words, gaps).groupBy(keys).agg(F.sort_array(F.collect_list(F.struct("middle", "n"))).alias("entries"))
    return lists.filter(F.size("entries") > 1).mapInPandas(_pairs, "word string, near string, near_n bigint")


def spelling_variants(runs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Lead rare words of ``runs(run string)``, one row per occurrence, to the common words they are one edit away from.

    Words are the distinct runs with at least ``least_length`` code points and ``least_count`` occurrences.  A word's ``form`` is the near word with the most
    occurrences (at equal numbers the first in code-point order), if it has ``times`` as many as the word itself, else null.  ``root`` is the last word on
    the way from form to form.  Columns: ``word, form, root``, and the occurrences ``n``, the number of near words ``n_near`` and the form's occurrences ``form_n``.
    Null runs are no words.
    """
    spark, root = runs.sparkSession, run_folder(runs.sparkSession, "spelling")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    counted = runs.filter(F.length("run") >= least_length).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n"))
    words = stored(counted.filter(F.col("n") >= least_count), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    fits = -F.col("best.n") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                                           F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.n")).alias("form_n")), "forms")
    # Each round doubles the steps taken towards the root.
    ways, rounds = stored(found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "ways0"), 0
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ways.join(onward, "root", "left_semi").isEmpty():
            break
        rounds += 1
        ways = stored(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"ways{rounds}")
    return found.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
