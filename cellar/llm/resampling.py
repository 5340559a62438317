"""Importance resampling: draw the documents that look most like a target text collection.

Texts are described by hashed word n-grams.  A bucket's gain is the log ratio of its share in the target to its share in the documents, a document's weight
is the sum over its n-grams, and adding Gumbel noise turns the highest scores into a draw in proportion to the weights.

Web text repeats lines more than whole documents, so texts are cut at line breaks.  Each distinct line is cut into words and hashed once.  Its counts are
multiplied by its occurrences, and its weight is given to all documents that hold it.  N-grams that cross a line break are counted apart.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.numbering import number_rows
from cellar.session import run_folder

#: Runs of ASCII digits, lower-case letters and everything beyond ASCII.
WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
#: A line that makes up at least one part in this many of all lines is joined by broadcast, so at most this many are.
COMMON_PARTS = 1000


def _words(line: Column) -> Column:
    return F.regexp_extract_all(F.translate(line, string.ascii_uppercase, string.ascii_lowercase), F.lit(WORD), 1)


def _bucket(feature: Column, buckets: int) -> Column:
    return (F.crc32(feature.cast("binary")) % buckets).cast("int")


def _runs(words: Column, longest: int, buckets: int, crossing: bool = False) -> Column:
    """Buckets of all runs of up to ``longest`` words; if ``crossing``, words are ``struct<word, line>`` and a run must touch two lines."""
    if longest == 1 and not crossing:
        return F.transform(words, lambda w: _bucket(w, buckets))

    def of_length(k: int) -> Column:
        def run(i: Column) -> Column:
            part = F.slice(words, i, k)
            if not crossing:
                return _bucket(F.array_join(part, " "), buckets)
            return F.when(part[0]["line"] != part[k - 1]["line"], _bucket(F.array_join(F.transform(part, lambda w: w["word"]), " "), buckets))
        return F.when(F.size(words) >= k, F.transform(F.sequence(F.lit(1), F.size(words) - k + 1), run)).otherwise(F.array().cast("array<int>"))

    return F.array_compact(F.flatten(F.array(*[of_length(k) for k in range(2 if crossing else 1, longest + 1)])))


def _crossing_runs(lines: Column, longest: int, buckets: int) -> Column:
    if longest == 1:
        return F.array().cast("array<int>")
    words = F.flatten(F.transform(lines, lambda line, i: F.transform(_words(line), lambda w: F.struct(w.alias("word"), i.alias("line")))))
    return F.transform(F.array(words), lambda w: _runs(w, longest, buckets, crossing=True))[0]  # cuts the words once, not once for every run


class _Counted:
    """The lines and n-gram counts of a collection ``texts(doc_id, text)``, stored in ``folder``.

    ``rows`` holds one row per text with the digests of its lines and the buckets of n-grams across lines, ``lines`` one row per distinct line with words.
    """

    def __init__(self, texts: DataFrame, longest: int, buckets: int, folder: str):
        spark, lines = texts.sparkSession, F.split(F.coalesce("text", F.lit("")), "\n")
        texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.transform(lines, lambda x: F.unhex(F.md5(x.cast("binary")))).alias("digests"),
                     _crossing_runs(lines, longest, buckets).alias("across")).write.parquet(f"{folder}/rows")
        self.rows = spark.read.parquet(f"{folder}/rows")
        distinct = texts.select(F.explode(lines).alias("line")).groupBy("line").agg(F.count("*").alias("copies"))
        found = distinct.select(F.unhex(F.md5(F.col("line").cast("binary"))).alias("digest"), "copies", _words(F.col("line")).alias("words"))
        features = F.transform(F.array("words"), lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), _runs(w, longest, buckets).alias("features")))[0]
        found.select("digest", "copies", features.alias("f")).select("digest", "copies", "f.n_words", "f.features").write.parquet(f"{folder}/lines")
        self.lines = spark.read.parquet(f"{folder}/lines").filter("n_words > 0")

    def by_bucket(self) -> dict[int, int]:
        """Number of n-grams in each bucket that has any."""
        inside = self.lines.select(F.explode("features").alias("bucket"), F.col("copies").alias("n"))
        across = self.rows.select(F.explode("across").alias("bucket"), F.lit(1).cast("bigint").alias("n"))
        return {r["bucket"]: r["n"] for r in inside.union(across).groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def _gains(spark: SparkSession, corpus: dict[int, int], target: dict[int, int], buckets: int) -> Column:
    """Array of every bucket's gain in thousandths."""
    s, t = sum(corpus.values()), sum(target.values())
    counts = spark.createDataFrame([(b, corpus.get(b, 0), target.get(b, 0)) for b in range(buckets)], "bucket int, s bigint, t bigint")
    ratio = (F.col("t") + 1).cast("double") * float(s + buckets) / ((F.col("s") + 1).cast("double") * float(t + buckets))
    gains = counts.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).orderBy("bucket").collect()
    return F.split(F.lit(",".join(str(r["gain"]) for r in gains)), ",").cast("array<bigint>")  # one literal instead of thousands


def resample(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 0) -> DataFrame:
    """Score ``docs(doc_id bigint, text)`` by likeness to the texts of ``target(text)`` and draw ``percent`` of those with ``least_words`` words or more.

    Returns ``doc_id, n_features, weight, score, rank`` for every row, all bigint; ``rank`` counts from 1 and is null for documents not drawn.
    Ties go to the smaller ``doc_id``.  A text that is null or has no word has no features and weight 0.  Repeated rows are documents of their own with equal
    scores.  Without an id the noise is that of an empty id.  An empty target has equal shares in all buckets.
    """
    spark, root = docs.sparkSession, run_folder(docs.sparkSession, "resampling")
    counted = _Counted(docs.select("doc_id", "text"), longest, buckets, f"{root}/documents")
    wanted = _Counted(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets, f"{root}/target")
    gains = _gains(spark, counted.by_bucket(), wanted.by_bucket(), buckets)

    def weight(features: Column) -> Column:
        return F.aggregate(features, F.lit(0).cast("bigint"), lambda total, bucket: total + F.get(gains, bucket))

    values = ["n_words", "n_features", "weight"]
    lines = counted.lines.select("digest", "copies", "n_words", F.size("features").cast("bigint").alias("n_features"),
                                 weight(F.col("features")).alias("weight"))
    lines.write.parquet(f"{root}/weights")
    lines = spark.read.parquet(f"{root}/weights")
    total = lines.agg(F.sum("copies")).first()[0] or 0
    common = F.broadcast(lines.filter(F.col("copies") * COMMON_PARTS >= total))
    held = counted.rows.select("row", "doc_id", F.explode("digests").alias("digest"))
    rare = held.join(common, "digest", "left_anti").join(lines.filter(F.col("copies") * COMMON_PARTS < total), "digest")
    own = counted.rows.select("row", "doc_id", F.lit(0).cast("bigint").alias("n_words"), F.size("across").cast("bigint").alias("n_features"),
                              weight(F.col("across")).alias("weight"))
    parts = [own, *[x.select("row", "doc_id", *values) for x in (held.join(common, "digest"), rare)]]
    weights = parts[0].union(parts[1]).union(parts[2]).groupBy("row", "doc_id").agg(*[F.sum(v).alias(v) for v in values])

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296.0
    scored = weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))
    scored.write.parquet(f"{root}/scores")
    scored = spark.read.parquet(f"{root}/scores")
    long_enough = F.col("n_words") >= least_words
    size = scored.filter(long_enough).count() * percent // 100
    ranked = number_rows(scored.filter(long_enough), "place", [F.desc("score"), F.col("doc_id"), F.col("row")], f"{root}/ranked")
    rank = F.when(F.col("place") < size, F.col("place") + 1)
    return (ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
            .union(scored.filter(~long_enough).select("doc_id", "n_features", "weight", "score", F.lit(None).cast("bigint"))))
