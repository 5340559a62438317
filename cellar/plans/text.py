"""Jobs over landed text files: word counts, sorting and delimited imports.

The landed files arrive as the ``text_lines`` table (``path, line_no,
value``); each job takes the lines of one folder.  Jobs that write files write
them to a fresh run folder under the checkpoint root and return what they
wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import cells as C
from cellar.operators import text as T
from cellar.session import run_folder
from cellar.sources import store
from cellar.sources import text as io
from cellar.sources.bulk import bulk_load
from cellar.sources.tables import read_table

NOW_MS = 1775001600000

log = logging.getLogger(__name__)


def _folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return T.under(read_table(spark, folder, "text_lines"), name)


def _write_counts(spark: SparkSession, counts: DataFrame, job: str) -> DataFrame:
    """Write ``word<TAB>count`` lines and return them parsed back."""
    target = run_folder(spark, job) + "/out"
    path = io.write_text(io.tab_lines(counts, "word", "count"), target)
    back = io.read_tab_lines(spark, path, "word", "count")
    return back.select("word", F.col("count").cast("long").alias("count"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-space word count of the wc/ folder, written as word-tab-count lines."""
    return _write_counts(spark, T.word_count(_folder(spark, folder, "wc/")), "word_count")


# Token counts of the wc/ folder under the comma-space rule: the split keeps
# middle empties, drops trailing empties, an empty line is one empty token.
WORD_COUNT_SQL = """
WITH l AS (SELECT value FROM text_lines WHERE starts_with(path, 'wc/')),
s AS (SELECT CASE WHEN value = '' THEN '' ELSE regexp_replace(value, '(, )+$', '') END AS v,
             value = '' AS empty FROM l),
t AS (SELECT unnest(string_split(v, ', ')) AS word FROM s WHERE empty OR v <> '')
SELECT word, count(*)::BIGINT AS count FROM t GROUP BY word
"""


def word_count_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """White-space word count of the wc/ folder, written as word-tab-count lines."""
    counts = T.count_words(T.whitespace_tokens(_folder(spark, folder, "wc/")))
    return _write_counts(spark, counts, "word_count_whitespace")


WORD_COUNT_WHITESPACE_SQL = """
WITH t AS (SELECT unnest(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+')) AS word
           FROM text_lines WHERE starts_with(path, 'wc/'))
SELECT word, count(*)::BIGINT AS count FROM t WHERE word <> '' GROUP BY word
"""


def word_count_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts written as two word-sorted outputs: words of at most 5 bytes, and longer."""
    counts = T.word_count(_folder(spark, folder, "wc/")).withColumn("part", T.length_part())
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (counts.repartitionByRange(n, "part", "word").sortWithinPartitions("part", "word"))
    target = run_folder(spark, "word_count_partitioned") + "/out"
    path = io.write_text(io.tab_lines(laid_out, "word", "count"), target, partition_by=["part"])
    back = io.read_tab_lines(spark, path, "word", "count")
    return back.select(F.col("part").cast("int").alias("part"), "word",
                       F.col("count").cast("long").alias("count")).orderBy("part", "word")


WORD_COUNT_PARTITIONED_SQL = """
WITH c AS (""" + WORD_COUNT_SQL + """)
SELECT CASE WHEN octet_length(encode(word)) <= 5 THEN 0 ELSE 1 END AS part, word, count FROM c
"""


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file partial counts of the wc/ folder summed into totals."""
    return T.merge_counts(T.partial_counts(_folder(spark, folder, "wc/")))


MERGE_COUNTS_SQL = WORD_COUNT_SQL


def word_count_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Lines read, tokens emitted and distinct words of the wc/ word count, from its one pass."""
    counts, read_obs, token_obs, out_obs = T.counted_with_counters(_folder(spark, folder, "wc/"))
    target = run_folder(spark, "word_count_counters") + "/out"
    io.write_text(io.tab_lines(counts, "word", "count"), target)
    values = [("lines_read", int(read_obs.get["lines_read"])),
              ("tokens", int(token_obs.get["tokens"])),
              ("distinct_words", int(out_obs.get["distinct_words"]))]
    return spark.createDataFrame(values, "counter string, value bigint")


WORD_COUNT_COUNTERS_SQL = """
WITH l AS (SELECT value FROM text_lines WHERE starts_with(path, 'wc/')),
s AS (SELECT CASE WHEN value = '' THEN '' ELSE regexp_replace(value, '(, )+$', '') END AS v,
             value = '' AS empty FROM l),
t AS (SELECT unnest(string_split(v, ', ')) AS word FROM s WHERE empty OR v <> '')
SELECT 'lines_read' AS counter, (SELECT count(*) FROM l)::BIGINT AS value
UNION ALL SELECT 'tokens', (SELECT count(*) FROM t)::BIGINT
UNION ALL SELECT 'distinct_words', (SELECT count(DISTINCT word) FROM t)::BIGINT
"""


def sort_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Word-number lines of the sort/ folder, distinct, sorted by word then number."""
    pairs, rejects = T.parse_word_numbers(_folder(spark, folder, "sort/"))
    run = run_folder(spark, "sort_distinct")
    store.write_version(rejects, run + "/rejects", replace=True)
    ordered = T.sort_distinct(pairs)
    lines = ordered.select(F.concat_ws(", ", "word", F.col("num").cast("string")).alias("value"))
    path = io.write_text(lines, run + "/out")
    back = io.read_text(spark, path)
    cut = F.length("value") - F.locate(" ,", F.reverse(F.col("value")))
    return (back.select(F.substring("value", F.lit(1), cut - 1).alias("word"),
                        F.substring("value", cut + 2, F.lit(64)).cast("int").alias("num"))
            .orderBy("word", "num"))


SORT_DISTINCT_SQL = """
WITH l AS (SELECT value FROM text_lines WHERE starts_with(path, 'sort/')),
s AS (SELECT CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '(, )+$', '') = '' THEN []
                  ELSE string_split(regexp_replace(value, '(, )+$', ''), ', ') END AS t FROM l)
SELECT DISTINCT t[1] AS word, TRY_CAST(t[2] AS INTEGER) AS num FROM s
WHERE len(t) >= 2 AND regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL
"""

# ------------------------------------------------------------------ delimited import

STUDENT_SPEC = "HBASE_ROW_KEY,cf:name,cf:gender,cf:phone,cf:mail"
ROW_KEY_SPEC = "HBASE_ROW_KEY"


def parse_column_spec(spec: str) -> tuple[int, list[tuple[int, str, str]]]:
    """Position of the row key and ``(position, family, qualifier)`` of each other column."""
    parts = spec.split(",")
    key = parts.index(ROW_KEY_SPEC)
    columns = []
    for i, part in enumerate(parts):
        if i == key:
            continue
        family, _, qualifier = part.partition(":")
        columns.append((i, family, qualifier))
    return key, columns


def delimited_cells(lines: DataFrame, spec: str, sep: str, namespace: str, table: str,
                    ts: int) -> tuple[DataFrame, DataFrame]:
    """Put cells from delimited lines by a column spec; returns ``(cells, bad_lines)``.

    Of good lines sharing a row key the one with the greatest (path, line_no)
    gives every column; the pick is a partial aggregation, so a hot key is
    reduced map-side.
    """
    key_at, columns = parse_column_spec(spec)
    good, bad = T.split_fields(lines, sep, len(spec.split(",")))
    latest = (good.groupBy(F.get(F.col("fields"), key_at).alias("key"))
              .agg(F.max(F.struct("path", "line_no", "fields")).alias("w")))
    entries = F.array(*[F.struct(F.lit(fam).alias("family"), F.lit(qual.encode("utf-8")).alias("qualifier"),
                                 F.get(F.col("w.fields"), i).alias("text")) for i, fam, qual in columns])
    cells = latest.select(F.encode("key", "UTF-8").alias("row"), F.inline(entries)).select(
        F.lit(namespace).alias("namespace"), F.lit(table).alias("table_name"), "row", "family", "qualifier",
        F.lit(int(ts)).cast("long").alias("ts"), F.lit("Put").alias("type"),
        F.encode("text", "UTF-8").alias("value"))
    return cells, bad


def import_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Student files of the import/ folder turned into school:student cells and bulk loaded."""
    cells, bad = delimited_cells(_folder(spark, folder, "import/"), STUDENT_SPEC, ",", "school", "student", NOW_MS)
    run = run_folder(spark, "import_delimited")
    bad_path = store.write_version(bad, run + "/bad_lines", replace=True)
    log.info("import_delimited: %d bad lines skipped", spark.read.parquet(bad_path).count())
    target = run + "/school/student"
    bulk_load(cells.withColumn("seq", F.lit(0).cast("long")).withColumn("pos", F.lit(0)), target, [],
              replace=False)
    return store.read_latest(spark, target).select(*C.CELL_COLUMNS[:8])


IMPORT_DELIMITED_SQL = """
WITH l AS (SELECT path, line_no, string_split(value, ',') AS f FROM text_lines WHERE starts_with(path, 'import/')),
g AS (SELECT * FROM l WHERE len(f) = 5 AND f[1] <> ''),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY path DESC, line_no DESC) AS rn
                     FROM g) WHERE rn = 1)
SELECT 'school' AS namespace, 'student' AS table_name, encode(f[1]) AS row, 'cf' AS family,
       encode(q.name) AS qualifier, 1775001600000::BIGINT AS ts, 'Put' AS type, encode(f[q.i]) AS value
FROM w, (VALUES ('name', 2), ('gender', 3), ('phone', 4), ('mail', 5)) q(name, i)
"""
