"""Jobs over the keyed product table: inserts, conditional updates and deletes, change batches.

Each job writes the new table as a new version of a table folder in its run
folder, logs the count it reports, and returns the new table read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import keyed as K
from cellar.session import run_folder
from cellar.sources import store
from cellar.sources.tables import read_table

log = logging.getLogger(__name__)


def _write_table(spark: SparkSession, job: str, table: DataFrame) -> DataFrame:
    path = store.write_version(table, run_folder(spark, job) + "/products", replace=True)
    return spark.read.parquet(path)


def _report(spark: SparkSession, job: str, name: str, value: int) -> None:
    log.info("%s: %s = %d", job, name, value)
    report = spark.createDataFrame([(name, int(value))], "counter string, value bigint")
    store.write_version(report.coalesce(1), run_folder(spark, job) + "/report", replace=True, fmt="json")


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_changes")


def insert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Products plus the inserted rows of the change batch, under key and not-null rules."""
    products = read_table(spark, folder, "products")
    inserts = (_changes(spark, folder).filter(F.col("action") == "INSERT")
               .select(F.col("after.id").alias("id"), F.col("after.name").alias("name"),
                       F.col("after.price").alias("price"), "seq"))
    new_table, accepted, rejects = K.insert_rows(products, inserts)
    job = "insert_rows"
    store.write_version(rejects.distinct(), run_folder(spark, job) + "/rejects", replace=True)
    out = _write_table(spark, job, new_table)
    _report(spark, job, "inserted", out.count() - products.count())
    return out


INSERT_ROWS_SQL = """
WITH c AS (SELECT DISTINCT after.id AS id, after.name AS name, after.price AS price, seq FROM product_changes
           WHERE action = 'INSERT'),
v AS (SELECT * FROM c WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL
        AND id NOT IN (SELECT id FROM products)),
a AS (SELECT id, arg_min(name, seq) AS name, arg_min(price, seq) AS price FROM v GROUP BY id)
SELECT id, name, price FROM products UNION ALL SELECT id, name, price FROM a
"""

UPDATE_THRESHOLD = 1.0


def update_where(spark: SparkSession, folder: str) -> DataFrame:
    """Products with price raised by 1 where it is below 1."""
    products = read_table(spark, folder, "products")
    out, obs = K.update_where(products, F.col("price") < UPDATE_THRESHOLD, {"price": F.col("price") + 1})
    job = "update_where"
    back = _write_table(spark, job, out)
    _report(spark, job, "updated", obs.get["updated"] or 0)
    return back


UPDATE_WHERE_SQL = """
SELECT id, name, CASE WHEN price < 1.0 THEN price + 1 ELSE price END AS price FROM products
"""


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """Products without those priced exactly 0."""
    products = read_table(spark, folder, "products")
    out, obs = K.delete_where(products, F.col("price") == 0.0)
    job = "delete_where"
    back = _write_table(spark, job, out)
    _report(spark, job, "deleted", obs.get["deleted"] or 0)
    return back


DELETE_WHERE_SQL = """
SELECT id, name, price FROM products WHERE NOT coalesce(price = 0.0, false)
"""


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Products after the change batch, the highest seq per id winning."""
    products = read_table(spark, folder, "products")
    new_table, rejects = K.apply_changes(products, _changes(spark, folder))
    job = "apply_changes"
    store.write_version(rejects, run_folder(spark, job) + "/rejects", replace=True)
    return _write_table(spark, job, new_table)


APPLY_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM product_changes),
v AS (SELECT coalesce(after.id, before.id) AS k, * FROM c
      WHERE action IN ('INSERT', 'INSERTONDUP', 'UPDATE', 'DELETE') AND coalesce(after.id, before.id) IS NOT NULL
        AND (action = 'DELETE' OR (after.id IS NOT NULL AND after.name IS NOT NULL AND after.price IS NOT NULL))),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM v) WHERE rn = 1)
SELECT id, name, price FROM products WHERE id NOT IN (SELECT k FROM w)
UNION ALL SELECT after.id, after.name, after.price FROM w WHERE action <> 'DELETE'
"""


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name and price that a product has had, with the changes that began and ended each."""
    run = run_folder(spark, "product_history")
    history, rejects = K.extend_history(K.begin_history(read_table(spark, folder, "products")), _changes(spark, folder))
    store.write_version(rejects, run + "/rejects", replace=True)
    return spark.read.parquet(store.write_version(history, run + "/history", replace=True))


PRODUCT_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM product_changes),
e AS (SELECT id, NULL::BIGINT AS seq, name, price, true AS begins FROM products
      UNION ALL SELECT coalesce(after.id, before.id), seq, after.name, after.price, action <> 'DELETE' FROM c
      WHERE action IN ('INSERT', 'INSERTONDUP', 'UPDATE', 'DELETE') AND coalesce(after.id, before.id) IS NOT NULL
        AND (action = 'DELETE' OR (after.id IS NOT NULL AND after.name IS NOT NULL AND after.price IS NOT NULL))),
p AS (SELECT *, lead(seq) OVER w AS to_seq, lead(NOT begins) OVER w AS deleted, count(*) FILTER (begins) OVER w AS period_no
      FROM e WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST))
SELECT id, period_no::BIGINT AS period_no, name, price, seq AS from_seq, to_seq, coalesce(deleted, false) AS deleted FROM p WHERE begins
"""
