"""Move tables to an empty cluster: a full copy first, then the log that was shipped in the meantime."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.columns import namespace_of, table_of
from cellar.operators import cells as C
from cellar.operators import changelog as L
from cellar.operators import reconcile as R
from cellar.operators import snapshots as S
from cellar.sources import store
from cellar.sources.tables import SCHEMAS
from cellar.streaming import replication as RS


def migrate(stored: DataFrame, landing: str, families: DataFrame, root: str, day: str, namespaces: list[str] | None = None,
            tables: list[str] | None = None) -> DataFrame:
    """Copy the tables of ``stored`` that are in scope to a new store under ``root``, let it follow the log in ``landing``, and compare both sides.

    The log is applied only once the copy is complete.  The source takes all of the log's cells, the target those that a peer receives.  Returns
    one row per table that the store or the log names: ``copied_rows`` visible in the copy before the log, and ``good_rows`` and ``bad_rows``
    afterwards, as equal or different on both sides.
    """
    spark, scope = stored.sparkSession, S.in_scope(namespaces, tables)
    kept = stored.filter(scope)
    copy = S.copy_snapshots(spark, S.snapshot_tables(kept, day, f"{root}/source"), day, f"{root}/target")
    copied = R.visible_row_counts(copy).withColumnRenamed("rows", "copied_rows")

    RS.replicate_stream(spark, landing, families, f"{root}/target/log", f"{root}/checkpoint", SCHEMAS["log_entries"]).run()
    followed = copy.unionByName(RS.read_appended(spark, f"{root}/target/log").filter(scope).select(*C.CELL_COLUMNS))
    headers, cells = (spark.read.schema(SCHEMAS[name]).parquet(f"{landing.rstrip('/')}/{name}*.parquet") for name in (RS.HEADER_FILE, RS.CELL_FILE))
    logged = store.write_version(L.flatten_entries(headers, cells).filter(scope).select(*C.CELL_COLUMNS), f"{root}/source/log", replace=True)
    source = kept.select(*C.CELL_COLUMNS).unionByName(spark.read.parquet(logged))

    good = F.col("status") == "good"
    compared = R.row_status(source, followed).groupBy("namespace", "table_name").agg(F.count_if(good).alias("good_rows"), F.count_if(~good).alias("bad_rows"))
    named = headers.select(namespace_of("table_name").alias("namespace"), table_of("table_name").alias("table_name")).filter(scope)
    counts = R.tables_of(kept, named).join(copied, ["namespace", "table_name"], "left").join(compared, ["namespace", "table_name"], "left")
    return counts.select("namespace", "table_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("copied_rows", "good_rows", "bad_rows")])
