"""Keyed relational tables: inserts, conditional updates and deletes, and batches of row changes.

A keyed table is a DataFrame with a key column (``id``).  Every operator
returns the new table as a plan: rows without changes flow through an anti
join on the changed keys, changed rows are unioned back.  "Last change per
key" is a ``max`` of a struct led by the ordering columns, which Spark
aggregates partially before the shuffle, so a key with very many changes
never gathers its raw changes in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

UPSERT_ACTIONS = ["INSERT", "INSERTONDUP", "UPDATE"]
ACTIONS = UPSERT_ACTIONS + ["DELETE"]
PRODUCT_COLUMNS = ["id", "name", "price"]


def replace_rows(table: DataFrame, key: str | list[str], winners: DataFrame, is_delete: Column, row: Column,
                 columns: list[str]) -> DataFrame:
    """``table`` with the keys of ``winners`` replaced by ``row`` or removed where ``is_delete``."""
    kept = table.join(winners.select(key), on=key, how="left_anti").select(*columns)
    upserts = winners.filter(~is_delete).select(row.alias("_r")).select(*[F.col("_r")[c].alias(c) for c in columns])
    return kept.unionByName(upserts)


def insert_rows(table: DataFrame, rows: DataFrame, key: str = "id", order: str = "seq",
                not_null: list[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert rows under primary-key and not-null rules; ``(new_table, accepted, rejects)``.

    A row is rejected when a not-null column is null, its key is already in
    the table, or an earlier row (by ``order``) with that key was accepted.
    """
    columns = table.columns
    required = not_null if not_null is not None else columns
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    fresh = rows.filter(complete).join(table.select(key), on=key, how="left_anti")
    first = (fresh.groupBy(key).agg(F.min(F.struct(order, *[c for c in columns if c != key])).alias("_w"))
             .select(key, *[F.col("_w")[c].alias(c) for c in [order] + [c for c in columns if c != key]]))
    accepted = first.select(*columns, order)
    rejects = rows.join(accepted.select(key, order), on=[key, order], how="left_anti")
    return table.unionByName(accepted.select(*columns)), accepted, rejects


def update_where(table: DataFrame, condition: Column, assignments: dict[str, Column]
                 ) -> tuple[DataFrame, Observation]:
    """Set columns from expressions where ``condition`` is true; a null condition changes nothing.

    The observation's ``updated`` counts the rows changed once the new table is computed.
    """
    hit = F.coalesce(condition, F.lit(False))
    obs = Observation("update_where")
    marked = table.withColumn("_hit", hit).observe(obs, F.sum(F.col("_hit").cast("long")).alias("updated"))
    out = marked.withColumns({c: F.when(F.col("_hit"), e).otherwise(F.col(c)) for c, e in assignments.items()})
    return out.drop("_hit"), obs


def delete_where(table: DataFrame, condition: Column) -> tuple[DataFrame, Observation]:
    """Remove rows where ``condition`` is true; false or null keeps the row.

    The observation's ``deleted`` counts the rows removed.
    """
    hit = F.coalesce(condition, F.lit(False))
    obs = Observation("delete_where")
    marked = table.withColumn("_hit", hit).observe(obs, F.sum(F.col("_hit").cast("long")).alias("deleted"))
    return marked.filter(~F.col("_hit")).drop("_hit"), obs


def _tag_changes(changes: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Add each change's ``_key`` and whether it is accepted (``_ok``), by the rules of :func:`apply_changes`."""
    change_key = F.coalesce(F.col(f"after.{key}"), F.col(f"before.{key}"))
    complete_after = F.lit(True)
    for c in columns:
        complete_after = complete_after & F.col(f"after.{c}").isNotNull()
    valid = (F.col("action").isNotNull() & F.col("action").isin(*ACTIONS) & change_key.isNotNull()
             & ((F.col("action") == "DELETE") | complete_after))
    return changes.withColumn("_key", change_key).withColumn("_ok", F.coalesce(valid, F.lit(False)))


def apply_changes(table: DataFrame, changes: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Apply row changes so that the highest ``seq`` per key wins; ``(new_table, rejects)``.

    A change's key is ``after.<key>``, else ``before.<key>``.  Rejected: null or
    unknown actions, null keys, and non-DELETE changes whose after image has a
    null column.  Upserts replace or add the row; DELETE removes it (a missing
    key is ignored).  Identical change rows are rejected once.
    """
    columns = table.columns
    tagged = _tag_changes(changes, columns, key)
    winners = (tagged.filter("_ok").groupBy("_key")
               .agg(F.max(F.struct("seq", "action", "after")).alias("_w"))
               .select(F.col("_key").alias(key), F.col("_w.action").alias("action"), F.col("_w.after").alias("after")))
    new_table = replace_rows(table, key, winners, F.col("action") == "DELETE", F.col("after"), columns)
    rejects = tagged.filter(~F.col("_ok")).drop("_key", "_ok").distinct()
    return new_table, rejects


def apply_records(table: DataFrame, records: DataFrame, keys: list[str], order: list[str], deleted: Column) -> tuple[DataFrame, DataFrame]:
    """Set or remove whole rows of ``table`` so that the last of ``records`` per key decides; ``(new_table, rejects)``.

    ``records`` has the table's columns; ``order`` names those that put it in order, and ``deleted`` tells whether a record removes its row.
    Where it is null, or a key column is, the record is rejected.  Removing a missing row does nothing.  As only the last record
    counts, records may be applied in any number of steps that follow the order.
    """
    valid = deleted.isNotNull()
    for key in keys:
        valid = valid & F.col(key).isNotNull()
    last = F.max_by(F.struct(deleted.alias("deleted"), F.struct(*table.columns).alias("row")), F.struct(*order))
    winners = records.filter(valid).groupBy(*keys).agg(last.alias("last"))
    return replace_rows(table, keys, winners, F.col("last.deleted"), F.col("last.row"), table.columns), records.filter(~valid)


def apply_feed_changes(table: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply feed changes (images ``ID, NAME, PRICE, ...``) in (pointer, record_no) order.

    Upserts with a null ID, NAME or PRICE in the after image, and deletes with
    a null before ID, are rejected.  The last change per ID wins.
    """
    is_delete = F.col("action") == "DELETE"
    ident = F.when(is_delete, F.col("before.ID")).otherwise(F.col("after.ID"))
    complete = F.col("after.ID").isNotNull() & F.col("after.NAME").isNotNull() & F.col("after.PRICE").isNotNull()
    ok = F.coalesce(F.when(is_delete, F.col("before.ID").isNotNull()).otherwise(complete), F.lit(False))
    tagged = changes.withColumn("_id", ident).withColumn("_ok", ok)
    row = F.struct(F.col("after.ID").alias("id"), F.col("after.NAME").alias("name"),
                   F.col("after.PRICE").alias("price"))
    winners = (tagged.filter("_ok").groupBy("_id")
               .agg(F.max(F.struct("pointer", "record_no", "action", row.alias("row"))).alias("_w"))
               .select(F.col("_id").alias("id"), F.col("_w.action").alias("action"), F.col("_w.row").alias("row")))
    new_table = replace_rows(table.select(*PRODUCT_COLUMNS), "id", winners, is_delete, F.col("row"), PRODUCT_COLUMNS)
    return new_table, tagged.filter(~F.col("_ok")).drop("_id", "_ok")


#: Changes of one key are put in order by spans of this many sequence numbers, so those of a hot key go to several tasks.
SEQ_SPAN = 1_000_000


def begin_history(table: DataFrame, key: str = "id") -> DataFrame:
    """A history in which every row of ``table`` has one lasting period."""
    nothing = F.lit(None).cast("bigint")
    return table.select(key, F.lit(1).cast("bigint").alias("period_no"), *[c for c in table.columns if c != key],
                        nothing.alias("from_seq"), nothing.alias("to_seq"), F.lit(False).alias("deleted"))


def extend_history(history: DataFrame, changes: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Extend the periods of keyed rows by later changes; ``(new_history, rejects)``.

    ``history`` has the key, ``period_no``, the row's other columns, and the ``seq`` of the changes that began and ended the period (``from_seq``, ``to_seq``),
    ``deleted`` telling whether the latter removed the row.  Changes are accepted as in :func:`apply_changes`.  An upsert begins a period, even if it alters nothing,
    and every change ends the one before it.  Removing a missing row does nothing.
    """
    values = [c for c in history.columns if c not in (key, "period_no", "from_seq", "to_seq", "deleted")]
    tagged = _tag_changes(changes, [key, *values], key)
    accepted = tagged.filter("_ok").dropDuplicates(["_key", "seq"])
    lasting = F.col("to_seq").isNull()
    events = history.filter(lasting).select(key, F.col("from_seq").alias("seq"), *values, F.lit(True).alias("begins")).union(
        accepted.select("_key", "seq", *[F.col(f"after.{c}") for c in values], F.col("action") != "DELETE"))
    span = F.coalesce(F.floor(F.col("seq") / SEQ_SPAN), F.lit(-1))
    inside = Window.partitionBy(key, "span").orderBy("seq")
    following = F.struct("seq", "begins")
    events = events.withColumn("span", span).withColumn("next", F.lead(following).over(inside)).withColumn("nth", F.count_if("begins").over(inside))
    in_order = Window.partitionBy(key).orderBy("span")
    spans = (events.groupBy(key, "span").agg(F.min(following).alias("first"), F.count_if("begins").alias("n"))
             .select(key, "span", F.lead("first").over(in_order).alias("next_first"),
                     F.coalesce(F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    ended = history.filter(~lasting).groupBy(key).agg(F.max("period_no").alias("ended"))
    end = F.coalesce("next", "next_first")
    periods = events.filter("begins").join(spans, [key, "span"]).join(ended, key, "left").select(
        key, (F.coalesce("ended", F.lit(0)) + F.col("before") + F.col("nth")).alias("period_no"), *values, F.col("seq").alias("from_seq"),
        end["seq"].alias("to_seq"), F.coalesce(~end["begins"], F.lit(False)).alias("deleted"))
    return history.filter(~lasting).unionByName(periods), tagged.filter("NOT _ok").drop("_key", "_ok").distinct()
