"""The feed daemon as a stream: landed fragment files in, one JSON row per record out.

Fragment files (``feed_fragments*.parquet``) land in a folder.  A pointer's fragments may lie in several files, and a record may be cut by the end of
one.  Such a record is put together again from all landed files whenever one of its fragments arrives.  As long as it is incomplete it may be
among the rejects; it comes out whole with its last fragment.  Starting with a new checkpoint resets the queues
to their first pointer; restarting with the same checkpoint resumes after the
last completed file.  Without ``available_now`` the query polls every 5
seconds, the daemon's idle wait.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import feed as FD
from cellar.operators.feed import split_records
from cellar.sources import store
from cellar.sources.tables import SCHEMAS
from cellar.streaming import replication as RS

IDLE_SECONDS = 5


RECORD_KEY = ["queue", "pointer", "record_no"]


def with_missing_fragments(batch: DataFrame, fields: DataFrame, landing: str) -> DataFrame:
    """A micro-batch's fragments, with the landed ones that its incomplete records lack."""
    cut = split_records(batch, fields).persist()
    low, high = cut.agg(F.min("pointer"), F.max("pointer")).first()
    if low is not None:
        landed = batch.sparkSession.read.schema(SCHEMAS["feed_fragments"]).parquet(f"{landing.rstrip('/')}/feed_fragments*.parquet")
        of_record = [landed.queue == cut.queue, landed.pointer == cut.pointer, F.floor(landed.frag_no / cut.n) == cut.record_no]
        others = landed.filter(landed.pointer.between(low, high)).join(cut, of_record, "left_semi")
        batch = batch.unionByName(others)
    return batch.dropDuplicates(["queue", "pointer", "frag_no"])


def read_feed(spark: SparkSession, target: str) -> DataFrame:
    """Every record that the stream has written, once: ``queue, pointer, record_no, json``."""
    rows = RS.read_batches(spark, target, "queue string, pointer string, record_no bigint, json string")
    return rows.select(*RECORD_KEY, "json").dropDuplicates(RECORD_KEY)


def feed_stream(spark: SparkSession, landing: str, fields: DataFrame, target: str, rejects: str,
                checkpoint: str, available_now: bool = True, files_per_trigger: int | None = None) -> RS.StreamJob:
    """Decode every landed record of every queue to JSON, micro-batch by micro-batch."""
    from cellar.plans.feed import records_as_json

    source = RS.landed_stream(spark, landing, "feed_fragments", SCHEMAS["feed_fragments"], files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows, bad = records_as_json(with_missing_fragments(batch, fields, landing), fields)
        RS.write_batch(rows, target, batch_id)
        RS.write_batch(bad, rejects, batch_id)
        batch.unpersist()

    return RS.StreamJob(source, handle, checkpoint, "feed", available_now, IDLE_SECONDS)


#: Cells of a table that follows a feed; a cell's version is the place of its change in the feed, and null for cells older than the feed.
FOLLOWED_SCHEMA = "row binary, family string, qualifier binary, type string, value binary, pointer string, record_no bigint"


def changes_to_followed_cells(changes: DataFrame, key: str, columns: dict[str, str], family: str) -> DataFrame:
    """Cells that write the images of feed changes: a put for each non-null column, or a marker that deletes the row.

    ``columns`` gives the qualifier of each image field.  Keys and values are written as text.
    """
    puts = [F.struct(F.lit(q).cast("binary").alias("qualifier"), F.lit("Put").alias("type"), F.col(f"after.{c}").cast("string").cast("binary").alias("value"))
            for c, q in columns.items()]
    nothing = F.lit("").cast("binary")
    marker = F.struct(nothing.alias("qualifier"), F.lit("DeleteFamily").alias("type"), nothing.alias("value"))
    row = F.coalesce(f"after.{key}", f"before.{key}").cast("string").cast("binary")
    cells = changes.select(row.alias("row"), F.lit(family).alias("family"), "pointer", "record_no",
                           F.inline(F.when(F.col("action") == "DELETE", F.array(marker)).otherwise(F.array(*puts))))
    return cells.filter("value IS NOT NULL").select("row", "family", "qualifier", "type", "value", "pointer", "record_no")


def start_followed_table(cells: DataFrame, target: str) -> None:
    """Store ``cells`` as what the table at ``target`` holds before its feed begins."""
    older = {"pointer": F.lit(None).cast("string"), "record_no": F.lit(None).cast("bigint")}
    store.write_version(cells.select("row", "family", "qualifier", "type", "value").withColumns(older), f"{target}/batch=start", replace=False)


def follow_feed(spark: SparkSession, landing: str, fields: DataFrame, queue: str, columns: dict[str, str], family: str, target: str, rejects: str,
                checkpoint: str, available_now: bool = True, files_per_trigger: int | None = None) -> RS.StreamJob:
    """Keep the wide-column table at ``target`` current with a queue: its changes are appended as puts and delete markers.

    Records that do not decode, changes of an unknown mode and changes without a key go to ``rejects``, under ``records`` and ``changes``.
    """
    spec, info = FD.queue_fields(fields, queue), FD.queue_info(fields, queue)
    key = next(f.name for f in spec if f.is_key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.filter(F.col("queue") == queue).persist()
        records = FD.merge_fragments(with_missing_fragments(batch, fields, landing), fields).drop("n_fragments")
        RS.write_batch(FD.decode_tagged(records, spec), f"{target}-records", batch_id)
        batch.unpersist()
        tagged = spark.read.parquet(store.latest_version(spark, RS.batch_folder(f"{target}-records", batch_id)))
        decoded, undecoded = FD.split_tagged(tagged, [f.name for f in spec])
        changes, unknown = FD.delta_to_changes(decoded, spec, info["context"], info["source_name"])
        has_key = F.coalesce(f"after.{key}", f"before.{key}").isNotNull()
        keyless = decoded.join(changes.filter(~has_key).select(*RECORD_KEY), RECORD_KEY, "left_semi")
        RS.write_batch(undecoded, f"{rejects}/records", batch_id)
        RS.write_batch(unknown.unionByName(keyless), f"{rejects}/changes", batch_id)
        RS.write_batch(changes_to_followed_cells(changes.filter(has_key), key, columns, family), target, batch_id)
    return RS.StreamJob(RS.landed_stream(spark, landing, "feed_fragments", SCHEMAS["feed_fragments"], files_per_trigger), handle, checkpoint,
                        "follow", available_now, IDLE_SECONDS)


def read_followed_table(spark: SparkSession, target: str) -> DataFrame:
    """Visible cells of a table that follows a feed: ``row, family, qualifier, value``.

    Changes count by pointer, in text order, and record number, in whatever order they arrived.  Both aggregations combine before their
    shuffle, so a row that changes very often stays cheap.
    """
    cells = RS.read_batches(spark, target, FOLLOWED_SCHEMA)
    place = F.struct("pointer", "record_no")  # nulls, and so cells older than the feed, come first
    newest = (cells.filter("type = 'Put'").groupBy("row", "family", "qualifier")
              .agg(F.max(F.struct("pointer", "record_no", "value")).alias("put")))
    deleted = cells.filter("type = 'DeleteFamily'").groupBy("row", "family").agg(F.max(place).alias("deleted"))
    visible = F.col("deleted").isNull() | (F.struct("put.pointer", "put.record_no") > F.col("deleted"))
    return newest.join(deleted, ["row", "family"], "left").filter(visible).select("row", "family", "qualifier", "put.value")
