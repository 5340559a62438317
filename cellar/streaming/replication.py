"""Live replication as Structured Streaming queries.

The shipped log arrives as files of batch headers (``log_entries*.parquet``)
beside files of cell blocks (``log_cells*.parquet``) in a landing folder.  A
stream reads the headers; each micro-batch is assembled against the cells of
its batches, in whichever files they landed, filtered to the peer's scope and
appended to the target.  A shipment's cells land before its headers.

The headers of one shipment may land in several files and in any order.  Which cells an entry owns depends on all entries
before it, so an entry goes on once all lower entry numbers of its shipment have landed.  Until then its header is kept on
a waiting list that every micro-batch writes anew beside the checkpoint.

Exactly-once output.  ``foreachBatch`` writes every micro-batch into a folder
named by its batch id, replacing a partial write of the same id, so a
micro-batch replayed after a failure or restart lands in the same place.
Readers take the distinct cells, so an entry shipped twice appears once.  A failing micro-batch is
retried in place before the query moves on, and the query stops rather than
skip it.

Pausing stops the query; resuming starts it again from its checkpoint, which
holds the source position, so nothing is lost or repeated.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellar.operators import changelog as L
from cellar.sources import store
from cellar.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

TARGET_COLUMNS = ["namespace", "table_name", "row", "family", "qualifier", "ts", "type", "value", "region", "seq",
                  "pos"]
RETRIES = 3


def replication_cells(headers: DataFrame, cells: DataFrame, families: DataFrame) -> DataFrame:
    """Cells a peer receives: user tables only, scope-1 families only, with region, seq and pos in the entry."""
    return L.shipped_cells(headers, cells, families).select(*TARGET_COLUMNS)


HEADER_FILE = "log_entries"
CELL_FILE = "log_cells"


def micro_batch_cells(batch_headers: DataFrame, landing: str) -> DataFrame:
    """Cells of the batches in a micro-batch, from all cell files that have landed.

    The range of batch ids in hand is pushed down to the files, so those of earlier shipments are skipped by their statistics.
    """
    return _landed_of(batch_headers, landing, CELL_FILE, SCHEMAS["log_cells"])


def _landed_of(headers: DataFrame, landing: str, name: str, schema: str) -> DataFrame:
    """All landed rows of table ``name`` that belong to the shipments of ``headers``."""
    ids = headers.select("batch_id").distinct()
    low, high = headers.agg(F.min("batch_id"), F.max("batch_id")).first()
    rows = headers.sparkSession.read.schema(schema).parquet(f"{landing.rstrip('/')}/{name}*.parquet")
    return rows.filter(F.col("batch_id").between(low, high)).join(ids, on="batch_id", how="left_semi")


@contextmanager
def complete_headers(batch: DataFrame, batch_id: int, landing: str, waiting: str) -> Iterator[DataFrame]:
    """Headers of a micro-batch, and of those before it, whose lower entry numbers have all landed by now, each with its place among the cells.

    The others are written to the waiting list of this micro-batch.  A micro-batch that runs again starts from its predecessor's list, so it
    loses nothing.
    """
    spark = batch.sparkSession
    before = store.latest_version(spark, batch_folder(waiting, batch_id - 1))
    read = batch if before is None else batch.unionByName(spark.read.schema(batch.schema).parquet(before))
    read = read.persist()
    landed = _landed_of(read, landing, HEADER_FILE, SCHEMAS["log_entries"]).repartition("batch_id").dropDuplicates(["batch_id", "entry_no"])
    in_hand = read.select("batch_id", "entry_no").repartition("batch_id")
    placed = L.place_entries(landed).join(in_hand, ["batch_id", "entry_no"], "left_semi").persist()
    write_batch(placed.filter("NOT gapless").select(batch.columns), waiting, batch_id)
    yield placed.filter("gapless")
    placed.unpersist()
    read.unpersist()


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def waiting_list(checkpoint: str) -> str:
    """Folder of the headers that wait for others; a new checkpoint starts with an empty one."""
    return checkpoint.rstrip("/") + "-waiting"


def write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch to ``target/batch=<id>``, retrying before giving up.

    A retry or a replay after restart writes a new complete version of the same
    batch folder; readers take the latest complete version of each.
    """
    folder = batch_folder(target, batch_id)
    for attempt in range(1, RETRIES + 1):
        try:
            store.write_version(df, folder, replace=True)
            return
        except Exception:
            log.exception("micro-batch %d failed (attempt %d of %d)", batch_id, attempt, RETRIES)
            if attempt == RETRIES:
                raise
            time.sleep(attempt)


def read_batches(spark: SparkSession, target: str, schema: str | None = None) -> DataFrame:
    """Every micro-batch written under ``target``, each at its latest complete version."""
    paths = [store.latest_version(spark, f"{target.rstrip('/')}/{name}")
             for name in store.list_names(spark, target) if name.startswith("batch=")]
    paths = [p for p in paths if p is not None]
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no micro-batches under {target}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths)


class StreamJob:
    """A restartable streaming query over a file source with a batch function.

    ``start()`` runs it (``available_now`` drains what has landed and stops);
    ``pause()`` stops it; ``resume()`` starts it again from its checkpoint.
    """

    def __init__(self, source: Callable[[], DataFrame], handle: Callable[[DataFrame, int], None],
                 checkpoint: str, name: str, available_now: bool = True, idle_seconds: int = 5):
        self.source, self.handle, self.checkpoint, self.name = source, handle, checkpoint, name
        self.available_now, self.idle_seconds = available_now, idle_seconds
        self.query = None

    def start(self):
        name = f"{self.name}-{uuid.uuid4().hex[:8]}"             # two streams of one kind may run in one session
        writer = (self.source().writeStream.queryName(name).option("checkpointLocation", self.checkpoint)
                  .foreachBatch(self.handle))
        if self.available_now:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.idle_seconds} seconds")
        self.query = writer.start()
        return self.query

    def pause(self) -> None:
        if self.query is not None and self.query.isActive:
            self.query.stop()

    def resume(self):
        self.pause()
        return self.start()

    def run(self, timeout_s: int | None = None) -> None:
        """Start, drain and wait; raise the query's error if a batch failed."""
        self.start()
        if timeout_s is None:
            self.query.awaitTermination()
        elif not self.query.awaitTermination(timeout_s):
            self.pause()
            raise TimeoutError(f"stream {self.name} was stopped after {timeout_s} s with input left")
        if self.query.exception() is not None:
            raise RuntimeError(f"stream {self.name} failed: {self.query.exception()}")


def landed_stream(spark: SparkSession, folder: str, name: str, schema: str, files_per_trigger: int | None = None,
                  recursive: bool = False) -> Callable[[], DataFrame]:
    """A file stream over the tables ``<name>*.parquet`` landing in ``folder``, each a file or a folder of part files.

    ``recursive`` finds such files at any depth instead.
    """
    def source() -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        if recursive:
            return reader.option("pathGlobFilter", f"{name}*.parquet").option("recursiveFileLookup", "true").parquet(folder)
        return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
    return source


def replicate_stream(spark: SparkSession, landing: str, families: DataFrame, target: str,
                     checkpoint: str, header_schema: str, available_now: bool = True,
                     files_per_trigger: int | None = None) -> StreamJob:
    """The live replication job: shipped headers in, scoped cells appended to ``target``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        with complete_headers(batch, batch_id, landing, waiting_list(checkpoint)) as headers:
            write_batch(replication_cells(headers, micro_batch_cells(headers, landing), families), target, batch_id)
    return StreamJob(landed_stream(spark, landing, HEADER_FILE, header_schema, files_per_trigger),
                     handle, checkpoint, "replicate", available_now)


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    """The appended cells as they were written, for readers to whom a cell that comes twice means the same as one."""
    schema = ("namespace string, table_name string, row binary, family string, qualifier binary, ts bigint, "
              "type string, value binary, region string, seq bigint, pos int")
    return read_batches(spark, target, schema).select(*TARGET_COLUMNS)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The appended cells as a set (duplicates from repeated shipments or replays once)."""
    return read_appended(spark, target).distinct()


def log_rows(rows: Iterable[Row], batch_id: int) -> None:
    """Log each row as a line of the process's standard error, which Spark keeps as the executor's log."""
    sink_log = logging.getLogger("cellar.sink")
    sink_log.setLevel(logging.INFO)
    if not sink_log.hasHandlers():
        sink_log.addHandler(logging.StreamHandler())
    for r in rows:
        sink_log.info("batch %d entry %s", batch_id, r.asDict())


def log_entries_sink(batch: DataFrame, batch_id: int) -> None:
    """Default sink: log every entry of the micro-batch from the executors."""
    batch.foreachPartition(lambda rows: log_rows(rows, batch_id))


def stream_to_sink(spark: SparkSession, landing: str, checkpoint: str, header_schema: str,
                   sink: Callable[[DataFrame, int], None] = log_entries_sink, available_now: bool = True,
                   files_per_trigger: int | None = None) -> StreamJob:
    """Hand each micro-batch of assembled entries (with ``n_cells``) to ``sink``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        with complete_headers(batch, batch_id, landing, waiting_list(checkpoint)) as headers:
            sink(L.entry_sizes(headers, micro_batch_cells(headers, landing)).select(
                "batch_id", "entry_no", "table_name", "region", "seq", "n_cells"), batch_id)
    return StreamJob(landed_stream(spark, landing, HEADER_FILE, header_schema, files_per_trigger),
                     handle, checkpoint, "stream_to_sink", available_now)
