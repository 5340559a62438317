"""Jobs over the landed fixed-width delta feeds and the keyed product table they feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import feed as FD
from cellar.operators import keyed as K
from cellar.session import run_folder
from cellar.sources import store
from cellar.sources.tables import read_table

PRODUCT_QUEUE = "PRODUCT_DELTA"
LEDGER_QUEUE = "LEDGER_DELTA"
SAVED_POSITION = "20260315000000.000000000"
REREAD_PACKAGE = "000001"


def _feed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "feed_fragments"), read_table(spark, folder, "feed_fields")


def _decoded_once(spark: SparkSession, run: str, tagged: DataFrame, values: list[str]) -> DataFrame:
    """Write tagged decoding results once; set the rejects aside and return the accepted rows read back.

    Both halves are cheap reads of what was written, so the decoding runs a
    single time however many outputs the job has.
    """
    path = store.write_version(tagged, run + "/decoded", replace=True)
    accepted, rejects = FD.split_tagged(spark.read.parquet(path), values)
    store.write_version(rejects, run + "/rejects/records", replace=True)
    return accepted


def merge_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Landed fragments of both queues joined back into whole records."""
    return FD.merge_fragments(*_feed(spark, folder))


MERGE_FRAGMENTS_SQL = """
WITH n AS (SELECT queue, ceil(sum(width) / 250)::BIGINT AS n FROM feed_fields GROUP BY queue)
SELECT f.queue, f.pointer, (f.frag_no // n.n)::BIGINT AS record_no, count(*)::INTEGER AS n_fragments,
       unhex(string_agg(hex(f.data), '' ORDER BY f.frag_no)) AS data
FROM feed_fragments f JOIN n USING (queue) GROUP BY ALL
"""


def tagged_queue(fragments: DataFrame, fields: DataFrame, queue: str) -> tuple[DataFrame, list[str]]:
    """Merged and typed records of one queue, tagged ``_reject``, with the value column names."""
    spec = FD.queue_fields(fields, queue)
    records = FD.merge_fragments(fragments.filter(F.col("queue") == queue), fields).drop("n_fragments")
    return FD.decode_tagged(records, spec), [f.name for f in spec]


def decode_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger feed records cut into typed columns; undecodable records set aside."""
    tagged, values = tagged_queue(*_feed(spark, folder), LEDGER_QUEUE)
    return _decoded_once(spark, run_folder(spark, "decode_fixed_width"), tagged, values)


def _changes(spark: SparkSession, run: str, fragments: DataFrame, fields: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Product feed changes from records decoded once under ``run``; ``(changes, bad_modes)``."""
    tagged, values = tagged_queue(fragments, fields, PRODUCT_QUEUE)
    decoded = _decoded_once(spark, run, tagged, values)
    info = FD.queue_info(fields, PRODUCT_QUEUE)
    return FD.delta_to_changes(decoded, FD.queue_fields(fields, PRODUCT_QUEUE), info["context"],
                               info["source_name"])


def delta_to_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Product feed records as row changes with before and after images."""
    run = run_folder(spark, "delta_to_changes")
    changes, bad_modes = _changes(spark, run, *_feed(spark, folder))
    store.write_version(bad_modes, run + "/rejects/modes", replace=True)
    return changes


def fixed_width_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of both queues as a JSON object under the JSON decoder's rules."""
    fragments, fields = _feed(spark, folder)
    return _decoded_once(spark, run_folder(spark, "fixed_width_to_json"), json_tagged(fragments, fields), ["json"])


def json_tagged(fragments: DataFrame, fields: DataFrame) -> DataFrame:
    """JSON rows of every queue named in the field metadata, tagged ``_reject``."""
    out = None
    for queue in sorted(r[0] for r in fields.select("queue").distinct().collect()):
        records = FD.merge_fragments(fragments.filter(F.col("queue") == queue), fields)
        tagged = FD.json_tagged(records.drop("n_fragments"), FD.queue_fields(fields, queue))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def records_as_json(fragments: DataFrame, fields: DataFrame) -> tuple[DataFrame, DataFrame]:
    """JSON rows of every queue named in the field metadata; ``(rows, rejects)``."""
    return FD.split_tagged(json_tagged(fragments, fields), ["json"])


def feed_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The product table after applying the product delta feed, last change per id."""
    run = run_folder(spark, "feed_to_table")
    changes, bad_modes = _changes(spark, run, *_feed(spark, folder))
    products = read_table(spark, folder, "products")
    new_table, bad_changes = K.apply_feed_changes(products, changes)
    store.write_version(bad_modes, run + "/rejects/modes", replace=True)
    store.write_version(bad_changes, run + "/rejects/changes", replace=True)
    path = store.write_version(new_table, run + "/products", replace=True)
    return spark.read.parquet(path)


FULL, DELTA = "F", "D"


def extract_feed(fragments: DataFrame, fields: DataFrame, queue: str, run: str, mode: str = FULL, after: str | None = None,
                 runs: dict[str, int] | None = None) -> tuple[DataFrame, str | None]:
    """Decode a queue's records into typed columns: all of them (mode ``F``), or those landed after a position (mode ``D``).

    Returns the records and the position reached, which is the greatest pointer read, or ``after`` if nothing was.  Records that
    do not decode are set aside under ``run``.  ``runs`` gives the fragments per record of queues whose widths do not tell it.
    """
    if mode not in (FULL, DELTA):
        raise ValueError(f"unknown extraction mode {mode!r}")
    wanted = fragments.filter(F.col("queue") == queue)
    if mode == DELTA and after is not None:
        wanted = wanted.filter(F.col("pointer") > after)
    spec = FD.queue_fields(fields, queue)
    records = FD.merge_fragments(wanted, fields, runs=runs).drop("n_fragments")
    decoded = _decoded_once(fragments.sparkSession, run, FD.decode_tagged(records, spec), [f.name for f in spec])
    return decoded, wanted.agg(F.max("pointer")).first()[0] or (after if mode == DELTA else None)


def _save_position(spark: SparkSession, root: str, position: str | None) -> None:
    store.write_version(spark.createDataFrame([(position,)], "position string").coalesce(1), root + "/position", replace=True, fmt="json")


def extract_feed_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Product feed records landed after the saved position; the new position is stored beside them."""
    run = run_folder(spark, "extract_feed_delta")
    records, reached = extract_feed(*_feed(spark, folder), PRODUCT_QUEUE, run, DELTA, SAVED_POSITION)
    _save_position(spark, run, reached)
    return records


def update_table(fragments: DataFrame, fields: DataFrame, queue: str, root: str) -> DataFrame:
    """Bring the table stored under ``root`` up to date with its feed, from the position saved there, and return it.

    The table's key are the queue's key fields.  Change modes C and U set a whole row, D removes it.  Records with another mode or an
    incomplete key are set aside.  The position is saved after the table; should a run end in between, the next one applies the same
    records again, which changes nothing.
    """
    spark, spec = fragments.sparkSession, FD.queue_fields(fields, queue)
    new = store.latest_version(spark, root + "/position") is None
    after = None if new else store.read_latest(spark, root + "/position", "json", "position string").first()[0]
    records, reached = extract_feed(fragments, fields, queue, store.new_version(root + "/extractions"), FULL if new else DELTA, after)
    columns = [f.name for f in spec if f.name not in (FD.CHANGE_MODE, FD.ENTITY_COUNTER)]
    table = records.select(*columns).limit(0) if new else store.read_latest(spark, root + "/table")
    mode = F.col(FD.CHANGE_MODE)
    table, rejects = K.apply_records(table, records, [f.name for f in spec if f.is_key], ["pointer", "record_no"],
                                     F.when(mode.isin(*FD.MODE_ACTIONS), mode == "D"))
    store.write_version(rejects, root + "/rejects", replace=True)
    store.write_version(table, root + "/table", replace=True)
    _save_position(spark, root, reached)
    return store.read_latest(spark, root + "/table")


def load_ledger_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger table built from all that its feed has landed."""
    return update_table(*_feed(spark, folder), LEDGER_QUEUE, run_folder(spark, "load_ledger_table"))


def reread_feed_package(spark: SparkSession, folder: str) -> DataFrame:
    """One package of the first product extraction read again, records counted from its first fragment."""
    fragments, fields = _feed(spark, folder)
    queue = fragments.filter(F.col("queue") == PRODUCT_QUEUE)
    first = queue.agg(F.min("pointer").alias("pointer"))
    package = (queue.filter(F.col("package") == REREAD_PACKAGE)
               .join(F.broadcast(first), on="pointer", how="left_semi"))
    start = package.groupBy("pointer").agg(F.min("frag_no").alias("_origin"))
    with_origin = package.join(F.broadcast(start), on="pointer", how="inner")
    spec = FD.queue_fields(fields, PRODUCT_QUEUE)
    records = FD.merge_fragments(with_origin, fields, F.col("_origin")).drop("n_fragments")
    return _decoded_once(spark, run_folder(spark, "reread_feed_package"), FD.decode_tagged(records, spec), [f.name for f in spec])
