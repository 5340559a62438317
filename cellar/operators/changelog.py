"""Shipped change-log batches: assembly, scope, routing, JSON and row changes.

A shipped batch is a list of entry headers (``log_entries``) beside one flat
cell block (``log_cells``).  Entry k of a batch owns ``cell_count`` cells after
those of entries 0..k-1.

Plan shape.  The running cell offset is a window over the *headers* of one
batch (a shipment is bounded in size, and headers are a fraction of the
cells).  Headers and cells of a batch then meet in one sorted run, where each
cell follows the header that owns it.  Everything is partitioned by batch, so
a cell crosses the network once, no hot row key or hot table can pile up in
one task, and what follows within an entry needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.functions.columns import CELL_TYPES, namespace_of, table_of, utf8_text
from cellar.operators.sizing import broadcast_if_small

HEADER_COLUMNS = ["batch_id", "entry_no", "table_name", "region", "seq", "write_time", "cluster_ids", "replay"]
CELL_FIELDS = ["row", "family", "qualifier", "ts", "type", "value"]
CELL_STRUCT = "struct<row:binary,family:string,qualifier:binary,ts:bigint,type:string,value:binary>"


def place_entries(headers: DataFrame) -> DataFrame:
    """Headers with ``first_cell``, the number of their first cell, and ``gapless``: whether all lower entry numbers of the batch are there."""
    in_order = Window.partitionBy("batch_id").orderBy("entry_no")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("cell_count").cast("long")).over(before), F.lit(0).cast("long"))
    return headers.withColumn("first_cell", start).withColumn("gapless", F.row_number().over(in_order) == F.col("entry_no") + 1)


def _owned_cells(headers: DataFrame, cells: DataFrame, fields: list[str]) -> DataFrame:
    """Headers, placed already or not, each with a row of its own (without ``cell_no``) and one per cell it owns.

    Columns: ``batch_id``, the header as ``entry``, ``cell_no`` and the cell's ``fields``.  Repeated deliveries of a cell are identical copies and
    count once; cells that no header claims are dropped.
    """
    h = headers if "first_cell" in headers.columns else place_entries(headers)
    h = h.select("batch_id", F.col("first_cell").alias("_at"), F.struct(*HEADER_COLUMNS[1:], "cell_count", "first_cell").alias("_header"))
    c = cells.filter(F.col("batch_id").isNotNull() & F.col("cell_no").isNotNull()).withColumn("cell_no", F.col("cell_no").cast("long"))
    both = h.unionByName(c.select("batch_id", F.col("cell_no").alias("_at"), "cell_no", *fields), allowMissingColumns=True)
    in_block = Window.partitionBy("batch_id").orderBy("_at", F.col("cell_no").asc_nulls_first())
    owner = F.last(F.when(F.col("_header.cell_count") > 0, F.col("_header")), ignorenulls=True).over(
        in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.select("*", owner.alias("_owner"), F.lag("cell_no").over(in_block).alias("_before"))
    owned = (F.col("cell_no") < F.col("_owner.first_cell") + F.col("_owner.cell_count")) & ~F.col("cell_no").eqNullSafe(F.col("_before"))
    return (found.filter(F.col("cell_no").isNull() | owned)
            .select("batch_id", F.coalesce("_header", "_owner").alias("entry"), "cell_no", *fields))


def flatten_entries(headers: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per assembled cell with the key of its entry.

    Columns: header columns, ``namespace``, ``table_name`` (without namespace),
    ``table_full`` (as written), ``pos`` (position in the entry from 0) and the
    six cell fields.  Cells no header claims are dropped; a short block leaves
    the later entries short or empty.
    """
    owned = _owned_cells(headers, cells, CELL_FIELDS).filter(F.col("cell_no").isNotNull())
    return owned.select(
        "batch_id", "entry.entry_no", F.col("entry.table_name").alias("table_full"),
        namespace_of("entry.table_name").alias("namespace"), table_of("entry.table_name").alias("table_name"),
        *[f"entry.{c}" for c in ("region", "seq", "write_time", "cluster_ids", "replay")],
        (F.col("cell_no") - F.col("entry.first_cell")).cast("int").alias("pos"), *CELL_FIELDS)


def assemble_entries(headers: DataFrame, cells: DataFrame) -> DataFrame:
    """Each header with its cells as an array in block order.

    Columns: ``batch_id, entry_no, table_name, region, seq, write_time,
    cluster_ids, replay, cells``.  No de-duplication of entries shipped twice.
    """
    owned = _owned_cells(headers, cells, CELL_FIELDS).select("batch_id", "entry.*", "cell_no", *CELL_FIELDS)
    cell = F.when(F.col("type").isNotNull(), F.struct((F.col("cell_no") - F.col("first_cell")).alias("pos"),
                                                      *[F.col(c) for c in CELL_FIELDS]))
    grouped = owned.groupBy("batch_id", "entry_no").agg(
        *[F.first(c).alias(c) for c in HEADER_COLUMNS if c not in ("batch_id", "entry_no")],
        F.array_sort(F.collect_list(cell)).alias("_cells"))
    return grouped.select(*HEADER_COLUMNS,
                          F.transform("_cells", lambda c: F.struct(*[c[f].alias(f) for f in CELL_FIELDS]))
                          .cast(f"array<{CELL_STRUCT}>").alias("cells"))


def entry_sizes(headers: DataFrame, cells: DataFrame) -> DataFrame:
    """Each header with ``n_cells``, the number of cells it received."""
    owned = _owned_cells(headers, cells, ["type"]).select("batch_id", "entry.*", "type")
    return owned.groupBy("batch_id", "entry_no").agg(
        *[F.first(c).alias(c) for c in HEADER_COLUMNS if c not in ("batch_id", "entry_no")],
        F.count("type").cast("int").alias("n_cells"))


def log_stats(headers: DataFrame, cells: DataFrame) -> DataFrame:
    """Totals of entries (headers) and cells received after assembly."""
    flat = flatten_entries(headers, cells)
    both = (headers.select(F.lit(1).alias("e"), F.lit(0).alias("c"))
            .unionByName(flat.select(F.lit(0).alias("e"), F.lit(1).alias("c"))))
    return both.agg(F.sum("e").cast("long").alias("entries"), F.sum("c").cast("long").alias("cells"))


# ---------------------------------------------------------------- scope

def replicated_families(families: DataFrame) -> DataFrame:
    """(namespace, table_name, family) with scope 1: the families that ship."""
    return families.filter(F.col("scope") == 1).select("namespace", "table_name", "family").distinct()


def scope_cells(flat: DataFrame, families: DataFrame, mode: str, names: list[str] | None = None) -> DataFrame:
    """Keep flattened cells a peer subscribes to.

    ``mode`` is ``tables`` (names match ``table_full`` exactly), ``namespaces``
    or ``user`` (every namespace but ``hbase``).  Only families with scope 1
    ship; a family missing from the catalogue does not.  The catalogue is one
    row per family, so it is broadcast after a size check.
    """
    if mode == "tables":
        kept = flat.filter(F.col("table_full").isin(list(names or [])))
    elif mode == "namespaces":
        kept = flat.filter(F.col("namespace").isin(list(names or [])))
    elif mode == "user":
        kept = flat.filter(F.col("namespace") != "hbase")
    else:
        raise ValueError(f"unknown scope mode {mode!r}")
    return kept.join(broadcast_if_small(replicated_families(families)),
                     on=["namespace", "table_name", "family"], how="left_semi")


def filter_scope(headers: DataFrame, cells: DataFrame, families: DataFrame, mode: str,
                 names: list[str] | None = None) -> DataFrame:
    """Entries in scope with the number of cells kept (entries left empty drop out)."""
    kept = scope_cells(flatten_entries(headers, cells), families, mode, names)
    return kept.groupBy("batch_id", "entry_no").agg(
        F.first("namespace").alias("namespace"), F.first("table_name").alias("table_name"),
        F.first("table_full").alias("table_full"), F.count(F.lit(1)).cast("int").alias("n_cells"))


# ---------------------------------------------------------------- routing

def route_topics(entries: DataFrame, mapping: dict[str, str] | str, by: str = "table_name"
                 ) -> tuple[DataFrame, DataFrame]:
    """Pick a topic per entry from ``mapping`` on column ``by``.

    Returns ``(routed, rejects)``; routed rows gain a ``topic`` column and
    unmapped entries go to rejects.  The mapping is configuration (a handful of
    names), turned into a literal map so no join is needed.  A plain string
    routes every entry to that one topic.
    """
    if isinstance(mapping, str):
        return entries.withColumn("topic", F.lit(mapping)), entries.limit(0)
    if not mapping:
        lookup = F.lit(None).cast("string")
    else:
        lookup = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])[F.col(by)]
    tagged = entries.withColumn("topic", lookup)
    return tagged.filter(F.col("topic").isNotNull()), tagged.filter(F.col("topic").isNull()).drop("topic")


# ---------------------------------------------------------------- JSON

def _valid_cell_text(cells_col: Column) -> Column:
    return F.forall(cells_col, lambda c: F.is_valid_utf8(c["row"]) & F.is_valid_utf8(c["qualifier"]))


def entries_to_json(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Encode assembled entries as a JSON key and a JSON edit.

    Key fields: clusterIds, encodedRegionName, sequenceId, tableName,
    writeTime.  Edit fields: cells (family, qualifier, row, timestamp, type,
    value as base64), families (distinct, sorted) and replay.  Fields are in
    alphabetical order without white space.  Entries whose row keys or
    qualifiers are not UTF-8 cannot be written as JSON text and go to rejects.
    Returns ``(records, rejects)``; records keep the entry's other columns.
    """
    ok = _valid_cell_text(F.col("cells"))
    key = F.to_json(F.struct(F.col("cluster_ids").alias("clusterIds"), F.col("region").alias("encodedRegionName"),
                             F.col("seq").alias("sequenceId"), F.col("table_name").alias("tableName"),
                             F.col("write_time").alias("writeTime")))
    cells_json = F.transform("cells", lambda c: F.struct(
        c["family"].alias("family"), c["qualifier"].cast("string").alias("qualifier"),
        c["row"].cast("string").alias("row"), c["ts"].alias("timestamp"), c["type"].alias("type"),
        c["value"].alias("value")))
    families = F.array_sort(F.array_distinct(F.transform("cells", lambda c: c["family"])))
    value = F.to_json(F.struct(cells_json.alias("cells"), families.alias("families"), F.col("replay").alias("replay")))
    good = entries.filter(ok).withColumn("key", key).withColumn("value", value)
    return good, entries.filter(~ok)


def entries_to_entry_json(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each assembled entry as one JSON object ``{"edit": ..., "key": ...}``; ``(rows, rejects)``.

    The two members are the edit and key of ``entries_to_json``; entries with
    rows or qualifiers that are not UTF-8 go to rejects.
    """
    encoded, rejects = entries_to_json(entries)
    whole = F.concat(F.lit('{"edit":'), F.col("value"), F.lit(',"key":'), F.col("key"), F.lit("}"))
    return encoded.withColumn("entry", whole).drop("key", "value"), rejects


KEY_SCHEMA = ("clusterIds array<string>, encodedRegionName string, sequenceId bigint, tableName string, "
              "writeTime bigint, _corrupt string")
VALUE_SCHEMA = ("cells array<struct<family:string,qualifier:string,row:string,timestamp:bigint,type:string,"
                "value:string>>, replay boolean, _corrupt string")
BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def _is_one_json_value(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    The parser stops after the first value, so the text is read as an array's first member, with a mark after it.
    """
    members = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":1}]')), "array<struct<_end:int>>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(members) == 2) & (F.element_at(members, -1)["_end"] == 1), F.lit(False))


def entries_from_json(records: DataFrame, timed: bool = True) -> tuple[DataFrame, DataFrame]:
    """Decode topic records (UTF-8 JSON key and edit) back into entries.

    Returns ``(entries, rejects)``.  A record is rejected when its key is null,
    either side is not JSON, a required field is missing, or a cell lacks a
    field, has an unknown type or bad base64.  Unknown extra fields are
    ignored, and so is the write time unless entries are ``timed``.  Entries
    keep the record's topic, partition and offset.
    """
    parsed, ok, fields = _parse_records(records, timed)
    return (parsed.filter(ok).select(*[c for c in records.columns if c not in ("key", "value")], *fields),
            parsed.filter(~ok).select(*records.columns))


def split_decoded(decoded: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(entries, rejects)`` of what :func:`decode_records` made of records with these ``columns``."""
    entries = decoded.filter("entry IS NOT NULL").select(*[c for c in columns if c not in ("key", "value")], "entry.*")
    return entries, decoded.filter("entry IS NULL").select(*columns)


def decode_records(records: DataFrame, timed: bool = True) -> DataFrame:
    """Topic records, each with the ``entry`` it holds, or null where it does not decode; only those keep their key and value.

    Parsing is most of the work, so whoever reads the entries and rejects of the same records several times stores this and then splits it.
    """
    parsed, ok, fields = _parse_records(records, timed)
    return parsed.select(*[F.when(~ok, F.col(c)).alias(c) if c in ("key", "value") else c for c in records.columns],
                         F.when(ok, F.struct(*fields)).alias("entry"))


def _parse_records(records: DataFrame, timed: bool) -> tuple[DataFrame, Column, list[Column]]:
    """Records with their parsed key and edit, whether each is an entry, and the columns of that entry."""
    opts = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    key_schema = KEY_SCHEMA if timed else KEY_SCHEMA.replace("writeTime bigint, ", "")
    write_time = F.col("k.writeTime") if timed else F.lit(None).cast("bigint")
    parsed = records.select(
        "*",
        F.from_json(F.make_valid_utf8("key"), key_schema, opts).alias("k"),
        F.from_json(F.make_valid_utf8("value"), VALUE_SCHEMA, opts).alias("v"))
    cells = F.col("v.cells")
    cell_ok = F.forall(cells, lambda c: (
        c["family"].isNotNull() & c["qualifier"].isNotNull() & c["row"].isNotNull() & c["timestamp"].isNotNull()
        & c["type"].isin(*CELL_TYPES) & c["value"].isNotNull() & c["value"].rlike(BASE64)))
    ok = (F.col("key").isNotNull() & F.is_valid_utf8("key") & F.is_valid_utf8("value")
          & F.col("k").isNotNull() & F.col("k._corrupt").isNull()
          & F.col("v").isNotNull() & F.col("v._corrupt").isNull()
          & F.col("k.tableName").isNotNull() & F.col("k.sequenceId").isNotNull()
          & F.col("k.encodedRegionName").isNotNull() & (write_time.isNotNull() if timed else F.lit(True))
          & _is_one_json_value(F.make_valid_utf8("key")) & _is_one_json_value(F.make_valid_utf8("value"))
          & cells.isNotNull() & F.coalesce(cell_ok, F.lit(False)))
    decoded_cells = F.transform(cells, lambda c: F.struct(
        c["row"].cast("binary").alias("row"), c["family"].alias("family"),
        c["qualifier"].cast("binary").alias("qualifier"), c["timestamp"].alias("ts"),
        c["type"].alias("type"), F.unbase64(c["value"]).alias("value")))
    fields = [
        F.col("k.tableName").alias("table_name"), F.col("k.encodedRegionName").alias("region"),
        F.col("k.sequenceId").alias("seq"), write_time.alias("write_time"),
        F.try_element_at(F.col("k.clusterIds"), F.lit(1)).alias("cluster_id"),
        F.coalesce(F.col("v.replay"), F.lit(False)).alias("replay"),
        F.array_sort(F.array_distinct(F.transform(cells, lambda c: c["family"]))).alias("families"),
        decoded_cells.cast(f"array<{CELL_STRUCT}>").alias("cells")]
    return parsed, F.coalesce(ok, F.lit(False)), fields


# ---------------------------------------------------------------- row changes

CHANGE_IMAGE = "array<struct<index:int,name:string,value:binary>>"


def entries_to_changes(flat: DataFrame) -> DataFrame:
    """Typed row changes from flattened entries: one per distinct (row, action) in an entry.

    Put gives INSERTONDUP, DeleteFamily gives DELETE, other types a null action.
    The after image lists ``ROW`` (index 1) and then each cell of that row and
    action in entry order, named ``family.qualifier``.  Timestamps are dropped.
    Changes are numbered in order of first appearance within the entry.
    """
    action = (F.when(F.col("type") == "Put", F.lit("INSERTONDUP"))
              .when(F.col("type") == "DeleteFamily", F.lit("DELETE")))
    named = flat.withColumn("action", action).withColumn(
        "name", F.concat(F.col("family"), F.lit("."), utf8_text("qualifier")))
    per_change = named.groupBy("batch_id", "entry_no", "row", "action").agg(
        F.first("namespace").alias("schema_name"), F.first("table_name").alias("table_name"),
        F.first("seq").alias("seq"), F.min("pos").alias("first_pos"),
        F.array_sort(F.collect_list(F.struct("pos", "name", "value"))).alias("_cols"))
    order = Window.partitionBy("batch_id", "entry_no").orderBy("first_pos")
    after = F.concat(
        F.array(F.struct(F.lit(1).alias("index"), F.lit("ROW").alias("name"), F.col("row").alias("value"))),
        F.transform("_cols", lambda c, i: F.struct((i + 2).alias("index"), c["name"].alias("name"),
                                                   c["value"].alias("value"))))
    return per_change.select(
        "batch_id", "entry_no", (F.row_number().over(order) - 1).cast("int").alias("change_no"),
        "schema_name", "table_name", "action", "seq", F.array(F.lit("ROW")).alias("key_names"),
        F.lit(None).cast(CHANGE_IMAGE).alias("before"), after.cast(CHANGE_IMAGE).alias("after"))


def changes_to_cells(changes: DataFrame, ts: int) -> tuple[DataFrame, DataFrame]:
    """Put cells from upsert changes, as the wide-column writer does.

    Only INSERTONDUP changes with a column named ``ROW`` (any case) are used;
    the rest go to rejects.  The row key is that column's value; other names
    split at the first dot into family and qualifier, and names without a dot
    or null values are skipped.  Returns ``(cells, rejects)``.
    """
    rowcols = F.filter("after", lambda c: F.upper(c["name"]) == F.lit("ROW"))
    tagged = changes.withColumn("_row", F.try_element_at(rowcols, F.lit(1))["value"])
    ok = (F.col("action") == "INSERTONDUP") & (F.size(rowcols) > 0)
    ok = F.coalesce(ok, F.lit(False))
    good = tagged.filter(ok)
    cols = good.select("batch_id", "entry_no", "change_no", "_row", F.explode("after").alias("c"))
    is_row = F.upper(F.col("c.name")) == F.lit("ROW")
    has_dot = F.instr(F.col("c.name"), ".") > 0
    cells = (cols.filter(~is_row & has_dot & F.col("c.value").isNotNull())
             .select("batch_id", "entry_no", "change_no", F.col("c.index").alias("index"),
                     F.col("_row").alias("row"),
                     F.substring_index(F.col("c.name"), ".", 1).alias("family"),
                     F.substring(F.col("c.name"), F.instr(F.col("c.name"), ".") + 1, F.lit(1 << 30))
                     .cast("binary").alias("qualifier"),
                     F.lit(int(ts)).cast("long").alias("ts"), F.lit("Put").alias("type"),
                     F.col("c.value").alias("value")))
    return cells, tagged.filter(~ok).drop("_row")


# ---------------------------------------------------------------- topic records

TOPIC_PARTITIONS = 16
BATCH_OFFSET_BITS = 36  # room for 6.8e10 records of one topic partition in a micro-batch


def shipped_cells(headers: DataFrame, cells: DataFrame, families: DataFrame) -> DataFrame:
    """Flattened cells of user tables in scope-1 families, as the peer receives them.

    ``pos`` is renumbered within the received entry (filtered cells leave no
    gap), so it is the cell's index in the entry the peer gets.  The window is
    keyed by entry, a group of bounded size.
    """
    kept = scope_cells(flatten_entries(headers, cells), families, "user")
    in_entry = Window.partitionBy("batch_id", "entry_no").orderBy("pos")
    return kept.withColumn("pos", (F.row_number().over(in_entry) - 1).cast("int"))


def scoped_entries(headers: DataFrame, cells: DataFrame, families: DataFrame) -> DataFrame:
    """Assembled entries of user tables holding only their scope-1 cells; empty entries drop out.

    Cells are regrouped per entry (a bounded group) in entry order.
    """
    kept = shipped_cells(headers, cells, families)
    cell = F.struct("pos", *[F.col(c) for c in CELL_FIELDS])
    grouped = kept.groupBy("batch_id", "entry_no").agg(
        *[F.first(c).alias(c) for c in ["table_full", "region", "seq", "write_time", "cluster_ids", "replay"]],
        F.array_sort(F.collect_list(cell)).alias("_cells"))
    return grouped.select(
        "batch_id", "entry_no", F.col("table_full").alias("table_name"), "region", "seq", "write_time",
        "cluster_ids", "replay",
        F.transform("_cells", lambda c: F.struct(*[c[f].alias(f) for f in CELL_FIELDS]))
        .cast(f"array<{CELL_STRUCT}>").alias("cells"))


def topic_records(entries: DataFrame, mapping: dict[str, str], batch_id: int,
                  partitions: int = TOPIC_PARTITIONS, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Topic records of assembled entries: ``topic, partition, offset, key, value, timestamp``.

    Entries are routed by table name; unrouted entries and entries whose rows
    or qualifiers are not UTF-8 are returned as rejects.  The partition is a
    hash of the key.  Offsets number a partition's records in log order from a
    start of the micro-batch's own, so a later batch always follows an earlier
    one and a batch written again gets the same offsets.  Records also ``keep`` the named columns of their entries.
    """
    routed, unrouted = route_topics(entries, mapping, by="table_name")
    encoded, not_text = entries_to_json(routed)
    in_partition = Window.partitionBy("topic", "partition").orderBy("batch_id", "entry_no")
    encoded = encoded.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    records = encoded.select(
        "topic", "partition",
        (F.lit(int(batch_id) << BATCH_OFFSET_BITS) + F.row_number().over(in_partition) - 1).alias("offset"),
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
        F.current_timestamp().alias("timestamp"), *keep)
    rejects = unrouted.select("batch_id", "entry_no", "table_name").withColumn("reason", F.lit("unrouted")) \
        .unionByName(not_text.select("batch_id", "entry_no", "table_name").withColumn("reason", F.lit("not_utf8")))
    return records, rejects


def records_to_cells(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells of decodable topic records with their entry's region, seq and position; ``(cells, rejects)``."""
    entries, rejects = entries_from_json(records, timed=False)
    return entry_cells(entries), rejects


def entry_cells(entries: DataFrame) -> DataFrame:
    """Cells of decoded entries, each with its entry's region and seq and its position there."""
    return entries.select("table_name", "region", "seq", F.posexplode("cells").alias("pos", "c")).select(
        namespace_of("table_name").alias("namespace"), table_of("table_name").alias("table_name"),
        F.col("c.row").alias("row"), F.col("c.family").alias("family"), F.col("c.qualifier").alias("qualifier"),
        F.col("c.ts").alias("ts"), F.col("c.type").alias("type"), F.col("c.value").alias("value"),
        "region", "seq", F.col("pos").cast("int").alias("pos"))
