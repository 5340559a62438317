"""Fixed-width delta feeds: fragments to records, records to typed columns, JSON and row changes.

A feed queue lands as 250-byte fragments ``queue, pointer, package, frag_no,
data``.  A record is a run of ``n = ceil(sum(widths) / 250)`` consecutive
fragments of one pointer; its bytes are the queue's fields in ``field_no``
order, as UTF-8, then NUL padding.

Cutting.  Character fields are ``width`` UTF-16 units of text and the other
fields ``width`` bytes, so a field's start depends on the characters before
it.  The cut is one generated projection per field over the record bytes:
a character field re-encodes a bounded slice (at most 3 bytes per unit) as
UTF-16BE, keeps the first ``width`` units and measures how many UTF-8 bytes
they took.  Everything is a row-local expression inside whole-stage codegen;
no shuffle, no Python.

Field metadata is a handful of rows per queue; it is collected once to
generate the projections.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType)

from cellar.operators.sizing import broadcast_if_small

FRAGMENT_BYTES = 250

# Field types cut by bytes.  The typed decoder takes every other type, unknown ones included, as text.
SMALL_INTEGER_TYPES = ["INT1", "INT2", "INT4"]
DECIMAL_TYPES = ["DEC", "CURR", "QUAN", "PREC", "DF16_DEC", "DF16_SCL", "DF34_DEC", "DF34_SCL"]
DOUBLE_TYPES = ["FLTP", "DF16_RAW", "DF34_RAW"]
BINARY_TYPES = ["RAW", "LRAW", "RAWSTRING"]
BYTE_TYPES = SMALL_INTEGER_TYPES + ["INT8", "DATS", "TIMS"] + DECIMAL_TYPES + DOUBLE_TYPES + BINARY_TYPES
# Control fields every queue ends with.
CHANGE_MODE = "ODQ_CHANGEMODE"
ENTITY_COUNTER = "ODQ_ENTITYCNTR"

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Java's String.trim: every character up to U+0020 at either end, NUL included.
TRIM_CHARACTERS = "".join(chr(c) for c in range(0x21))


@dataclass(frozen=True)
class Field:
    no: int
    name: str
    type: str
    width: int
    length: int
    decimals: int
    is_key: bool


def queue_fields(fields: DataFrame, queue: str) -> list[Field]:
    """The fields of one queue in record order."""
    rows = (fields.filter(F.col("queue") == queue).orderBy("field_no")
            .select("field_no", "field_name", "type", "width", "length", "decimals", "is_key").collect())
    return [Field(r[0], r[1], r[2].upper(), r[3], r[4], r[5], bool(r[6])) for r in rows]  # type names count in any case


def character_types(fields: list[Field]) -> list[str]:
    """The types among ``fields`` that the typed decoder cuts by UTF-16 units."""
    return sorted({f.type for f in fields} - set(BYTE_TYPES))


def queue_info(fields: DataFrame, queue: str) -> dict:
    """``context`` and ``source_name`` of a queue."""
    row = fields.filter(F.col("queue") == queue).select("context", "source_name").first()
    if row is None:
        raise ValueError(f"no fields for queue {queue}")
    return {"context": row[0], "source_name": row[1]}


def fragments_per_record(fields: DataFrame) -> DataFrame:
    """``queue, n``: fragments per record of every queue."""
    return fields.groupBy("queue").agg(
        F.ceil(F.sum("width") / F.lit(FRAGMENT_BYTES)).cast("long").alias("n"))


def merge_fragments(fragments: DataFrame, fields: DataFrame, origin: Column | None = None,
                    runs: dict[str, int] | None = None) -> DataFrame:
    """Whole records from fragments: ``queue, pointer, record_no, n_fragments, data``.

    The k-th fragment of a pointer (``k = frag_no - origin``, origin 0 unless
    given) belongs to record ``k div n``; a short last run is kept.  ``n``
    comes from the field widths unless ``runs`` gives it per queue.  Queues
    with one fragment per record pass through without a shuffle; longer
    records are grouped on (queue, pointer, record_no), groups of at most
    ``n`` rows.
    """
    per_queue = fragments_per_record(fields)
    if runs:
        override = F.create_map(*[F.lit(x) for kv in sorted(runs.items()) for x in kv])
        per_queue = per_queue.withColumn("n", F.coalesce(override[F.col("queue")].cast("long"), F.col("n")))
    sized = fragments.join(broadcast_if_small(per_queue), on="queue", how="inner")
    offset = F.col("frag_no") - (origin if origin is not None else F.lit(0))
    numbered = sized.withColumn("record_no", F.floor(offset / F.col("n")).cast("long"))
    single = numbered.filter(F.col("n") == 1).select(
        "queue", "pointer", "record_no", F.lit(1).alias("n_fragments"), "data")
    multi = (numbered.filter(F.col("n") > 1)
             .groupBy("queue", "pointer", "record_no")
             .agg(F.count(F.lit(1)).cast("int").alias("n_fragments"),
                  F.expr("listagg(data) WITHIN GROUP (ORDER BY frag_no)").alias("data")))
    return single.unionByName(multi)


def fragment_gaps(fragments: DataFrame) -> DataFrame:
    """Pointers whose fragment numbers are not a gap-free run: ``queue, pointer, first, last, fragments``.

    One aggregation per pointer; an empty result means every pointer is whole
    (a missing trailing fragment cannot be seen here and shows as a short
    last record instead).
    """
    per_pointer = fragments.groupBy("queue", "pointer").agg(
        F.min("frag_no").alias("first"), F.max("frag_no").alias("last"),
        F.count_distinct("frag_no").alias("fragments"))
    return per_pointer.filter(F.col("last") - F.col("first") + 1 != F.col("fragments"))


def split_records(fragments: DataFrame, fields: DataFrame) -> DataFrame:
    """Records of which some fragments are missing among ``fragments``: ``queue, pointer, record_no, n``."""
    sized = fragments.join(broadcast_if_small(fragments_per_record(fields)), on="queue").filter("n > 1")
    return (sized.groupBy("queue", "pointer", F.floor(F.col("frag_no") / F.col("n")).alias("record_no"), "n")
            .agg(F.count_distinct("frag_no").alias("present")).filter("present < n").drop("present"))


# ------------------------------------------------------------------ writing


def _field_bytes(f: Field) -> Column:
    """A column's value as the feed writes it, padded with spaces to the field's width; null is blank."""
    value, width = F.col(f"`{f.name}`"), int(f.width)
    if f.type in NUMERIC_TYPES:
        text = F.concat(F.regexp_replace(value.cast("string"), "^-", ""), F.when(value < 0, "-").otherwise(""))
    elif f.type in DOUBLE_TYPES:
        text = value.cast("double").cast("string")
    elif f.type == "DATS":
        text = F.date_format(value, "yyyyMMdd")
    elif f.type == "TIMS":
        text = F.replace(value, F.lit(":"), F.lit(""))
    else:
        text = value.cast("string")
    text = F.coalesce(text, F.lit(""))
    size = F.octet_length(text) if f.type in BYTE_TYPES else (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")
    spaces = F.when(size > width, F.raise_error(F.lit(f"a value of {f.name} is wider than its field of {width}")).cast("string")).otherwise(
        F.repeat(F.lit(" "), width - size))
    parts = (spaces, text) if f.type in NUMERIC_TYPES + DOUBLE_TYPES else (text, spaces)
    return F.concat(*parts).cast("binary")


def land_records(rows: DataFrame, fields: list[Field], queue: str, folder: str) -> int:
    """Write rows as a feed lands them: fixed-width records in 250-byte fragments, stored as a table in ``folder``.

    ``rows`` has a column for each field.  Each task writes a pointer of its own.  Returns the number of fragments per record, which exceeds what the
    widths tell if text takes more bytes than characters.
    """
    spark, place = rows.sparkSession, F.monotonically_increasing_id()
    records = rows.select(F.format_string("%010d", F.shiftright(place, 33)).alias("pointer"), place.bitwiseAND((1 << 33) - 1).alias("record_no"),
                          F.concat(*[_field_bytes(f) for f in fields]).alias("record"))
    records.write.parquet(f"{folder}-records")
    records = spark.read.parquet(f"{folder}-records")
    per_record = -(-(records.agg(F.max(F.octet_length("record"))).first()[0] or 1) // FRAGMENT_BYTES)
    whole = F.expr(f"rpad(record, {per_record * FRAGMENT_BYTES}, X'00')")
    parts = records.select("pointer", "record_no", whole.alias("record"), F.explode(F.sequence(F.lit(0), F.lit(per_record - 1))).alias("part"))
    parts.select(F.lit(queue).alias("queue"), "pointer", F.lit("000001").alias("package"), (F.col("record_no") * per_record + F.col("part")).alias("frag_no"),
                 F.substring("record", F.col("part") * FRAGMENT_BYTES + 1, F.lit(FRAGMENT_BYTES)).alias("data")).write.parquet(folder)
    return per_record


# ------------------------------------------------------------------ cutting


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(TRIM_CHARACTERS))


def cut_fields(records: DataFrame, fields: list[Field], unit_types: list[str]) -> DataFrame:
    """Add ``_t<i>`` (field text), ``_bad<i>`` (invalid UTF-8 inside field i) and the flags ``_short``, ``_split``.

    Fields of ``unit_types`` take ``width`` UTF-16 units of UTF-8 text; the
    others take ``width`` bytes, decoded with U+FFFD for invalid bytes.
    ``_short`` marks a record too short for its fields and ``_split`` a
    surrogate pair cut at a field edge.

    Only character fields move the byte cursor by a data-dependent amount, so
    the cursor is materialised after each of them (three projections each)
    and byte fields are cut at a constant offset from the last cursor in the
    projection that follows; the plan stays a short chain of wide selects.
    """
    df = records.select("*", F.lit(1).cast("int").alias("_c0"))
    cursor, offset, pending, flags = "_c0", 0, [], []

    def byte_columns(at: str) -> list[Column]:
        cols = []
        for j, off, w in pending:
            raw = F.substring("data", F.col(at) + F.lit(off), F.lit(w))
            cols += [F.make_valid_utf8(raw).alias(f"_t{j}"), (~F.is_valid_utf8(raw)).alias(f"_bad{j}"),
                     (F.octet_length(raw) < w).alias(f"_s{j}")]
            flags.append(f"_s{j}")
        return cols

    for i, f in enumerate(fields):
        w = int(f.width)
        if f.type not in unit_types:
            pending.append((i, offset, w))
            offset += w
            continue
        start = F.col(cursor) + F.lit(offset)
        u16 = F.encode(F.make_valid_utf8(F.substring("data", start, F.lit(3 * w))), "UTF-16BE")
        df = df.select("*", u16.alias("_u"), *byte_columns(cursor))
        pending = []
        u = F.col("_u")
        high = F.hex(F.substring(u, 2 * w - 1, 1)).between("D8", "DB")
        text = (F.when(F.octet_length(u) < 2 * w, F.lit(None).cast("string"))
                .when(high, F.decode(F.substring(u, 1, 2 * w - 2), "UTF-16BE"))
                .otherwise(F.decode(F.substring(u, 1, 2 * w), "UTF-16BE")))
        df = df.select(*[c for c in df.columns if c != "_u"], text.alias(f"_t{i}"),
                       (F.octet_length(u) < 2 * w).alias(f"_s{i}"), high.alias(f"_h{i}"))
        flags += [f"_s{i}", f"_h{i}"]
        nbytes = F.coalesce(F.octet_length(F.encode(F.col(f"_t{i}"), "UTF-8")), F.lit(0))
        start = F.col(cursor) + F.lit(offset)
        df = df.select("*", (start + nbytes).alias(f"_c{i + 1}"),
                       (~F.is_valid_utf8(F.substring("data", start, nbytes))).alias(f"_bad{i}"))
        cursor, offset = f"_c{i + 1}", 0
    df = df.select("*", *byte_columns(cursor))
    short = F.lit(False)
    split = F.lit(False)
    for c in flags:
        if c.startswith("_s"):
            short = short | F.col(c)
        else:
            split = split | F.col(c)
    return df.select(*records.columns, *[F.col(f"_t{i}") for i in range(len(fields))],
                     *[F.col(f"_bad{i}") for i in range(len(fields))], short.alias("_short"), split.alias("_split"))


def _moved_minus(text: Column) -> Column:
    """A trailing minus moved to the front (``12-`` becomes ``-12``)."""
    return F.when(text.endswith("-"), F.concat(F.lit("-"), F.substring(text, F.lit(1), F.length(text) - 1))
                  ).otherwise(text)


def _settle(df: DataFrame) -> DataFrame:
    """Route rows through a one-element generator so later filters stay above it.

    Without it the optimizer pushes the reject filter below the projections
    and inlines every field expression into the filter condition, which grows
    the generated code past the JVM method limit.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


NUMERIC_TYPES = SMALL_INTEGER_TYPES + ["INT8"] + DECIMAL_TYPES


def _prepared(records: DataFrame, fields: list[Field], unit_types: list[str], blank_as_null: bool) -> DataFrame:
    """Cut fields, then materialise trimmed texts ``_v<i>`` and, for numeric fields, sign-moved texts ``_m<i>``.

    Trimming takes the fast space trim first and falls back to the full
    control-character trim only when such a character is left at either end.
    """
    cut = cut_fields(records, fields, unit_types)
    flags = ["_short", "_split"] + [f"_bad{i}" for i in range(len(fields))]
    keep = [c for c in records.columns]
    spaced = cut.select(*keep, *flags, *[F.trim(F.col(f"_t{i}")).alias(f"_w{i}") for i in range(len(fields))])
    trimmed = []
    for i in range(len(fields)):
        w = F.col(f"_w{i}")
        control = (F.length(w) > 0) & ((F.substring(w, 1, 1) < F.lit(" ")) | (F.substring(w, -1, 1) < F.lit(" ")))
        trimmed.append(F.when(control, _trim(w)).otherwise(w).alias(f"_x{i}"))
    df = spaced.select(*keep, *flags, *trimmed)
    blanked = []
    for i in range(len(fields)):
        x = F.col(f"_x{i}")
        blanked.append((F.when(x != "", x) if blank_as_null else F.coalesce(x, F.lit(""))).alias(f"_v{i}"))
    df = df.select(*keep, *flags, *blanked)
    moved = [_moved_minus(F.col(f"_v{i}")).alias(f"_m{i}") for i, f in enumerate(fields) if f.type in NUMERIC_TYPES]
    return df.select("*", *moved)


def decode_records(records: DataFrame, fields: list[Field]) -> tuple[DataFrame, DataFrame]:
    """Typed columns from merged records; returns ``(decoded, rejects)`` (see ``decode_tagged``)."""
    return split_tagged(decode_tagged(records, fields), [f.name for f in fields])


def decode_tagged(records: DataFrame, fields: list[Field]) -> DataFrame:
    """Typed columns from merged records, every record tagged ``_reject`` and keeping ``data``.

    Character fields take ``width`` UTF-16 units, others ``width`` bytes; values
    are trimmed, blank is null; integers and decimals take a trailing minus;
    dates are ``yyyyMMdd`` (invalid gives null) and times become ``HH:mm:ss``.
    A record that is short, holds invalid UTF-8 in a field, splits a surrogate
    pair at a field edge or has an unparsable number is rejected.
    """
    df = _prepared(records, fields, character_types(fields), blank_as_null=True)
    values, failed = [], [F.col("_short"), F.col("_split")]
    for i, f in enumerate(fields):
        source = F.col(f"_m{i}") if (f.type in SMALL_INTEGER_TYPES or f.type in ("INT8",) or f.type in DECIMAL_TYPES) \
            else F.col(f"_v{i}")
        value, dtype = _parse(source, f)
        values.append(value.cast(dtype).alias(f.name))
        failed.append(F.col(f"_bad{i}"))
        if _fails_parse(f.type):
            failed.append(F.col(f"_v{i}").isNotNull() & F.col(f.name).isNull())
    keep = [c for c in records.columns if c != "data"]
    typed = df.select(*keep, "data", *[c for c in df.columns if c.startswith("_") and not c.startswith(("_v", "_m"))],
                      *[F.col(f"_v{i}") for i in range(len(fields))], *values)
    bad = F.lit(False)
    for c in failed:
        bad = bad | F.coalesce(c, F.lit(True))
    return _settle(typed.select(*keep, "data", bad.alias("_reject"), *[f.name for f in fields]))


def split_tagged(tagged: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejects)`` of records tagged with ``_reject``.

    Accepted rows keep the record key and ``values``; rejects keep the key
    and the raw ``data``.  A job that needs both can write ``tagged`` once
    and split what it wrote, so the decoding runs a single time.
    """
    keep = [c for c in tagged.columns if c not in ["data", "_reject"] + values]
    accepted = tagged.filter(~F.col("_reject")).select(*keep, *values)
    rejects = tagged.filter(F.col("_reject")).select(*keep, "data")
    return accepted, rejects


def _parse(text: Column, f: Field) -> tuple[Column, DataType]:
    """Typed value of a trimmed field text (null when blank or when it does not parse).

    Integer and decimal types expect the text with its minus already moved.
    """
    t = f.type
    if t in SMALL_INTEGER_TYPES or t == "INT8":
        target = LongType() if t == "INT8" else IntegerType()
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(target)), target
    if t in DECIMAL_TYPES:
        target = DecimalType(max(min(int(f.length), 38), 1), max(min(int(f.decimals), int(f.length), 38), 0))
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(target)), target
    if t in DOUBLE_TYPES:
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")), DoubleType()
    if t == "DATS":
        return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd")), DateType()
    if t == "TIMS":
        return F.when(text.rlike(r"^[0-9]{6}$"), F.concat_ws(":", F.substring(text, 1, 2), F.substring(text, 3, 2),
                                                              F.substring(text, 5, 2))), StringType()
    if t in BINARY_TYPES:
        return F.encode(text, "UTF-8"), BinaryType()
    return text, StringType()


def _fails_parse(t: str) -> bool:
    return t in SMALL_INTEGER_TYPES or t == "INT8" or t in DECIMAL_TYPES or t in DOUBLE_TYPES


# ------------------------------------------------------------------ JSON export

JSON_UNIT_TYPES = ["CHAR"]


def _json_number(text: Column) -> Column:
    """A decimal number's text as JSON writes it, with all of its digits."""
    text = F.regexp_replace(F.regexp_replace(text, r"^\+", ""), r"^(-?)0*(?=[0-9])", "$1")
    return F.regexp_replace(F.regexp_replace(text, r"^(-?)\.", "$10."), r"\.(?=\z|[eE])", "")


def _json_object(members: list[Column], fields: list[Field]) -> Column:
    """A JSON object of the members; DEC members hold the text of their number."""
    parts = []
    for is_number, group in groupby(zip(members, fields), key=lambda mf: mf[1].type == "DEC"):
        if is_number:
            parts += [F.concat(F.lit(json.dumps(f.name) + ":"), m) for m, f in group]
        else:
            whole = F.to_json(F.struct(*[m for m, _ in group]))
            parts.append(F.substring(whole, F.lit(2), F.length(whole) - 2))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def records_to_json(records: DataFrame, fields: list[Field]) -> tuple[DataFrame, DataFrame]:
    """One JSON object per record; ``(rows, rejects)`` (see ``json_tagged``)."""
    return split_tagged(json_tagged(records, fields), ["json"])


def json_tagged(records: DataFrame, fields: list[Field]) -> DataFrame:
    """One JSON object per record under the JSON decoder's rules, tagged ``_reject``.

    CHAR fields take ``width`` UTF-16 units and reject invalid UTF-8; other
    fields take ``width`` bytes with U+FFFD for invalid bytes.  INT4 and INT8
    become integers, FLTP a double and DEC a decimal number (a blank or bad
    value rejects the record); every other type stays trimmed text.
    """
    df = _prepared(records, fields, JSON_UNIT_TYPES, blank_as_null=False)
    members, failed = [], [F.col("_short"), F.col("_split")]
    for i, f in enumerate(fields):
        m, v = F.col(f"_m{i}"), F.col(f"_v{i}")
        if f.type in ("INT4", "INT8"):
            value = F.when(m.rlike(INTEGER_PATTERN), m.try_cast("long" if f.type == "INT8" else "int"))
        elif f.type == "FLTP":
            value = F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))
        elif f.type == "DEC":
            value = F.when(m.rlike(DECIMAL_PATTERN), _json_number(m))
        else:
            value = None
        if value is None:
            members.append(v.alias(f.name))
        else:
            members.append(value.alias(f.name))
            failed.append(F.col(f"_n{i}").isNull())
            df = df.withColumn(f"_n{i}", value)
            members[-1] = F.col(f"_n{i}").alias(f.name)
        if f.type in JSON_UNIT_TYPES:
            failed.append(F.col(f"_bad{i}"))
    bad = F.lit(False)
    for c in failed:
        bad = bad | F.coalesce(c, F.lit(True))
    keep = [c for c in records.columns if c != "data"]
    return _settle(df.select(*keep, "data", bad.alias("_reject"), _json_object(members, fields).alias("json")))


# ------------------------------------------------------------------ row changes

MODE_ACTIONS = {"C": "INSERT", "U": "UPDATE", "D": "DELETE"}


def _filler(f: Field) -> Column:
    """The placeholder of a non-key column in an update's before image."""
    if f.type in SMALL_INTEGER_TYPES or f.type == "INT8" or f.type in DECIMAL_TYPES:
        return F.lit(0)
    if f.type in DOUBLE_TYPES:
        return F.lit(0.0)
    if f.type in ["DATS"] + BINARY_TYPES:
        return F.lit(None)
    return F.lit("")


def delta_to_changes(decoded: DataFrame, fields: list[Field], context: str, source_name: str
                     ) -> tuple[DataFrame, DataFrame]:
    """Row changes from decoded feed records by change mode; ``(changes, rejects)``.

    C gives INSERT (after image only), D gives DELETE (before image, the whole
    row), U gives UPDATE (after image the row; before image the real key and
    fillers).  Other modes, blank included, are rejected.  Control fields are
    not part of the images.
    """
    data = [f for f in fields if f.name not in (CHANGE_MODE, ENTITY_COUNTER)]
    image = F.struct(*[F.col(f.name) for f in data])
    before_update = F.struct(*[(F.col(f.name) if f.is_key else _filler(f).cast(decoded.schema[f.name].dataType))
                               .alias(f.name) for f in data])
    mode = F.col(CHANGE_MODE)
    action = F.create_map(*[F.lit(x) for kv in MODE_ACTIONS.items() for x in kv])[mode]
    tagged = decoded.withColumn("action", action)
    keep = [c for c in decoded.columns if c not in [f.name for f in fields]]
    null_image = F.lit(None).cast(decoded.select(image.alias("i")).schema["i"].dataType)
    changes = tagged.filter(F.col("action").isNotNull()).select(
        *keep, F.lit(context).alias("schema_name"), F.lit(source_name).alias("table_name"), "action",
        F.array(*[F.lit(f.name) for f in data if f.is_key]).cast("array<string>").alias("key_names"),
        F.when(mode == "D", image).when(mode == "U", before_update).otherwise(null_image).alias("before"),
        F.when(mode == "D", null_image).otherwise(image).alias("after"))
    return changes, tagged.filter(F.col("action").isNull()).drop("action")
