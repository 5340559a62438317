"""The fixed-width decoders against a byte-by-byte Python decoder written from the same rules."""

from __future__ import annotations

import datetime
import json
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from cellar.operators import feed as FD
from cellar.plans import feed as jobs
from cellar.plans.streams import CATALOG_COLUMNS
from cellar.plans.tables import product_cells
from cellar.sources.tables import read_table
from cellar.streaming import feed as FS
from conftest import norm

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INT_RANGE = {"INT1": 31, "INT2": 31, "INT4": 31, "INT8": 63}


class Reject(Exception):
    pass


def take_units(data: bytes, pos: int, width: int) -> tuple[str, int]:
    """``width`` UTF-16 units of UTF-8 text from ``pos``: (text, bytes used)."""
    units, i, chars = 0, pos, []
    while units < width:
        if i >= len(data):
            raise Reject("short")
        lead = data[i]
        n = 1 if lead < 0x80 else 2 if lead >> 5 == 6 else 3 if lead >> 4 == 14 else 4 if lead >> 3 == 30 else 0
        if n == 0:
            raise Reject("invalid")
        try:
            ch = data[i:i + n].decode("utf-8")
        except UnicodeDecodeError:
            raise Reject("invalid") from None
        u = 2 if ord(ch) > 0xFFFF else 1
        if units + u > width:
            raise Reject("split")
        chars.append(ch)
        units += u
        i += n
    return "".join(chars), i - pos


def cut(data: bytes, fields, unit_types, strict_bytes: bool) -> list[str]:
    pos, out = 0, []
    for f in fields:
        if f.type in unit_types:
            text, used = take_units(data, pos, f.width)
            pos += used
        else:
            raw = data[pos:pos + f.width]
            if len(raw) < f.width:
                raise Reject("short")
            if strict_bytes:
                try:
                    text = raw.decode("utf-8")
                except UnicodeDecodeError:
                    raise Reject("invalid") from None
            else:
                text = raw.decode("utf-8", errors="replace")
            pos += f.width
        out.append(text.strip("".join(chr(c) for c in range(0x21))))
    return out


def moved(t: str) -> str:
    return "-" + t[:-1] if t.endswith("-") else t


def typed(t: str, f):
    if t == "":
        return None
    if f.type in INT_RANGE:
        m = moved(t)
        if not INT_RE.match(m) or abs(int(m)) > 2 ** INT_RANGE[f.type]:
            raise Reject("number")
        return int(m)
    if f.type in ("DEC", "CURR", "QUAN"):
        m = moved(t)
        if not DEC_RE.match(m):
            raise Reject("number")
        try:
            d = Decimal(m).quantize(Decimal(1).scaleb(-f.decimals), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            raise Reject("number") from None
        if len(d.as_tuple().digits) > f.length:
            raise Reject("number")
        return d
    if f.type == "FLTP":
        if not DEC_RE.match(t):
            raise Reject("number")
        return float(t)
    if f.type == "DATS":
        try:
            return datetime.datetime.strptime(t, "%Y%m%d").date() if re.fullmatch(r"[0-9]{8}", t) else None
        except ValueError:
            return None
    if f.type == "TIMS":
        return f"{t[0:2]}:{t[2:4]}:{t[4:6]}" if re.fullmatch(r"[0-9]{6}", t) else None
    if f.type == "RAW":
        return t.encode("utf-8")
    return t


def same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-12)
    if isinstance(a, (bytes, bytearray)):
        return bytes(a) == bytes(b)
    return a == b


@pytest.fixture(scope="module")
def feed(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return read_table(spark, folder, "feed_fragments"), read_table(spark, folder, "feed_fields")


@pytest.mark.parametrize("queue", ["LEDGER_DELTA", "PRODUCT_DELTA"])
def test_typed_decoder_matches_brute_force(feed, queue):
    fragments, fields = feed
    spec = FD.queue_fields(fields, queue)
    records = FD.merge_fragments(fragments.filter(F.col("queue") == queue), fields)
    decoded, rejects = FD.decode_records(records, spec)
    got = {(r["pointer"], r["record_no"]): r for r in decoded.collect()}
    rejected = {(r["pointer"], r["record_no"]) for r in rejects.collect()}
    expected, expected_rejects = {}, set()
    for r in records.collect():
        k = (r["pointer"], r["record_no"])
        try:
            expected[k] = [typed(t, f) for t, f in zip(cut(bytes(r["data"]), spec, FD.character_types(spec), True), spec)]
        except Reject:
            expected_rejects.add(k)
    assert rejected == expected_rejects
    assert set(got) == set(expected)
    for k, values in expected.items():
        for f, v in zip(spec, values):
            assert same(got[k][f.name], v), (k, f.name, got[k][f.name], v)


def json_value(t: str, f):
    if f.type in ("INT4", "INT8"):
        m = moved(t)
        if not INT_RE.match(m):
            raise Reject("number")
        return int(m)
    if f.type == "FLTP":
        if not DEC_RE.match(t):
            raise Reject("number")
        return float(t)
    if f.type == "DEC":
        m = moved(t)
        if not DEC_RE.match(m):
            raise Reject("number")
        return float(Decimal(m))
    return t


@pytest.mark.parametrize("queue", ["LEDGER_DELTA", "PRODUCT_DELTA"])
def test_json_export_matches_brute_force(feed, queue):
    fragments, fields = feed
    spec = FD.queue_fields(fields, queue)
    records = FD.merge_fragments(fragments.filter(F.col("queue") == queue), fields).drop("n_fragments")
    rows, rejects = FD.records_to_json(records, spec)
    got = {(r["pointer"], r["record_no"]): json.loads(r["json"]) for r in rows.collect()}
    rejected = {(r["pointer"], r["record_no"]) for r in rejects.collect()}
    expected, expected_rejects = {}, set()
    for r in records.collect():
        k = (r["pointer"], r["record_no"])
        try:
            texts = cut(bytes(r["data"]), spec, FD.JSON_UNIT_TYPES, False)
            expected[k] = {f.name: json_value(t, f) for t, f in zip(texts, spec)}
        except Reject:
            expected_rejects.add(k)
    assert rejected == expected_rejects
    assert set(got) == set(expected)
    for k, obj in expected.items():
        for name, v in obj.items():
            assert same(got[k][name], v), (k, name, got[k][name], v)


def test_every_field_type(spark):
    """One field of each type, eight wide, with a made-up value."""
    texts = {"12-": ["INT1", "INT2", "INT4", "INT8", "DEC", "CURR", "QUAN", "PREC", "DF16_DEC", "DF16_SCL", "DF34_DEC", "DF34_SCL"],
             "1.5": ["FLTP", "DF16_RAW", "DF34_RAW"], "20260331": ["DATS"], "123456": ["TIMS"], "ab": ["RAW", "LRAW", "RAWSTRING"],
             "äö": ["CHAR", "NUMC", "STRING", "SSTRING", "CUKY", "UNIT", "LANG", "CLNT", "ACCP", "LCHR", "VARC", "NEW"]}
    wanted = {"12-": -12, "1.5": 1.5, "20260331": datetime.date(2026, 3, 31), "123456": "12:34:56", "ab": b"ab", "äö": "äö"}
    spec = [FD.Field(n, t, t, 8, 10, 2, False) for n, (t, _) in enumerate((t, x) for x in texts for t in texts[x])]
    data = "".join(x.ljust(8) for x in texts for _ in texts[x]).encode()
    good, bad = FD.decode_records(spark.createDataFrame([("q", data)], "queue string, data binary"), spec)
    assert bad.count() == 0
    row = good.first()
    for text, types in texts.items():
        assert all(row[t] == wanted[text] for t in types), text


def test_json_export_keeps_all_digits(spark):
    spec = [FD.Field(0, "A", "CHAR", 2, 2, 0, True), FD.Field(1, "N", "DEC", 36, 31, 3, False), FD.Field(2, "M", "DEC", 6, 5, 2, False)]
    numbers = {"1234567890123456789012345678.901": ".50-", "007.": "+0"}
    rows = [("q", ("a ".ljust(2) + n.ljust(36) + m.ljust(6)).encode()) for n, m in numbers.items()]
    good, _ = FD.records_to_json(spark.createDataFrame(rows, "queue string, data binary"), spec)
    got = [json.loads(r["json"], parse_float=Decimal) for r in good.collect()]
    assert got == [{"A": "a", "N": Decimal("1234567890123456789012345678.901"), "M": Decimal("-0.50")}, {"A": "a", "N": 7, "M": 0}]


def test_merge_keeps_short_last_run(spark):
    fields = spark.createDataFrame([("Q", 1, 300)], "queue string, field_no int, width int")
    frags = spark.createDataFrame([("Q", "p", "1", i, bytes([i])) for i in range(5)],
                                  "queue string, pointer string, package string, frag_no bigint, data binary")
    out = sorted((r["record_no"], r["n_fragments"], bytes(r["data"])) for r in FD.merge_fragments(frags, fields).collect())
    assert out == [(0, 2, b"\x00\x01"), (1, 2, b"\x02\x03"), (2, 1, b"\x04")]


def test_run_length_override_and_gaps(spark):
    fields = spark.createDataFrame([("Q", 1, 100)], "queue string, field_no int, width int")
    frags = spark.createDataFrame([("Q", "p", "1", i, bytes([i])) for i in (0, 1, 2, 3, 5)],
                                  "queue string, pointer string, package string, frag_no bigint, data binary")
    merged = FD.merge_fragments(frags, fields, runs={"Q": 2})
    assert sorted((r["record_no"], r["n_fragments"]) for r in merged.collect()) == [(0, 2), (1, 2), (2, 1)]
    gaps = FD.fragment_gaps(frags).collect()
    assert [(r["pointer"], r["first"], r["last"], r["fragments"]) for r in gaps] == [("p", 0, 5, 5)]


def decoded_by_hand(records, spec):
    """Accepted records in order, as ``(pointer, record_no, {field: value})``."""
    for r in sorted(records.collect(), key=lambda r: (r["pointer"], r["record_no"])):
        try:
            values = [typed(t, f) for t, f in zip(cut(bytes(r["data"]), spec, FD.character_types(spec), True), spec)]
            yield r["pointer"], r["record_no"], dict(zip([f.name for f in spec], values))
        except Reject:
            pass


def in_two_pointers(fragments, queue, fragments_per_record=1):
    """A queue's fragments with the second half of its records under a later pointer."""
    own = fragments.filter(F.col("queue") == queue)
    half = own.agg(F.max("frag_no")).first()[0] // 2 // fragments_per_record * fragments_per_record
    later = F.col("frag_no") >= half
    return own.withColumn("pointer", F.when(later, "2").otherwise("1")).withColumn("frag_no", F.when(later, F.col("frag_no") - half).otherwise(F.col("frag_no")))


def test_ledger_table_is_the_same_after_one_load_or_two(spark, feed, tmp_path):
    fragments, fields = feed
    spec = FD.queue_fields(fields, jobs.LEDGER_QUEUE)
    landed = in_two_pointers(fragments, jobs.LEDGER_QUEUE, 2)
    expected = {}
    for _, _, row in decoded_by_hand(FD.merge_fragments(landed, fields), spec):
        key = row["DOC_NO"], row["LINE_NO"]
        if None not in key and row["ODQ_CHANGEMODE"] in ("C", "U", "D"):
            expected.pop(key, None)
            if row["ODQ_CHANGEMODE"] != "D":
                expected[key] = row
    once = jobs.update_table(landed, fields, jobs.LEDGER_QUEUE, str(tmp_path / "once")).collect()
    assert len(once) == len(expected) > 100
    for r in once:
        assert all(same(r[c], expected[r["DOC_NO"], r["LINE_NO"]][c]) for c in r.asDict())
    jobs.update_table(landed.filter("pointer = '1'"), fields, jobs.LEDGER_QUEUE, str(tmp_path / "twice"))
    twice = jobs.update_table(landed, fields, jobs.LEDGER_QUEUE, str(tmp_path / "twice"))
    again = jobs.update_table(landed, fields, jobs.LEDGER_QUEUE, str(tmp_path / "twice"))  # nothing new
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, again.collect())) == sorted(map(repr, once))


def test_delta_extraction_reads_what_landed_after_a_position(spark, feed, tmp_path):
    fragments, fields = feed
    landed = in_two_pointers(fragments, jobs.PRODUCT_QUEUE)
    spec = FD.queue_fields(fields, jobs.PRODUCT_QUEUE)
    expected = {(p, n): row for p, n, row in decoded_by_hand(FD.merge_fragments(landed, fields), spec)}
    for mode, after, pointers in (("D", "1", "2"), ("D", None, "12"), ("F", "1", "12"), ("D", "2", "")):
        records, reached = jobs.extract_feed(landed, fields, jobs.PRODUCT_QUEUE, str(tmp_path / f"{mode}{after}"), mode, after)
        got = {(r["pointer"], r["record_no"]): r for r in records.collect()}
        assert got.keys() == {k for k in expected if k[0] in pointers} and reached == "2"
        assert all(same(r[f.name], expected[k][f.name]) for k, r in got.items() for f in spec)
    with pytest.raises(ValueError):
        jobs.extract_feed(landed, fields, jobs.PRODUCT_QUEUE, str(tmp_path), "X")


def test_landed_records_come_back_as_they_were(spark, tmp_path):
    spec = [FD.Field(1, "id", "INT8", 20, 19, 0, True), FD.Field(2, "text", "CHAR", 6, 6, 0, False), FD.Field(3, "amount", "DEC", 12, 10, 2, False),
            FD.Field(4, "rate", "FLTP", 24, 16, 16, False), FD.Field(5, "day", "DATS", 8, 8, 0, False), FD.Field(6, "at", "TIMS", 6, 6, 0, False),
            FD.Field(7, "raw", "RAW", 300, 300, 0, False)]
    day = datetime.date(2026, 3, 31)
    rows = [(-5, "a 😀é", Decimal("-12.50"), -1e-7, day, "23:59:59", "日本"), (7, None, None, None, None, None, None), (8, "  ", Decimal("0.00"), 1e300, day, "00:00:00", "x" * 300)]
    table = spark.createDataFrame(rows, "id bigint, text string, amount decimal(10,2), rate double, day date, at string, raw string")
    per_record = FD.land_records(table, spec, "Q", str(tmp_path / "fragments"))
    fields = spark.createDataFrame([("Q", f.no, f.name, f.type.lower(), f.width, f.length, f.decimals, f.is_key) for f in spec],
                                   "queue string, field_no int, field_name string, type string, width int, length int, decimals int, is_key boolean")
    records, _ = jobs.extract_feed(spark.read.parquet(str(tmp_path / "fragments")), fields, "Q", str(tmp_path / "run"), runs={"Q": per_record})
    got = {r["id"]: [r[f.name] for f in spec] for r in records.collect()}
    for row in rows:
        want = [None if isinstance(v, str) and not v.strip() else v for v in row]
        want[-1] = want[-1] and want[-1].encode()
        assert all(same(a, b) for a, b in zip(got[row[0]], want))
    with pytest.raises(Exception, match="wider than its field"):
        FD.land_records(table.withColumn("text", F.lit("too long")), spec, "Q", str(tmp_path / "wide"))


def test_reread_package_holds_the_records_of_its_fragments(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    fragments, fields = (read_table(spark, folder, n) for n in ("feed_fragments", "feed_fields"))
    spec = FD.queue_fields(fields, jobs.PRODUCT_QUEUE)
    own = fragments.filter((F.col("queue") == jobs.PRODUCT_QUEUE) & (F.col("package") == jobs.REREAD_PACKAGE))
    first = own.agg(F.min("pointer")).first()[0]
    own = own.filter(F.col("pointer") == first)
    start = own.agg(F.min("frag_no")).first()[0]
    expected = {n: row for _, n, row in decoded_by_hand(FD.merge_fragments(own.withColumn("frag_no", F.col("frag_no") - start), fields), spec)}
    got = {r["record_no"]: r for r in jobs.reread_feed_package(spark, folder).collect()}
    assert got.keys() == expected.keys() and got
    assert all(same(r[f.name], expected[n][f.name]) for n, r in got.items() for f in spec)


def catalog_by_hand(products, changes) -> list:
    """Visible catalog cells after one change at a time, in feed order, on a plain dictionary."""
    table = {str(r["row"], "utf-8"): {} for r in products}
    for r in products:
        table[str(r["row"], "utf-8")][str(r["qualifier"], "utf-8")] = bytes(r["value"])
    for c in sorted(changes, key=lambda c: (c["pointer"].encode(), c["record_no"])):
        image = c["before"] if c["action"] == "DELETE" else c["after"]
        if image["ID"] is None:
            continue
        if c["action"] == "DELETE":
            table.pop(str(image["ID"]), None)
            continue
        row = table.setdefault(str(image["ID"]), {})
        texts = {"name": image["NAME"], "price": image["PRICE_TEXT"], "valid_from": image["VALID_FROM"] and image["VALID_FROM"].isoformat()}
        row |= {q: v.encode() for q, v in texts.items() if v is not None}
    return sorted((k.encode(), "cf", q.encode(), v) for k, row in table.items() for q, v in row.items())


def test_wide_table_follows_its_feed_in_any_order_of_arrival(spark, data_root, feed, tmp_path):
    """The later pointer lands first, a restart reads the earlier one, and another restart reads the later one again."""
    fragments, fields = feed
    landed, landing, target = in_two_pointers(fragments, jobs.PRODUCT_QUEUE), tmp_path / "landing", str(tmp_path / "catalog")
    landed.write.parquet(str(tmp_path / "all"))
    landed = spark.read.parquet(str(tmp_path / "all"))
    first, last = landed.agg(F.min("pointer"), F.max("pointer")).first()
    products = product_cells(read_table(spark, os.path.join(data_root, "sf0.001"), "products"))
    FS.start_followed_table(products, target)

    def land_and_follow(pointer, name):
        landed.filter(F.col("pointer") == pointer).write.parquet(str(landing / name))
        FS.follow_feed(spark, str(landing), fields, jobs.PRODUCT_QUEUE, CATALOG_COLUMNS, "cf", target, str(tmp_path / "rejects"),
                       str(tmp_path / "checkpoint")).run(300)
        return sorted(tuple(map(norm, r)) for r in FS.read_followed_table(spark, target).collect())

    land_and_follow(last, "feed_fragments-1.parquet")
    got = land_and_follow(first, "feed_fragments-2.parquet")
    spec = FD.queue_fields(fields, jobs.PRODUCT_QUEUE)
    decoded, _ = FD.decode_records(FD.merge_fragments(landed, fields).drop("n_fragments"), spec)
    changes, _ = FD.delta_to_changes(decoded, spec, "SHOP", "PRODUCT")
    with_text = changes.withColumn("after", F.col("after").withField("PRICE_TEXT", F.col("after.PRICE").cast("string")))
    assert first < last and {r["action"] for r in changes.select("action").distinct().collect()} == {"INSERT", "UPDATE", "DELETE"}
    assert got == catalog_by_hand(products.collect(), with_text.collect())
    assert land_and_follow(last, "feed_fragments-3.parquet") == got
