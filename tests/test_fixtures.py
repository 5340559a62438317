"""Small worked examples: a fruit table, one log entry, two fixed-width records, word counts, sorts, markers."""

from __future__ import annotations

import base64
import itertools
import json

from pyspark.sql import functions as F

from cellar.operators import cells as C
from cellar.operators import changelog as L
from cellar.operators import feed as FD
from cellar.operators import keyed as K
from cellar.operators import reconcile as R
from cellar.operators import snapshots as S
from test_cells import SCHEMA
from test_changelog import CELL_SCHEMA, HEADER_SCHEMA

FRUIT = [(101, "🍉", 800.0), (102, "🍓", 150.0), (103, "🍎", 120.0), (104, "🍋", 200.0), (105, "🍊", 115.0),
         (106, "🍌", 110.0)]
PRODUCT = "id bigint, name string, price double"


def test_fruit_table_steps(spark):
    table = spark.createDataFrame(FRUIT, PRODUCT)
    cells = C.put_rows(table, "manga", "fruit", "id", {"name": ("cf", "name"), "price": ("cf", "price")}, 1)
    assert cells.count() == 12
    assert {bytes(r["value"]) for r in cells.filter(F.col("qualifier") == b"price").collect()} >= {b"800.0"}
    rows = spark.createDataFrame([(107, "🍐", 115.0, 1)], PRODUCT + ", seq bigint")
    seven, _, _ = K.insert_rows(table, rows)
    assert seven.count() == 7
    raised, _ = K.update_where(seven, F.col("id") == 107, {"price": F.col("price") + 1})
    assert raised.filter("id = 107").first()["price"] == 116.0
    back, _ = K.delete_where(raised, F.col("id") == 107)
    assert back.count() == 6


def test_log_entry_json_and_change(spark):
    # Made-up shipment: one entry of two puts on row 107 at a fixed time.
    headers = spark.createDataFrame([(1, 0, "manga:fruit", "encode_region_name", 42, 1700000000000,
                                      ["00000000-0000-0000-0000-000000000000"], False, 2)], HEADER_SCHEMA)
    cells = spark.createDataFrame([(1, 0, b"107", "cf", b"name", 1700000000000, "Put", bytes.fromhex("F09F8D90")),
                                   (1, 1, b"107", "cf", b"price", 1700000000000, "Put", bytes.fromhex("00000073"))],
                                  CELL_SCHEMA)
    entries = L.assemble_entries(headers, cells)
    encoded, _ = L.entries_to_json(entries)
    row = encoded.first()
    assert json.loads(row["key"]) == json.loads(
        '{"clusterIds":["00000000-0000-0000-0000-000000000000"],"encodedRegionName":"encode_region_name",'
        '"sequenceId":42,"tableName":"manga:fruit","writeTime":1700000000000}')
    assert json.loads(row["value"]) == json.loads(
        '{"cells":[{"family":"cf","qualifier":"name","row":"107","timestamp":1700000000000,"type":"Put",'
        '"value":"8J+NkA=="},{"family":"cf","qualifier":"price","row":"107","timestamp":1700000000000,"type":"Put",'
        '"value":"AAAAcw=="}],"families":["cf"],"replay":false}')
    change = L.entries_to_changes(L.flatten_entries(headers, cells)).first()
    assert (change["schema_name"], change["table_name"], change["action"]) == ("manga", "fruit", "INSERTONDUP")
    assert [(c["index"], c["name"]) for c in change["after"]] == [(1, "ROW"), (2, "cf.name"), (3, "cf.price")]
    stats = L.log_stats(headers, cells).first()
    assert (stats["entries"], stats["cells"]) == (1, 2)


def fields(*spec):
    return [FD.Field(i + 1, name, type_, width, length, decimals, key)
            for i, (name, type_, width, length, decimals, key) in enumerate(spec)]


FRUIT_FIELDS = fields(("ID", "INT4", 11, 10, 0, True), ("NAME", "CHAR", 10, 10, 0, False),
                      ("PRICE", "FLTP", 24, 16, 16, False), ("ODQ_CHANGEMODE", "CHAR", 1, 1, 0, False),
                      ("ODQ_ENTITYCNTR", "DEC", 20, 19, 0, False))


def record(spark, text: str, pad: int, pointer="p", mode=None):
    data = text.encode("utf-8") + b"\x00" * pad
    return spark.createDataFrame([("Q", pointer, 0, data)], "queue string, pointer string, record_no bigint, data binary")


FRUIT_TEXT = "       101 " + "🍉" + " " * 8 + "  6.0000000000000000E+02" + "C" + " " * 18 + "1 "


def test_fixed_width_fruit_record(spark):
    rec = record(spark, FRUIT_TEXT, 28)
    assert len(FRUIT_TEXT.encode()) + 28 == 96
    decoded, rejects = FD.decode_records(rec, FRUIT_FIELDS)
    row = decoded.first()
    assert (row["ID"], row["NAME"], row["PRICE"], row["ODQ_CHANGEMODE"], int(row["ODQ_ENTITYCNTR"])) == (
        101, "🍉", 600.0, "C", 1)
    assert rejects.count() == 0
    rows, _ = FD.records_to_json(rec, FRUIT_FIELDS)
    assert json.loads(rows.first()["json"]) == {"ID": 101, "NAME": "🍉", "PRICE": 600.0, "ODQ_CHANGEMODE": "C",
                                               "ODQ_ENTITYCNTR": 1}
    for mode, action, before, after in [("U", "UPDATE", (101, "", 0.0), (101, "🍉", 600.0)),
                                        ("D", "DELETE", (101, "🍉", 600.0), None),
                                        ("C", "INSERT", None, (101, "🍉", 600.0))]:
        text = FRUIT_TEXT.replace("C" + " " * 18, mode + " " * 18)
        decoded, _ = FD.decode_records(record(spark, text, 28), FRUIT_FIELDS)
        change = FD.delta_to_changes(decoded, FRUIT_FIELDS, "SLT~ODP01", "FRUIT2")[0].first()
        assert change["action"] == action and change["key_names"] == ["ID"]
        assert (tuple(change["before"]) if change["before"] else None) == before
        assert (tuple(change["after"]) if change["after"] else None) == after
    bad_mode, _ = FD.decode_records(record(spark, FRUIT_TEXT.replace("C" + " " * 18, "X" + " " * 18), 28),
                                    FRUIT_FIELDS)
    assert FD.delta_to_changes(bad_mode, FRUIT_FIELDS, "c", "n")[1].count() == 1


def test_fixed_width_negative_numbers(spark):
    spec = fields(("ID", "INT4", 11, 10, 0, True), ("BIG_NUMBER", "INT8", 20, 19, 0, False),
                  ("FLOAT_VAL", "FLTP", 24, 16, 16, False), ("DEC_VAL", "DEC", 17, 15, 2, False),
                  ("TS_VAL", "CHAR", 27, 27, 0, False), ("ODQ_CHANGEMODE", "CHAR", 1, 1, 0, False),
                  ("ODQ_ENTITYCNTR", "DEC", 20, 19, 0, False))
    text = ("         1-" + "      9876543210987-" + " -2.7182800000000000E+00" + "        98765.43-"
            + "20250731234501000000000    " + "C" + " " * 18 + "1 ")
    assert len(text.encode()) + 24 == 144
    row = FD.decode_records(record(spark, text, 24), spec)[0].first()
    assert (row["ID"], row["BIG_NUMBER"], row["FLOAT_VAL"], str(row["DEC_VAL"]), row["TS_VAL"]) == (
        -1, -9876543210987, -2.71828, "-98765.43", "20250731234501000000000")


def test_fixed_width_odd_records(spark):
    blank_number = FRUIT_TEXT.replace("       101 ", " " * 11)
    assert FD.decode_records(record(spark, blank_number, 28), FRUIT_FIELDS)[0].first()["ID"] is None
    assert FD.records_to_json(record(spark, blank_number, 28), FRUIT_FIELDS)[1].count() == 1
    truncated = record(spark, FRUIT_TEXT[:30], 0)
    assert FD.decode_records(truncated, FRUIT_FIELDS)[1].count() == 1
    # Made up for the test: the name's bytes deliberately corrupted into invalid UTF-8.
    invalid = spark.createDataFrame([("Q", "p", 0, FRUIT_TEXT.encode().replace("🍉".encode(), b"\xff\xfe\xfd\xfc"))],
                                    "queue string, pointer string, record_no bigint, data binary")
    assert FD.decode_records(invalid, FRUIT_FIELDS)[1].count() == 1
    dated = fields(("D", "DATS", 8, 8, 0, False), ("X", "CHAR", 1, 1, 0, False))
    rows = FD.decode_records(spark.createDataFrame(
        [("Q", "p", 0, b"00000000C"), ("Q", "p", 1, b"20260230C"), ("Q", "p", 2, b"20260228C")],
        "queue string, pointer string, record_no bigint, data binary"), dated)[0].collect()
    assert sorted((r["record_no"], str(r["D"])) for r in rows) == [(0, "None"), (1, "None"), (2, "2026-02-28")]
    for total, runs in [(250, 1), (251, 2)]:
        meta = spark.createDataFrame([("Q", 1, total)], "queue string, field_no int, width int")
        assert FD.fragments_per_record(meta).first()["n"] == runs


def test_snapshot_names():
    assert S.snapshot_name("manga", "fruit", "2025-07-31") == "manga-fruit_250731"
    assert S.clone_name("manga", "fruit", "2025-07-31") == "fruit_250731"


START = [(b"a", 10), (b"a", 20), (b"b", 10), (b"b", 20)]
MARKER_CASES = [
    ([], {b"a": 20, b"b": 20}),
    ([("Delete", b"a", 20)], {b"a": 10, b"b": 20}),
    ([("DeleteColumn", b"a", 20)], {b"b": 20}),
    ([("DeleteFamilyVersion", b"", 20)], {b"a": 10, b"b": 10}),
    ([("DeleteFamily", b"", 20)], {}),
    ([("DeleteFamily", b"", 20), ("Put", b"a", 15)], {}),
    ([("DeleteFamily", b"", 20), ("Put", b"a", 21)], {b"a": 21}),
]


def test_marker_table_any_order_and_twice(spark):
    rows = []
    for case, (added, _) in enumerate(MARKER_CASES):
        base = [("n", f"t{case}", b"r", "cf", q, ts, "Put", b"v%d" % ts, 1, i) for i, (q, ts) in enumerate(START)]
        extra = [("n", f"t{case}", b"r", "cf", q, ts, kind, b"v%d" % ts if kind == "Put" else b"", 2, i)
                 for i, (kind, q, ts) in enumerate(added)]
        for order in itertools.islice(itertools.permutations(base + extra), 0, 3):
            rows += list(order) + list(order)
    got = {}
    for r in C.replay_log(spark.createDataFrame(rows, SCHEMA)).collect():
        got.setdefault(r["table_name"], {})[bytes(r["qualifier"])] = r["ts"]
    for case, (_, expected) in enumerate(MARKER_CASES):
        assert got.get(f"t{case}", {}) == expected, case


def test_replica_comparison_and_mirror(spark):
    def cells(rows):
        out = []
        for i, (ident, name, price) in enumerate(rows):
            key = str(ident).encode()
            out += [("manga", "fruit", key, "cf", b"name", 1, "Put", name.encode(), i, 0),
                    ("manga", "fruit", key, "cf", b"price", 1, "Put", repr(price).encode(), i, 1)]
        return spark.createDataFrame(out, SCHEMA)
    source = cells(FRUIT)
    peer_rows = [f for f in FRUIT if f[0] != 101]
    peer_rows = [(i, n, 151.0 if i == 102 else p) for i, n, p in peer_rows] + [(107, "🍐", 115.0)]
    peer = cells(peer_rows)
    got = {r["status"]: r["rows"] for r in R.verify_replication(source, peer).collect()}
    assert got == {"good": 4, "only_in_source": 1, "only_in_peer": 1, "different": 1, "bad": 3}
    fixed = {r["status"]: r["rows"] for r in R.verify_replication(source, R.apply_mirror(source, peer)).collect()}
    assert fixed == {"good": 6, "only_in_source": 0, "only_in_peer": 0, "different": 0, "bad": 0}
    assert base64.b64encode(bytes.fromhex("F09F8D90")).decode() == "8J+NkA=="
