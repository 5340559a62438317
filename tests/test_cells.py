"""Replay, versions, scans and writes of wide-column cells on small hand-built tables."""

from __future__ import annotations


from cellar.operators import cells as C
from conftest import rows_of

SCHEMA = ("namespace string, table_name string, row binary, family string, qualifier binary, ts bigint, "
          "type string, value binary, seq bigint, pos int")
LONG_MAX = 9223372036854775807


def cell(row, family, qualifier, ts, type_, value, seq=1, pos=0, ns="n", table="t"):
    return (ns, table, row, family, qualifier, ts, type_, value, seq, pos)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def visible(spark, rows):
    return {(bytes(r["row"]), r["family"], bytes(r["qualifier"])): (r["ts"], bytes(r["value"]))
            for r in C.replay_log(frame(spark, rows)).collect()}


def test_each_marker_kind(spark):
    rows = [
        cell(b"r", "f", b"a", 10, "Put", b"a10"), cell(b"r", "f", b"a", 20, "Put", b"a20"),
        cell(b"r", "f", b"a", 20, "Delete", b""),                       # hides a@20 only
        cell(b"r", "f", b"b", 10, "Put", b"b10"), cell(b"r", "f", b"b", 30, "Put", b"b30"),
        cell(b"r", "f", b"b", 30, "DeleteColumn", b""),                 # hides b@<=30
        cell(b"r", "f", b"c", 40, "Put", b"c40"), cell(b"r", "f", b"d", 40, "Put", b"d40"),
        cell(b"r", "f", b"", 40, "DeleteFamilyVersion", b""),           # hides every qualifier @40
        cell(b"r", "f", b"c", 39, "Put", b"c39"),
        cell(b"r", "g", b"x", 5, "Put", b"x5"), cell(b"r", "g", b"x", 50, "Put", b"x50"),
        cell(b"r", "g", b"", 49, "DeleteFamily", b""),                  # hides family g @<=49
    ]
    assert visible(spark, rows) == {
        (b"r", "f", b"a"): (10, b"a10"),
        (b"r", "f", b"c"): (39, b"c39"),
        (b"r", "g", b"x"): (50, b"x50"),
    }


def test_ties_duplicates_and_newest_long(spark):
    rows = [
        cell(b"r", "f", b"q", 7, "Put", b"old", seq=1, pos=0),
        cell(b"r", "f", b"q", 7, "Put", b"new", seq=2, pos=0),
        cell(b"r", "f", b"q", 7, "Put", b"new", seq=2, pos=0),          # delivered twice
        cell(b"r", "f", b"p", 7, "Put", b"lo", seq=3, pos=1),
        cell(b"r", "f", b"p", 7, "Put", b"hi", seq=3, pos=2),
        cell(b"r", "f", b"z", LONG_MAX, "Put", b"untimed"), cell(b"r", "f", b"z", 99, "Put", b"timed"),
        cell(b"\xff\x00", "f", b"q", 1, "Put", b"\xfe"),                  # binary key and value
    ]
    assert visible(spark, rows) == {
        (b"r", "f", b"q"): (7, b"new"),
        (b"r", "f", b"p"): (7, b"hi"),
        (b"r", "f", b"z"): (LONG_MAX, b"untimed"),
        (b"\xff\x00", "f", b"q"): (1, b"\xfe"),
    }


def test_marker_order_does_not_matter(spark):
    rows = [cell(b"r", "f", b"q", 5, "DeleteColumn", b"", seq=1), cell(b"r", "f", b"q", 5, "Put", b"v", seq=9),
            cell(b"r", "f", b"q", 6, "Put", b"w", seq=0)]
    assert visible(spark, rows) == {(b"r", "f", b"q"): (6, b"w")}
    assert visible(spark, list(reversed(rows))) == {(b"r", "f", b"q"): (6, b"w")}


def test_retain_versions_ttl_and_min_versions(spark):
    now = 1_000_000
    rows = [cell(b"r", "f", b"q", now - i * 1000, "Put", str(i).encode()) for i in range(6)]
    rows += [cell(b"r", "h", b"q", now - i * 1000, "Put", str(i).encode()) for i in range(3)]
    families = spark.createDataFrame([("n", "t", "f", 4, 2, 2)],
                                     "namespace string, table_name string, family string, versions int, "
                                     "min_versions int, ttl_s int")
    out = C.retain_versions(frame(spark, rows), families, now)
    kept = sorted((r["family"], r["rank"]) for r in out.collect())
    # f: versions 4, ttl 2 s keeps ranks 1-3 by age (ts >= now - 2000) and ranks 1-2 always; h: unlisted, 1 version
    assert kept == [("f", 1), ("f", 2), ("f", 3), ("h", 1)]


def test_get_cells_absent_gives_null(spark):
    cells = frame(spark, [cell(b"r", "f", b"q", 1, "Put", b"v")])
    lookups = spark.createDataFrame([("n", "t", b"r", "f", b"q"), ("n", "t", b"r", "f", b"missing")],
                                    "namespace string, table_name string, row binary, family string, qualifier binary")
    got = {bytes(r["qualifier"]): r["value"] for r in C.get_cells(cells, lookups).collect()}
    assert got == {b"q": b"v", b"missing": None}


def test_count_rows_counts_keys_not_cells(spark):
    rows = [cell(b"hot", "f", str(i).encode(), 1, "Put", b"v") for i in range(50)]
    rows += [cell(b"cold", "f", b"q", 1, "Put", b"v"), cell(b"gone", "f", b"q", 1, "Put", b"v"),
             cell(b"gone", "f", b"", 2, "DeleteFamily", b"")]
    families = spark.createDataFrame([("n", "t", "f"), ("hbase", "meta", "info")],
                                     "namespace string, table_name string, family string")
    got = {(r["namespace"], r["table_name"]): r["rows"] for r in C.count_rows(frame(spark, rows), families).collect()}
    assert got == {("n", "t"): 2, ("hbase", "meta"): 0}


def test_put_rows_text_values(spark):
    products = spark.createDataFrame([(1, "a ", 5.0), (2, None, 1e7), (3, "x", 0.0001), (4, "y", 582.15)],
                                     "id bigint, name string, price double")
    out = C.put_rows(products, "retail", "catalog", "id", {"name": ("cf", "name"), "price": ("cf", "price")}, 9)
    got = {(bytes(r["row"]), bytes(r["qualifier"])): bytes(r["value"]) for r in out.collect()}
    assert got == {(b"1", b"name"): b"a ", (b"1", b"price"): b"5.0", (b"2", b"price"): b"1.0E7",
                   (b"3", b"name"): b"x", (b"3", b"price"): b"1.0E-4", (b"4", b"name"): b"y",
                   (b"4", b"price"): b"582.15"}


def test_scan_columns_flat_rows(spark):
    rows = [cell(b"b1", "cf", b"total", 1, "Put", b"9.5"), cell(b"b1", "cf", b"status", 1, "Put", b"\xffpaid"),
            cell(b"b2", "meta", b"x", 1, "Put", b"m")]
    out = C.scan_columns(frame(spark, rows), "n", "t", [("cf", "total", "total"), ("cf", "status", "status")])
    assert rows_of(out) == [(b"b1", "9.5", "�paid"), (b"b2", None, None)]


def test_appended_markers_hide_stored_rows(spark, tmp_path):
    target = str(tmp_path / "table")
    C.append_cells(frame(spark, [cell(b"r", "f", b"a", 10, "Put", b"1"), cell(b"s", "f", b"a", 10, "Put", b"2")]), target)
    C.append_cells(C.family_markers(spark.createDataFrame([(b"r",)], "row binary"), "n", "t", ["f"], 20), target)
    assert [bytes(r["row"]) for r in C.replay_log(spark.read.parquet(target)).collect()] == [b"s"]


def test_appended_puts_are_visible_and_the_last_one_wins(spark, tmp_path):
    target = str(tmp_path / "table")
    frame(spark, [cell(b"1", "cf", b"name", 9, "Put", b"stored")]).write.parquet(target)
    for name in ("first", "second"):
        rows = spark.createDataFrame([(1, name), (2, name)], "id bigint, name string")
        C.append_cells(C.put_rows(rows, "n", "t", "id", {"name": ("cf", "name")}, 9), target)
    got = {bytes(r["row"]): bytes(r["value"]) for r in C.replay_log(spark.read.parquet(target)).collect()}
    assert got == {b"1": b"second", b"2": b"second"}
