"""Assembly of shipped batches, JSON wire format, row changes and entry-log files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cellar.operators import changelog as L
from cellar.sources import entrylog
from cellar.sources.tables import SCHEMAS, read_table
from conftest import norm, rows_of

HEADER_SCHEMA = SCHEMAS["log_entries"]
CELL_SCHEMA = SCHEMAS["log_cells"]


def header(batch, no, table, count, seq=1, clusters=("00000000-0000-0000-0000-000000000000",)):
    return (batch, no, table, "region-a", seq, 100, list(clusters), False, count)


def cell_row(batch, no, row=b"r", family="cf", qualifier=b"q", type_="Put", value=b"v"):
    return (batch, no, row, family, qualifier, 100, type_, value)


def test_assembly_short_block_duplicates_and_unclaimed(spark):
    headers = spark.createDataFrame([header(1, 0, "retail:basket", 2), header(1, 1, "profile", 3),
                                     header(1, 2, "profile", 1), header(2, 0, "fleet:telemetry", 1)], HEADER_SCHEMA)
    cells = spark.createDataFrame([cell_row(1, 0), cell_row(1, 1), cell_row(1, 1), cell_row(1, 2), cell_row(1, 3),
                                   cell_row(2, 0), cell_row(2, 1, value=b"unclaimed")], CELL_SCHEMA)
    sizes = {(r["batch_id"], r["entry_no"]): len(r["cells"]) for r in L.assemble_entries(headers, cells).collect()}
    # entry (1,1) wants three cells but the block holds only two more; (1,2) gets none
    assert sizes == {(1, 0): 2, (1, 1): 2, (1, 2): 0, (2, 0): 1}
    stats = L.log_stats(headers, cells).first()
    assert (stats["entries"], stats["cells"]) == (4, 5)
    flat = L.flatten_entries(headers, cells)
    assert sorted((r["namespace"], r["table_name"], r["pos"]) for r in flat.filter("batch_id = 1").collect()) == [
        ("default", "profile", 0), ("default", "profile", 1), ("retail", "basket", 0), ("retail", "basket", 1)]


def test_json_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    entries = L.assemble_entries(read_table(spark, folder, "log_entries"), read_table(spark, folder, "log_cells"))
    records, rejects = L.entries_to_json(entries)
    wire = records.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                          F.monotonically_increasing_id().alias("offset"), F.encode("key", "UTF-8").alias("key"),
                          F.encode("value", "UTF-8").alias("value"), F.current_timestamp().alias("timestamp"))
    decoded, bad = L.entries_from_json(wire)
    assert bad.count() == 0
    back = decoded.select("table_name", "region", "seq", "write_time", "cluster_id", "replay", "cells")
    original = records.select("table_name", "region", "seq", "write_time",
                              F.try_element_at("cluster_ids", F.lit(1)).alias("cluster_id"), "replay", "cells")
    assert rows_of(back) == rows_of(original)
    assert records.count() + rejects.count() == entries.count()


def test_from_json_rejects_bad_records(spark):
    # Made-up topic records: one good, one cut short, one without a key, one with an unknown cell type.
    good_key = b'{"clusterIds":[],"encodedRegionName":"r","sequenceId":1,"tableName":"t","writeTime":2}'
    good_value = b'{"cells":[{"family":"f","qualifier":"q","row":"k","timestamp":3,"type":"Put","value":"dg=="}],' \
                 b'"families":["f"],"replay":false,"extra":1}'
    bad_type = good_value.replace(b'"Put"', b'"Nope"')
    records = spark.createDataFrame([
        ("t", 0, 1, good_key, good_value), ("t", 0, 2, good_key, good_value[:40]), ("t", 0, 3, None, good_value),
        ("t", 0, 4, good_key, bad_type)], "topic string, partition int, offset bigint, key binary, value binary")
    good, bad = L.entries_from_json(records.withColumn("timestamp", F.current_timestamp()))
    assert [r["offset"] for r in good.collect()] == [1]
    assert good.first()["cells"][0]["value"] == b"v"
    assert good.first()["cluster_id"] is None
    assert sorted(r["offset"] for r in bad.collect()) == [2, 3, 4]


def test_from_json_is_strict(spark):
    # Made-up topic records: single quotes, text after the value, a second value, and no write time.
    key = b'{"clusterIds":[],"encodedRegionName":"r","sequenceId":1,"tableName":"t","writeTime":2}'
    value = b'{"cells":[],"families":3}'
    records = spark.createDataFrame([
        ("t", 0, 1, key, value), ("t", 0, 2, key.replace(b'"', b"'"), value), ("t", 0, 3, key, value + b" x"),
        ("t", 0, 4, key, value + b",{}"), ("t", 0, 5, key + b"]", value), ("t", 0, 6, key.replace(b',"writeTime":2', b""), value)],
        "topic string, partition int, offset bigint, key binary, value binary")
    assert [r["offset"] for r in L.entries_from_json(records)[0].collect()] == [1]
    assert [r["offset"] for r in L.entries_from_json(records, timed=False)[0].collect()] == [1, 6]


def test_changes_and_back_to_cells(spark):
    headers = spark.createDataFrame([header(1, 0, "retail:basket", 4)], HEADER_SCHEMA)
    cells = spark.createDataFrame([cell_row(1, 0, b"a", qualifier=b"x", value=b"1"),
                                   cell_row(1, 1, b"b", qualifier=b"y", value=b"2"),
                                   cell_row(1, 2, b"a", "meta", b"", "DeleteFamily", b""),
                                   cell_row(1, 3, b"a", qualifier=b"z", value=b"3")], CELL_SCHEMA)
    changes = L.entries_to_changes(L.flatten_entries(headers, cells))
    got = sorted((r["change_no"], bytes(r["after"][0]["value"]), r["action"], [c["name"] for c in r["after"]])
                 for r in changes.collect())
    assert got == [(0, b"a", "INSERTONDUP", ["ROW", "cf.x", "cf.z"]), (1, b"b", "INSERTONDUP", ["ROW", "cf.y"]),
                   (2, b"a", "DELETE", ["ROW", "meta."])]
    back, rejects = L.changes_to_cells(changes, 42)
    assert sorted((bytes(r["row"]), r["family"], bytes(r["qualifier"])) for r in back.collect()) == [
        (b"a", "cf", b"x"), (b"a", "cf", b"z"), (b"b", "cf", b"y")]
    assert [r["action"] for r in rejects.collect()] == ["DELETE"]


def test_entry_codec_round_trip():
    entry = {"table_name": "retail:basket", "region": "r1", "seq": 7, "write_time": -5,
             "cluster_id": "41fc877d-17ec-e233-358b-5e3ae24df4c7", "replay": True,
             "cells": [{"row": b"\x00\xff", "family": "cf", "qualifier": b"", "ts": 9223372036854775807,
                        "type": "DeleteFamily", "value": b""},
                       {"row": b"k", "family": "cf", "qualifier": b"q", "ts": 1, "type": "Put", "value": b"x" * 300}]}
    blob = entrylog.delimited([entrylog.encode_entry(entry), entrylog.encode_entry({**entry, "cluster_id": None})])
    back = [entrylog.decode_entry(m) for m in entrylog.split_delimited(blob)]
    assert back[0] == entry
    assert back[1] == {**entry, "cluster_id": None}


def test_entry_log_files_are_decoded_in_blocks():
    entry = {"table_name": "a:b", "region": "r", "seq": 1, "write_time": 2, "cluster_id": None, "replay": False, "cells": []}
    blob = entrylog.delimited([entrylog.encode_entry(entry)] * (2 * entrylog.BLOCK_ENTRIES + 1))
    assert [len(block) for block in entrylog.decoded_blocks(memoryview(blob))] == [entrylog.BLOCK_ENTRIES, entrylog.BLOCK_ENTRIES, 1]


def test_entry_log_files_round_trip(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    entries = L.assemble_entries(read_table(spark, folder, "log_entries"), read_table(spark, folder, "log_cells"))
    written = entrylog.write_entry_log(entries, str(tmp_path / "log"), files=3, max_file_bytes=20_000).collect()
    assert len(written) > 3  # the size bound splits files
    back = entrylog.read_entry_log(spark, str(tmp_path / "log"))
    expected = entries.select("table_name", "region", "seq", "write_time",
                              F.try_element_at("cluster_ids", F.lit(1)).alias("cluster_id"), "replay", "cells")
    assert rows_of(back) == rows_of(expected)
    assert norm(sum(r["entries"] for r in written)) == entries.count()


def test_route_all_and_whole_entry_json(spark):
    import json
    headers = spark.createDataFrame([header(1, 0, "retail:basket", 1), header(1, 1, "audit:trail", 1)], HEADER_SCHEMA)
    cells = spark.createDataFrame([cell_row(1, 0), cell_row(1, 1)], CELL_SCHEMA)
    routed, rejects = L.route_topics(headers, "everything")
    assert sorted(r["topic"] for r in routed.collect()) == ["everything", "everything"] and rejects.count() == 0
    whole, bad = L.entries_to_entry_json(L.assemble_entries(headers, cells))
    obj = json.loads(whole.filter("entry_no = 0").first()["entry"])
    assert sorted(obj) == ["edit", "key"]
    assert obj["key"]["tableName"] == "retail:basket" and obj["edit"]["cells"][0]["value"] == "dg=="
    assert bad.count() == 0
