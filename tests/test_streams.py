"""Streams over landed files: results equal the batch jobs, restarts resume, redeliveries add nothing."""

from __future__ import annotations

import logging
import os
import shutil
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellar.operators.changelog import entry_sizes, records_to_cells, scoped_entries, topic_records
from cellar.plans.changelog import TABLE_TOPICS
from cellar.plans.feed import records_as_json
from cellar.plans.streams import account_for_entries, migrate_cluster
from cellar.sources import store
from cellar.sources.tables import SCHEMAS, read_table
from cellar.streaming import feed as FS
from cellar.streaming import replication as RS
from cellar.streaming import topics as TS
from cellar.streaming.accounts import count_receipts, read_accounts
from cellar.streaming.migration import migrate
from conftest import rows_of


def land_headers(source_folder: str, landing: str, parts: int) -> list[str]:
    """Split the shipped headers into ``parts`` files by batch id, as successive shipments."""
    table = pq.read_table(os.path.join(source_folder, "log_entries.parquet"))
    ids = sorted(set(table.column("batch_id").to_pylist()))
    cut = [ids[i * len(ids) // parts] for i in range(parts)] + [ids[-1] + 1]
    names = []
    for i in range(parts):
        mask = pc.and_(pc.greater_equal(table["batch_id"], cut[i]), pc.less(table["batch_id"], cut[i + 1]))
        name = os.path.join(landing, f"log_entries-{i:04d}.parquet")
        pq.write_table(table.filter(mask), name)
        names.append(name)
    cells = pq.read_table(os.path.join(source_folder, "log_cells.parquet"))
    for i in range(3):                                         # a shipment's cells lie in several files
        pq.write_table(cells.filter(pa.array([n % 3 == i for n in range(len(cells))])),
                       os.path.join(landing, f"log_cells-{i:04d}.parquet"))
    return names


def test_replicate_stream_restart_and_redelivery(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    first, second = land_headers(folder, str(landing), 2)
    os.rename(second, str(tmp_path / "later.parquet"))
    cells, families = read_table(spark, folder, "log_cells"), read_table(spark, folder, "family_specs")
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")

    def run():
        RS.replicate_stream(spark, str(landing), families, target, ckpt, SCHEMAS["log_entries"],
                            files_per_trigger=1).run(600)

    run()
    os.rename(str(tmp_path / "later.parquet"), second)
    run()                                                      # resumes with the second file only
    shutil.copy(first, str(landing / "log_entries-redelivered.parquet"))
    run()                                                      # a redelivered shipment
    batches = [n for n in os.listdir(target) if n.startswith("batch=")]
    assert len(batches) == 3
    expected = RS.replication_cells(read_table(spark, folder, "log_entries"), cells, families).distinct()
    assert rows_of(RS.read_target(spark, target)) == rows_of(expected)


def scatter_headers(source_folder: str, landing: str, order: list[int]) -> None:
    """Land every ``len(order)``-th header in the same file, so each shipment is spread over all files; files are read in ``order``."""
    table = pq.read_table(os.path.join(source_folder, "log_entries.parquet"))
    shutil.copyfile(os.path.join(source_folder, "log_cells.parquet"), os.path.join(landing, "log_cells.parquet"))
    for age, part in enumerate(order):
        name = os.path.join(landing, f"log_entries-{part}.parquet")
        pq.write_table(table.filter(pa.array([n % len(order) == part for n in range(len(table))])), name)
        os.utime(name, (1_700_000_000 + age, 1_700_000_000 + age))


@pytest.mark.parametrize("order", [[0, 1], [2, 0, 1]])
def test_shipments_split_over_micro_batches_are_assembled_whole(spark, data_root, tmp_path, order):
    folder, landing = os.path.join(data_root, "sf0.001"), tmp_path / "landing"
    landing.mkdir()
    headers, cells, families = (read_table(spark, folder, n) for n in ("log_entries", "log_cells", "family_specs"))
    scatter_headers(folder, str(landing), order)
    RS.replicate_stream(spark, str(landing), families, str(tmp_path / "target"), str(tmp_path / "c1"), SCHEMAS["log_entries"], files_per_trigger=1).run(600)
    assert len([n for n in os.listdir(tmp_path / "target") if n.startswith("batch=")]) == len(order)
    assert rows_of(RS.read_target(spark, str(tmp_path / "target"))) == rows_of(RS.replication_cells(headers, cells, families).distinct())

    seen = str(tmp_path / "seen")
    RS.stream_to_sink(spark, str(landing), str(tmp_path / "c2"), SCHEMAS["log_entries"], sink=lambda df, i: RS.write_batch(df, seen, i), files_per_trigger=1).run(600)
    handed = RS.read_batches(spark, seen)
    assert rows_of(handed) == rows_of(entry_sizes(headers, cells).select(handed.columns))


def test_accounts_are_carried_on_by_restarts_and_ignore_repeats(spark, data_root, tmp_path):
    """Entries split over micro-batches, a restart and a shipment that lands twice give the totals of one run over everything."""
    folder, landing = os.path.join(data_root, "sf0.001"), tmp_path / "landing"
    landing.mkdir()
    scatter_headers(folder, str(landing), [1, 0])
    os.rename(landing / "log_entries-0.parquet", tmp_path / "later.parquet")
    families, at = read_table(spark, folder, "family_specs"), lambda name: str(tmp_path / name)

    def run():
        TS.publish_stream(spark, str(landing), families, TABLE_TOPICS, at("topics"), at("r1"), at("c1"), SCHEMAS["log_entries"],
                          receipts=at("receipts/publish")).run(600)
        TS.consume_stream(spark, at("topics"), at("target"), at("r2"), at("c2"), name="", recursive=True, receipts=at("receipts/consume")).run(600)
        count_receipts(spark, at("receipts"), at("totals"), at("c3"), files_per_trigger=3).run(600)
        return rows_of(read_accounts(spark, at("totals")))

    first = run()
    os.rename(tmp_path / "later.parquet", landing / "log_entries-0.parquet")
    second = run()
    assert first != second == rows_of(account_for_entries(spark, folder))
    assert sum(r[-1] for r in second) == RS.read_target(spark, at("target")).count()
    shutil.copy(landing / "log_entries-1.parquet", landing / "log_entries-again.parquet")
    assert run() == second


def test_consumed_records_are_parsed_once_for_all_outputs(spark, tmp_path, monkeypatch):
    plans, write, at = {}, RS.write_batch, lambda name: str(tmp_path / name)
    key = '{"clusterIds":[],"encodedRegionName":"r","sequenceId":1,"tableName":"profile","writeTime":1}'
    value = '{"cells":[{"family":"f","qualifier":"q","row":"a","timestamp":1,"type":"Put","value":"YQ=="}],"families":["f"],"replay":false}'
    records = [("profile", 0, 0, key.encode(), value.encode(), None), ("profile", 0, 1, key.encode(), b"{", None)]  # the second is broken for the test
    spark.createDataFrame(records, TS.TOPIC_SCHEMA).write.parquet(at("landing/topic_records.parquet"))

    def noted(df, target, batch_id):
        plans[os.path.basename(target)] = df._jdf.queryExecution().optimizedPlan().toString()
        write(df, target, batch_id)
    monkeypatch.setattr(RS, "write_batch", noted)
    TS.consume_stream(spark, at("landing"), at("target"), at("rejects"), at("ckpt"), receipts=at("receipts")).run(600)
    assert set(plans) == {"target", "rejects", "receipts"}
    for plan in plans.values():                                # what stands above the stored rows is done for each output
        above, stored = plan.split("InMemoryRelation", 1)
        assert "tableName" not in above and "tableName" in stored
    assert [r["row"] for r in RS.read_target(spark, at("target")).collect()] == [b"a"]
    assert [r["offset"] for r in RS.read_batches(spark, at("rejects")).collect()] == [1]


def test_entries_wait_for_those_before_them(spark, data_root, tmp_path):
    folder, landing = os.path.join(data_root, "sf0.001"), tmp_path / "landing"
    landing.mkdir()
    scatter_headers(folder, str(landing), [1, 0])
    os.rename(landing / "log_entries-0.parquet", tmp_path / "later.parquet")
    headers, cells, families = (read_table(spark, folder, n) for n in ("log_entries", "log_cells", "family_specs"))
    mapping, topics = {"retail:basket": "basket", "retail:price": "price"}, str(tmp_path / "topics")

    def run():
        TS.publish_stream(spark, str(landing), families, mapping, topics, str(tmp_path / "rejects"), str(tmp_path / "ckpt"), SCHEMAS["log_entries"]).run(600)

    run()
    os.rename(tmp_path / "later.parquet", landing / "log_entries-0.parquet")
    run()                                                      # a restart takes up what waited
    expected, _ = topic_records(scoped_entries(headers, cells, families), mapping, 0)
    text = ["topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    assert rows_of(TS.read_published(spark, topics).select("topic", "key", "value")) == rows_of(expected.select(text).distinct())


def test_tables_may_be_folders_of_part_files(spark, data_root, tmp_path):
    folder, landing = os.path.join(data_root, "sf0.001"), str(tmp_path / "landing")
    for name in ("log_entries", "log_cells"):
        read_table(spark, folder, name).repartition(3).write.parquet(f"{landing}/{name}.parquet")
    families, target = read_table(spark, folder, "family_specs"), str(tmp_path / "target")
    RS.replicate_stream(spark, landing, families, target, str(tmp_path / "ckpt"), SCHEMAS["log_entries"]).run(600)
    expected = RS.replication_cells(read_table(spark, folder, "log_entries"),
                                    read_table(spark, folder, "log_cells"), families).distinct()
    assert rows_of(RS.read_target(spark, target)) == rows_of(expected)


def test_a_drain_that_runs_out_of_time_fails(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    job = RS.stream_to_sink(spark, folder, str(tmp_path / "ckpt"), SCHEMAS["log_entries"], sink=lambda df, i: time.sleep(30))
    with pytest.raises(TimeoutError):
        job.run(1)


def test_sink_sees_every_header_once(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    land_headers(folder, str(landing), 3)
    seen = str(tmp_path / "seen")
    job = RS.stream_to_sink(spark, str(landing), str(tmp_path / "ckpt"),
                            SCHEMAS["log_entries"], sink=lambda df, i: RS.write_batch(df, seen, i),
                            files_per_trigger=1)
    job.run(600)
    job.run(600)                                               # a restart with nothing new
    handed = RS.read_batches(spark, seen)
    assert handed.count() == read_table(spark, folder, "log_entries").count()
    assert handed.select("batch_id", "entry_no").distinct().count() == handed.count()


def test_publish_then_consume_round_trip(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    cells, families = read_table(spark, folder, "log_cells"), read_table(spark, folder, "family_specs")
    topics = str(tmp_path / "topics")
    mapping = {"retail:basket": "basket", "retail:price": "price", "fleet:telemetry": "telemetry", "profile": "profile"}
    TS.publish_stream(spark, folder, families, mapping, topics, str(tmp_path / "rej1"), str(tmp_path / "c1"),
                      SCHEMAS["log_entries"]).run(600)
    target = str(tmp_path / "target")
    TS.consume_stream(spark, topics, target, str(tmp_path / "rej2"), str(tmp_path / "c2"), name="",
                      recursive=True).run(600)
    replicated = RS.replication_cells(read_table(spark, folder, "log_entries"), cells, families)
    routed = replicated.filter(F.concat_ws(":", "namespace", "table_name").isin(
        "retail:basket", "retail:price", "fleet:telemetry", "default:profile"))
    entry = ["namespace", "table_name", "region", "seq"]
    text_entries = (routed.groupBy(*entry)
                    .agg(F.bool_and(F.is_valid_utf8("row") & F.is_valid_utf8("qualifier")).alias("ok"))
                    .filter("ok"))
    expected = routed.join(text_entries, on=entry, how="left_semi").select(*RS.TARGET_COLUMNS).distinct()
    got = RS.read_target(spark, target)
    assert rows_of(got) == rows_of(expected)
    assert got.count() > 0


def test_feed_stream_equals_batch_export(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    table = pq.read_table(os.path.join(folder, "feed_fragments.parquet"))
    for i, queue in enumerate(sorted(set(table.column("queue").to_pylist()))):
        pq.write_table(table.filter(pc.equal(table["queue"], queue)), str(landing / f"feed_fragments-{i}.parquet"))
    fields = read_table(spark, folder, "feed_fields")
    out = str(tmp_path / "json")
    FS.feed_stream(spark, str(landing), fields, out, str(tmp_path / "rej"), str(tmp_path / "ckpt"),
                   files_per_trigger=1).run(600)
    expected, _ = records_as_json(read_table(spark, folder, "feed_fragments"), fields)
    assert rows_of(FS.read_feed(spark, out)) == rows_of(expected)


def test_records_cut_by_the_end_of_a_file_come_out_whole(spark, data_root, tmp_path):
    folder, landing, out = os.path.join(data_root, "sf0.001"), tmp_path / "landing", str(tmp_path / "json")
    landing.mkdir()
    table = pq.read_table(os.path.join(folder, "feed_fragments.parquet"))
    for part in range(3):                                      # neighbouring fragments lie in different files
        pq.write_table(table.filter(pa.array([n % 3 == part for n in range(len(table))])), str(landing / f"feed_fragments-{part}.parquet"))
    fields = read_table(spark, folder, "feed_fields")
    FS.feed_stream(spark, str(landing), fields, out, str(tmp_path / "rejects"), str(tmp_path / "ckpt"), files_per_trigger=1).run(600)
    expected, _ = records_as_json(read_table(spark, folder, "feed_fragments"), fields)
    assert rows_of(FS.read_feed(spark, out)) == rows_of(expected)


def test_pause_and_resume_a_running_stream(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    first, second = land_headers(folder, str(landing), 2)
    os.rename(second, str(tmp_path / "later.parquet"))
    cells, families = read_table(spark, folder, "log_cells"), read_table(spark, folder, "family_specs")
    target = str(tmp_path / "target")
    job = RS.replicate_stream(spark, str(landing), families, target, str(tmp_path / "ckpt"),
                              SCHEMAS["log_entries"], available_now=False)
    job.start()
    job.query.processAllAvailable()
    job.pause()
    assert not job.query.isActive
    paused_batches = len([n for n in os.listdir(target) if n.startswith("batch=")])
    os.rename(str(tmp_path / "later.parquet"), second)          # lands while paused
    job.resume()
    job.query.processAllAvailable()
    job.pause()
    assert len([n for n in os.listdir(target) if n.startswith("batch=")]) == paused_batches + 1
    expected = RS.replication_cells(read_table(spark, folder, "log_entries"), cells, families).distinct()
    assert rows_of(RS.read_target(spark, target)) == rows_of(expected)


def test_consume_stream_resumes_and_ignores_repeats(spark, data_root, tmp_path):
    from cellar.operators import changelog as L
    folder = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(folder, "topic_records.parquet"))
    offsets = sorted(table.column("offset").to_pylist())
    middle = offsets[len(offsets) // 2]
    landing = tmp_path / "landing"
    landing.mkdir()
    first = str(landing / "topic_records-0.parquet")
    pq.write_table(table.filter(pc.less(table["offset"], middle)), first)
    later = table.filter(pc.greater_equal(table["offset"], middle))
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")

    def run():
        TS.consume_stream(spark, str(landing), target, str(tmp_path / "rejects"), ckpt, files_per_trigger=1).run(600)

    run()
    pq.write_table(later, str(landing / "topic_records-1.parquet"))
    run()                                                      # resumes with the new file only
    shutil.copy(first, str(landing / "topic_records-2.parquet"))
    run()                                                      # records delivered again
    assert len([n for n in os.listdir(target) if n.startswith("batch=")]) == 3
    cells, _ = L.records_to_cells(read_table(spark, folder, "topic_records"))
    assert rows_of(RS.read_target(spark, target)) == rows_of(cells.distinct())


def test_a_resumed_consumer_reads_each_record_once(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    records, positions, target = read_table(spark, folder, "topic_records"), str(tmp_path / "positions"), str(tmp_path / "target")
    store.write_version(read_table(spark, folder, "topic_commits").limit(0), positions, replace=False)

    def run(rows):
        return {(r["topic"], r["partition"]): r for r in TS.resume_consumer(rows, positions, "g", target, str(tmp_path / "rejects")).collect()}

    middle = records.filter("topic = 'basket'").agg(F.percentile_approx("offset", 0.5)).first()[0]
    first, second, third = run(records.filter(F.col("offset") < middle)), run(records), run(records)
    assert sum(r["read"] for r in (*first.values(), *second.values())) == records.count()
    for key, r in third.items():
        assert (r["read"], r["rejected"], r["cells"], r["start_offset"]) == (0, 0, 0, r["next_offset"])
        assert r["next_offset"] == second[key]["next_offset"]
    cells, _ = records_to_cells(records)
    assert rows_of(RS.read_target(spark, target)) == rows_of(cells.distinct())


def test_migration_takes_a_list_of_tables_or_namespaces(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    stored, families = read_table(spark, folder, "table_cells"), read_table(spark, folder, "family_specs")
    of_all = {tuple(r)[:2]: r for r in migrate_cluster(spark, folder).collect()}
    for n, (scope, wanted) in enumerate([({"tables": ["retail:basket"]}, {("retail", "basket")}),
                                         ({"namespaces": ["retail"]}, {k for k in of_all if k[0] == "retail"})]):
        got = migrate(stored, folder, families, str(tmp_path / str(n)), "2026-03-31", **scope).collect()
        assert {tuple(r)[:2] for r in got} == wanted
        assert all(r == of_all[tuple(r)[:2]] for r in got)


def test_topic_offsets_are_unique_and_rise_over_micro_batches(spark):
    cell = "named_struct('family', 'f', 'qualifier', X'71', 'row', X'72', 'ts', 1L, 'type', 'Put', 'value', X'76')"
    entries = spark.range(0, 3000, 1, 1500).selectExpr(
        "1L AS batch_id", "int(id) AS entry_no", "'a:b' AS table_name", "'r' AS region", "id AS seq", "1L AS write_time",
        "array('c') AS cluster_ids", "false AS replay", f"array({cell}) AS cells")
    both = [topic_records(entries, {"a:b": "t"}, n)[0].select("partition", "offset") for n in (7, 8)]
    found = both[0].union(both[1]).distinct()
    assert found.count() == 6000
    assert both[0].agg(F.max("offset")).first()[0] < both[1].agg(F.min("offset")).first()[0]


def test_default_sink_logs_each_entry(spark, capfd):
    logger = logging.getLogger("cellar.sink")
    handler = logging.StreamHandler()
    logger.addHandler(handler)
    try:
        RS.log_rows(spark.range(2).collect(), 5)
    finally:
        logger.removeHandler(handler)
    assert capfd.readouterr().err.count("batch 5 entry") == 2


def test_consumed_cells_are_appended_without_a_shuffle(spark, data_root, tmp_path, monkeypatch):
    plans = {}
    monkeypatch.setattr(RS, "write_batch", lambda df, root, n: plans.update({root: df._jdf.queryExecution().executedPlan().toString()}))
    TS.consume_stream(spark, os.path.join(data_root, "sf0.001"), "target", "rejects", str(tmp_path / "ckpt")).run(600)
    assert "Exchange" not in plans["target"]
