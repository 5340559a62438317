"""Keyed-table changes and replica reconciliation on hand-built tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cellar.operators import keyed as K
from cellar.operators import reconcile as R
from cellar.operators import snapshots as S
from cellar.plans import replicas
from cellar.sources.tables import read_table
from conftest import rows_of
from test_cells import SCHEMA, cell

PRODUCT = "id bigint, name string, price double"
CHANGE = ("schema_name string, table_name string, action string, seq bigint, key_names array<string>, "
          "before struct<id:bigint,name:string,price:double>, after struct<id:bigint,name:string,price:double>")


def change(action, seq, before=None, after=None):
    return ("SHOP", "PRODUCT", action, seq, ["id"], before, after)


def test_apply_changes_last_per_key_wins(spark):
    table = spark.createDataFrame([(1, "one", 1.0), (2, "two", 2.0), (3, "three", 3.0)], PRODUCT)
    changes = spark.createDataFrame([
        *[change("UPDATE", s, after=(1, f"hot{s}", float(s))) for s in range(1, 200)],   # a hot key
        change("DELETE", 5, before=(2, "two", 2.0)),
        change("INSERT", 6, after=(2, "again", 9.0)),                                  # later insert wins
        change("DELETE", 7, before=(42, None, None)),                                   # missing id: ignored
        change("INSERTONDUP", 8, after=(4, "four ", 4.0)),
        change(None, 9, after=(5, "x", 1.0)), change("MERGE", 10, after=(5, "x", 1.0)),
        change("UPDATE", 11, after=(3, None, 1.0)),                                     # null name: rejected
        change("INSERT", 12, after=(4, "four ", 4.0)), change("INSERT", 12, after=(4, "four ", 4.0)),
    ], CHANGE)
    new_table, rejects = K.apply_changes(table, changes)
    assert sorted(tuple(r) for r in new_table.collect()) == [
        (1, "hot199", 199.0), (2, "again", 9.0), (3, "three", 3.0), (4, "four ", 4.0)]
    assert sorted(r["seq"] for r in rejects.collect()) == [9, 10, 11]


def test_insert_rows_keys_and_nulls(spark):
    table = spark.createDataFrame([(1, "one", 1.0)], PRODUCT)
    rows = spark.createDataFrame([(1, "dup", 1.0, 1), (2, None, 2.0, 2), (2, "b", 2.0, 3), (2, "c", 3.0, 4)],
                                 PRODUCT + ", seq bigint")
    new_table, accepted, rejects = K.insert_rows(table, rows)
    assert sorted(tuple(r) for r in new_table.collect()) == [(1, "one", 1.0), (2, "b", 2.0)]
    assert sorted(r["seq"] for r in rejects.collect()) == [1, 2, 4]


def test_update_and_delete_where_null_conditions(spark):
    table = spark.createDataFrame([(1, "a", 0.5), (2, "b", None), (3, "c", 0.0), (4, "d", 7.0)], PRODUCT)
    updated, obs = K.update_where(table, F.col("price") < 1.0, {"price": F.col("price") + 1})
    assert sorted(tuple(r) for r in updated.collect()) == [(1, "a", 1.5), (2, "b", None), (3, "c", 1.0),
                                                         (4, "d", 7.0)]
    assert obs.get["updated"] == 2
    kept, obs = K.delete_where(table, F.col("price") == 0.0)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 4]
    assert obs.get["deleted"] == 1


def test_verify_statuses(spark):
    src = spark.createDataFrame([cell(b"same", "f", b"q", 1, "Put", b"v"), cell(b"diff", "f", b"q", 1, "Put", b"v"),
                                 cell(b"src", "f", b"q", 1, "Put", b"v"), cell(b"dead", "f", b"q", 1, "Put", b"v"),
                                 cell(b"dead", "f", b"", 2, "DeleteFamily", b"")], SCHEMA)
    peer = spark.createDataFrame([cell(b"same", "f", b"q", 1, "Put", b"v", seq=99),
                                  cell(b"diff", "f", b"q", 1, "Put", b"w"), cell(b"peer", "f", b"q", 1, "Put", b"v"),
                                  cell(b"x", "f", b"q", 1, "Put", b"v", table="only_peer")], SCHEMA)
    got = {(r["table_name"], r["status"]): r["rows"] for r in R.verify_replication(src, peer).collect()}
    assert got == {("t", "good"): 1, ("t", "only_in_source"): 1, ("t", "only_in_peer"): 1, ("t", "different"): 1,
                   ("t", "bad"): 3, ("only_peer", "good"): 0, ("only_peer", "only_in_source"): 0,
                   ("only_peer", "only_in_peer"): 1, ("only_peer", "different"): 0, ("only_peer", "bad"): 1}


def test_mirror_then_verify_is_all_good(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    source, peer = read_table(spark, folder, "table_cells"), read_table(spark, folder, "peer_cells")
    repaired = R.apply_mirror(source, peer)
    counts = R.verify_replication(source, repaired)
    assert counts.filter((F.col("status") != "good") & (F.col("rows") > 0)).count() == 0
    result = replicas.repair_and_verify(spark, folder)
    assert result.filter(F.col("bad_rows") != 0).count() == 0
    assert result.count() == source.select("namespace", "table_name").distinct().count()


def test_full_sync_counts_match_source(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = {(r["namespace"], r["table_name"]): r for r in replicas.full_sync(spark, folder).collect()}
    source = read_table(spark, folder, "table_cells").filter(F.col("namespace").isin("retail", "default"))
    counts = R.visible_row_counts(source).collect()
    assert set(out) == {(r["namespace"], r["table_name"]) for r in
                        source.select("namespace", "table_name").distinct().collect()}
    for r in counts:
        row = out[(r["namespace"], r["table_name"])]
        assert row["row_count"] == r["rows"]
        assert row["clone_name"] == f"{r['namespace']}:{r['table_name']}_260331"
        assert row["snapshot_name"] == f"{r['namespace']}-{r['table_name']}_260331"


def test_full_sync_keeps_a_snapshot_per_table_and_goes_on_after_a_failure(spark, data_root, tmp_path, monkeypatch):
    cells = read_table(spark, os.path.join(data_root, "sf0.001"), "table_cells")
    export = S.export_snapshot

    def failing(spark, name, source, target):
        if name.startswith("retail-price"):
            raise OSError("no space left")
        return export(spark, name, source, target)

    monkeypatch.setattr(S, "export_snapshot", failing)
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    out = S.full_sync(cells, "2026-03-31", source, target, tables=["retail:basket", "retail:price"]).collect()
    counts = {r["table_name"]: r["row_count"] for r in out}
    assert set(counts) == {"basket", "price"} and counts["price"] == -1 and counts["basket"] > 0
    kept = S.read_snapshot(spark, target, "retail-basket_260331")
    assert kept.count() == cells.filter("namespace = 'retail' AND table_name = 'basket'").count()


@pytest.mark.parametrize("span", [K.SEQ_SPAN, 40])
def test_history_is_the_same_when_changes_come_in_steps(spark, small, monkeypatch, span):
    monkeypatch.setattr(K, "SEQ_SPAN", span)  # a short one spreads the changes of every id over several tasks
    products, changes = read_table(spark, small, "products"), read_table(spark, small, "product_changes")
    middle = changes.agg(F.percentile_approx("seq", 0.5)).first()[0]
    once, _ = K.extend_history(K.begin_history(products), changes)
    first, _ = K.extend_history(K.begin_history(products), changes.filter(F.col("seq") <= middle))
    twice, _ = K.extend_history(first, changes.filter(F.col("seq") > middle))
    assert rows_of(once) == rows_of(twice)
    now, _ = K.apply_changes(products, changes)
    assert rows_of(once.filter("to_seq IS NULL").select(now.columns)) == rows_of(now)
