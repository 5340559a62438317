"""Every job whose result SQL can state is compared with that SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from cellar.plans import  tables, text


def _duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con



def test_scan_table_text_matches_sql_where_text_is_valid(spark, data_root):
    """Cells whose bytes are valid UTF-8 decode as DuckDB decodes them; the others carry U+FFFD."""
    folder = os.path.join(data_root, "sf0.01")
    con = _duck(folder)
    decoded = tables.VISIBLE_CELLS_SQL + """
    SELECT namespace, table_name, row, family, try(decode(qualifier)) AS qualifier, try(decode(value)) AS value
    FROM n
    """
    rows = con.sql(decoded).fetchall()
    valid = {(r[0], r[1], bytes(r[2]), r[3], r[4], r[5]) for r in rows if r[4] is not None and r[5] is not None}
    invalid = sum(1 for r in rows if r[4] is None or r[5] is None)
    got = {(r["namespace"], r["table_name"], bytes(r["row"]), r["family"], r["qualifier"], r["value"])
           for r in tables.scan_table(spark, folder).collect()}
    assert valid <= got
    assert len(got) == len(valid) + invalid
    assert all("\ufffd" in (g[4] + g[5]) for g in got - valid)


def test_scan_columns_matches_sql_where_text_is_valid(spark, data_root):
    """retail:basket as flat rows: values that are valid UTF-8 equal DuckDB's; others carry U+FFFD."""
    folder = os.path.join(data_root, "sf0.01")
    con = _duck(folder)
    flat = tables.VISIBLE_CELLS_SQL + """
    , b AS (SELECT * FROM n WHERE namespace = 'retail' AND table_name = 'basket')
    SELECT row, max(CASE WHEN family = 'cf' AND qualifier = 'total'::BLOB THEN try(decode(value)) END) AS total,
           max(CASE WHEN family = 'cf' AND qualifier = 'total'::BLOB THEN 1 ELSE 0 END) AS has_total,
           max(CASE WHEN family = 'cf' AND qualifier = 'status'::BLOB THEN try(decode(value)) END) AS status,
           max(CASE WHEN family = 'cf' AND qualifier = 'status'::BLOB THEN 1 ELSE 0 END) AS has_status
    FROM b GROUP BY row
    """
    expected = {bytes(r[0]): r[1:] for r in con.sql(flat).fetchall()}
    got = {bytes(r["row"]): (r["total"], r["status"]) for r in tables.scan_columns(spark, folder).collect()}
    assert set(got) == set(expected)
    for row, (total, has_total, status, has_status) in expected.items():
        for mine, theirs, present in [(got[row][0], total, has_total), (got[row][1], status, has_status)]:
            if not present:
                assert mine is None
            elif theirs is not None:
                assert mine == theirs
            else:
                assert "�" in mine
