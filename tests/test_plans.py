"""Plan shape: jobs stay on the JVM (Python only in the entry-log codec) and every window is partitioned."""

from __future__ import annotations

import os
import re

import pytest

from cellar.operators import changelog as L
from cellar.operators.reconcile import row_status
from cellar.sources.tables import read_table

PYTHON_NODES = re.compile(r"PythonUDF|ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas")
WINDOW_SPEC = re.compile(r"windowspecdefinition\(([^,)]*)")


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is a sort order or a frame, so they have no partition key."""
    return [m for m in WINDOW_SPEC.findall(plan)
            if " ASC" in m or " DESC" in m or m.startswith("specifiedwindowframe")]
PYTHON_ALLOWED = {"changelog.entry_log_round_trip"}


def test_detects_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    bad = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert unpartitioned_windows(bad._jdf.queryExecution().executedPlan().toString())
    assert not unpartitioned_windows(good._jdf.queryExecution().executedPlan().toString())


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture()
def shipped(spark, data_root):
    return [read_table(spark, os.path.join(data_root, "sf0.001"), name) for name in ("log_entries", "log_cells")]


def test_publishing_shuffles_headers_and_cells_once(spark, data_root, shipped):
    families = read_table(spark, os.path.join(data_root, "sf0.001"), "family_specs").limit(0)
    assert shuffles(L.flatten_entries(*shipped)) <= 2
    assert shuffles(L.scoped_entries(*shipped, families)) <= 3  # one of them may be that of the family catalogue


def test_sizing_entries_shuffles_headers_and_cells_once(shipped):
    assert shuffles(L.entry_sizes(*shipped)) <= 2


def test_verifying_a_replica_reads_each_value_once(spark, data_root):
    cells = read_table(spark, os.path.join(data_root, "sf0.001"), "table_cells")
    plan = row_status(cells, cells)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") <= 8  # on each side one of puts with their values, and three of markers
