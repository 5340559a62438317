"""The command-line runner lists every job and writes a job's result as a new version folder."""

from __future__ import annotations

import os

from cellar.__main__ import jobs, main, resolve


def test_every_job_is_listed_and_resolves():
    known = jobs()
    assert len(known) >= 63
    assert resolve("replay_log", known) is known["tables.replay_log"]


def test_run_writes_a_version(spark, data_root, tmp_path, capsys):
    out = tmp_path / "out"
    assert main(["tables.count_rows", os.path.join(data_root, "sf0.001"), str(out)]) == 0
    written = capsys.readouterr().out.strip().splitlines()[-1]
    assert written.startswith(str(out)) and spark.read.parquet(written).count() > 0
