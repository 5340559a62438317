"""The checkpoint root: the configured shared folder, else the context's, else (local only) a new one."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from cellar.session import checkpoint_root


def fake_session(conf_dir, context_dir, master):
    """A stand-in session exposing only what checkpoint_root reads (made up for the test)."""
    calls = []
    option = SimpleNamespace(isDefined=lambda: context_dir is not None, get=lambda: context_dir)
    jsc = SimpleNamespace(sc=lambda: SimpleNamespace(getCheckpointDir=lambda: option))
    context = SimpleNamespace(master=master, _jsc=jsc, setCheckpointDir=calls.append)
    conf = SimpleNamespace(get=lambda key, default=None: conf_dir if key == "spark.checkpoint.dir" else default)
    return SimpleNamespace(conf=conf, sparkContext=context), calls


def test_configured_folder_wins_and_context_is_left_alone():
    spark, calls = fake_session("hdfs:///shared/ckpt", "hdfs:///shared/ckpt/abc", "yarn")
    assert checkpoint_root(spark) == "hdfs:///shared/ckpt"
    assert calls == []


def test_local_session_without_setting_gets_its_own_folder_once():
    spark, calls = fake_session(None, None, "local[2]")
    root = checkpoint_root(spark)
    assert calls == [root] and "cellar-ckpt-" in root


def test_cluster_without_setting_is_refused():
    spark, _ = fake_session(None, None, "yarn")
    with pytest.raises(RuntimeError):
        checkpoint_root(spark)
