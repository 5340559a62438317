"""Properties: replay agrees with a direct reading of the marker rules, whatever the order and repeats of its input."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellar.operators import cells as C
from test_cells import SCHEMA

TYPES = ["Put", "Put", "Put", "Delete", "DeleteColumn", "DeleteFamily", "DeleteFamilyVersion"]

cell_strategy = st.tuples(
    st.sampled_from([b"r1", b"r2", b"\xff"]), st.sampled_from(["f", "g"]), st.sampled_from([b"a", b"b", b""]),
    st.integers(min_value=1, max_value=6), st.sampled_from(TYPES), st.sampled_from([b"x", b"y", b"z"]),
    st.integers(min_value=1, max_value=4), st.integers(min_value=0, max_value=2))


def brute_force(cells):
    """Newest visible put per column, read straight from the rules."""
    cells = set(cells)
    out = {}
    puts = [c for c in cells if c[4] == "Put"]
    for row, fam, qual, ts, _, value, seq, pos in puts:
        hidden = False
        for m in cells:
            mrow, mfam, mqual, mts, mtype = m[:5]
            if (mrow, mfam) != (row, fam):
                continue
            if ((mtype == "Delete" and mqual == qual and mts == ts) or (mtype == "DeleteFamilyVersion" and mts == ts)
                    or (mtype == "DeleteColumn" and mqual == qual and mts >= ts)
                    or (mtype == "DeleteFamily" and mts >= ts)):
                hidden = True
        if hidden:
            continue
        key = (row, fam, qual)
        rank = (ts, seq, pos, value)
        if key not in out or rank > out[key]:
            out[key] = rank
    return {k: (v[0], v[3]) for k, v in out.items()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cell_strategy, min_size=1, max_size=30), st.randoms(use_true_random=False))
def test_replay_matches_rules_under_reordering_and_repeats(spark, cells, rnd):
    # A write at the same (row, family, qualifier, ts, seq, pos) is one cell; keep one value for it.
    unique = {}
    for c in cells:
        unique.setdefault((c[0], c[1], c[2], c[3], c[4], c[6], c[7]), c)
    cells = list(unique.values())
    shuffled = cells + [c for c in cells if rnd.random() < 0.3]
    random.Random(rnd.random()).shuffle(shuffled)
    rows = [("n", "t", *c) for c in shuffled]
    got = {(bytes(r["row"]), r["family"], bytes(r["qualifier"])): (r["ts"], bytes(r["value"]))
           for r in C.replay_log(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(cells)
