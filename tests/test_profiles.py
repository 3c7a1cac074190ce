"""Profiles stored in parts against profiles made from all rows."""

from __future__ import annotations

import math

import pytest

from taglab.operators import clean as C
from taglab.operators.drift import distances


def test_distances_equal_their_definition(spark):
    nan = float("nan")
    a = [(float(i % 7), "x" if i % 3 else "y", ["p", "q"]) for i in range(40)] + [(nan, None, None), (None, "z", [None])]
    b = [(float(i % 5) + 1, "x" if i % 2 else "w", ["q"]) for i in range(30)]
    kind = "v double, kind string, tags array<string>"
    left, right = spark.createDataFrame(a, kind), spark.createDataFrame(b, kind)
    got = {r["column"]: r for r in distances(left, right, ["v"], ["kind"], ["tags"]).collect()}

    def share(values, test):
        return sum(map(test, values)) / len(values)

    va, vb = ([r[0] for r in rows if r[0] is not None and r[0] == r[0]] for rows in (a, b))
    assert (got["v"]["n_a"], got["v"]["n_b"]) == (40, 30)
    assert got["v"]["distance"] == pytest.approx(max(abs(share(va, lambda x: x <= t) - share(vb, lambda x: x <= t)) for t in {*va, *vb}))
    ka, kb = ([r[1] for r in rows if r[1]] for rows in (a, b))
    assert got["kind"]["distance"] == pytest.approx(sum(abs(share(ka, lambda x: x == t) - share(kb, lambda x: x == t)) for t in {*ka, *kb}) / 2)
    assert (got["tags"]["n_a"], got["tags"]["n_b"], got["tags"]["distance"]) == (80, 30, 0.5)
    turned = {r["column"]: r["distance"] for r in distances(right, left, ["v"], ["kind"], ["tags"]).collect()}
    assert turned == pytest.approx({c: r["distance"] for c, r in got.items()})
    nothing = distances(left, right.limit(0), ["v"], ["kind"], ["tags"]).collect()
    assert [(r["n_b"], r["distance"]) for r in nothing] == [(0, None)] * 3
