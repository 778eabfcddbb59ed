"""Ranks, reachability, reach estimates and timelines against plain Python."""

import os
import random
from collections import defaultdict

import pytest
from weftgraph.operators import reach_estimates
from weftgraph.operators.reach_estimates import people_within


def _pairs(number, ids, seed):
    draw = random.Random(seed)
    return [(draw.randrange(ids), draw.randrange(ids)) for _ in range(number)]


def test_people_within_steps(spark):
    rows = _pairs(3000, 1500, 4) + [(7, v) for v in range(900)]
    near = defaultdict(set)
    for a, b in rows:
        near[a].add(b)
        near[b].add(a)
    for steps in (1, 2, 3):
        for r in people_within(spark.createDataFrame(rows, "src long, dst long"), steps).collect():
            seen = {r["id"]}
            for _ in range(steps):
                seen |= {u for v in seen for u in near[v]}
            assert r["people"] == pytest.approx(len(seen) - 1, rel=0.15, abs=1e-3)


def test_united_sketches_are_neither_sorted_nor_sent(spark, monkeypatch):
    plans, heard = [], reach_estimates._heard

    def noted(dealt, sketches):
        found = heard(dealt, sketches)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(reach_estimates, "_heard", noted)
    people_within(spark.createDataFrame(_pairs(300, 100, 5), "src long, dst long"), 2)
    above_join = plans[0].split("HashJoin")[0]
    assert "SortAggregate" in above_join and "Exchange" not in above_join and " Sort " not in above_join
    assert spark.conf.get("spark.sql.execution.useObjectHashAggregateExec") == "true"  # the caller's session is as it was
