"""Basket, graph, sketch, sampling and model jobs: exact statements, brute force, error bounds and laws."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketry.operators import  sketches

CURRENT = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1"""


def brute_force_pagerank(baskets: list[list[int]], damping: float = 0.85) -> tuple[dict, dict]:
    """PageRank and degree from explicitly listed weighted edges, by dense power iteration."""
    weight = defaultdict(float)
    for items in baskets:
        items = sorted(set(items))
        for i, a in enumerate(items):
            for b in items[i + 1:]:
                weight[(a, b)] += 1
                weight[(b, a)] += 1
    nodes = sorted({a for a, _ in weight})
    pos = {p: i for i, p in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), w in weight.items():
        m[pos[b], pos[a]] = w
    m = m / m.sum(axis=0, keepdims=True)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(2000):
        nxt = (1 - damping) / len(nodes) + damping * m @ r
        if np.abs(nxt - r).sum() < 1e-14:
            r = nxt
            break
        r = nxt
    degree = Counter(a for a, _ in weight)
    return {p: r[pos[p]] for p in nodes}, dict(degree)


def test_stratified_sample_is_seeded_and_uniform_in_count(spark):
    # Made-up strata: one holding most rows, one tiny, and a NULL stratum.
    rows = [(i, "big") for i in range(500)] + [(1000 + i, "small") for i in range(3)] + [(2000, None)]
    df = spark.createDataFrame(rows, "id bigint, stratum string")
    a = sketches.stratified_sample(df, "stratum", "id", 10, seed=1).collect()
    b = sketches.stratified_sample(df, "stratum", "id", 10, seed=2).collect()
    assert Counter(r.stratum for r in a) == Counter({"big": 10, "small": 3, None: 1})
    assert {r.id for r in a if r.stratum == "big"} != {r.id for r in b if r.stratum == "big"}
