"""Custom operators against brute-force versions on small generated inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fuelgrid.functions.geo import EARTH_RADIUS_KM
from fuelgrid.operators.fuzzy import within_edit_distance
from fuelgrid.operators.graph import connected_components
from fuelgrid.operators.relational import latest_per_key
from fuelgrid.operators.spatial import nearest_neighbors


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_neighbors_matches_brute_force(spark):
    rng = random.Random(3)
    pts = []
    for i in range(150):  # a dense city
        pts.append((f"c{i:04d}", -23.5 + rng.uniform(-0.05, 0.05), -46.6 + rng.uniform(-0.05, 0.05)))
    for i in range(150):  # spread over the country
        pts.append((f"s{i:04d}", rng.uniform(-33, 5), rng.uniform(-73, -35)))
    pts += [("d0001", -10.0, -50.0), ("d0002", -10.0, -50.0), ("d0003", -10.0, -50.0)]  # one location
    pts += [("far01", 60.0, 100.0), ("e0001", 0.0, 179.99), ("e0002", 0.0, -179.99)]  # isolated, antimeridian
    df = spark.createDataFrame(pts, "cnpj string, lat double, lon double")
    got = {r.cnpj: (r.nearest_cnpj, r.distance_km) for r in nearest_neighbors(df, "cnpj", "lat", "lon").collect()}
    for cid, lat, lon in pts:
        best = min(((_haversine((lat, lon), (la, lo)), other) for other, la, lo in pts if other != cid))
        assert got[cid][0] == best[1], cid
        assert got[cid][1] == pytest.approx(best[0], abs=1e-6)
    assert len(got) == len(pts)


def test_connected_components_matches_union_find(spark):
    rng = random.Random(5)
    nodes = list(range(200))
    edges = [(n, f"k{rng.randrange(120)}") for n in nodes for _ in range(rng.randrange(0, 3))]
    edges += [(n, "hot") for n in range(0, 200, 3)]  # one key shared by a third of the nodes
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    want = {n: min(c) for c in comp.values() for n in c}
    ndf = spark.createDataFrame([(n,) for n in nodes], "node long")
    edf = spark.createDataFrame(edges, "node long, k string")
    got = {r.node: r.label for r in connected_components(ndf, edf, "node", "k").collect()}
    assert got == want


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_within_edit_distance_matches_brute_force(spark):
    left = ["SAPA", "DOGAZE", "FESACI", "NEGA", "A", "", "SESE BRASIL", "ÇÃO", "AB" * 1000]
    right = ["SAPO", "DOGAZ", "FESAC", "NEGRA", "B", "SESE BRAZIL", "CAO", "XYZW", "AB", "", "B" + "AB" * 999]
    ldf = spark.createDataFrame([(x,) for x in left], "l string")
    rdf = spark.createDataFrame([(x,) for x in right], "r string")
    got = {(r.l, r.r, r.distance) for r in within_edit_distance(ldf, "l", rdf, "r", 2).collect()}
    want = {(a, b, _lev(a, b)) for a in left for b in right if _lev(a, b) <= 2}
    assert got == want


def test_latest_per_key_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame(
        [(None, 1, 5), (None, 2, 7), ("a", 3, 1), ("a", 4, 1)], "k string, id long, v long"
    )
    got = {tuple(r) for r in latest_per_key(df, ["k"], [F.col("v").desc(), F.col("id").asc()]).collect()}
    assert got == {(None, 2, 7), ("a", 3, 1)}


def test_long_chain_is_one_component(spark):
    nodes = spark.range(500).withColumnRenamed("id", "node")
    edges = nodes.selectExpr("node", "node as k").unionAll(nodes.selectExpr("node", "node + 1 as k"))
    labels = connected_components(nodes, edges, "node", "k").collect()
    assert {r.label for r in labels} == {0} and len(labels) == 500
