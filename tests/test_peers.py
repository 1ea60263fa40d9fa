"""Sellers beside those most like them, against a plain search of all pairs."""
import math
import os
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from oracle import duck
from sellerlens.operators import peers
from sellerlens.operators.sqlkit import BASE
from sellerlens.sources.tables import load_marketplace

PROFILES = f"""
WITH {BASE} SELECT seller_id, sum(price), coalesce(avg(price), 0), count(DISTINCT product_id), min(ts), max(ts) FROM db GROUP BY 1
"""


def _scaled(values):
    mean = math.fsum(values) / len(values)
    deviation = math.sqrt(math.fsum((v - mean) ** 2 for v in values) / len(values))
    return [(v - mean) / deviation if deviation else 0.0 for v in values]


@pytest.mark.parametrize("folder,box_points", [("sf0.01", 2000), ("sf0.01", 20), ("odd", 2000)])
def test_peers_are_the_nearest_sellers(spark, folder, box_points):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    _, rows = duck(data_dir, PROFILES)
    revenue = {r[0]: r[1] for r in rows}
    at = dict(zip(revenue, zip(*map(_scaled, ([math.log1p(r[2]) for r in rows], [math.log(r[3]) for r in rows],
                                              [math.log1p((r[5] - r[4]).days) for r in rows])))))
    got = peers.peer_comparison(load_marketplace(spark, data_dir), box_points=box_points).collect()
    assert sorted(r["seller_id"] for r in got) == sorted(revenue)
    for r in got:
        own = r["seller_id"]
        nearest = sorted(math.dist(at[own], at[s]) for s in at if s != own)[:10]
        listed = [math.dist(at[own], at[p]) for p in r["peers"]]
        assert own not in r["peers"] and len(set(r["peers"])) == len(nearest)
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(listed, nearest))
        known = [revenue[p] for p in r["peers"] if revenue[p] is not None]
        cents = lambda n, d: Decimal(n / d).quantize(Decimal("0.01"), ROUND_HALF_UP) if d else None
        assert r["lifetime_revenue"] == revenue[own]
        assert r["peer_revenue"] == cents(sum(known), len(known))
        assert r["revenue_ratio"] == (cents(revenue[own] * len(known), sum(known)) if known and revenue[own] is not None else None)


def test_nearest_points_with_outliers_and_equal_coordinates(spark):
    rng = random.Random(5)
    points = {f"p{i:03d}": [float(rng.randrange(6)), rng.gauss(0, 1)] for i in range(400)} | {"far": [500.0, 0.0]}
    found = peers.nearest_points(spark.createDataFrame(list(points.items()), "id string, at array<double>"), 3, box_points=30)
    got = {}
    for r in found.orderBy("id", "distance", "near").collect():
        got.setdefault(r["id"], []).append(r["near"])
    assert got == {p: [q for _, q in sorted((math.dist(at, points[q]), q) for q in points if q != p)[:3]] for p, at in points.items()}


def test_no_points_and_a_single_one(spark):
    for rows in ([], [("only", [1.0])]):
        assert peers.nearest_points(spark.createDataFrame(rows, "id string, at array<double>"), 3).count() == 0
