"""Survival, the growth bridge, turning points, shared customers and suspicious prices."""
import datetime as dt
import itertools
import os
import random
import tempfile
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from sellerlens.operators import trends, trends_sql
from sellerlens.operators.sellers_sql import _CLEAN
from sellerlens.plans import reports, storage


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (reports.seller_survival_curve, trends_sql.SURVIVAL_CURVE), (reports.gmv_growth_bridge, trends_sql.GMV_GROWTH_BRIDGE),
    (storage.suspicious_item_prices, trends_sql.SUSPICIOUS_PRICES)], ids=["survival", "bridge", "prices"])
def test_matches_reference_sql(spark, folder, query, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_survival_of_a_few_sellers(spark):
    # made-up sellers: two end after 0 and 2 months, one is still open after 3
    active = {"a": ["2018-01-01"], "b": ["2018-02-01", "2018-04-01"], "c": ["2018-03-01", "2018-07-01"], "late": ["2018-07-01"]}
    months = spark.createDataFrame([(s, dt.date.fromisoformat(d)) for s, days in active.items() for d in days], "seller_id string, activity_month date")
    rows = trends.survival_curve(months).orderBy("month").collect()
    assert [(r["month"], r["at_risk"], r["ended"]) for r in rows] == [(0, 3, 1), (1, 2, 0), (2, 2, 1), (3, 1, 0)]
    assert [round(r["survival"], 9) for r in rows] == [round(x, 9) for x in (2 / 3, 2 / 3, 1 / 3, 1 / 3)]
    assert abs(rows[0]["lower"] - (2 / 3 - 1.96 * 2 / 3 * (1 / 6) ** 0.5)) < 1e-9 and rows[0]["upper"] == 1


def plain_runs(x):
    """The best of all divisions."""
    n = len(x)
    v = Fraction(sum((b - a) ** 2 for a, b in zip(x, x[1:])), 2 * (n - 1)) if n > 1 else 0

    def cost(cuts):
        runs = [x[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
        return sum(sum((y - Fraction(sum(r), len(r))) ** 2 for y in r) for r in runs) + 9 * v * len(cuts)
    cuts = min((cuts for k in range(n) for cuts in itertools.combinations(range(1, n), k)), key=lambda c: (cost(c), len(c), c))
    return list(zip([0, *cuts], [*cuts, n]))


def test_runs_are_the_best_division():
    draw = random.Random(6)
    cases = [[5], [0, 0, 0], [0] * 5 + [100] * 5, [1, 1, 9, 9, 1, 1, 9, 9]]
    cases += [[draw.choice((0, 50)) + draw.randrange(4) for _ in range(draw.randrange(2, 11))] for _ in range(40)]
    cases += [sorted(draw.randrange(30) for _ in range(9)) for _ in range(10)]
    for x in cases:
        assert trends.steady_runs(x) == plain_runs(x), x


def test_turning_points_cover_all_weeks(spark, sf001):
    rows = reports.sales_turning_points(spark, sf001).collect()
    weeks = dict(duck(sf001, f"""WITH {_CLEAN} SELECT seller_state, count(DISTINCT (order_id, date_trunc('week', order_purchase_timestamp)))
        FROM order_items JOIN order_headers USING (order_id) JOIN clean USING (seller_id) WHERE order_status = 'delivered'
        AND order_purchase_timestamp >= '2017-01-02' AND order_purchase_timestamp < '2018-08-27' GROUP BY 1""")[1])
    for state, orders in weeks.items():
        own = sorted((r for r in rows if r["seller_state"] == state), key=lambda r: r["from_week"])
        assert own[0]["from_week"] == dt.date(2017, 1, 2) and own[-1]["to_week"] == dt.date(2018, 8, 20) and own[0]["change_percent"] is None
        assert all(b["from_week"] - a["to_week"] == dt.timedelta(7) for a, b in zip(own, own[1:]))
        total = sum(float(r["mean_orders"]) * ((r["to_week"] - r["from_week"]).days // 7 + 1) for r in own)
        assert abs(total - orders) <= 0.005 * 86
    assert {r["seller_state"] for r in rows} == set(weeks)


def test_shared_customers_are_near_the_exact_numbers(spark, sf001):
    exact = {r[:3]: r[3:] for r in duck(sf001, f"""WITH {_CLEAN},
        c AS (SELECT DISTINCT CAST(year(order_purchase_timestamp) AS INT) AS y, seller_state AS s, customer_id AS c FROM order_items
              JOIN order_headers USING (order_id) JOIN clean USING (seller_id) WHERE order_status = 'delivered' AND seller_state IS NOT NULL),
        n AS (SELECT y, s, count(*) AS n FROM c GROUP BY ALL), b AS (SELECT a.y, a.s AS a, b.s AS b, count(*) AS n FROM c a JOIN c b ON a.y = b.y AND a.c = b.c AND a.s < b.s GROUP BY ALL)
        SELECT a.y, a.s, b.s, a.n, b.n, a.n + b.n - coalesce(x.n, 0), coalesce(x.n, 0) FROM n a JOIN n b ON a.y = b.y AND a.s < b.s
        LEFT JOIN b x ON x.y = a.y AND x.a = a.s AND x.b = b.s""")[1]}
    rows = storage.shared_customers_approx(spark, sf001, target=tempfile.mkdtemp(prefix="shared-")).collect()
    assert {tuple(r)[:3] for r in rows} == set(exact)
    for r in rows:
        a, b, either, both = exact[tuple(r)[:3]]
        slack = max(2, 0.05 * either)
        assert all(abs(x - y) <= max(2, 0.05 * y) for x, y in zip(tuple(r)[3:6], (a, b, either))) and abs(r["customers_both"] - both) <= slack
