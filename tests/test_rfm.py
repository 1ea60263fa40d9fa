import os

import pytest

from oracle import assert_same
from sellerlens.operators import rfm_sql
from sellerlens.plans import reports

CASES = [
    ("seller_performance", rfm_sql.SELLER_PERFORMANCE),
    ("rfm_metrics", rfm_sql.RFM_METRICS),
    ("rfm_scores", rfm_sql.RFM_SCORES),
    ("rfm_tiers", rfm_sql.RFM_TIERS),
    ("rfm_top_sellers", rfm_sql.RFM_TOP_SELLERS),
    ("rfm_tier_summary", rfm_sql.RFM_TIER_SUMMARY),
    ("rfm_top_sellers_by_state", rfm_sql.RFM_TOP_SELLERS_BY_STATE),
    ("state_tier_mix", rfm_sql.STATE_TIER_MIX),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, name, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(reports, name)(spark, data_dir), data_dir, sql)


def test_top_sellers_sorted(spark, sf001):
    rows = reports.rfm_top_sellers(spark, sf001).collect()
    keys = [(-r["total_revenue"], -r["order_count"], r["seller_id"]) for r in rows]
    assert keys == sorted(keys) and len(rows) == 25
