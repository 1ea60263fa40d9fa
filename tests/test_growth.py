import os

import pytest

from oracle import assert_same
from sellerlens.operators import growth_sql
from sellerlens.plans import reports

CASES = [
    ("seller_first_order", growth_sql.SELLER_FIRST_ORDER, False),
    ("monthly_metrics", growth_sql.MONTHLY_METRICS, False),
    ("monthly_growth", growth_sql.MONTHLY_GROWTH, False),
    ("monthly_trend", growth_sql.MONTHLY_TREND, True),
    ("seller_months", growth_sql.SELLER_MONTHS, False),
    ("seller_tenure", growth_sql.SELLER_TENURE, False),
    ("seller_tenure_elapsed", growth_sql.SELLER_TENURE_ELAPSED, False),
    ("lifecycle_retention", growth_sql.LIFECYCLE_RETENTION, True),
    ("lifecycle_retention_elapsed", growth_sql.LIFECYCLE_RETENTION_ELAPSED, True),
    ("seller_momentum", growth_sql.SELLER_MOMENTUM, False),
    ("high_growth_sellers", growth_sql.HIGH_GROWTH_SELLERS, True),
    ("cohort_retention_matrix", growth_sql.COHORT_RETENTION_MATRIX, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, name, sql, ordered):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(reports, name)(spark, data_dir), data_dir, sql, ordered=ordered)
