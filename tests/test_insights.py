import os

import pytest

from oracle import assert_same
from sellerlens.operators import insights_sql
from sellerlens.plans import reports

CASES = [
    ("regional_markets", insights_sql.REGIONAL_MARKETS, True),
    ("seller_lifetime", insights_sql.SELLER_LIFETIME, False),
    ("ltv_segments", insights_sql.LTV_SEGMENTS, False),
    ("ltv_segment_summary", insights_sql.LTV_SEGMENT_SUMMARY, True),
    ("opportunity_signals", insights_sql.OPPORTUNITY_SIGNALS, False),
    ("opportunity_ranking", insights_sql.OPPORTUNITY_RANKING, True),
    ("opportunity_backtest", insights_sql.OPPORTUNITY_BACKTEST, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, name, sql, ordered):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(reports, name)(spark, data_dir), data_dir, sql, ordered=ordered)
