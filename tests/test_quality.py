import os

import pytest

from oracle import assert_same
from sellerlens.operators import quality_sql
from sellerlens.plans import jobs, reports
from sellerlens.streaming import sales, status

CASES = [
    (reports.table_row_counts, quality_sql.TABLE_ROW_COUNTS),
    (reports.load_check, quality_sql.LOAD_CHECK),
    (reports.key_violations, quality_sql.KEY_VIOLATIONS),
    (reports.type_violations, quality_sql.TYPE_VIOLATIONS),
    (reports.status_value_profile, quality_sql.STATUS_VALUE_PROFILE),
    (jobs.apply_order_changes, quality_sql.APPLY_ORDER_CHANGES),
    (reports.order_status_history, quality_sql.ORDER_STATUS_HISTORY),
    (reports.status_reconciliation, quality_sql.STATUS_RECONCILIATION),
    (jobs.referential_orphans, quality_sql.REFERENTIAL_ORPHANS),
    (status.current_order_status_stream, quality_sql.CURRENT_ORDER_STATUS),
    (status.daily_status_changes_stream, quality_sql.DAILY_STATUS_CHANGES),
    (sales.monthly_gmv_stream, quality_sql.MONTHLY_GMV),
    (sales.new_sellers_stream, quality_sql.NEW_SELLERS),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, data_dir), data_dir, sql)
