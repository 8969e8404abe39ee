import pytest

from reelstar import jobs
from reelstar.plans import customers
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_history_and_balances(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.build_customer_history(spark, folder), folder, customers.CUSTOMER_HISTORY_SQL)
    assert_same(jobs.customer_balances(spark, folder), folder, customers.CUSTOMER_BALANCES_SQL)


def test_keys_hold_after_each_day(spark, small_dir):
    rows = jobs.check_star_keys(spark, small_dir).collect()
    assert len(rows) == 18 and len({(r["day"], r["table_name"], r["column_name"]) for r in rows}) == 18
    assert all(r["violations"] == 0 and r["rows_checked"] > 0 for r in rows)
