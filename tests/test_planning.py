"""Planning models on a few sales whose results can be worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from helpers import customer, feed, product, sale, uid

from tallyspark.plans import planning
from tallyspark.plans import warehouse as W

B1, B2 = "20260601_000000", "20260629_000000"


@pytest.fixture(scope="module")
def wh(spark):
    custs = [customer(n, batch_ts=b) for b in (B1, B2) for n in (1, 2)]
    prods = [product(n, batch_ts=b, stock_quantity={1: "60", 2: "1", 3: None}[n]) for b in (B1, B2) for n in (1, 2, 3)]
    sales = [
        sale(1, 1, 1, batch_ts=B1, sale_date="2026-05-01T10:00:00"),
        sale(2, 1, 1, batch_ts=B1, sale_date="2026-05-11T10:00:00"),
        sale(3, 1, 1, batch_ts=B1, sale_date="2026-05-11T12:00:00"),  # same day: no gap of its own
        sale(4, 1, 1, batch_ts=B1, sale_date="2026-05-31T09:00:00"),
        sale(5, 2, 2, batch_ts=B1, sale_date="2026-05-30T09:00:00"),
        sale(4, 1, 1, batch_ts=B2, sale_date="2026-06-02T09:00:00", quantity="5", total_amount="36.75"),  # correction
        sale(6, 2, 1, batch_ts=B2, sale_date="2026-06-20T09:00:00"),
        sale(7, 2, 2, batch_ts=B2, sale_date="2026-06-21T09:00:00"),
    ]
    return W.build({"customers": feed(spark, "customers", custs), "products": feed(spark, "products", prods),
                    "sales": feed(spark, "sales", sales)})


def test_only_customers_past_their_usual_gap(wh):
    rows = planning.customer_churn_risk(wh).drop("full_name", "email").collect()
    assert [tuple(r) for r in rows] == [(uid(1), 3, dt.date(2026, 5, 31), 30, 15.0, Decimal("88.20"))]


def test_stock_cover(wh):
    rows = {r.product_id: tuple(r)[2:] for r in planning.stock_cover(wh).collect()}
    assert rows == {uid(1001): (60, 3, 600.0, 0), uid(1002): (1, 3, 10.0, 2), uid(1003): (None, 0, None, None)}


def test_corrections_move_revenue_between_months(wh):
    rows = sorted(tuple(r) for r in planning.revenue_restatement(wh).collect())
    money = [Decimal(x) for x in ("110.25", "88.20", "-22.05", "44.10", "80.85", "36.75")]
    assert rows == [(dt.date(2026, 5, 1), 5, 4, *money[:3]), (dt.date(2026, 6, 1), 2, 3, *money[3:])]
