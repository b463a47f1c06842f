"""Analytic models against plain pandas computations over the same warehouse rows."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from tallyspark.plans import cards, forecast, views
from tallyspark.plans import warehouse as W
from tallyspark.sources.feeds import all_feed_lines

TODAY = dt.date(2026, 6, 30)


def r2(x):
    return Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def wh(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip("no data folder")
    return W.build(all_feed_lines(spark, root))


@pytest.fixture(scope="module")
def frames(wh):
    f = table(wh.fact_sales)
    f["day"] = [d.date() for d in f["sale_date"]]
    return f, table(wh.customer_history), table(wh.product_history)


def table(df):
    """Rows as a pandas frame of Python values (open validity ends do not fit pandas timestamps)."""
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns, dtype=object)


def test_daily_summary(wh, frames):
    f, _, _ = frames
    got = {r["full_date"]: r for r in views.daily_sales_summary(wh).collect()}
    assert set(got) == set(f["day"])
    for day, g in f.groupby("day"):
        r = got[day]
        keys = {(a, b) for a, b in zip(g["customer_id"], g["customer_version"]) if a is not None}
        assert r["total_orders"] == len(g)
        assert r["unique_customers"] == len(keys)
        assert r["total_units_sold"] == g["quantity"].sum()
        assert r["net_sales"] == sum(g["net_amount"])
        assert r["gross_sales"] == sum(g["total_amount"])
        assert abs(r["avg_order_value"] - float(sum(g["net_amount"])) / len(g)) < 1e-9
        assert r["day_name"] == day.strftime("%A") and r["month_name"] == day.strftime("%B")
        assert r["is_weekend"] == (day.weekday() >= 5)


def test_profit_trends_and_grains(wh, frames):
    f, _, ph = frames
    cost = {(a, b): (c, d) for a, b, c, d in zip(ph["product_id"], ph["version"], ph["category"], ph["cost_price"])}
    f = f.copy()
    f["category"] = [cost.get((a, b), (None, None))[0] or "Unknown" for a, b in zip(f["product_id"],
                                                                                   f["product_version"])]
    f["line_cost"] = [q * cost[(a, b)][1] if (a, b) in cost else Decimal(0)
                      for q, a, b in zip(f["quantity"], f["product_id"], f["product_version"])]
    f["month"] = [d.replace(day=1) for d in f["day"]]
    got = {(r["period_month"], r["category"]): r for r in views.revenue_profit_trends(wh).collect()}
    assert len(got) == f.groupby(["month", "category"]).ngroups
    for (m, c), g in f.groupby(["month", "category"]):
        r = got[(m, c)]
        net, cogs = sum(g["net_amount"]), sum(g["line_cost"])
        assert (r["net_revenue"], r["cogs"], r["gross_profit"]) == (net, r2(cogs), r2(net - cogs))
        want_margin = r2((net - cogs) * 100 / net) if net != 0 else Decimal(0)
        assert r["gross_margin_pct"] == want_margin
    total = sum(f["net_amount"])
    grains = views.revenue_sales_time_grains(wh).collect()
    for grain in W_GRAINS:
        assert sum(r["net_revenue"] for r in grains if r["time_grain"] == grain) == total
    for r in grains:
        if r["time_grain"] == "week":
            y, w, _ = r["period_start"].isocalendar()
            assert r["period_label"] == f"{y}-W{w:02d}" and r["period_start"].weekday() == 0
    assert cards.revenue_kpi(wh).first()["total_revenue"] == r2(total)
    assert cards.sales_kpi(wh).first()["total_sales"] == len(f)


W_GRAINS = ["day", "week", "month", "quarter", "year"]


def test_customer_ltv_and_geo(wh, frames):
    f, ch, _ = frames
    current = ch[ch["is_current"].astype(bool)]
    got = {r["customer_id"]: r for r in views.customer_ltv(wh).collect()}
    assert set(got) == set(current["customer_id"])
    linked = f[f["customer_id"].notna()]
    for cid, r in got.items():
        g = linked[linked["customer_id"] == cid]
        ltv = sum(g["net_amount"], Decimal(0))
        assert r["total_orders"] == len(g) and r["lifetime_value"] == ltv
        assert r["avg_order_value"] == (r2(ltv / len(g)) if len(g) else 0)
        assert r["recency_days"] == ((TODAY - max(g["day"])).days if len(g) else None)
        band = "VIP" if ltv >= 5000 else "Premium" if ltv >= 2000 else "Regular" if ltv >= 500 else "New"
        assert r["value_segment"] == band
    place = {(a, b): (s, c) for a, b, s, c in zip(ch["customer_id"], ch["version"], ch["state"], ch["city"])}
    keyed = linked.assign(place=[place[(a, b)] for a, b in zip(linked["customer_id"], linked["customer_version"])])
    geo = {(r["state"], r["city"]): r for r in views.geo_performance(wh).collect()}
    assert len(geo) == keyed["place"].nunique()
    for p, g in keyed.groupby("place"):
        per_key = g.groupby(["customer_id", "customer_version"]).size()
        r = geo[p]
        assert r["active_customers"] == len(per_key) and r["total_orders"] == len(g)
        assert r["repeat_customer_rate_pct"] == r2(Decimal(int((per_key > 1).sum()) * 100) / len(per_key))


def test_cohorts(wh, frames):
    f, _, _ = frames
    linked = f[f["customer_id"].notna()]
    months = {(c, d.replace(day=1)) for c, d in zip(linked["customer_id"], linked["day"])}
    first = {}
    for c, m in months:
        first[c] = min(first.get(c, m), m)
    cells = {}
    for c, m in months:
        cells.setdefault((first[c], m), set()).add(c)
    size = {}
    for c, m in first.items():
        size[m] = size.get(m, 0) + 1
    got = {(r["cohort_month"], r["activity_month"]): r for r in views.customer_retention_cohorts(wh).collect()}
    assert set(got) == set(cells)
    for (cm, am), members in cells.items():
        r = got[(cm, am)]
        assert (r["cohort_customers"], r["active_customers"]) == (size[cm], len(members))
        assert r["retention_pct"] == r2(Decimal(len(members) * 100) / size[cm])
        assert r["cohort_age_months"] == (am.year - cm.year) * 12 + am.month - cm.month
        if r["cohort_age_months"] == 0:
            assert r["retention_pct"] == 100


def test_forecast_matches_least_squares(wh, frames):
    f, _, _ = frames
    daily = f.groupby("day").agg(orders=("sale_id", "count"), revenue=("net_amount", lambda s: float(sum(s))))
    hist = daily[daily.index >= dt.date(2026, 3, 2)]
    rows = forecast.forecast_30d(wh).orderBy("forecast_date").collect()
    assert len(rows) == 30 and rows[0]["forecast_date"] == dt.date(2026, 7, 1)
    x = np.arange(1, len(hist) + 1, dtype=float)
    for col, proj in (("orders", "projected_orders"), ("revenue", "projected_revenue")):
        y = hist[col].to_numpy(dtype=float)
        if len(y) >= 2:
            slope, icpt = np.polyfit(x, y, 1)
        else:
            slope, icpt = 0.0, (y.mean() if len(y) else 0.0)
        for k, r in enumerate(rows, start=1):
            want = max(0.0, icpt + slope * (len(hist) + k))
            assert abs(r[proj] - (round(want) if col == "orders" else round(want, 2))) <= (1 if col == "orders" else 0.011)


def test_kpis_and_trends(wh, frames):
    f, _, _ = frames
    k = views.executive_kpis(wh).first()
    assert k["lifetime_orders"] == len(f) and k["lifetime_revenue"] == sum(f["net_amount"], Decimal(0))
    assert k["revenue_ytd"] == sum((n for n, d in zip(f["net_amount"], f["day"]) if d >= dt.date(2026, 1, 1)),
                                   Decimal(0))
    m = views.monthly_trends(wh).orderBy("year", "month").collect()
    for prev, cur in zip(m, m[1:]):
        assert cur["prev_month_sales"] == prev["net_sales"]
    assert sum((r["net_sales"] for r in m), Decimal(0)) == sum(f["net_amount"], Decimal(0))
