"""Models and cards over a made-up warehouse with expired versions, missing links, empty groups and ties."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean, stdev

import pytest

from tallyspark.plans import cards, forecast, views
from tallyspark.plans import warehouse as W

D = Decimal
TODAY = dt.date(2026, 6, 30)
CUSTOMERS = ("customer_id string, version int, is_current boolean, full_name string, city string, state string, country string, "
             "age_group string")
PRODUCTS = ("product_id string, version int, is_current boolean, product_name string, category string, sub_category string, brand string, "
            "unit_price decimal(12,2), cost_price decimal(12,2), stock_quantity int, profit_margin decimal(5,2), stock_status string")
STOCK = [None, 0, 1, 10, 11, 50, 200, 201, 5, 5]
RISK = ["high", "stockout", "critical", "critical", "low", "low", "healthy", "high", "critical", "critical"]


def cents(x):
    return D(x).quantize(D("0.01"), rounding=ROUND_HALF_UP)


@pytest.fixture(scope="module")
def made_up():
    rnd = random.Random(11)
    customers = [(f"c{i:02}", v, v == last, f"name {i}", None if i % 5 == 0 else f"city {i % 4}", None if i % 5 == 0 else f"S{i % 2}", "DE", "65+")
                 for i in range(16) for last in [1 + i % 2] for v in range(1, last + 1)]
    products = [(f"p{i:02}", v, v == last, f"thing {i}", "AB"[i % 2] if i else "C", None if i % 3 == 0 else "sub", f"brand {i}", D(10 + i + v), D(4 + i),
                 STOCK[i], D("12.50"), "In Stock") for i in range(10) for last in [1 + i % 2] for v in range(1, last + 1)]
    fact = []
    for n in range(400):
        c, p = rnd.choice(customers[:-3]), rnd.choice(products[:-2])
        day = dt.datetime(2026, 6, 30, rnd.randrange(24)) - dt.timedelta(days=int(rnd.random() ** 2 * 200))
        quantity, percent = rnd.randrange(1, 40), D(rnd.choice([0, 0, 1, 10, "10.5", 20, 50]))
        total = p[7] * quantity
        off = cents(total * percent / 100)
        c_link, p_link = (None, None) if n % 17 == 0 else c[:2], (None, None) if n % 13 == 0 else p[:2]
        fact.append((f"s{n}", "20260701_000000", *c_link, *p_link, day, int(day.strftime("%Y%m%d")), quantity, p[7], total, percent, off, total - off,
                     rnd.choice(["Cash", "PayPal", "cash"]), "Online"))
    return customers, products, fact


@pytest.fixture(scope="module")
def wh(spark, made_up):
    tables = [spark.createDataFrame(rows, schema).checkpoint() for rows, schema in zip(made_up, (CUSTOMERS, PRODUCTS, W.FACT_SCHEMA))]
    return W.Warehouse({}, None, None, *tables)


class Sale:
    """One fact row with the customer and product versions it is linked to."""

    def __init__(self, row, customers, products):
        self.__dict__.update(zip(W.FACT_COLUMNS, row))
        self.customer = customers.get((self.customer_id, self.customer_version))
        self.product = products.get((self.product_id, self.product_version))
        self.day = self.sale_date.date()
        self.month = self.day.replace(day=1)
        self.category = self.product[4] if self.product else "Unknown"
        self.cost = self.quantity * self.product[8] if self.product else D(0)


@pytest.fixture(scope="module")
def sales(made_up):
    customers, products = ({r[:2]: r for r in rows} for rows in made_up[:2])
    return [Sale(r, customers, products) for r in made_up[2]]


def grouped(sales, key):
    out = defaultdict(list)
    for s in sales:
        if key(s) is not None:
            out[key(s)].append(s)
    return out


def net(group):
    return sum((s.net_amount for s in group), D(0))


def units(group):
    return sum(s.quantity for s in group)


def same(found, want, ordered=False):
    found = [tuple(r) for r in found.collect()]
    if not ordered:
        found, want = sorted(found, key=repr), sorted(want, key=repr)
    assert len(found) == len(want) > 0
    for a, b in zip(found, want):
        assert len(a) == len(b)
        assert all(x == pytest.approx(y) if isinstance(y, float) else x == y for x, y in zip(a, b)), (a, b)


def test_sales_by_category_counts_current_versions_only(wh, sales):
    groups = grouped(sales, lambda s: (*s.product[4:6], s.day.year, s.day.month) if s.product and s.product[2] else None)
    same(views.sales_by_category(wh), [
        (*k, dt.date(k[2], k[3], 1).strftime("%B"), len(g), units(g), net(g), float(net(g)) / len(g), sum(s.cost for s in g), net(g) - sum(s.cost for s in g))
        for k, g in groups.items()])


def test_customer_segments(wh, sales):
    band = lambda v: "VIP" if v >= 5000 else "Premium" if v >= 2000 else "Regular" if v >= 500 else "New"
    groups = grouped(sales, lambda s: s.customer if s.customer and s.customer[2] else None)
    same(views.customer_segments(wh), [
        (c[0], *c[3:8], len(g), net(g), float(net(g)) / len(g), min(s.day for s in g), max(s.day for s in g), band(net(g))) for c, g in groups.items()])


def test_top_products(wh, sales):
    groups = grouped(sales, lambda s: s.product if s.product and s.product[2] else None)
    same(views.top_products(wh), [
        (p[0], p[3], p[4], p[6], len(g), units(g), net(g), mean(float(s.unit_price) for s in g), p[8], p[10], p[9], p[11]) for p, g in groups.items()])


@pytest.fixture(scope="module")
def performance(made_up, sales):
    """Expected product performance, sales of expired versions included."""
    groups, out = grouped(sales, lambda s: s.product_id), []
    for p in made_up[1]:
        if p[2]:
            g = groups[p[0]]
            cost = sum((s.cost for s in g), D(0))
            price = cents(sum(s.unit_price for s in g) / len(g)) if g else D(0)
            out.append((p[0], p[3], p[4], p[5], p[6], len(g), units(g), net(g), price, cost, net(g) - cost, p[9], p[11]))
    return out


def test_product_performance_and_leaderboard(wh, performance):
    same(views.product_performance(wh), performance)
    best = sorted((r for r in performance if r[2] == "A"), key=lambda r: (-r[7], r[0]))[:3]
    same(cards.product_leaderboard(wh, category="A", top=3), [(*r[:3], r[4], r[5], r[6], r[7], r[10]) for r in best], ordered=True)


def test_inventory_health_and_risk(wh, made_up):
    rows = [(p[0], p[3], p[4], p[6], p[9], p[7], p[8], None if p[9] is None else p[9] * p[8], None if p[9] is None else p[9] * p[7],
             RISK[int(p[0][1:])]) for p in made_up[1] if p[2]]
    same(views.inventory_health(wh), rows)
    first = sorted(rows, key=lambda r: (r[4] is None, r[4] or 0, -(r[7] or 0), r[0]))
    same(cards.inventory_risk(wh), [(r[0], r[1], r[2], r[4], r[9], r[7], r[8]) for r in first], ordered=True)


def test_discounts_and_payments(wh, sales):
    band = lambda p: ("No Discount" if p == 0 else "Low Discount (1-10%)" if p <= 10 else "Medium Discount (11-20%)" if p <= 20 else "High Discount (>20%)")
    groups = grouped(sales, lambda s: (s.month, band(s.discount_percent)))
    want = [(*k, len(g), net(g), sum(s.discount_amount for s in g), cents(net(g) / len(g))) for k, g in groups.items()]
    same(views.discount_effectiveness(wh), want)
    same(cards.discount_report(wh, date_from=dt.date(2026, 5, 1)), sorted(r for r in want if r[0] >= dt.date(2026, 5, 1)), ordered=True)
    want = [(*k, len(g), net(g)) for k, g in grouped(sales, lambda s: (s.month, s.payment_method)).items()]
    same(views.payment_mix(wh), want)
    same(cards.payment_report(wh), sorted(want, key=lambda r: (r[0], -r[3], r[1])), ordered=True)


def margin(g):
    return cents((net(g) - sum(s.cost for s in g)) * 100 / net(g))


def test_monthly_cards(wh, sales):
    cells = grouped(sales, lambda s: (s.month, s.category))
    months = defaultdict(list)
    for (month, _), g in cells.items():
        months[month].append(g)
    profit = lambda g: net(g) - sum(s.cost for s in g)
    same(cards.revenue_margin_trend(wh), [(m, sum(map(net, gs)), sum(map(profit, gs)), mean(float(margin(g)) for g in gs))
                                          for m, gs in sorted(months.items())], ordered=True)
    same(cards.category_demand(wh), sorted(((*k, units(g), net(g)) for k, g in cells.items()), key=lambda r: (r[0], -r[3], r[1])), ordered=True)


STARTS = {"day": lambda d: d, "week": lambda d: d - dt.timedelta(days=d.weekday()), "month": lambda d: d.replace(day=1),
          "quarter": lambda d: d.replace(month=(d.month - 1) // 3 * 3 + 1, day=1), "year": lambda d: d.replace(month=1, day=1)}


def test_cards_by_time_grain(wh, sales):
    cells = {(grain, *k): g for grain, start in STARTS.items() for k, g in grouped(sales, lambda s: (start(s.day), s.category)).items()}

    def rolled(key):
        out = defaultdict(list)
        for k, g in cells.items():
            out[key(k)].append(g)
        return [(*k, sum(map(len, gs)), sum(map(units, gs)), sum(map(net, gs)), sum(net(g) - sum(s.cost for s in g) for g in gs),
                 mean(float(margin(g)) for g in gs)) for k, gs in out.items()]

    same(cards.trend_by_grain(wh), sorted(rolled(lambda k: (k[1], k[0]))), ordered=True)
    same(cards.category_by_grain(wh), sorted(rolled(lambda k: (k[0], k[2])), key=lambda r: (-r[4], r[0], r[1])), ordered=True)
    chosen = [s for s in sales if s.category == "A" and s.month >= dt.date(2026, 5, 1)]
    of = {"category": "A", "date_from": dt.date(2026, 5, 1)}
    assert cards.units_kpi(wh, **of).first()[0] == units(chosen)
    assert cards.gross_profit_kpi(wh, **of).first()[0] == net(chosen) - sum(s.cost for s in chosen)


def test_customer_cards(wh, made_up, sales):
    band = lambda v: "VIP" if v >= 5000 else "Premium" if v >= 2000 else "Regular" if v >= 500 else "New"
    groups = grouped(sales, lambda s: s.customer_id)
    rows = []
    for c in made_up[0]:
        if c[2]:
            g = groups[c[0]]
            value = net(g)
            rows.append((c[0], c[3], c[5], band(value), len(g), value, cents(value / len(g)) if g else D(0),
                         (TODAY - max(s.day for s in g)).days if g else None))
    rows.sort(key=lambda r: (-r[5], r[0]))
    same(cards.ltv_leaderboard(wh, top=9), rows[:9], ordered=True)
    segments = defaultdict(list)
    for r in rows:
        segments[r[3]].append(r[5])
    same(cards.segment_distribution(wh), sorted(((k, len(v), sum(v), float(sum(v)) / len(v)) for k, v in segments.items()), key=lambda r: (-r[2], r[0])),
         ordered=True)


def test_places(wh, sales):
    places = {}
    for k, g in grouped(sales, lambda s: s.customer and (s.customer[5], s.customer[4])).items():
        buyers = grouped(g, lambda s: (s.customer_id, s.customer_version)).values()
        places[k] = (len(g), net(g), cents(D(100 * sum(len(b) > 1 for b in buyers)) / len(buyers)))
    rate = sorted(((*k, *v) for k, v in places.items()), key=lambda r: (-r[4], r[0] or "", r[1] or ""))
    same(cards.repeat_rate_by_geo(wh, top=4), rate[:4], ordered=True)
    states = defaultdict(list)
    for (state, _), v in places.items():
        states[state].append(v)
    same(cards.revenue_by_state(wh), sorted(((k, sum(x[1] for x in v), sum(x[0] for x in v), mean(float(x[2]) for x in v)) for k, v in states.items()),
                                            key=lambda r: -r[1]), ordered=True)
    matrix = [(r.cohort_month, r.cohort_age_months) for r in cards.cohort_matrix(wh).collect()]
    assert matrix == sorted(matrix) and len(matrix) > 5


def test_forecast_bands_bridge_and_summary(wh, sales):
    days = {d: (len(g), float(net(g))) for d, g in grouped(sales, lambda s: s.day).items()}
    past = [days[d] for d in sorted(days) if d >= TODAY - dt.timedelta(days=120)]
    n, want = len(past), []
    for i in (0, 1):
        y = [p[i] for p in past]
        slope = sum((x - (n + 1) / 2) * v for x, v in enumerate(y, 1)) / sum((x - (n + 1) / 2) ** 2 for x in range(1, n + 1))
        line = [mean(y) + slope * (n + k - (n + 1) / 2) for k in range(1, 31)]
        want.append([[max(0.0, v + f * 1.96 * stdev(y)) for v in line] for f in (0, -1, 1)])
    for card, parts, digits in ((cards.orders_forecast(wh), want[0], 0), (cards.revenue_forecast(wh), want[1], 2)):
        for k, r in enumerate(card.collect()):
            assert r[0] == TODAY + dt.timedelta(days=k + 1)
            assert all(abs(r[j + 1] - parts[j][k]) <= 0.5 * 10**-digits + 1e-6 for j in range(3))
    recent = {d: v for d, v in days.items() if d >= TODAY - dt.timedelta(days=30)}
    bridge = cards.forecast_bridge(wh).collect()
    assert [(r[0], r[2], r[3]) for r in bridge if r[1] == "actual"] == [(d, n, pytest.approx(v)) for d, (n, v) in sorted(recent.items())]
    assert [r[0] for r in bridge if r[1] == "forecast"] == [TODAY + dt.timedelta(days=k) for k in range(1, 31)]
    s = forecast.forecast_summary(wh).first()
    orders, revenue = sum(r[2] for r in bridge if r[1] == "forecast"), sum(r[3] for r in bridge if r[1] == "forecast")
    base = sum(v for v, _ in recent.values()), sum(v for _, v in recent.values())
    assert (s.baseline_orders_30d, s.forecast_orders_30d) == (base[0], orders)
    assert (s.baseline_revenue_30d, s.forecast_revenue_30d) == (pytest.approx(base[1]), pytest.approx(revenue))
    assert s.revenue_delta_pct_vs_last_30d == pytest.approx((revenue - base[1]) / base[1] * 100, abs=0.006)
    assert s.orders_delta_pct_vs_last_30d == pytest.approx((orders - base[0]) / base[0] * 100, abs=0.006)


def test_derived_attributes_of_dimensions(spark):
    at = dt.datetime(2025, 6, 1)
    births = {None: "Unknown", dt.date(2000, 6, 2): "18-24", dt.date(2000, 6, 1): "25-34", dt.date(1980, 1, 1): "45-54", dt.date(1950, 1, 1): "65+"}
    people = spark.createDataFrame([("Ann", "Lee", b, at) for b in births], "first_name string, last_name string, date_of_birth date, effective_date timestamp_ntz")
    assert [(r.full_name, r.age_group) for r in W.customer_history_derived(people).collect()] == [("Ann Lee", g) for g in births.values()]
    goods = [(D("8.00"), D("5.00"), 0, D("37.50"), "Out of Stock"), (D("3.00"), D("1.00"), 10, D("66.67"), "Low Stock"),
             (D("2.00"), D("3.00"), 50, D("-50.00"), "Medium Stock"), (D("1.00"), D("0.00"), None, D("100.00"), "In Stock")]
    df = spark.createDataFrame([g[:3] for g in goods], "unit_price decimal(12,2), cost_price decimal(12,2), stock_quantity int")
    assert [(r.profit_margin, r.stock_status) for r in W.product_history_derived(df).collect()] == [g[3:] for g in goods]
