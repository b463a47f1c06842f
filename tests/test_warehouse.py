"""Multi-batch loading: the set-wise build equals applying batches one by one."""

import datetime as dt

from helpers import customer, feed, product, sale, uid

from tallyspark import session
from tallyspark.operators import facts, scd2
from tallyspark.plans import warehouse as W
from tallyspark.session import written

B1, B2, B3 = "20250101_000000", "20250102_000000", "20250103_000000"


def feeds(spark):
    custs = [
        customer(1, batch_ts=B1, row_hash="h1"),
        customer(2, batch_ts=B1),
        customer(1, batch_ts=B2, row_hash="h1"),                        # unchanged
        customer(2, batch_ts=B2, city="Shelbyville"),                   # changed, fallback hash
        customer(3, batch_ts=B2),                                       # new
        customer(1, batch_ts=B3, row_hash="h1b"),                       # changed supplied hash
        customer(2, batch_ts=B3, city=customer(2)["city"]),              # changed back
    ]
    prods = [
        product(1, batch_ts=B1),
        product(1, batch_ts=B2, stock_quantity="5"),                    # stock only: no new version
        product(1, batch_ts=B3, unit_price="31.99"),
        product(2, batch_ts=B3),
    ]
    sales = [
        sale(1, 1, 1, batch_ts=B1),
        sale(2, 2, 1, batch_ts=B1, discount_percent="12.5"),
        sale(1, 1, 1, batch_ts=B2, quantity="4", total_amount="29.40"),  # correction, ignored
        sale(4, 2, 1, batch_ts=B2),
        sale(5, 3, 1, batch_ts=B2, line_no=3),
        sale(6, 1, 2, batch_ts=B3),
        sale(7, 2, 1, batch_ts=B3, unit_price="31.99", total_amount="95.97"),
    ]
    return {"customers": feed(spark, "customers", custs), "products": feed(spark, "products", prods),
            "sales": feed(spark, "sales", sales)}


def test_history_and_fact(spark):
    wh = W.build(feeds(spark))
    ch = sorted((r["customer_id"], r["version"], r["effective_date"], r["expiration_date"], r["is_current"])
                for r in wh.customer_history.collect())
    t = {b: dt.datetime.strptime(b, "%Y%m%d_%H%M%S") for b in (B1, B2, B3)}
    end = dt.datetime(9999, 12, 31, 23, 59, 59)
    assert ch == sorted([
        (uid(1), 1, t[B1], t[B3], False), (uid(1), 2, t[B3], end, True),
        (uid(2), 1, t[B1], t[B2], False), (uid(2), 2, t[B2], t[B3], False), (uid(2), 3, t[B3], end, True),
        (uid(3), 1, t[B2], end, True),
    ])
    ph = sorted((r["product_id"], r["version"], r["is_current"], r["stock_quantity"])
                for r in wh.product_history.collect())
    assert ph == sorted([(uid(1001), 1, False, 60), (uid(1001), 2, True, 60), (uid(1002), 1, True, 60)])
    fact = {r["sale_id"]: r for r in wh.fact_sales.collect()}
    assert sorted(fact) == sorted(uid(5000 + n) for n in (1, 2, 4, 5, 6, 7))
    assert fact[uid(5001)]["quantity"] == 3 and fact[uid(5001)]["batch_ts"] == B1
    assert (fact[uid(5004)]["customer_id"], fact[uid(5004)]["customer_version"]) == (uid(2), 2)
    assert (fact[uid(5007)]["customer_version"], fact[uid(5007)]["product_version"]) == (3, 2)
    assert (fact[uid(5006)]["customer_version"], fact[uid(5006)]["product_id"]) == (2, uid(1002))
    assert str(fact[uid(5002)]["discount_amount"]) == "2.76"
    assert str(fact[uid(5002)]["net_amount"]) == "19.29"


def test_halted_batch_changes_nothing(spark):
    f = feeds(spark)
    bad = feed(spark, "customers", [customer(50 + i, batch_ts=B2, customer_id="bad") for i in range(5)])
    f["customers"] = f["customers"].unionByName(bad)
    wh = W.build(f)
    assert {r["batch_ts"] for r in wh.loaded.collect()} == {B1, B3}
    assert uid(5004) not in {r["sale_id"] for r in wh.fact_sales.collect()}
    ch = {(r["customer_id"], r["version"]) for r in wh.customer_history.collect()}
    assert (uid(3), 1) not in ch


def test_build_is_stable_under_repartition(spark):
    f = feeds(spark)
    a = W.build(f).fact_sales.orderBy("sale_id").collect()
    b = W.build({k: v.repartition(5) for k, v in f.items()}).fact_sales.orderBy("sale_id").collect()
    assert a == b


def test_custom_check_and_views(spark):
    from tallyspark.operators import checks
    from tallyspark.plans import views

    wh = W.build(feeds(spark))
    names = views.register_views(wh)
    assert "customer_ltv" in names
    ok = checks.custom(spark, "fact_rows", "SELECT count(*) FROM fact_sales", "6").first()
    assert (ok["actual_result"], ok["is_passed"]) == ("6", True)
    empty = checks.custom(spark, "none", "SELECT sale_id FROM fact_sales WHERE false", "x").first()
    assert (empty["actual_result"], empty["is_passed"]) == ("NULL", False)


def test_calendar(spark):
    import datetime as dt

    cal = {r["full_date"]: r for r in W.dim_date(spark, dt.date(2020, 1, 1), dt.date(2030, 12, 31)).collect()}
    assert len(cal) == 4018
    d = cal[dt.date(2024, 12, 30)]
    assert (d["date_key"], d["week"], d["day_of_week"], d["fiscal_year"], d["fiscal_quarter"]) == (
        20241230, 1, 1, 2025, 2)
    s = cal[dt.date(2025, 7, 6)]
    assert (s["day_of_week"], s["is_weekend"], s["fiscal_year"], s["fiscal_quarter"], s["day_name"]) == (
        0, True, 2026, 1, "Sunday")


def test_hash_columns(spark):
    from pyspark.sql import functions as F

    from tallyspark.functions.text import hash_columns
    df = spark.createDataFrame([("a", None)], "x string, y string")
    got = df.select(hash_columns(["y", "x"]).alias("h")).first()["h"]
    import hashlib
    assert got == hashlib.md5(b"a|None").hexdigest()
    assert df.select(F.lit(1)).count() == 1


def test_histories_need_no_fact(spark):
    wh = W.build(feeds(spark))
    assert wh.customer_history.where("is_current").count() == 3
    assert "fact_sales" not in vars(wh) and "product_history" not in vars(wh)


def shuffles_of(rows) -> int:
    return rows._jdf.queryExecution().executedPlan().toString().count("hashpartitioning")


def test_sales_stay_in_place_when_linked(spark):
    """Only the short list of versions is shuffled, and then sent to the sales."""
    sold = written(spark)(spark.createDataFrame([("a", "1", 1), ("a", "3", 2), ("b", "0", 3), ("b", "2", 4), (None, "2", 5)],
                                                "product_id string, batch_order string, n int"))
    versions = written(spark)(spark.createDataFrame([("a", "1", 1), ("a", "2", 3), ("a", "3", 2), ("b", "1", 1)],
                                                    "product_id string, batch_order string, version int"))
    linked = W.link(sold, versions, "product_id", "product_version")
    assert shuffles_of(linked) == 1
    assert sorted((r.n, r.product_id, r.product_version, r.sold_product_id) for r in linked.collect()) == [
        (1, "a", 1, "a"), (2, "a", 2, "a"), (3, None, None, "b"), (4, "b", 1, "b"), (5, None, None, None)]


def test_a_long_list_of_versions_is_not_read_through(spark):
    """Keys with 1 to 40 versions, opened by every second batch; each batch finds the latest one up to it."""
    versions = spark.range(1, 41).selectExpr("id AS key", "explode(sequence(1, CAST(id AS int))) AS version").selectExpr(
        "key", "version", "printf('%03d', 2 * version) AS batch_order")
    rows = spark.range(1, 41).selectExpr("id AS key", "explode(sequence(0, 90)) AS n").selectExpr("*", "printf('%03d', n) AS batch_order")
    found = scd2.version_at(rows, versions, "key")
    assert found.count() == 40 * 91
    assert found.where("NOT version <=> IF(n < 2, NULL, least(n DIV 2, key))").count() == 0
    assert "filter(_opened" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_first_copies_with_few_and_with_many_repeats(spark, monkeypatch):
    rows = [("x", "2", 1, "late"), ("x", "1", 9, "first"), ("y", "1", 3, "only"), ("z", "1", 5, "later line"), ("z", "1", 4, "first line")]
    lines = written(spark)(spark.createDataFrame(rows, "sale_id string, batch_order string, line_no int, what string"))
    for most in (session.BROADCAST_MARKS, 1):
        monkeypatch.setattr(session, "BROADCAST_MARKS", most)
        first = facts.first_copies(lines, "sale_id", ["batch_order", "line_no"], written(spark))
        assert sorted((r.sale_id, r.what) for r in first.collect()) == [("x", "first"), ("y", "only"), ("z", "first line")]
