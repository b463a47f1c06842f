"""The checks after a load, each seen passing and failing, and what the loader logs and reports."""

import datetime as dt

import pytest

from helpers import customer, feed, product, sale, uid
from tallyspark.operators import contract
from tallyspark.operators import load_checks as K
from tallyspark.plans import load as L

B1, B2 = "20250101_000000", "20250102_000000"
NOW = dt.datetime(2025, 1, 3)
ALL = {c.name for c in (*K.STAGING_CHECKS, *K.WAREHOUSE_CHECKS)}
STAGED = {
    "customers": "batch_ts string, source_id string, email string, row_hash string",
    "products": "batch_ts string, source_id string, product_name string, unit_price bigint, row_hash string",
    "sales": "batch_ts string, source_id string, customer_id string, product_id string, quantity int, total_amount bigint"}
FACT = ("batch_ts string, sale_id string, customer_id string, customer_version int, product_id string, product_version int, date_key int, "
        "net_amount bigint, discount_percent bigint")
CUSTOMERS = "customer_key bigint, customer_id string, version int, is_current boolean, opened_batch_ts string"
PRODUCTS = "product_id string, version int, is_current boolean, opened_batch_ts string, unit_price int, profit_margin int"


def results(spark, staged, fact, customers, products, days=400, loaded_at=NOW, earlier=None, batch=B1):
    table = spark.createDataFrame
    fact = table(fact, FACT)
    rows = K.run(table([(batch, batch)], "batch_ts string, batch_order string"),
                 {e: table(staged[e], STAGED[e]) for e in STAGED}, fact, fact.select("sale_id"), table(customers, CUSTOMERS),
                 table(products, PRODUCTS), spark.range(days).selectExpr("cast(20250101 + id as int) AS date_key"), loaded_at, NOW, earlier)
    return rows


def sound(batch=B1):
    return {"customers": [(batch, uid(1), "a@shop.example", "h")], "products": [(batch, uid(2), "Lamp", 5, "h")],
            "sales": [(batch, uid(3), uid(1), uid(2), 1, 5)]}


def test_every_check_passes_on_sound_rows_and_fails_on_broken_ones(spark):
    good = results(spark, sound(), [(B1, uid(3), uid(1), 1, uid(2), 1, 20250101, 5, 0)], [(1, uid(1), 1, True, B1)],
                   [(uid(2), 1, True, B1, 5, 20)]).collect()
    assert {r.check_name for r in good} == ALL and len(good) == 48 and all(r.is_passed for r in good)

    broken = {"customers": [(B1, None, "x" * 300, None), (B1, "no id", None, None), (B1, "no id", None, None)],
              "products": [(B1, None, "x" * 300, 0, None), (B1, "no id", None, 10**11, None), (B1, "no id", None, 1, None)],
              "sales": [(B1, None, "no id", "no id too", 0, 0), (B1, "x", "who", "what", 1, 1), (B1, "x", None, None, 1, 1)]}
    fact = [(B1, None, "a", 7, "b", 7, 1, -1, 101), (B1, "x", None, None, None, None, None, 0, 0), (B1, "x", None, None, None, None, None, 0, 0)]
    bad = results(spark, broken, fact, [(1, "c", 1, True, B1), (1, "c", 2, True, B1), (2, None, 1, False, B1)],
                  [("p", 1, True, B1, -1, -60), ("p", 2, True, B1, 1, 1), (None, 1, False, B1, 1, 1)], 364, NOW - dt.timedelta(hours=49))
    none = results(spark, {e: [] for e in STAGED}, [], [], [])
    failed = {r.check_name for r in bad.collect() if not r.is_passed} | {r.check_name for r in none.collect() if not r.is_passed}
    assert failed == ALL


def test_findings_add_up_over_loads(spark):
    fact = [(B1, uid(3), None, None, None, None, 20250101, -1, 0)]
    first = results(spark, sound(), fact, [(1, uid(1), 1, True, B1)], [(uid(2), 1, True, B1, 5, 20)]).selectExpr("*", "1L AS run_id")
    second = results(spark, sound(B2), [(B2, uid(4), None, None, None, None, 20250101, -1, 0)], [(1, uid(1), 1, True, B1)],
                     [(uid(2), 1, True, B1, 5, 20)], earlier=first, batch=B2)
    found = {r.check_name: (int(r.actual_result), r.is_passed) for r in second.collect()}
    assert found["fact_sales_net_not_negative"] == (2, False) and found["fact_sales_filled"] == (2, True)
    assert found["customer_history_filled"] == (1, True)
    rates = {r.suite: (r.checks_run, r.checks_passed, r.pass_rate) for r in K.pass_rates(second).collect()}
    assert rates == {"staging": (25, 25, 100.0), "warehouse": (23, 22, 95.65), "all": (48, 47, 97.92)}


def test_load_logs_steps_checks_and_report(spark, tmp_path):
    f = {"customers": feed(spark, "customers", [customer(i) for i in range(1, 31)] + [customer(31, email="doubtful"), customer(32, first_name=None, email=None)]),
         "products": feed(spark, "products", [product(1), product(2, batch_ts=B2, unit_price="x")]),
         "sales": feed(spark, "sales", [sale(1, 1, 1), sale(2, 1, 2, batch_ts=B2)])}
    f["customers"] = f["customers"].unionByName(feed(spark, "customers", [customer(1)], B2))
    store = L.Store(str(tmp_path))
    L.load_all(spark, f, store)
    log = {(r.batch_ts, r.step): (r.outcome, r.records) for r in L.run_history(spark, store).collect()}
    steps = {"validate_before_load": 34, "load_to_staging": 33, "transform_customers": 31, "transform_products": 1,
             "transform_sales": 1, "run_quality_checks": 48}
    assert log == {(B1, s): ("LOADED", n) for s, n in steps.items()} | {(B2, "validate_before_load"): ("HALTED", 3)}
    failed = L.committed(spark, store, "checks").where("not is_passed").collect()
    assert [(r.check_name, int(r.actual_result), r.expected_result) for r in failed] == [("staged_customer_email_form", 1, "= 0")]
    assert L.staged_lines(spark, store, "sales").select("source_id", "source_file", "batch_ts").collect()[0][:] == (
        uid(5001), f"sales/sales_{B1}.csv", B1)
    assert L.staged_lines(spark, store, "customers").where("row_hash IS NULL OR loaded_at IS NULL").count() == 0
    report = {(r.batch_ts, r.entity): r for r in L.stored_reports(spark, store).collect()}
    row = report[B1, "customers"]
    assert (row.total_rows, row.valid_rows, row.rejected_rows, row.total_violations) == (32, 31, 1, 3)
    assert [tuple(d) for d in row.details] == [(32, "email", "MEDIUM"), (33, "first_name", "HIGH"), (33, "email", "HIGH")]
    assert report[B1, "sales"].details == [] and len(report) == 6
    assert [tuple(d) for d in report[B2, "products"].details] == [(3, "unit_price", "HIGH")]


def test_failed_step_is_logged_with_its_error(spark, tmp_path, monkeypatch):
    f = {"customers": feed(spark, "customers", [customer(1)]), "products": feed(spark, "products", [product(1)]),
         "sales": feed(spark, "sales", [sale(1, 1, 1)])}
    monkeypatch.setattr(L.load_checks, "run", lambda *a: 1 / 0)
    store = L.Store(str(tmp_path))
    with pytest.raises(ZeroDivisionError):
        L.run_once(spark, f, store)
    rows = L.run_history(spark, store).where("status = 'failed'").collect()
    assert [(r.step, r.batch_ts, r.outcome, r.error_message) for r in rows] == [
        ("run_quality_checks", B1, None, "ZeroDivisionError: division by zero")]


def test_every_rule_blames_a_column(spark):
    f = {"customers": feed(spark, "customers", [customer(1, customer_id="x", registration_date="1970-01-01T00:00:00", state="s" * 101)]),
         "products": feed(spark, "products", [product(1, cost_price="9.00", sub_category="s" * 101)]),
         "sales": feed(spark, "sales", [sale(1, 1, 1, total_amount="30.00")])}
    c, p = contract.customers(f["customers"]), contract.products(f["products"])
    gated = {"customers": c, "products": p, "sales": contract.sales(f["sales"], c, p)}
    found = {(r.entity, r.column_name) for e in gated for r in contract.violations(gated[e], e).collect()}
    assert found == {("customers", "customer_id"), ("customers", "registration_date"), ("customers", "state"), ("products", "cost_price"),
                     ("products", "sub_category"), ("sales", "customer_id"), ("sales", "total_amount")}
