"""Audit trails, reviews, corrections, late sales, warehouse checks and the census, on small made-up batches."""

import datetime as dt
import hashlib

import pytest

from helpers import customer, feed, product, sale, uid
from tallyspark.operators import checks, profile, rules_gate
from tallyspark.plans import operations, quality
from tallyspark.plans import warehouse as W
from tallyspark.session import AS_OF

B1, B2, ALONE = "20250101_000000", "20250102_000000", "20250103_000000"
REVIEWS = "review_id bigint, entity string, source_file string, line_no bigint, reviewed_by string, reviewed_at timestamp_ntz, resolution string, note string"


@pytest.fixture(scope="module")
def feeds(spark):
    """Two loaded batches of 40 customers, with two bad lines; the third batch has one file only."""
    people = [customer(i) for i in range(1, 40)] + [customer(40, email=None)]
    people += [customer(i, batch_ts=B2) for i in range(1, 40)] + [customer(40, batch_ts=B2, first_name=" ")]
    people += [customer(1, batch_ts=ALONE, email=None)]
    sales = [sale(1, 1, 1), sale(2, 2, 1, row_hash="given"), sale(3, 3, 1, sale_date="2024-12-24T23:59:59.5", discount_percent="10"),
             sale(1, 1, 1, batch_ts=B2, quantity="2", total_amount="14.70", line_no=2), sale(2, 2, 1, batch_ts=B2, store_location=" Online ", line_no=3),
             sale(4, 2, 1, batch_ts=B2, sale_date="2024-12-30T00:00:00", line_no=4)]
    return {"customers": feed(spark, "customers", people), "sales": feed(spark, "sales", sales),
            "products": feed(spark, "products", [product(1), product(1, batch_ts=B2)])}


@pytest.fixture(scope="module")
def wh(feeds):
    return W.build(feeds)


def reviews(spark, *rows):
    at = lambda hour: dt.datetime(2025, 1, 5, hour)
    return spark.createDataFrame([(i, e, f"{e}/{e}_{b}.csv", line, f"r{i}", at(hour), res, None) for i, e, b, line, hour, res in rows], REVIEWS)


def test_rejections_and_their_reviews(spark, wh):
    lines = {r.source_file: r for r in operations.rejected_lines(wh).collect()}
    assert set(lines) == {f"customers/customers_{b}.csv" for b in (B1, B2)}
    first = lines[f"customers/customers_{B1}.csv"]
    assert (first.line_no, first.violated_rules, first.rejection_reasons) == (41, ["not_null_email"], ["email is required"])
    assert '"email":null' in first.source_data and first.source_data.startswith('{"customer_id":')
    second = lines[f"customers/customers_{B2}.csv"].line_no
    # The latest review counts, and of two at one time the one with the larger id.
    seen = reviews(spark, (1, "customers", B1, 41, 9, "fixed"), (2, "customers", B1, 41, 10, None), (3, "customers", B2, second, 9, None),
                   (4, "customers", B2, second, 9, "FIXED"), (5, "sales", B1, 41, 23, "discarded"))
    queue = [tuple(r) for r in operations.review_queue(wh, seen).collect()]
    assert queue == [("customers", B1, first.source_file, 41, "r2", dt.datetime(2025, 1, 5, 10), (AS_OF.date() - dt.date(2025, 1, 1)).days)]
    summary = [(dt.date(2025, 1, 2), "customers", 1, 0, 1), (dt.date(2025, 1, 1), "customers", 1, 1, 0)]
    assert [tuple(r) for r in operations.rejection_report(wh, seen).collect()] == summary
    assert sorted(map(tuple, operations.pre_load_rejection_summary(wh, seen).collect())) == sorted(summary)


def test_hashes_corrections_and_late_sales(wh):
    hashes = {(r.source_file[12:-4], r.sale_id): (r.row_hash, r.supplied) for r in operations.sale_row_hash(wh).collect()}
    digest = lambda *f: hashlib.md5("|".join(f).encode()).hexdigest()
    assert hashes[B1, uid(5001)] == (digest(uid(5001), uid(1), uid(1001), "3", "22.05", "2024-11-20 08:00:00"), False)
    assert hashes[B1, uid(5002)] == ("given", True)
    assert hashes[B1, uid(5003)] == (digest(uid(5003), uid(3), uid(1001), "3", "22.05", "2024-12-24 23:59:59.500000"), False)
    ignored = sorted((r.sale_id, r.batch_ts, r.loaded_batch_ts, r.differs) for r in operations.ignored_corrections(wh).collect())
    assert ignored == [(uid(5001), B2, B1, True), (uid(5002), B2, B1, False)]
    late = {r.batch_ts: tuple(r)[1:] for r in operations.late_sales(wh).collect()}
    # The third sale is seven days and half a second old; the fourth only three days.
    assert set(late) == {B1} and late[B1][0] == 3 and late[B1][2:] == (dt.datetime(2024, 11, 20, 8), 41)
    assert float(late[B1][1]) == pytest.approx(22.05 * 2 + 19.84)


def test_quarantine_and_its_trend(spark, feeds):
    rows = {r.entity: r for r in quality.quarantine_summary(spark, feeds, reviews(
        spark, (1, "customers", B1, 41, 9, "FIXED"), (2, "customers", B2, 81, 9, "discarded"))).collect()}
    lines = rules_gate.gate(feeds)
    decision = rules_gate.summary(feeds, lines)
    held = {e: rules_gate.route(lines[e], decision, e).where("route = 'quarantine'").count() for e in rows}
    assert {e: r.total_quarantined for e, r in rows.items()} == held and held["customers"] >= 3
    c = rows["customers"]
    assert (c.fixed, c.discarded, c.pending_review) == (1, 1, held["customers"] - 2)
    assert rows["sales"].earliest is None or rows["sales"].earliest <= rows["sales"].latest
    verdicts = spark.createDataFrame([("20250101_000000", "sales", 100.0, 10, 0, False), ("20250101_060000", "sales", 50.5, 3, 2, True),
                                      ("20250102_000000", "sales", 50.0, 2, 1, False)],
                                     "batch_ts string, entity string, pass_rate double, total_rows bigint, quarantined_rows bigint, batch_halted boolean")
    assert sorted(map(tuple, quality.dq_trends(verdicts).collect())) == [
        (dt.date(2025, 1, 1), "sales", 2, 75.25, 13, 2, 1), (dt.date(2025, 1, 2), "sales", 1, 50.0, 2, 1, 0)]


def test_warehouse_checks_see_faults(spark, wh):
    assert all(r.passed for r in checks.scd2_current_rows(wh.customer_history, wh.product_history).collect())
    twice = wh.customer_history.unionAll(wh.customer_history.where(f"customer_id = '{uid(1)}'"))
    assert {r.dimension: (r.bad_keys, r.passed) for r in checks.scd2_current_rows(twice, wh.product_history).collect()} == {
        "customers": (1, False), "products": (0, True)}
    gone = wh.customer_history.where(f"customer_id != '{uid(2)}'")
    links = {r.link: (r.fact_rows, r.null_links, r.orphan_links, r.passed) for r in checks.fact_links(wh.fact_sales, gone, wh.product_history).collect()}
    assert links == {"customer": (4, 0, 2, False), "product": (4, 0, 0, True)}
    # The second batch brought sales, but no customer that is new or changed.
    for hours, fresh in ((24, (True, True)), (25, (True, False)), (49, (False, False))):
        rows = checks.freshness(wh.fact_sales, wh.customer_history, dt.datetime(2025, 1, 2) + dt.timedelta(hours=hours)).collect()
        assert {r.table_name: r.passed for r in rows} == dict(zip(("fact_sales", "customer_history"), fresh))


def test_census_and_estimated_profile(spark, feeds, wh):
    objects = spark.createDataFrame([("raw-data", "sales/a.CSV"), ("raw-data", "a.csv.tmp"), ("archive", "b.csv")], "bucket string, object_name string")
    rows = {(r.layer, r.object_name): (r.row_count, r.status) for r in quality.flow_validation(spark, wh, objects).collect()}
    assert rows["staging", "staging_customers"] == (78, "OK") and rows["staging", "staging_sales"] == (6, "OK")
    assert rows["warehouse", "fact_sales"] == (4, "OK") and rows["warehouse", "dim_date"] == (4018, "OK")
    assert rows["current_dimension", "customer_history"] == (39, "OK") and rows["source", "raw-data csv files"] == (1, "OK")
    exact, rough = (profile.profile_columns(feeds, **k).collect() for k in ({}, {"approx_rsd": 0.02}))
    distinct = [c for c in exact[0].asDict() if "distinct" in c or "unique" in c]
    key = lambda r: (r["source_file"], r["column_name"])
    rough = {key(r): r for r in rough}
    for r in exact:
        for c, value in r.asDict().items():
            assert (float(rough[key(r)][c]) if c in distinct else rough[key(r)][c]) == (pytest.approx(float(value), rel=0.1, abs=2) if c in distinct else value)


def test_date_format_looks_at_the_first_ten_characters(spark):
    rule = rules_gate.RowRule("day", "date_format", "HIGH", "d", {})
    texts = {"2024-02-29": False, "2024-02-29T10:00": False, "2024-02-30": True, "29/02/2024": True, "": True, None: False}
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    assert [r[0] for r in df.selectExpr(rules_gate.rule_sql(rule, AS_OF)).collect()] == list(texts.values())
