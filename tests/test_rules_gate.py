"""Rules gate: each rule fires on one changed field; severities, halts and the quarantine threshold."""

from helpers import customer, feed, product, sale, uid

from tallyspark.operators import rules_gate
from tallyspark.plans import quality
from tallyspark.session import AS_OF


def gate(spark, custs, prods=None, sales=None):
    f = {
        "customers": feed(spark, "customers", custs),
        "products": feed(spark, "products", prods or [product(1)]),
        "sales": feed(spark, "sales", sales or [sale(1, 1, 1)]),
    }
    lines = rules_gate.gate(f)
    return f, lines, {(r["batch_ts"], r["entity"]): r for r in rules_gate.summary(f, lines).collect()}


def broken(lines, entity):
    return {r["line_no"]: sorted(v["rule"] for v in r["violations"]) for r in lines[entity].collect()}


def test_customer_rules_fire(spark):
    rows = [customer(i) for i in range(1, 21)]
    rows[1] = customer(2, email="not-an-email")
    rows[2] = customer(3, first_name=" None ")
    rows[3] = customer(4, first_name="x" * 101)
    rows[4] = customer(5, date_of_birth="1910-01-01")
    rows[5] = customer(6, registration_date="2027-01-01T00:00:00")
    rows[6] = customer(7, country="ZZ", zip_code="AB1 2CD")
    rows[7] = customer(8, date_of_birth=None)
    _, lines, summary = gate(spark, rows)
    b = broken(lines, "customers")
    assert b[2] == []
    assert b[3] == ["email_format"]
    assert b[4] == ["first_name_not_null"]
    assert b[5] == ["first_name_length"]
    assert b[6] == ["dob_range"]
    assert b[7] == ["registration_date_not_future"]
    assert b[8] == ["country_enum", "zip_code_format"]
    # A missing birth date passes the format rule but fails the cross-field comparison.
    assert b[9] == ["dob_not_null", "registration_after_birth"]
    s = summary[("20250101_000000", "customers")]
    # Five HIGH lines of 20 quarantine 25%: above 15%, so the entity halts and nothing is published.
    assert (s["quarantined_rows"], s["clean_rows"], s["batch_halted"], s["entity_status"]) == (20, 0, True, "FAIL")
    assert s["halt_reason"] == "quarantine rate 25.0% above 15%"


def test_quarantine_threshold_both_sides(spark):
    ok = [customer(i) for i in range(1, 21)]
    for i in range(3):
        ok[i] = customer(i + 1, email=f"bad{i}")
    _, _, summary = gate(spark, ok)
    s = summary[("20250101_000000", "customers")]
    assert (s["quarantined_rows"], s["clean_rows"], s["batch_halted"], s["entity_status"]) == (3, 17, False, "WARN")
    bad = [customer(i) for i in range(1, 21)]
    for i in range(4):
        bad[i] = customer(i + 1, email=f"bad{i}")
    _, _, summary = gate(spark, bad)
    assert summary[("20250101_000000", "customers")]["batch_halted"] is True


def test_critical_row_halts_and_copies_all_fail(spark):
    rows = [customer(1), customer(2), customer(1, email="other@example.test")]
    _, lines, summary = gate(spark, rows)
    b = broken(lines, "customers")
    assert b[2] == ["customer_id_unique"] and b[4] == ["customer_id_unique"]
    s = summary[("20250101_000000", "customers")]
    assert s["batch_halted"] is True and s["clean_rows"] == 0 and "customer_id_unique" in s["halt_reason"]
    assert s["overall_status"] == "FAIL"


def test_sales_and_products_rules(spark):
    prods = [product(1), product(2, unit_price="999.99", cost_price="1500.00"), product(3, category="Toys")]
    sales = [sale(1, 1, 1), sale(2, 1, 1, total_amount="999.99"), sale(3, 9, 1), sale(4, 1, 1, payment_method="Venmo"),
             sale(5, 1, 1, quantity="three"), sale(6, 1, 1, sale_date="2019-12-31T00:00:00")]
    _, lines, _ = gate(spark, [customer(1)], prods, sales)
    p = broken(lines, "products")
    assert p[3] == ["cost_less_than_price"] and p[4] == ["category_enum"]
    s = broken(lines, "sales")
    assert s[2] == []
    assert s[3] == ["total_amount_consistency"]
    assert s[4] == ["customer_id_referential"]
    assert s[5] == ["payment_method_enum"]
    assert s[6] == ["quantity_positive", "total_amount_consistency"]
    assert s[7] == ["sale_date_reasonable"]


def test_referential_skipped_without_parent_file(spark):
    f = {"customers": feed(spark, "customers", [customer(1)], batch_ts="20250101_000000"),
         "products": feed(spark, "products", [product(1)], batch_ts="20250101_000000"),
         "sales": feed(spark, "sales", [sale(1, 7, 7)], batch_ts="20250102_000000")}
    lines = rules_gate.gate(f)
    assert broken(lines, "sales")[2] == []
    assert uid(7)


def test_routed_outputs_match_the_verdict(spark):
    import tempfile

    from tallyspark.plans import quality

    rows = [customer(i) for i in range(1, 21)]
    rows[0] = customer(1, email="bad")
    f = {"customers": feed(spark, "customers", rows), "products": feed(spark, "products", [product(1)]),
         "sales": feed(spark, "sales", [sale(1, 1, 1), sale(2, 2, 1)])}
    out = tempfile.mkdtemp(prefix="gate-out-")
    verdict = {r["entity"]: r for r in quality.ingestion_gate(spark, f, out).collect()}
    assert verdict["customers"]["entity_status"] == "WARN" and verdict["customers"]["overall_status"] == "WARN"
    clean = spark.read.option("header", True).csv(f"{out}/raw/customers")
    held = spark.read.option("header", True).csv(f"{out}/quarantine/customers")
    assert clean.count() == verdict["customers"]["clean_rows"] == 19
    assert held.count() == verdict["customers"]["quarantined_rows"] == 1
    assert "email_format" in held.first()["_quarantine_reasons"]
    assert spark.read.json(f"{out}/reports").count() == 1


def test_absent_files_halt_and_sparse_columns_are_named(spark):
    later = "20250102_000000"
    rows = [customer(i) for i in range(1, 11)]
    rows[0] = customer(1, first_name="")
    f = {"customers": feed(spark, "customers", rows), "sales": feed(spark, "sales", [sale(1, 2, 1)]),
         "products": feed(spark, "products", [product(1), product(2, batch_ts=later)])}
    verdicts = {(r.batch_ts, r.entity): tuple(r)[2:] for r in rules_gate.batch_rule_verdicts(f).collect()}
    first = "20250101_000000"
    assert verdicts == {
        (first, "customers"): (10, False, ["first_name"]), (first, "products"): (1, False, []), (first, "sales"): (1, False, []),
        (later, "customers"): (0, True, []), (later, "products"): (1, False, []), (later, "sales"): (0, True, [])}
    lines = rules_gate.gate(f)
    decision = rules_gate.summary(f, lines)
    summary = {(r.batch_ts, r.entity): r for r in decision.collect()}
    assert summary[first, "customers"].incomplete_columns == ["first_name"] and summary[first, "customers"].overall_status == "WARN"
    absent = summary[later, "sales"]
    assert (absent.total_rows, absent.pass_rate, absent.batch_halted, absent.overall_status) == (0, 0.0, True, "FAIL")
    found = {(r.batch_ts, r.entity, r.rule_name): r.sample_value for r in rules_gate.violation_rollup(f, lines).collect()}
    assert found[first, "customers", "completeness"] == "first_name" and found[later, "sales", "row_count"] == "0"
    # The later batch's product line is clean; all-or-nothing publishing holds it back with its batch.
    routes = [{r.batch_ts: r.route for r in rules_gate.route(lines["products"], decision, "products", strict).collect()}
              for strict in (False, True)]
    assert routes == [{first: "clean", later: "clean"}, {first: "clean", later: "quarantine"}]


def test_text_after_a_date_is_ignored(spark):
    rule = next(r for r in rules_gate.ROW_RULES["sales"] if r.kind == "not_future")
    since = next(r for r in rules_gate.ROW_RULES["sales"] if r.kind == "date_range")
    texts = ["2024-01-05T10:00:00Z", "2024-01-05 10:00:00+02:00", "2024-01-05", "2024-01-05 noon", "soon", "2999-01-05T10:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], f"{rule.column} string")
    found = df.selectExpr(rules_gate.rule_sql(rule, AS_OF), rules_gate.rule_sql(since, AS_OF)).collect()
    assert [r[0] for r in found] == [False, False, False, False, True, True]
    assert [r[1] for r in found][:5] == [False, False, False, False, True]


def test_publishing_all_or_nothing_counts_held_lines(spark, tmp_path):
    f = {"customers": feed(spark, "customers", [customer(1), customer(1)]), "products": feed(spark, "products", [product(1)]),
         "sales": feed(spark, "sales", [sale(1, 1, 1)])}
    rows = {r.entity: r for r in quality.ingestion_gate(spark, f, str(tmp_path), all_or_nothing=True).collect()}
    held = spark.read.option("header", True).csv(f"{tmp_path}/quarantine/products").count()
    assert rows["products"].quarantined_rows == held == 1
    assert (rows["products"].clean_rows, rows["products"].pass_rate, rows["products"].entity_status) == (0, 0.0, "FAIL")


def test_lines_stay_in_place(spark):
    """Only repeated ids and absent parents travel, not the lines that are looked up among them."""
    _, lines, _ = gate(spark, [customer(1), customer(1)], sales=[sale(1, 1, 1), sale(2, 9, 1)])
    for entity in lines:
        assert "hashpartitioning" not in lines[entity]._jdf.queryExecution().executedPlan().toString()
    assert [len(found) for found in broken(lines, "sales").values()] == [0, 1]
