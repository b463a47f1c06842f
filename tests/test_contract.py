from helpers import customer, feed, product, sale

from tallyspark import session
from tallyspark.operators import contract
from tallyspark.session import written


def verdicts(df):
    return {r["line_no"]: (r["is_valid"], r["violated_rules"]) for r in df.collect()}


def test_customer_rules_one_change_each(spark):
    rows = [
        customer(1),
        customer(2, customer_id="CUST-00001"),
        customer(3, first_name="  "),
        customer(4, first_name="x" * 101),
        customer(5, date_of_birth="05/15/1990"),
        customer(6, registration_date="2027-01-01T00:00:00"),
        customer(7, registration_date="1970-01-01 00:00:00"),
        customer(8, email=" C1@SHOP.EXAMPLE "),
        customer(1, email="other@example.test"),
        customer(9, country=None),
        customer(10, date_of_birth=None, country=" us "),
        customer(11, registration_date="2024-01-15"),
    ]
    out = contract.customers(feed(spark, "customers", rows))
    v = verdicts(out)
    assert v[2][0] is True
    assert v[3] == (False, ["type_uuid"])
    assert v[4] == (False, ["not_null_first_name"])
    assert v[5] == (False, ["max_length_first_name"])
    assert v[6] == (False, ["type_date_of_birth"])
    assert v[7] == (False, ["not_future_registration_date"])
    assert v[8] == (False, ["registration_after_birth"])
    assert v[9] == (False, ["unique_email"])
    assert v[10] == (False, ["unique_customer_id"])
    assert v[11] == (False, ["not_null_country"])
    assert v[12][0] is True
    assert v[13] == (False, ["type_registration_date"])
    norm = {r["line_no"]: r for r in out.collect()}
    assert norm[12]["country"] == "US"
    assert norm[9]["email"] == "c1@shop.example"


def test_customer_names_are_title_cased(spark):
    out = contract.customers(feed(spark, "customers", [customer(1, first_name=" o'neil ", last_name="MARY-JANE")]))
    r = out.collect()[0]
    assert (r["first_name"], r["last_name"], r["is_valid"]) == ("O'Neil", "Mary-Jane", True)


def test_product_rules(spark):
    rows = [
        product(1),
        product(2, unit_price="1,299.00"),
        product(3, unit_price="999.99", cost_price="1500.00"),
        product(4, stock_quantity="lots"),
        product(5, stock_quantity="12.0"),
        product(6, category="Toys"),
        product(7, unit_price="0.004"),
        product(8, unit_price="99999.99", stock_quantity="0"),
        product(1),
    ]
    v = verdicts(contract.products(feed(spark, "products", rows)))
    assert v[2] == (True, [])
    assert v[3][0] is False and "type_unit_price" in v[3][1]
    assert v[4][0] is False and "cost_not_above_price" in v[4][1]
    assert v[5][0] is False
    assert v[6] == (True, [])
    assert v[7] == (True, ["enum_category"])
    assert v[8][0] is False and "range_unit_price" in v[8][1]
    assert v[9] == (True, [])
    assert v[10] == (False, ["unique_product_id"])


def test_sale_rules_and_parents(spark):
    custs = feed(spark, "customers", [customer(1), customer(2, customer_id="not-an-id")])
    prods = feed(spark, "products", [product(1)])
    rows = [
        sale(1, 1, 1),
        sale(2, 9, 1),
        sale(3, 1, 1, quantity="three"),
        sale(4, 1, 1, quantity="2.0", total_amount="14.70"),
        sale(5, 1, 1, total_amount="999.99"),
        sale(6, 1, 1, discount_percent="150"),
        sale(7, 1, 1, discount_percent=""),
        sale(8, 1, 1, sale_date="2025-02-30T10:00:00"),
        sale(9, 1, 1, sale_date="2027-01-01 00:00:00"),
        sale(10, 1, 1, payment_method=" "),
        sale(1, 1, 1),
        sale(11, 1, 1, sale_date="2024-12-15"),
    ]
    gc = contract.customers(custs)
    gp = contract.products(prods)
    out = contract.sales(feed(spark, "sales", rows), gc.select("batch_ts", "customer_id"),
                         gp.select("batch_ts", "product_id"))
    v = verdicts(out)
    assert v[2] == (True, [])
    assert v[3] == (False, ["fk_customer_id"])
    assert v[4][0] is False and "type_quantity" in v[4][1]
    assert v[5] == (True, [])
    assert v[6] == (False, ["total_matches_price_x_quantity"])
    assert v[7] == (False, ["range_discount_percent"])
    assert v[8] == (True, [])
    assert v[9] == (False, ["type_sale_date"])
    assert v[10] == (False, ["not_future_sale_date"])
    assert v[11] == (False, ["not_null_payment_method"])
    assert v[12] == (False, ["unique_sale_id"])
    assert v[13] == (True, [])


def test_parent_check_skipped_without_parent_lines(spark):
    custs = feed(spark, "customers", [customer(1)], batch_ts="20250101_000000")
    prods = feed(spark, "products", [product(1)], batch_ts="20250101_000000")
    s = feed(spark, "sales", [sale(1, 7, 7)], batch_ts="20250102_000000")
    out = contract.sales(s, contract.customers(custs).select("batch_ts", "customer_id"),
                         contract.products(prods).select("batch_ts", "product_id"))
    assert out.collect()[0]["is_valid"] is True


def test_gate_decision_thresholds(spark):
    # 20 customer lines with exactly one rejected is 5.00%: not halted; two rejected is 10%: halted.
    ok = [customer(i) for i in range(1, 20)] + [customer(99, customer_id=None)]
    bad = [customer(i, batch_ts="20250102_000000") for i in range(1, 19)] + [
        customer(98, customer_id=None, batch_ts="20250102_000000"),
        customer(99, customer_id=None, batch_ts="20250102_000000")]
    feeds = {
        "customers": feed(spark, "customers", ok + bad),
        "products": feed(spark, "products", [product(1), product(1, batch_ts="20250102_000000"),
                                             product(2, batch_ts="20250103_000000")]),
        "sales": feed(spark, "sales", [sale(1, 1, 1), sale(2, 1, 1, batch_ts="20250102_000000")]),
    }
    gated = {"customers": contract.customers(feeds["customers"]), "products": contract.products(feeds["products"])}
    gated["sales"] = contract.sales(feeds["sales"], gated["customers"].select("batch_ts", "customer_id"),
                                    gated["products"].select("batch_ts", "product_id"))
    d = {(r["batch_ts"], r["entity"]): r for r in contract.gate_decision(gated, feeds).collect()}
    assert len(d) == 6
    c1 = d[("20250101_000000", "customers")]
    assert (c1["rejected_lines"], str(c1["rejection_pct"]), c1["entity_halted"], c1["batch_status"]) == (
        1, "5.00", False, "WARN")
    c2 = d[("20250102_000000", "customers")]
    assert (c2["entity_halted"], c2["batch_status"]) == (True, "HALT")
    assert d[("20250102_000000", "sales")]["batch_status"] == "HALT"


def test_whole_lines_stay_in_place(spark):
    """Only the keys that break a rule travel; the lines are not shuffled for the checks of their keys."""
    people = written(spark)(feed(spark, "customers", [customer(1), customer(1, email="other@shop.example"), customer(2)]))
    goods, sold = feed(spark, "products", [product(1)]), feed(spark, "sales", [sale(1, 1, 1), sale(1, 2, 1), sale(2, 9, 1), sale(3, 1, 8)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        gated = contract.customers(people, cut=written(spark))
        sales = contract.sales(sold, gated, contract.products(goods), cut=written(spark))
        for lines in (gated, sales):
            assert "hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
        broken = {r["line_no"]: r["violated_rules"] for r in sales.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [r["line_no"] for r in gated.where("not is_valid").collect()] == [3]
    assert broken == {2: [], 3: ["unique_sale_id"], 4: ["fk_customer_id"], 5: ["fk_product_id"]}


def test_whole_lines_stay_in_place_however_many_ids_repeat(spark, monkeypatch):
    """Lines far apart in a made-up file repeat more ids than may be sent to the lines; blocks of flags still may."""
    monkeypatch.setattr(session, "BROADCAST_ROWS", 4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [customer(n, line_no=n + 2) for n in range(6)] + [
            customer(n, line_no=n + 3000, email=f"again{n}@shop.example") for n in range(7)]
        out = contract.customers(feed(spark, "customers", rows), cut=written(spark))
        assert "hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
        broken = {n: v[1] for n, v in verdicts(out).items() if v[1]}
        assert broken == {n + 3000: ["unique_customer_id"] for n in range(6)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_only_rejected_lines_keep_their_raw_text(spark):
    lines = contract.products(feed(spark, "products", [product(1), product(2, unit_price="dear")])).orderBy("line_no").collect()
    assert [(r.is_valid, r.raw_unit_price, r.raw_brand) for r in lines] == [(True, None, None), (False, "dear", "brand of 2")]
