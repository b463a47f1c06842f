"""Contact groups, versions valid at the time of sale, and warnings on accepted lines."""

import pytest
from helpers import customer, feed, product, sale, uid

from tallyspark.plans import operations, relations
from tallyspark.plans import warehouse as W

B1, B2 = "20250101_000000", "20250301_000000"


@pytest.fixture(scope="module")
def wh(spark):
    people = [
        customer(1, phone="+49 (30) 123-4567", zip_code="AB1 2CD", date_of_birth="1911-05-05"),
        customer(2, phone="49 30 1234567", email="shared@shop.example"),
        customer(4, phone="12-34", country="ZZ"),
        customer(5, phone="1234", email="no-at-sign"),
        customer(6, phone=None),
        customer(3, phone="555 000 1111", email="shared@shop.example", batch_ts=B2),
        customer(1, phone="+49 (30) 123-4567", city="Elsewhere", batch_ts=B2),
    ]
    goods = [product(1, category="Toys", product_name="ab"), product(1, cost_price="5.00", category="Toys", product_name="ab", batch_ts=B2)]
    sales = [
        sale(1, 1, 1, sale_date="2024-12-01T00:00:00"),  # before the first version
        sale(2, 1, 1, sale_date="2025-03-01T00:00:00", batch_ts=B2),  # the moment the second version begins
        sale(3, 1, 1, sale_date="2025-02-28T23:59:59", batch_ts=B2, payment_method="Shells"),
        sale(4, 3, 1, sale_date="2019-01-01", batch_ts=B2),
    ]
    return W.build({"customers": feed(spark, "customers", people), "products": feed(spark, "products", goods),
                    "sales": feed(spark, "sales", sales)})


def test_customers_group_through_any_chain_of_contacts(wh):
    rows = {r.customer_id: (r.group_id, r.group_size) for r in relations.customer_contact_groups(wh).collect()}
    chain = {uid(n): (uid(1), 3) for n in (1, 2, 3)}
    assert rows == chain | {uid(n): (uid(n), 1) for n in (4, 5, 6)}


def test_sales_link_to_the_version_valid_when_sold(wh):
    rows = {r.sale_id: (r.customer_version, r.product_version, str(r.gross_profit), r.relinked)
            for r in relations.point_in_time_fact(wh).collect()}
    assert rows == {uid(5001): (1, 1, "9.75", False), uid(5002): (2, 2, "7.05", False),
                    uid(5003): (1, 1, "9.75", True), uid(5004): (1, 1, "9.75", True)}


def test_sale_loaded_before_its_customer_is_linked_later(wh):
    fact = wh.fact_sales.where(f"sale_id = '{uid(5004)}'").selectExpr("* except (customer_id, customer_version)",
                                                                      "string(null) customer_id", "int(null) customer_version")
    early = W.Warehouse(wh.gated, wh.decision, wh.loaded, wh.customer_history, wh.product_history, fact)
    row = relations.point_in_time_fact(early).first()
    assert (row.customer_id, row.customer_version, row.relinked) == (uid(3), 1, True)


def test_doubtful_values_warn_and_still_load(wh):
    rows = sorted((r.entity, r.batch_ts, r.column_name, r.rule, r.value) for r in operations.contract_warnings(wh).collect())
    assert rows == sorted([
        ("customers", B1, "zip_code", "regex", "AB1 2CD"), ("customers", B1, "date_of_birth", "date_range", "1911-05-05"),
        ("customers", B1, "country", "enum", "ZZ"), ("customers", B1, "email", "regex", "no-at-sign"),
        *[("products", b, c, rule, v) for b in (B1, B2) for c, rule, v in (("category", "enum", "Toys"), ("product_name", "min_length", "ab"))],
        ("sales", B2, "payment_method", "enum", "Shells"), ("sales", B2, "sale_date", "date_range", "2019-01-01"),
    ])
    assert wh.gated["sales"].where("array_contains(violated_rules, 'enum_payment_method') and is_valid").count() == 1
