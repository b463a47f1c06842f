"""Builders of small feed tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark.sources.feeds import FEED_COLUMNS, LINEAGE_COLUMNS

LANDED = dt.datetime(2025, 1, 1, 0, 5, 0)


def feed(spark: SparkSession, entity: str, rows: list[dict], batch_ts: str = "20250101_000000") -> DataFrame:
    """A feed table: each dict gives data columns (missing ones NULL) and may override lineage."""
    schema = T.StructType(
        [T.StructField("batch_ts", T.StringType()), T.StructField("source_file", T.StringType()),
         T.StructField("line_no", T.LongType()), T.StructField("landed_at", T.TimestampNTZType())]
        + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[entity]]
    )
    out = []
    for i, r in enumerate(rows):
        b = r.get("batch_ts", batch_ts)
        line = {
            "batch_ts": b,
            "source_file": r.get("source_file", f"{entity}/{entity}_{b}.csv"),
            "line_no": r.get("line_no", i + 2),
            "landed_at": r.get("landed_at", LANDED),
        }
        line.update({c: r.get(c) for c in FEED_COLUMNS[entity]})
        out.append(tuple(line[c] for c in LINEAGE_COLUMNS + FEED_COLUMNS[entity]))
    return spark.createDataFrame(out, schema)


def uid(n: int) -> str:
    """A canonical v4 UUID made from a number, for test rows."""
    h = f"{n:032x}"
    return f"{h[:8]}-{h[8:12]}-4{h[13:16]}-8{h[17:20]}-{h[20:]}"


def customer(n: int, **over) -> dict:
    """A made-up customer line that passes every rule; ``over`` breaks or changes what a test is about."""
    filled = {c: f"{c} of {n}" for c in ("first_name", "last_name", "phone", "address", "city", "state")}
    return {"customer_id": uid(n), **filled, "email": f"c{n}@shop.example", "country": "DE", "zip_code": f"{20000 + n}",
            "date_of_birth": "1971-03-02", "registration_date": "2023-06-01T00:00:00"} | over


def product(n: int, **over) -> dict:
    """A product line that passes every rule."""
    filled = {c: f"{c} of {n}" for c in ("product_name", "sub_category", "brand", "supplier")}
    return {"product_id": uid(1000 + n), **filled, "category": "Books & Media", "unit_price": "7.35", "cost_price": "4.10",
            "stock_quantity": "60"} | over


def sale(n: int, cust: int, prod: int, **over) -> dict:
    """A sale of three units; an eighth off its total does not come out in whole cents."""
    return {"sale_id": uid(5000 + n), "customer_id": uid(cust), "product_id": uid(1000 + prod),
            "product_name": f"product_name of {prod}", "category": "Books & Media", "quantity": "3", "unit_price": "7.35",
            "total_amount": "22.05", "discount_percent": "0", "sale_date": "2024-11-20T08:00:00", "payment_method": "Cash",
            "store_location": "Online"} | over
