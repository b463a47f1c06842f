"""The warehouse against a plain-Python model that applies batches one by one.

The model re-implements the contract gate and the load with Python's re,
decimal and datetime, line by line and batch by batch, over the small data
folders (including the one with nulls, repeated rows and repeated keys), and
must agree with the Spark plans row for row.
"""

import datetime as dt
import hashlib
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from tallyspark.plans import warehouse as W
from tallyspark.session import AS_OF
from tallyspark.sources.feeds import FEED_TABLES, all_feed_lines

V4 = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")
NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
ISO_DT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
ISO_D = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
YMD = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")
EDGE = re.compile(r"^[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+$")
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)


def s(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def trim(v):
    return None if v is None else EDGE.sub("", v)


def clean(v):
    t = trim(v)
    return t if t else None


def blank_null(v):
    return v if v is not None and trim(v) != "" else None


def title(v):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), v)


def canon(v):
    if v is None:
        return None
    t = trim(v).lower()
    if len(t) >= 2 and t.startswith("{") and t.endswith("}"):
        t = t[1:-1]
    elif t.startswith("urn:uuid:"):
        t = t[9:]
    if re.fullmatch("[0-9a-f]{32}", t):
        t = f"{t[:8]}-{t[8:12]}-{t[12:16]}-{t[16:20]}-{t[20:]}"
    return t if V4.fullmatch(t) else None


def number(v):
    t = trim(v) if v is not None else None
    if t is None or not NUM.fullmatch(t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def cents(d):
    return None if d is None else d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def iso_dt(v, bare_date=False):
    t = trim(v) if v is not None else None
    if t is None:
        return None
    try:
        if ISO_DT.fullmatch(t):
            return dt.datetime.fromisoformat(t.replace(" ", "T"))
        if bare_date and ISO_D.fullmatch(t):
            return dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    return None


def ymd(v):
    t = trim(v) if v is not None else None
    m = YMD.fullmatch(t) if t else None
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def md5(*fields):
    return hashlib.md5("|".join("" if f is None else str(f) for f in fields).encode()).hexdigest()


def read(root, entity):
    df = pd.read_parquet(os.path.join(root, FEED_TABLES[entity] + ".parquet"))
    df = df.drop_duplicates(["source_file", "line_no"])
    return [{k: s(v) for k, v in r.items()} for r in df.to_dict("records")]


def firsts(rows, key):
    seen, dup = {}, set()
    for r in sorted(rows, key=lambda r: (r["source_file"], r["line_no"])):
        k = r[key]
        if k is None:
            continue
        if (r["source_file"], k) in seen:
            dup.add((r["source_file"], r["line_no"]))
        else:
            seen[(r["source_file"], k)] = r["line_no"]
    return dup


def gate_customers(rows):
    out = []
    for r in rows:
        c = {"batch_ts": r["batch_ts"], "source_file": r["source_file"], "line_no": r["line_no"],
             "customer_id": canon(r["customer_id"]),
             "first_name": clean(title(trim(r["first_name"]))) if r["first_name"] is not None else None,
             "last_name": clean(title(trim(r["last_name"]))) if r["last_name"] is not None else None,
             "email": clean(trim(r["email"]).lower()) if r["email"] is not None else None,
             "country": clean(trim(r["country"]).upper()) if r["country"] is not None else None}
        for f in ("phone", "address", "city", "state", "zip_code", "row_hash"):
            c[f] = clean(r[f])
        dob_t, reg_t = clean(r["date_of_birth"]), clean(r["registration_date"])
        c["date_of_birth"], c["registration_date"] = ymd(dob_t), iso_dt(reg_t)
        bad = (c["customer_id"] is None or any(c[f] is None for f in ("first_name", "last_name", "email", "country"))
               or reg_t is None or any(c[f] is not None and len(c[f]) > n for f, n in (
                   ("first_name", 100), ("last_name", 100), ("city", 100), ("state", 100), ("email", 255),
                   ("address", 500), ("phone", 50), ("zip_code", 20)))
               or (dob_t is not None and c["date_of_birth"] is None) or c["registration_date"] is None
               or c["registration_date"] > AS_OF
               or (c["date_of_birth"] is not None and c["registration_date"] <= dt.datetime.combine(
                   c["date_of_birth"], dt.time())))
        c["_bad"] = bad
        out.append(c)
    dup = firsts(out, "customer_id") | firsts(out, "email")
    for c in out:
        c["is_valid"] = not (c.pop("_bad") or (c["source_file"], c["line_no"]) in dup)
    return out


def gate_products(rows):
    out = []
    for r in rows:
        p = {"batch_ts": r["batch_ts"], "source_file": r["source_file"], "line_no": r["line_no"],
             "product_id": canon(r["product_id"]), "product_name": clean(r["product_name"]),
             "category": blank_null(r["category"]), "sub_category": blank_null(r["sub_category"]),
             "brand": clean(r["brand"]), "supplier": clean(r["supplier"]), "row_hash": blank_null(r["row_hash"])}
        pt, ct, st = blank_null(r["unit_price"]), blank_null(r["cost_price"]), blank_null(r["stock_quantity"])
        price, cost, stock = cents(number(pt)), cents(number(ct)), number(st)
        stock = int(stock) if stock is not None else None
        bad = (p["product_id"] is None or p["product_name"] is None or p["category"] is None or pt is None
               or ct is None or any(p[f] is not None and len(p[f]) > n for f, n in (
                   ("product_name", 255), ("category", 100), ("sub_category", 100), ("brand", 100),
                   ("supplier", 200)))
               or price is None or not Decimal("0.01") <= price <= Decimal("99999.99")
               or cost is None or not Decimal("0") <= cost <= Decimal("99999.99")
               or (st is not None and (stock is None or not 0 <= stock <= 100000)) or cost > price)
        p.update(unit_price=price, cost_price=cost, stock_quantity=stock, _bad=bad)
        out.append(p)
    dup = firsts(out, "product_id")
    for p in out:
        p["is_valid"] = not (p.pop("_bad") or (p["source_file"], p["line_no"]) in dup)
    return out


def gate_sales(rows, customers, products):
    cust = {}
    for c in customers:
        cust.setdefault(c["batch_ts"], set())
        if c["customer_id"]:
            cust[c["batch_ts"]].add(c["customer_id"])
    prod = {}
    for p in products:
        prod.setdefault(p["batch_ts"], set())
        if p["product_id"]:
            prod[p["batch_ts"]].add(p["product_id"])
    out = []
    for r in rows:
        x = {"batch_ts": r["batch_ts"], "source_file": r["source_file"], "line_no": r["line_no"],
             "sale_id": canon(r["sale_id"]), "customer_id": canon(r["customer_id"]),
             "product_id": canon(r["product_id"]), "payment_method": blank_null(r["payment_method"]),
             "store_location": clean(r["store_location"]), "row_hash": clean(r["row_hash"])}
        q, pr, tot = number(blank_null(r["quantity"])), cents(number(blank_null(r["unit_price"]))), cents(
            number(blank_null(r["total_amount"])))
        dtext = blank_null(r["discount_percent"])
        disc = number(dtext)
        qty = int(q) if q is not None else None
        x["sale_date"] = iso_dt(blank_null(r["sale_date"]), bare_date=True)
        b = x["batch_ts"]
        bad = (x["sale_id"] is None or x["customer_id"] is None or x["product_id"] is None
               or (b in cust and x["customer_id"] not in cust[b]) or (b in prod and x["product_id"] not in prod[b])
               or qty is None or not 1 <= qty <= 10000
               or pr is None or not Decimal("0.01") <= pr <= Decimal("99999.99")
               or tot is None or not Decimal("0.01") <= tot <= Decimal("9999999.99")
               or (dtext is not None and (disc is None or not 0 <= disc <= 100))
               or abs(tot - pr * qty) >= Decimal("0.02")
               or x["sale_date"] is None or x["sale_date"] > AS_OF or x["payment_method"] is None)
        x.update(quantity=qty, unit_price=pr, total_amount=tot,
                 discount_percent=cents(disc) if disc is not None else None, _bad=bad)
        out.append(x)
    dup = firsts(out, "sale_id")
    for x in out:
        x["is_valid"] = not (x.pop("_bad") or (x["source_file"], x["line_no"]) in dup)
    return out


def load(customers, products, sales):
    """Apply every complete, non-halted batch in stamp order."""
    complete = ({c["batch_ts"] for c in customers} & {p["batch_ts"] for p in products}
                & {x["batch_ts"] for x in sales})
    halted = set()
    for rows in (customers, products, sales):
        for b in complete:
            mine = [r for r in rows if r["batch_ts"] == b]
            rej = sum(not r["is_valid"] for r in mine)
            pct = (Decimal(rej) * 100 / Decimal(len(mine))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            if pct > 5:
                halted.add(b)
    dims = {"customer_id": {}, "product_id": {}}
    fact = {}
    for b in sorted(complete - halted):
        bt = dt.datetime.strptime(b, "%Y%m%d_%H%M%S")
        for key, rows in (("customer_id", customers), ("product_id", products)):
            for r in sorted((r for r in rows if r["batch_ts"] == b and r["is_valid"]), key=lambda r: r["line_no"]):
                if key == "customer_id":
                    h = r["row_hash"] or md5(r["customer_id"], r["first_name"], r["last_name"], r["email"],
                                             r["phone"], r["city"], r["state"], r["country"])
                else:
                    h = r["row_hash"] or md5(r["product_id"], r["product_name"], r["category"], r["brand"],
                                             r["unit_price"], r["cost_price"])
                versions = dims[key].setdefault(r[key], [])
                if versions and versions[-1]["row_hash"] == h:
                    continue
                if versions:
                    versions[-1]["expiration_date"] = bt
                versions.append({"version": len(versions) + 1, "effective_date": bt, "expiration_date": OPEN_END,
                                 "row_hash": h})
        for r in sorted((r for r in sales if r["batch_ts"] == b and r["is_valid"]), key=lambda r: r["line_no"]):
            if r["sale_id"] in fact:
                continue
            cv = dims["customer_id"].get(r["customer_id"])
            pv = dims["product_id"].get(r["product_id"])
            pct = r["discount_percent"] if r["discount_percent"] is not None else Decimal("0")
            disc = (r["total_amount"] * pct / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            fact[r["sale_id"]] = (r["sale_id"], b, r["customer_id"] if cv else None, len(cv) if cv else None,
                                  r["product_id"] if pv else None, len(pv) if pv else None, r["quantity"],
                                  r["total_amount"], disc, r["total_amount"] - disc)
    return dims, fact


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_warehouse_matches_batch_by_batch_model(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} folder")
    c = gate_customers(read(root, "customers"))
    p = gate_products(read(root, "products"))
    x = gate_sales(read(root, "sales"), c, p)
    dims, fact = load(c, p, x)

    wh = W.build(all_feed_lines(spark, root))
    for entity, model, key in (("customers", c, "customer_id"), ("products", p, "product_id"), ("sales", x, "sale_id")):
        got = {(r["source_file"], r["line_no"]): (r[key], r["is_valid"]) for r in wh.gated[entity].collect()}
        want = {(m["source_file"], m["line_no"]): (m[key], m["is_valid"]) for m in model}
        assert got == want, entity

    for key, table in (("customer_id", wh.customer_history), ("product_id", wh.product_history)):
        got = {(r[key], r["version"]): (r["effective_date"], r["expiration_date"], r["row_hash"])
               for r in table.collect()}
        want = {(k, v["version"]): (v["effective_date"], v["expiration_date"], v["row_hash"])
                for k, vs in dims[key].items() for v in vs}
        assert got == want, key

    got = {r["sale_id"]: (r["sale_id"], r["batch_ts"], r["customer_id"], r["customer_version"], r["product_id"],
                          r["product_version"], r["quantity"], r["total_amount"], r["discount_amount"],
                          r["net_amount"]) for r in wh.fact_sales.collect()}
    assert got == fact
