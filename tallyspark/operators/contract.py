"""Contract gate: normalise, type and constrain each feed line; mark it valid or rejected.

Every line is checked against every rule in one pass. A line is annotated with
``violated_rules`` (all rule names it broke, warnings included),
``rejection_reasons`` (one message per rejecting rule) and ``is_valid``. Typed
columns keep the names of the raw ones; a rejected line keeps its raw text under ``raw_<name>``
so that audit rows can show the line as it arrived.

The typed projection and the rules are Spark SQL expressions handed to
``selectExpr`` in one call. Uniqueness within a file ("an earlier line of the
file has the same id") is an aggregate of the first line number per
``(source_file, key)``, so a value repeated on a third of all lines
is combined map-side rather than sorted in one task. Parent checks compare the distinct
ids of a batch's sales with those of its parent lines. Both see the ids only. The lines they
find are listed by block of their file, about two bytes a line, and the list is sent to
the whole lines, which are neither shuffled nor written in between.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import (parse_iso_date_or_datetime_sql, parse_iso_datetime_sql, parse_ymd_sql)
from tallyspark.functions.numbers import is_number_sql, parse_decimal_sql, parse_truncated_int_sql
from tallyspark.functions.text import (blank_to_null_sql, canonical_uuid_sql, clean_text_sql, lit_sql,
                                       title_case_sql, trim_ws_sql)
from tallyspark.session import AS_OF, listed
from tallyspark.sources.feeds import ENTITIES, FEED_COLUMNS, LINEAGE_COLUMNS, complete_batches

# Rejection rate (percent, rounded to 2 places) above which an entity halts its batch.
HALT_REJECTION_PCT = 5

KEY_COLUMN = {"customers": "customer_id", "products": "product_id", "sales": "sale_id"}


@dataclass(frozen=True)
class Rule:
    name: str
    message: str
    fails: str
    rejects: bool = True


def _annotate(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Evaluate each rule once; the reasons follow from the names of the broken rules. Valid lines lose their raw text."""
    broken = ", ".join(f"CASE WHEN {r.fails} THEN {lit_sql(r.name)} END" for r in rules)
    messages = ", ".join(f"{lit_sql(r.name)}, {lit_sql(r.message)}" for r in rules if r.rejects)
    reasons = f"array_compact(transform(violated_rules, r -> try_element_at(map({messages}), r)))"
    out = df.selectExpr("*", f"array_compact(array({broken})) AS violated_rules").selectExpr(
        "*", f"{reasons} AS rejection_reasons").withColumn("is_valid", F.size("rejection_reasons") == 0)
    return out.withColumns({c: F.when(~F.col("is_valid"), F.col(c)) for c in df.columns if c.startswith("raw_")})


def _typed(lines: DataFrame, entity: str, exprs: dict[str, str]) -> DataFrame:
    """Lineage, raw text as ``raw_<name>`` and the typed columns, in one projection."""
    raw = lines.select(*LINEAGE_COLUMNS, *[F.col(c).alias(f"raw_{c}") for c in FEED_COLUMNS[entity]])
    return raw.selectExpr("*", *[f"{e} AS {name}" for name, e in exprs.items()])


def _few(rows: DataFrame, cut) -> DataFrame:
    """Rows about what breaks a rule, to be joined to lines. Written first, they can be sent to the lines instead of moving these."""
    return rows if cut is _same else listed(cut(rows))


def _repeats(ids: DataFrame, key: str, cut) -> DataFrame:
    """Place of each line for which an earlier line of the same file has the same non-NULL ``key``."""
    repeated = ids.where(F.col(key).isNotNull()).groupBy("source_file", key).agg(
        F.min("line_no").alias("_first_line"), F.max("line_no").alias("_last_line")).where("_first_line < _last_line")
    return ids.select("source_file", "line_no", key).join(
        _few(repeated.drop("_last_line"), cut), ["source_file", key]).where("line_no > _first_line").select("source_file", "line_no")


def _orphans(ids: DataFrame, parents: DataFrame, key: str, cut) -> DataFrame:
    """Place of each sale whose batch has parent lines, but none with its non-NULL ``key``."""
    parents = parents.select("batch_ts", key)
    missing = ids.where(F.col(key).isNotNull()).select("batch_ts", key).distinct().join(
        parents, ["batch_ts", key], "left_anti").join(parents.select("batch_ts").distinct(), "batch_ts", "left_semi")
    return ids.select("source_file", "line_no", "batch_ts", key).join(
        _few(missing, cut), ["batch_ts", key]).select("source_file", "line_no")


BLOCK = 1024  # lines of a file whose flags stand in one row


def _flagged(df: DataFrame, places: dict[str, DataFrame], cut) -> DataFrame:
    """Add one boolean column per entry of ``places``: true for the lines that it lists."""
    block, within = F.floor(F.col("line_no") / BLOCK), (F.col("line_no") % BLOCK).cast("smallint")
    found = reduce(DataFrame.unionByName, [p.withColumn("_flag", F.lit(flag)) for flag, p in places.items()])
    blocks = found.groupBy("source_file", block.alias("_block")).agg(
        *[F.collect_set(F.when(F.col("_flag") == flag, within)).alias(flag) for flag in places])
    return df.withColumn("_block", block).join(_few(blocks, cut), ["source_file", "_block"], "left").withColumns(
        {flag: F.coalesce(F.array_contains(flag, within), F.lit(False)) for flag in places}).drop("_block")


def _too_long(c: str, limit: int) -> str:
    return f"length({c}) > {limit}"


def _ts(as_of: dt.datetime) -> str:
    return f"TIMESTAMP_NTZ '{as_of.isoformat(sep=' ')}'"


def _same(df: DataFrame) -> DataFrame:
    return df


def _one_of(column: str, values: list[str]) -> str:
    return f"{column} IN ({', '.join(lit_sql(v) for v in values)})"


# Shop categories, countries served and payment methods taken.
PRODUCT_CATEGORIES = ["Electronics", "Clothing", "Home & Garden", "Books & Media", "Health & Beauty"]
COUNTRIES = ["US", "CA", "GB", "DE", "FR", "AU", "JP", "BR", "IN", "MX"]
PAYMENT_METHODS = ["Credit Card", "Debit Card", "PayPal", "Bank Transfer", "Cash", "Crypto"]
EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+$"
ZIP_PATTERN = r"^[0-9]{5}(-[0-9]{4})?$"

# What a sound value meets, by entity: column, kind of rule and condition. A line that breaks one still loads.
EXPECTED_VALUES = {
    "customers": [
        ("email", "regex", f"email RLIKE {lit_sql(EMAIL_PATTERN)}"),
        ("zip_code", "regex", f"zip_code RLIKE {lit_sql(ZIP_PATTERN)}"),
        ("country", "enum", _one_of("country", COUNTRIES)),
        ("date_of_birth", "date_range", "date_of_birth BETWEEN DATE '1920-01-01' AND DATE '2008-12-31'"),
    ],
    "products": [
        ("category", "enum", _one_of("category", PRODUCT_CATEGORIES)),
        ("product_name", "min_length", "length(product_name) >= 3"),
    ],
    "sales": [
        ("payment_method", "enum", _one_of("payment_method", PAYMENT_METHODS)),
        ("sale_date", "date_range", "sale_date >= TIMESTAMP_NTZ '2020-01-01 00:00:00'"),
    ],
}


def _warning_rules(entity: str) -> list[Rule]:
    return [Rule(f"{kind}_{column}", f"{column} has a doubtful value", f"NOT ({sound})", rejects=False)
            for column, kind, sound in EXPECTED_VALUES[entity]]


def doubtful_values(gated: DataFrame, entity: str) -> DataFrame:
    """One row per value of a valid line that breaks a pattern, list, length or date-range rule."""
    found = ", ".join(
        f"CASE WHEN NOT ({sound}) THEN named_struct('column_name', {lit_sql(column)}, 'rule', {lit_sql(kind)}, "
        f"'value', {f'date_format({column}, {lit_sql("yyyy-MM-dd")})' if kind == 'date_range' else column}) END"
        for column, kind, sound in EXPECTED_VALUES[entity])
    return gated.where("is_valid").selectExpr(
        f"{lit_sql(entity)} AS entity", "batch_ts", "source_file", "line_no", f"inline(array_compact(array({found})))")


def customers(lines: DataFrame, as_of: dt.datetime = AS_OF, cut=_same) -> DataFrame:
    """Contract gate over customer lines: trim, title-case names, lower-case email, upper-case country."""
    typed = _typed(lines, "customers", {
        "customer_id": canonical_uuid_sql("raw_customer_id"),
        "first_name": clean_text_sql(title_case_sql(trim_ws_sql("raw_first_name"))),
        "last_name": clean_text_sql(title_case_sql(trim_ws_sql("raw_last_name"))),
        "email": clean_text_sql(f"lower({trim_ws_sql('raw_email')})"),
        "phone": clean_text_sql("raw_phone"),
        "address": clean_text_sql("raw_address"),
        "city": clean_text_sql("raw_city"),
        "state": clean_text_sql("raw_state"),
        "country": clean_text_sql(f"upper({trim_ws_sql('raw_country')})"),
        "zip_code": clean_text_sql("raw_zip_code"),
        "_dob_text": clean_text_sql("raw_date_of_birth"),
        "_reg_text": clean_text_sql("raw_registration_date"),
        "row_hash": clean_text_sql("raw_row_hash"),
    }).selectExpr("*", f"{parse_ymd_sql('_dob_text')} AS date_of_birth",
                  f"{parse_iso_datetime_sql('_reg_text')} AS registration_date")
    ids = cut(typed.select("source_file", "line_no", "customer_id", "email"))
    typed = _flagged(typed, {"_dup_id": _repeats(ids, "customer_id", cut), "_dup_email": _repeats(ids, "email", cut)}, cut)
    rules = [
        Rule("type_uuid", "customer_id is missing or not a canonical v4 UUID", "customer_id IS NULL"),
        Rule("not_null_first_name", "first_name is required", "first_name IS NULL"),
        Rule("not_null_last_name", "last_name is required", "last_name IS NULL"),
        Rule("not_null_email", "email is required", "email IS NULL"),
        Rule("not_null_country", "country is required", "country IS NULL"),
        Rule("not_null_registration_date", "registration_date is required", "_reg_text IS NULL"),
        Rule("max_length_first_name", "first_name longer than 100 characters", _too_long("first_name", 100)),
        Rule("max_length_last_name", "last_name longer than 100 characters", _too_long("last_name", 100)),
        Rule("max_length_city", "city longer than 100 characters", _too_long("city", 100)),
        Rule("max_length_state", "state longer than 100 characters", _too_long("state", 100)),
        Rule("max_length_email", "email longer than 255 characters", _too_long("email", 255)),
        Rule("max_length_address", "address longer than 500 characters", _too_long("address", 500)),
        Rule("max_length_phone", "phone longer than 50 characters", _too_long("phone", 50)),
        Rule("max_length_zip_code", "zip_code longer than 20 characters", _too_long("zip_code", 20)),
        Rule("type_date_of_birth", "date_of_birth is not a yyyy-M-d date",
             "_dob_text IS NOT NULL AND date_of_birth IS NULL"),
        Rule("type_registration_date", "registration_date is not an ISO date-time",
             "_reg_text IS NOT NULL AND registration_date IS NULL"),
        Rule("not_future_registration_date", "registration_date is after the as-of time",
             f"registration_date > {_ts(as_of)}"),
        Rule("registration_after_birth", "registration_date is not after date_of_birth",
             "registration_date <= CAST(date_of_birth AS timestamp_ntz)"),
        Rule("unique_customer_id", "customer_id repeats an earlier line of the file", "_dup_id"),
        Rule("unique_email", "email repeats an earlier line of the file", "_dup_email"),
        *_warning_rules("customers"),
    ]
    return _annotate(typed, rules).drop("_dob_text", "_reg_text", "_dup_id", "_dup_email")


def products(lines: DataFrame, cut=_same) -> DataFrame:
    """Contract gate over product lines: trim names, round prices to cents, truncate stock."""
    typed = _typed(lines, "products", {
        "product_id": canonical_uuid_sql("raw_product_id"),
        "product_name": clean_text_sql("raw_product_name"),
        "category": blank_to_null_sql("raw_category"),
        "sub_category": blank_to_null_sql("raw_sub_category"),
        "brand": clean_text_sql("raw_brand"),
        "_price_text": blank_to_null_sql("raw_unit_price"),
        "_cost_text": blank_to_null_sql("raw_cost_price"),
        "supplier": clean_text_sql("raw_supplier"),
        "_stock_text": blank_to_null_sql("raw_stock_quantity"),
        "row_hash": blank_to_null_sql("raw_row_hash"),
    }).selectExpr("*", f"{parse_decimal_sql('_price_text', 2)} AS _price",
                  f"{parse_decimal_sql('_cost_text', 2)} AS _cost",
                  f"{parse_truncated_int_sql('_stock_text')} AS _stock")
    ids = cut(typed.select("source_file", "line_no", "product_id"))
    typed = _flagged(typed, {"_dup_id": _repeats(ids, "product_id", cut)}, cut)
    num = {c: f"coalesce({is_number_sql(c)}, false)" for c in ("_price_text", "_cost_text", "_stock_text")}
    rules = [
        Rule("type_uuid", "product_id is missing or not a canonical v4 UUID", "product_id IS NULL"),
        Rule("not_null_product_name", "product_name is required", "product_name IS NULL"),
        Rule("not_null_category", "category is required", "category IS NULL"),
        Rule("not_null_unit_price", "unit_price is required", "_price_text IS NULL"),
        Rule("not_null_cost_price", "cost_price is required", "_cost_text IS NULL"),
        Rule("max_length_product_name", "product_name longer than 255 characters", _too_long("product_name", 255)),
        Rule("max_length_category", "category longer than 100 characters", _too_long("category", 100)),
        Rule("max_length_sub_category", "sub_category longer than 100 characters", _too_long("sub_category", 100)),
        Rule("max_length_brand", "brand longer than 100 characters", _too_long("brand", 100)),
        Rule("max_length_supplier", "supplier longer than 200 characters", _too_long("supplier", 200)),
        Rule("type_unit_price", "unit_price is not a number",
             f"_price_text IS NOT NULL AND NOT {num['_price_text']}"),
        Rule("range_unit_price", "unit_price outside 0.01..99999.99",
             f"{num['_price_text']} AND (_price IS NULL OR _price < 0.01 OR _price > 99999.99)"),
        Rule("type_cost_price", "cost_price is not a number", f"_cost_text IS NOT NULL AND NOT {num['_cost_text']}"),
        Rule("range_cost_price", "cost_price outside 0.00..99999.99",
             f"{num['_cost_text']} AND (_cost IS NULL OR _cost < 0 OR _cost > 99999.99)"),
        Rule("type_stock_quantity", "stock_quantity is not a number",
             f"_stock_text IS NOT NULL AND NOT {num['_stock_text']}"),
        Rule("range_stock_quantity", "stock_quantity outside 0..100000",
             f"{num['_stock_text']} AND (_stock IS NULL OR _stock < 0 OR _stock > 100000)"),
        Rule("cost_not_above_price", "cost_price is above unit_price", "_cost > _price"),
        Rule("unique_product_id", "product_id repeats an earlier line of the file", "_dup_id"),
        *_warning_rules("products"),
    ]
    out = _annotate(typed, rules)
    return (
        out.withColumns({"unit_price": F.col("_price").cast("decimal(12,2)"),
                         "cost_price": F.col("_cost").cast("decimal(12,2)"),
                         "stock_quantity": F.col("_stock").cast("int")})
        .drop("_price_text", "_cost_text", "_stock_text", "_price", "_cost", "_stock", "_dup_id")
    )


def sales(lines: DataFrame, customer_lines: DataFrame, product_lines: DataFrame,
          as_of: dt.datetime = AS_OF, cut=_same) -> DataFrame:
    """Contract gate over sale lines, with parents taken from the same batch's customer and product lines.

    ``customer_lines`` and ``product_lines`` are gated lines (any validity) carrying canonical ids.
    """
    typed = _typed(lines, "sales", {
        "sale_id": canonical_uuid_sql("raw_sale_id"),
        "customer_id": canonical_uuid_sql("raw_customer_id"),
        "product_id": canonical_uuid_sql("raw_product_id"),
        "product_name": blank_to_null_sql("raw_product_name"),
        "category": blank_to_null_sql("raw_category"),
        "_qty_text": blank_to_null_sql("raw_quantity"),
        "_price_text": blank_to_null_sql("raw_unit_price"),
        "_total_text": blank_to_null_sql("raw_total_amount"),
        "_disc_text": blank_to_null_sql("raw_discount_percent"),
        "_date_text": blank_to_null_sql("raw_sale_date"),
        "payment_method": blank_to_null_sql("raw_payment_method"),
        "store_location": clean_text_sql("raw_store_location"),
        "row_hash": clean_text_sql("raw_row_hash"),
    }).selectExpr("*", f"{parse_truncated_int_sql('_qty_text')} AS _qty",
                  f"{parse_decimal_sql('_price_text', 2)} AS _price",
                  f"{parse_decimal_sql('_total_text', 2)} AS _total",
                  f"{parse_decimal_sql('_disc_text')} AS _disc",
                  f"{parse_iso_date_or_datetime_sql('_date_text')} AS sale_date")
    ids = cut(typed.select("source_file", "line_no", "batch_ts", "sale_id", "customer_id", "product_id"))
    typed = _flagged(typed, {"_dup_id": _repeats(ids, "sale_id", cut), "_no_customer": _orphans(ids, customer_lines, "customer_id", cut),
                             "_no_product": _orphans(ids, product_lines, "product_id", cut)}, cut)
    num = {c: f"coalesce({is_number_sql(c)}, false)" for c in ("_qty_text", "_price_text", "_total_text")}
    rules = [
        Rule("type_uuid_sale_id", "sale_id is missing or not a canonical v4 UUID", "sale_id IS NULL"),
        Rule("type_uuid_customer_id", "customer_id is missing or not a canonical v4 UUID", "customer_id IS NULL"),
        Rule("type_uuid_product_id", "product_id is missing or not a canonical v4 UUID", "product_id IS NULL"),
        Rule("fk_customer_id", "customer_id not among the batch's customer lines", "_no_customer"),
        Rule("fk_product_id", "product_id not among the batch's product lines", "_no_product"),
        Rule("type_quantity", "quantity is missing or not a number", f"NOT {num['_qty_text']}"),
        Rule("range_quantity", "quantity outside 1..10000",
             f"{num['_qty_text']} AND (_qty IS NULL OR _qty < 1 OR _qty > 10000)"),
        Rule("type_unit_price", "unit_price is missing or not a number", f"NOT {num['_price_text']}"),
        Rule("range_unit_price", "unit_price outside 0.01..99999.99",
             f"{num['_price_text']} AND (_price IS NULL OR _price < 0.01 OR _price > 99999.99)"),
        Rule("type_total_amount", "total_amount is missing or not a number", f"NOT {num['_total_text']}"),
        Rule("range_total_amount", "total_amount outside 0.01..9999999.99",
             f"{num['_total_text']} AND (_total IS NULL OR _total < 0.01 OR _total > 9999999.99)"),
        Rule("range_discount_percent", "discount_percent is not a number in 0..100",
             "_disc_text IS NOT NULL AND (_disc IS NULL OR _disc < 0 OR _disc > 100)"),
        Rule("total_matches_price_x_quantity", "total_amount differs from unit_price x quantity by 0.02 or more",
             "abs(try_subtract(_total, try_multiply(_price, _qty))) >= 0.02"),
        Rule("type_sale_date", "sale_date is missing or not an ISO date or date-time", "sale_date IS NULL"),
        Rule("not_future_sale_date", "sale_date is after the as-of time", f"sale_date > {_ts(as_of)}"),
        Rule("not_null_payment_method", "payment_method is required", "payment_method IS NULL"),
        Rule("unique_sale_id", "sale_id repeats an earlier line of the file", "_dup_id"),
        *_warning_rules("sales"),
    ]
    out = _annotate(typed, rules)
    return (
        out.selectExpr("*", "try_cast(_qty AS int) AS quantity", "try_cast(_price AS decimal(12,2)) AS unit_price",
                       "try_cast(_total AS decimal(12,2)) AS total_amount",
                       "try_cast(round(_disc, 2) AS decimal(5,2)) AS discount_percent")
        .drop("_qty_text", "_price_text", "_total_text", "_disc_text", "_date_text", "_qty", "_price", "_total",
              "_disc", "_dup_id", "_no_customer", "_no_product")
    )


# Columns a feed file must carry; the others may be missing and are then read as NULL.
REQUIRED_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "email", "country", "registration_date"],
    "products": ["product_id", "product_name", "category", "unit_price", "cost_price"],
    "sales": ["sale_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount", "sale_date",
              "payment_method"],
}


def split(gated: DataFrame, entity: str) -> DataFrame:
    """Per line: lineage, canonical key and validity."""
    key = KEY_COLUMN[entity]
    return gated.select("batch_ts", "source_file", "line_no", key, "is_valid")


def gate_decision(gated: dict[str, DataFrame], feeds: dict[str, DataFrame]) -> DataFrame:
    """Per complete batch and entity: counts, rejection percent, halt flag and the batch verdict.

    An entity halts when more than 5% of its lines (rounded half up to 2 places) are
    rejected; a batch halts when any entity halts, warns when any line is rejected.
    """
    counts = None
    for entity in ENTITIES:
        c = gated[entity].groupBy("batch_ts").agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count_if("is_valid").alias("valid_lines"),
        ).withColumn("entity", F.lit(entity))
        counts = c if counts is None else counts.unionByName(c)
    complete = complete_batches(feeds)
    counts = counts.join(complete, "batch_ts", "inner")
    counts = counts.withColumn("rejected_lines", F.col("total_lines") - F.col("valid_lines")).withColumn(
        "rejection_pct",
        F.round(F.col("rejected_lines").cast("decimal(20,0)") * 100 / F.col("total_lines"), 2).cast("decimal(5,2)"),
    ).withColumn("entity_halted", F.col("rejection_pct") > HALT_REJECTION_PCT)
    verdict = counts.groupBy("batch_ts").agg(
        F.max(F.col("entity_halted").cast("int")).alias("_halt"),
        F.sum("rejected_lines").alias("_rejected"),
    ).select(
        "batch_ts",
        F.when(F.col("_halt") == 1, "HALT").when(F.col("_rejected") > 0, "WARN").otherwise("PASS").alias(
            "batch_status"),
    )
    return counts.join(verdict, "batch_ts").select(
        "batch_ts", "entity", "total_lines", "valid_lines", "rejected_lines", "rejection_pct", "entity_halted",
        "batch_status",
    )


def loaded_batches(decision: DataFrame) -> DataFrame:
    """Complete batches whose verdict lets the load proceed (one row per batch_ts)."""
    return decision.where(F.col("batch_status") != "HALT").select("batch_ts").distinct()


# Rules that compare columns, or whose name does not end with the column they blame.
_BLAMED = {"type_uuid": {"customers": "customer_id", "products": "product_id"}, "registration_after_birth": "registration_date",
           "cost_not_above_price": "cost_price", "total_matches_price_x_quantity": "total_amount"}
REPORTED = 50  # violations that a report lists


def violations(gated: DataFrame, entity: str) -> DataFrame:
    """One row per line and column with a broken rule: HIGH if the line was rejected for it, else MEDIUM."""
    columns = FEED_COLUMNS[entity]
    named = {rule: c[entity] if isinstance(c, dict) else c for rule, c in _BLAMED.items() if isinstance(c, str) or entity in c}
    other = f"regexp_extract(r, '_({'|'.join(columns)})$')"
    column = "CASE " + " ".join(f"WHEN r = '{rule}' THEN '{c}'" for rule, c in named.items()) + f" ELSE {other} END"
    doubtful = ", ".join(lit_sql(r.name) for r in _warning_rules(entity))
    pick = lambda no: f"transform(filter(violated_rules, r -> r {no} IN ({doubtful})), r -> {column})"
    place = "array_position(array(" + ", ".join(map(lit_sql, columns)) + "), column_name)"
    lines = gated.where(F.size("violated_rules") > 0).selectExpr(
        "batch_ts", "line_no", f"array_distinct({pick('NOT')}) AS high", f"array_distinct({pick('')}) AS medium")
    return lines.selectExpr(
        "batch_ts", "line_no", "inline(concat(transform(high, c -> struct(c AS column_name, 'HIGH' AS severity)), "
        "transform(array_except(medium, high), c -> struct(c AS column_name, 'MEDIUM' AS severity))))").selectExpr(
        f"{lit_sql(entity)} AS entity", "*", f"{place} AS place")


def report(gated: dict[str, DataFrame], decision: DataFrame, reported: int = REPORTED) -> DataFrame:
    """Per batch and entity: totals, and the first violations by line and column order."""
    found = reduce(DataFrame.unionByName, [violations(gated[e], e) for e in ENTITIES])
    first = Window.partitionBy("batch_ts", "entity").orderBy("line_no", "place")
    details = found.withColumn("n", F.row_number().over(first)).where(F.col("n") <= reported).groupBy("batch_ts", "entity").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "place", "column_name", "severity"))).alias("details"))
    totals = found.groupBy("batch_ts", "entity").agg(F.count("*").alias("total_violations"))
    listed = F.transform("details", lambda d: F.struct(d["line_no"].alias("line_no"), d["column_name"].alias("column_name"),
                                                       d["severity"].alias("severity")))
    return decision.join(totals, ["batch_ts", "entity"], "left").join(details, ["batch_ts", "entity"], "left").select(
        "batch_ts", "batch_status", "entity", F.col("total_lines").alias("total_rows"), F.col("valid_lines").alias("valid_rows"),
        F.col("rejected_lines").alias("rejected_rows"), F.coalesce("total_violations", F.lit(0)).cast("bigint").alias("total_violations"),
        F.coalesce(listed, F.array().cast("array<struct<line_no:bigint,column_name:string,severity:string>>")).alias("details"))


def broken_rules(gated: dict[str, DataFrame]) -> DataFrame:
    """Per batch, entity and rule: lines that broke it and how many of them were rejected."""
    rows = [gated[e].select("batch_ts", F.lit(e).alias("entity"), "is_valid", F.explode("violated_rules").alias("rule_name"))
            for e in ENTITIES]
    return reduce(DataFrame.unionByName, rows).groupBy("batch_ts", "entity", "rule_name").agg(
        F.count("*").alias("lines"), F.count_if(~F.col("is_valid")).alias("rejected_lines"))
