"""Rules gate: the shipped rule pack evaluated over raw feed text, with quarantine and a verdict.

Row rules become one boolean SQL expression each; every line is checked against
every rule in one pass and keeps an array of the rules it broke with their
severities. HIGH failures quarantine a line, MEDIUM ones keep it with a warning,
LOW ones are only recorded, and any CRITICAL row failure halts the entity for its
batch (nothing of it is published; the whole file goes to quarantine). Batch
rules (row count, completeness) and a quarantine rate above 15% can halt too.

NULL passes every row rule except not-null and cross-field rules, whose
comparison on a missing value counts as a failure. Uniqueness fails every copy
of a repeated raw value within its file; parents are the raw ids of the same
batch's parent file, skipped when the batch has none.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import NUMBER_PATTERN
from tallyspark.functions.text import lit_sql, trim_ws_sql
from tallyspark.operators.rules import COMPLETENESS, EMPTY_TEXTS
from tallyspark.session import AS_OF, listed, written
from tallyspark.sources.feeds import ENTITIES

SEVERITY_RANK = {"CRITICAL": 0, "HIGH": 1, "MEDIUM": 2, "LOW": 3}
# Quarantine rate (percent, rounded to 2 places) above which an entity halts.
MAX_QUARANTINE_PCT = 15.0
# Texts that the not-null rule treats as missing, after trimming.
NULL_TEXTS = ["", "None", "null", "NaN"]
# Canonical v4 UUID as the rules gate requires it (lower case only).
UUID_V4 = "^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"
EMAIL = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$"
ZIP = r"^\d{5}(-\d{4})?$"
COUNTRIES = ["US", "CA", "GB", "DE", "FR", "AU", "JP", "BR", "IN", "MX"]
CATEGORIES = ["Electronics", "Clothing", "Home & Garden", "Books & Media", "Health & Beauty"]
PAYMENT_METHODS = ["Credit Card", "Debit Card", "PayPal", "Bank Transfer", "Cash", "Crypto"]


@dataclass(frozen=True)
class RowRule:
    name: str
    kind: str
    severity: str
    column: str | None = None
    params: dict = field(default_factory=dict)


def _r(name, kind, severity, column=None, **params):
    return RowRule(name, kind, severity, column, params)


# The shipped row rules per entity, in file order.
ROW_RULES = {
    "customers": [
        _r("customer_id_not_null", "not_null", "CRITICAL", "customer_id"),
        _r("customer_id_format", "regex", "CRITICAL", "customer_id", pattern=UUID_V4),
        _r("customer_id_unique", "unique", "CRITICAL", "customer_id"),
        _r("email_not_null", "not_null", "HIGH", "email"),
        _r("email_format", "regex", "HIGH", "email", pattern=EMAIL),
        _r("email_unique", "unique", "HIGH", "email"),
        _r("first_name_not_null", "not_null", "HIGH", "first_name"),
        _r("last_name_not_null", "not_null", "HIGH", "last_name"),
        _r("first_name_length", "length", "MEDIUM", "first_name", min_length=1, max_length=100),
        _r("last_name_length", "length", "MEDIUM", "last_name", min_length=1, max_length=100),
        _r("country_enum", "enum", "MEDIUM", "country", allowed=COUNTRIES),
        _r("state_not_empty", "not_null", "MEDIUM", "state"),
        _r("zip_code_format", "regex", "MEDIUM", "zip_code", pattern=ZIP),
        _r("dob_not_null", "not_null", "MEDIUM", "date_of_birth"),
        _r("dob_format", "date_format", "MEDIUM", "date_of_birth"),
        _r("dob_range", "date_range", "HIGH", "date_of_birth", min_date="1920-01-01", max_date="2008-12-31"),
        _r("registration_date_not_null", "not_null", "HIGH", "registration_date"),
        _r("registration_date_not_future", "not_future", "HIGH", "registration_date"),
        _r("registration_after_birth", "cross_field", "HIGH",
           sql="{ts:registration_date} > {ts:date_of_birth}"),
    ],
    "products": [
        _r("product_id_not_null", "not_null", "CRITICAL", "product_id"),
        _r("product_id_format", "regex", "CRITICAL", "product_id", pattern=UUID_V4),
        _r("product_id_unique", "unique", "CRITICAL", "product_id"),
        _r("product_name_not_null", "not_null", "HIGH", "product_name"),
        _r("product_name_length", "length", "MEDIUM", "product_name", min_length=3, max_length=255),
        _r("category_not_null", "not_null", "HIGH", "category"),
        _r("category_enum", "enum", "HIGH", "category", allowed=CATEGORIES),
        _r("sub_category_not_null", "not_null", "MEDIUM", "sub_category"),
        _r("brand_not_null", "not_null", "MEDIUM", "brand"),
        _r("unit_price_not_null", "not_null", "CRITICAL", "unit_price"),
        _r("unit_price_positive", "range", "CRITICAL", "unit_price", min_value=0.01, max_value=99999.99),
        _r("cost_price_not_null", "not_null", "HIGH", "cost_price"),
        _r("cost_price_positive", "range", "HIGH", "cost_price", min_value=0.0, max_value=99999.99),
        _r("cost_less_than_price", "cross_field", "HIGH", sql="{num:cost_price} <= {num:unit_price}"),
        _r("stock_quantity_range", "range", "MEDIUM", "stock_quantity", min_value=0, max_value=100000),
        _r("supplier_not_null", "not_null", "MEDIUM", "supplier"),
    ],
    "sales": [
        _r("sale_id_not_null", "not_null", "CRITICAL", "sale_id"),
        _r("sale_id_format", "regex", "CRITICAL", "sale_id", pattern=UUID_V4),
        _r("sale_id_unique", "unique", "CRITICAL", "sale_id"),
        _r("customer_id_not_null", "not_null", "CRITICAL", "customer_id"),
        _r("customer_id_format", "regex", "HIGH", "customer_id", pattern=UUID_V4),
        _r("product_id_not_null", "not_null", "CRITICAL", "product_id"),
        _r("product_id_format", "regex", "HIGH", "product_id", pattern=UUID_V4),
        _r("quantity_not_null", "not_null", "CRITICAL", "quantity"),
        _r("quantity_positive", "range", "CRITICAL", "quantity", min_value=1, max_value=10000),
        _r("unit_price_positive", "range", "CRITICAL", "unit_price", min_value=0.01, max_value=99999.99),
        _r("total_amount_not_null", "not_null", "CRITICAL", "total_amount"),
        _r("total_amount_positive", "range", "CRITICAL", "total_amount", min_value=0.01, max_value=9999999.99),
        _r("total_amount_consistency", "cross_field", "HIGH",
           sql="abs({num:total_amount} - ({num:unit_price} * {num:quantity})) < 0.02"),
        _r("discount_percent_range", "range", "HIGH", "discount_percent", min_value=0, max_value=100),
        _r("sale_date_not_null", "not_null", "CRITICAL", "sale_date"),
        _r("sale_date_not_future", "not_future", "HIGH", "sale_date"),
        _r("sale_date_reasonable", "date_range", "MEDIUM", "sale_date", min_date="2020-01-01",
           max_date="2030-12-31"),
        _r("payment_method_enum", "enum", "HIGH", "payment_method", allowed=PAYMENT_METHODS),
        _r("store_location_not_null", "not_null", "MEDIUM", "store_location"),
        _r("customer_id_referential", "referential", "HIGH", "customer_id", parent="customers"),
        _r("product_id_referential", "referential", "HIGH", "product_id", parent="products"),
    ],
}
# Batch rules per entity: at least one row (CRITICAL) and completeness of key columns (HIGH).
BATCH_RULE_COUNT = 2


def held_back(decision: DataFrame) -> DataFrame:
    """Verdicts under all-or-nothing publishing: an entity that halts sends all lines of its batch to quarantine."""
    held = F.col("overall_status") == "FAIL"
    instead = lambda column, value: F.when(held, value).otherwise(F.col(column))
    return decision.withColumns({
        "clean_rows": instead("clean_rows", F.lit(0)), "quarantined_rows": instead("quarantined_rows", F.col("total_rows")),
        "pass_rate": instead("pass_rate", F.lit(0.0)), "entity_status": instead("entity_status", F.lit("FAIL")),
        "halt_reason": F.when(held & ~F.col("batch_halted"), "another entity of the batch halted").otherwise(F.col("halt_reason")),
        "batch_halted": held})


def _num(c: str) -> str:
    t = trim_ws_sql(c)
    return f"CASE WHEN {t} RLIKE {lit_sql(NUMBER_PATTERN)} THEN try_cast({t} AS double) END"


def _ts(c: str) -> str:
    """Timestamp of ISO text with 'T' or a space, or of a bare date; whatever follows the seconds or the date is ignored."""
    t = trim_ws_sql(c)
    return (f"coalesce(try_to_timestamp(substring(replace({t}, ' ', 'T'), 1, 19), \"yyyy-M-d'T'H:m:s\"), "
            f"CAST(try_to_date(substring({t}, 1, 10), 'yyyy-M-d') AS timestamp))")


def _date(c: str) -> str:
    """Date at the start of text in any accepted shape: Y-m-d, m/d/Y, d-m-Y or Y/m/d."""
    t = f"substring({trim_ws_sql(c)}, 1, 10)"
    return (f"coalesce(CASE WHEN {t} RLIKE '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$' THEN try_to_date({t}, 'yyyy-M-d') END, "
            f"to_date({_ts(c)}), try_to_date({t}, 'M/d/yyyy'), try_to_date({t}, 'd-M-yyyy'), try_to_date({t}, 'yyyy/M/d'))")


def _expand(template: str) -> str:
    return re.sub(r"\{(num|ts):(\w+)\}", lambda m: f"({_num(m.group(2)) if m.group(1) == 'num' else _ts(m.group(2))})",
                  template)


def rule_sql(rule: RowRule, as_of: dt.datetime) -> str:
    """SQL that is true when the line breaks the rule (unique and referential rules read join flags)."""
    c, p = rule.column, rule.params
    present = f"{c} IS NOT NULL"
    if rule.kind == "not_null":
        return f"({c} IS NULL OR {trim_ws_sql(c)} IN ({', '.join(lit_sql(v) for v in NULL_TEXTS)}))"
    if rule.kind == "regex":
        return f"({present} AND NOT {c} RLIKE {lit_sql('^(?:' + p['pattern'] + ')')})"
    if rule.kind == "range":
        v = _num(c)
        return f"({present} AND ({v} IS NULL OR {v} < {p['min_value']} OR {v} > {p['max_value']}))"
    if rule.kind == "enum":
        return f"({present} AND NOT {c} IN ({', '.join(lit_sql(v) for v in p['allowed'])}))"
    if rule.kind == "length":
        return f"({present} AND (length({c}) < {p['min_length']} OR length({c}) > {p['max_length']}))"
    if rule.kind == "date_format":
        prefix = f"substring({c}, 1, 10)"
        return (f"({present} AND NOT coalesce({prefix} RLIKE '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}' AND "
                f"try_to_date(regexp_extract({prefix}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}', 0), 'yyyy-M-d') "
                f"IS NOT NULL, false))")
    if rule.kind == "date_range":
        d = _date(c)
        return f"({present} AND ({d} IS NULL OR {d} < DATE'{p['min_date']}' OR {d} > DATE'{p['max_date']}'))"
    if rule.kind == "not_future":
        t = _ts(c)
        return f"({present} AND ({t} IS NULL OR {t} > TIMESTAMP'{as_of.isoformat(sep=' ')}'))"
    if rule.kind == "cross_field":
        return f"NOT coalesce({_expand(p['sql'])}, false)"
    if rule.kind == "unique":
        return f"coalesce(_dup_{c}, false)"
    if rule.kind == "referential":
        return f"({present} AND coalesce(_orphan_{c}, false))"
    raise ValueError(f"unknown rule type {rule.kind}")


def _flag_repeats(df: DataFrame, column: str, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    copies = df.where(F.col(column).isNotNull()).groupBy("source_file", column).agg(
        F.count(F.lit(1)).alias("_copies")).where("_copies > 1").select(
        "source_file", column, F.lit(True).alias(f"_dup_{column}"))
    return df.join(listed(cut(copies)), ["source_file", column], "left")


def _flag_orphans(df: DataFrame, parents: DataFrame, column: str, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Flag the values that no parent line of the same batch has, if the batch has parent lines at all."""
    key = ["batch_ts", column]
    missing = df.where(F.col(column).isNotNull()).select(key).distinct().join(parents.select(key), key, "left_anti").join(
        parents.select("batch_ts").distinct(), "batch_ts", "left_semi")
    return df.join(listed(cut(missing.withColumn(f"_orphan_{column}", F.lit(True)))), key, "left")


def evaluate(feeds: dict[str, DataFrame], entity: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every line of one feed with ``violations`` (array of rule, severity), ``quarantined`` and ``warned``.

    Repeated ids and absent parents are written as short lists first, and sent to the lines.
    """
    df = feeds[entity]
    cut = written(df.sparkSession, "rules-gate")
    rules = ROW_RULES[entity]
    for r in rules:
        if r.kind == "unique":
            df = _flag_repeats(df, r.column, cut)
        if r.kind == "referential":
            df = _flag_orphans(df, feeds[r.params["parent"]], r.column, cut)
    hits = ", ".join(
        f"CASE WHEN {rule_sql(r, as_of)} THEN named_struct('rule', {lit_sql(r.name)}, 'rule_type', "
        f"{lit_sql(r.kind)}, 'severity', {lit_sql(r.severity)}, 'value', substring(CAST({r.column or 'NULL'} AS STRING), 1, 200)) END"
        for r in rules)
    out = df.selectExpr("*", f"array_compact(array({hits})) AS violations")
    flags = [c for c in out.columns if c.startswith("_dup_") or c.startswith("_orphan_")]
    return out.drop(*flags).selectExpr(
        "*",
        "exists(violations, v -> v.severity = 'CRITICAL') AS critical",
        "exists(violations, v -> v.severity = 'HIGH') AS quarantined",
        "exists(violations, v -> v.severity = 'MEDIUM') AS warned",
    )


def batch_rule_verdicts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Outcome of the batch rules for each batch found in any feed, always one row per entity.

    ``halted`` marks an entity without lines; ``incomplete_columns`` names the columns filled below the
    entity's threshold in one of its files, which is reported but does not halt.
    """
    stamps = feeds[ENTITIES[0]].select("batch_ts")
    for entity in ENTITIES[1:]:
        stamps = stamps.union(feeds[entity].select("batch_ts"))
    stamps = stamps.distinct()
    empty = ", ".join(lit_sql(v) for v in EMPTY_TEXTS)
    out = None
    for entity in ENTITIES:
        columns, threshold = COMPLETENESS[entity]
        filled = [F.count_if(F.expr(f"{c} IS NOT NULL AND NOT {c} IN ({empty})")).alias(c) for c in columns]
        files = feeds[entity].groupBy("batch_ts", "source_file").agg(F.count(F.lit(1)).alias("lines"), *filled)
        low = [F.bool_or(F.round(F.col(c) * F.lit(100) / F.col("lines"), 2) < threshold).alias(c) for c in columns]
        batches = files.groupBy("batch_ts").agg(F.sum("lines").alias("lines"), *low)
        lines = F.coalesce("lines", F.lit(0).cast("bigint"))
        v = stamps.join(batches, "batch_ts", "left").select(
            "batch_ts", F.lit(entity).alias("entity"), lines.alias("lines"), (lines == 0).alias("halted"),
            F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in columns])).alias("incomplete_columns"))
        out = v if out is None else out.unionByName(v)
    return out


def gate(feeds: dict[str, DataFrame], as_of: dt.datetime = AS_OF) -> dict[str, DataFrame]:
    """Evaluated lines of every feed (see :func:`evaluate`)."""
    return {e: evaluate(feeds, e, as_of) for e in ENTITIES}


def summary(feeds: dict[str, DataFrame], lines: dict[str, DataFrame], halt_on_critical: bool = True) -> DataFrame:
    """Per (batch, entity): counts, rates, the halt decision and its first cause, and the batch verdict."""
    out = None
    batch_rules = batch_rule_verdicts(feeds)
    for entity in ENTITIES:
        ev = lines[entity]
        first_critical = F.min(F.when(F.col("critical"), F.struct(
            "line_no", F.filter("violations", lambda v: v["severity"] == "CRITICAL")[0]["rule"].alias("rule"))))
        g = ev.groupBy("batch_ts").agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if("quarantined").alias("quarantined_rows"),
            F.count_if(~F.col("quarantined") & F.col("warned")).alias("warnings_count"),
            F.count_if("critical").alias("critical_rows"),
            first_critical.alias("_first"),
            F.sum(F.size("violations")).alias("violations"),
        )
        b = batch_rules.where(F.col("entity") == entity).select("batch_ts", F.col("halted").alias("no_lines"), "incomplete_columns")
        g = b.join(g, "batch_ts", "left").fillna(
            0, ["total_rows", "quarantined_rows", "warnings_count", "critical_rows", "violations"])
        n_rules = len(ROW_RULES[entity])
        share = lambda part: F.when(F.col("total_rows") > 0, F.round(part * 100.0 / F.col("total_rows"), 2)).otherwise(0.0)
        q_pct = share(F.col("quarantined_rows"))
        reason = (
            F.when(F.col("no_lines") & F.lit(halt_on_critical), F.lit("critical batch rule: row count"))
            .when(F.col("critical_rows") > 0, F.concat(F.lit("critical rule "), F.col("_first.rule"),
                                                         F.lit(" at line "), F.col("_first.line_no").cast("string")))
            .when(q_pct > MAX_QUARANTINE_PCT, F.concat(F.lit("quarantine rate "), q_pct.cast("string"),
                                                        F.lit("% above 15%")))
        )
        halted = reason.isNotNull()
        clean = F.when(halted, F.lit(0)).otherwise(F.col("total_rows") - F.col("quarantined_rows"))
        s = g.select(
            "batch_ts", F.lit(entity).alias("entity"), "total_rows",
            clean.cast("bigint").alias("clean_rows"),
            F.when(halted, F.col("total_rows")).otherwise(F.col("quarantined_rows")).cast("bigint").alias(
                "quarantined_rows"),
            F.col("warnings_count").cast("bigint").alias("warnings_count"),
            share(clean).alias("pass_rate"),
            (F.lit(BATCH_RULE_COUNT) + F.col("total_rows") * n_rules).cast("bigint").alias("rules_evaluated"),
            (F.col("violations") + F.size("incomplete_columns") + F.col("no_lines").cast("int")).cast("bigint").alias(
                "violations"),
            "incomplete_columns",
            halted.alias("batch_halted"), reason.alias("halt_reason"),
            F.when(halted, "FAIL").when(F.col("quarantined_rows") > 0, "WARN").otherwise("PASS").alias(
                "entity_status"),
        )
        out = s if out is None else out.unionByName(s)
    verdict = out.groupBy("batch_ts").agg(
        F.max(F.col("batch_halted").cast("int")).alias("_h"), F.sum("quarantined_rows").alias("_q"))
    verdict = verdict.select("batch_ts", F.when(F.col("_h") == 1, "FAIL").when(F.col("_q") > 0, "WARN").otherwise(
        "PASS").alias("overall_status"))
    return out.join(verdict, "batch_ts")


def violation_rollup(feeds: dict[str, DataFrame], lines: dict[str, DataFrame]) -> DataFrame:
    """Per (batch, entity, rule): type, severity, count and the first sample value (200 characters).

    An absent file counts once; for completeness the incomplete columns are counted and named.
    """
    found = F.array_compact(F.array(*[
        F.when(failed, F.struct(F.lit(kind).alias("rule_name"), F.lit(kind).alias("rule_type"), F.lit(severity).alias("severity"),
                                count.cast("bigint").alias("violation_count"), value.alias("sample_value")))
        for kind, severity, failed, count, value in (
            ("row_count", "CRITICAL", F.col("halted"), F.lit(1), F.lit("0")),
            ("completeness", "HIGH", F.size("incomplete_columns") > 0, F.size("incomplete_columns"),
             F.concat_ws(", ", "incomplete_columns")))]))
    out = batch_rule_verdicts(feeds).select("batch_ts", "entity", F.inline(found))
    for entity in ENTITIES:
        v = lines[entity].select("batch_ts", "line_no", F.explode("violations").alias("v"))
        g = v.groupBy("batch_ts", F.col("v.rule").alias("rule_name")).agg(
            F.first("v.rule_type").alias("rule_type"), F.first("v.severity").alias("severity"),
            F.count(F.lit(1)).alias("violation_count"),
            F.min_by("v.value", "line_no").alias("sample_value"))
        out = out.unionByName(g.withColumn("entity", F.lit(entity)))
    return out


def route(lines: DataFrame, decision: DataFrame, entity: str, all_or_nothing: bool = False) -> DataFrame:
    """Add ``route``: 'clean' for published lines, 'quarantine' for held ones (all lines of a halted entity).

    With ``all_or_nothing`` one halted entity holds the lines of all three.
    """
    halted = F.col("overall_status") == "FAIL" if all_or_nothing else F.col("batch_halted")
    d = decision.where(F.col("entity") == entity).select("batch_ts", halted.alias("batch_halted"))
    j = lines.join(d, "batch_ts", "left")
    return j.withColumn("route", F.when(F.col("batch_halted") | F.col("quarantined"), "quarantine").otherwise(
        "clean"))
