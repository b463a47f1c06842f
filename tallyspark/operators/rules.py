"""Rules gate checks over raw feed text.

Unlike the contract gate, the rules gate compares raw text exactly and fails
every copy of a repeated value. Repeats are found with one aggregate per
``(source_file, value)`` joined back, so a value on a third of a file's lines
is counted map-side and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.feeds import ENTITIES

# Columns whose raw text must not repeat within a file.
UNIQUE_COLUMNS = {"customers": ["customer_id", "email"], "products": ["product_id"], "sales": ["sale_id"]}
# Columns that must be filled, with the entity's threshold in percent.
COMPLETENESS = {
    "customers": (["customer_id", "first_name", "last_name", "email"], 95),
    "products": (["product_id", "product_name", "category", "unit_price"], 98),
    "sales": (["sale_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount", "sale_date"], 99),
}
# Texts that count as empty for completeness (compared exactly, without trimming).
EMPTY_TEXTS = ["", "None", "null"]


def _long_form(lines: DataFrame, entity: str, columns: list[str]) -> DataFrame:
    """(entity, batch_ts, source_file, line_no, column_name, value) for the given columns."""
    return lines.select(
        F.lit(entity).alias("entity"), "batch_ts", "source_file", "line_no",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])),
    )


def repeated_values(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every line whose checked value occurs on two or more lines of its file, all copies included."""
    out = None
    for entity in ENTITIES:
        long = _long_form(feeds[entity], entity, UNIQUE_COLUMNS[entity]).where(F.col("value").isNotNull())
        copies = long.groupBy("source_file", "column_name", "value").agg(F.count(F.lit(1)).alias("copies")).where(
            "copies > 1")
        flagged = long.join(copies, ["source_file", "column_name", "value"], "inner").select(
            "entity", "source_file", "line_no", "column_name", "value", "copies")
        out = flagged if out is None else out.unionByName(flagged)
    return out


def missing_parents(feeds: dict[str, DataFrame]) -> DataFrame:
    """Sale lines whose raw customer_id or product_id is not on a parent line of the same batch.

    Batches with no parent lines at all are skipped; NULL sale values pass.
    """
    out = None
    for column, parent in (("customer_id", "customers"), ("product_id", "products")):
        parents = feeds[parent].where(F.col(column).isNotNull()).select(
            "batch_ts", F.col(column).alias("value")).distinct().withColumn("_known", F.lit(True))
        batches = feeds[parent].select("batch_ts").distinct().withColumn("_has_parents", F.lit(True))
        sales = feeds["sales"].where(F.col(column).isNotNull()).select(
            "batch_ts", "source_file", "line_no", F.lit(column).alias("column_name"), F.col(column).alias("value"))
        bad = (
            sales.join(batches, "batch_ts", "inner")
            .join(parents, ["batch_ts", "value"], "left")
            .where(F.col("_known").isNull())
            .select("batch_ts", "source_file", "line_no", "column_name", "value")
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def completeness(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per file and checked column: lines, filled lines, percent filled and whether it meets the threshold."""
    out = None
    for entity in ENTITIES:
        columns, threshold = COMPLETENESS[entity]
        long = _long_form(feeds[entity], entity, columns)
        filled = F.col("value").isNotNull() & ~F.col("value").isin(EMPTY_TEXTS)
        g = long.groupBy("entity", "source_file", "column_name").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(filled).alias("filled"))
        g = g.withColumn("filled_pct", F.round(F.col("filled") * F.lit(100) / F.col("lines"), 2).cast(
            "decimal(5,2)")).withColumn("passed", F.col("filled_pct") >= threshold)
        out = g if out is None else out.unionByName(g)
    return out


# DuckDB statements stating the same results over the feed tables, used to test the checks above.
_LINES_SQL = """
WITH c AS (SELECT DISTINCT ON (source_file, line_no) * FROM customer_feed),
     p AS (SELECT DISTINCT ON (source_file, line_no) * FROM product_feed),
     s AS (SELECT DISTINCT ON (source_file, line_no) * FROM sale_feed)
"""

REPEATED_VALUES_SQL = _LINES_SQL + """
, long AS (
    SELECT 'customers' AS entity, source_file, line_no, 'customer_id' AS column_name, customer_id AS value FROM c
    UNION ALL SELECT 'customers', source_file, line_no, 'email', email FROM c
    UNION ALL SELECT 'products', source_file, line_no, 'product_id', product_id FROM p
    UNION ALL SELECT 'sales', source_file, line_no, 'sale_id', sale_id FROM s
), copies AS (
    SELECT source_file, column_name, value, count(*) AS copies FROM long WHERE value IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
)
SELECT l.entity, l.source_file, l.line_no, l.column_name, l.value, k.copies
FROM long l JOIN copies k USING (source_file, column_name, value)
"""

MISSING_PARENTS_SQL = _LINES_SQL + """
, checks AS (
    SELECT batch_ts, source_file, line_no, 'customer_id' AS column_name, customer_id AS value FROM s
    WHERE customer_id IS NOT NULL AND batch_ts IN (SELECT batch_ts FROM c)
      AND NOT EXISTS (SELECT 1 FROM c WHERE c.batch_ts = s.batch_ts AND c.customer_id = s.customer_id)
    UNION ALL
    SELECT batch_ts, source_file, line_no, 'product_id', product_id FROM s
    WHERE product_id IS NOT NULL AND batch_ts IN (SELECT batch_ts FROM p)
      AND NOT EXISTS (SELECT 1 FROM p WHERE p.batch_ts = s.batch_ts AND p.product_id = s.product_id)
)
SELECT * FROM checks
"""


def _completeness_sql(entity: str, alias: str) -> str:
    columns, threshold = COMPLETENESS[entity]
    parts = []
    for c in columns:
        filled = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ('', 'None', 'null'))"
        parts.append(
            f"SELECT '{entity}' AS entity, source_file, '{c}' AS column_name, count(*) AS lines, {filled} AS filled, "
            f"CAST(round({filled} * 100.0 / count(*), 2) AS DECIMAL(5,2)) AS filled_pct, "
            f"round({filled} * 100.0 / count(*), 2) >= {threshold} AS passed FROM {alias} GROUP BY source_file")
    return "\nUNION ALL\n".join(parts)


COMPLETENESS_SQL = _LINES_SQL + "\n" + "\nUNION ALL\n".join(
    _completeness_sql(e, a) for e, a in (("customers", "c"), ("products", "p"), ("sales", "s")))
