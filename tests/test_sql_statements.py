"""Jobs over the raw tables against DuckDB statements of the same results."""

import math
import os

import duckdb
import pandas as pd
import pytest

from tallyspark.operators import profile, rules
from tallyspark.plans import operations
from tallyspark.sources import landing

TABLES = ["sale_feed", "customer_feed", "product_feed", "landing_objects", "run_log", "row_reviews"]

CASES = [
    (landing.file_inventory_job, landing.FILE_INVENTORY_SQL),
    (landing.next_complete_batch_job, landing.NEXT_COMPLETE_BATCH_SQL),
    (landing.pending_batches_job, landing.PENDING_BATCHES_SQL),
    (landing.latest_report_job, landing.LATEST_REPORT_SQL),
    (operations.canonical_ids_job, operations.CANONICAL_IDS_SQL),
    (operations.run_health_job, operations.RUN_HEALTH_SQL),
    (operations.run_status_job, operations.RUN_STATUS_SQL),
    (operations.latest_runs_job, operations.LATEST_RUNS_SQL),
    (operations.late_arrivals_job, operations.LATE_ARRIVALS_SQL),
    (operations.rule_unique_job, rules.REPEATED_VALUES_SQL),
    (operations.rule_referential_job, rules.MISSING_PARENTS_SQL),
    (operations.rule_completeness_job, rules.COMPLETENESS_SQL),
    (operations.profile_columns_job, profile.PROFILE_COLUMNS_SQL),
]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con.execute(sql).fetchdf()


def normal(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if type(v).__name__ == "Decimal":
        v = float(v)
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 6)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return int(v)
    return v


def rows(df: pd.DataFrame) -> list:
    out = [tuple(normal(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_statement(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} folder")
    got = job(spark, root).toPandas()
    want = duck(root, sql)
    assert list(got.columns) == list(want.columns)
    assert rows(got) == rows(want)
