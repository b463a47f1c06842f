"""The incremental loader: same tables as the set-wise build, replay is a no-op, a stopped run resumes."""

import tempfile

import pytest

from helpers import customer, feed, product, sale
from test_warehouse import feeds

from tallyspark.operators import keys
from tallyspark.plans import load as L
from tallyspark.plans import warehouse as W


def same(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def tables_equal_build(spark, f, store):
    built = W.build(f)
    got = L.warehouse_tables(spark, store)
    assert same(got["fact_sales"], built.fact_sales, W.FACT_COLUMNS)
    assert same(got["customer_history"], built.customer_history, W.CUSTOMER_HISTORY_COLUMNS)
    assert same(got["product_history"], built.product_history, W.PRODUCT_HISTORY_COLUMNS)


@pytest.mark.parametrize("per_run", [1, 50])
def test_loader_equals_build_and_replay_is_noop(spark, per_run):
    f = feeds(spark)
    store = L.Store(tempfile.mkdtemp(prefix="load-"))
    ledger = {r["batch_ts"]: r for r in L.load_all(spark, f, store, max_batches=per_run).collect()}
    assert sorted(ledger) == ["20250101_000000", "20250102_000000", "20250103_000000"]
    assert ledger["20250102_000000"]["customers_inserted"] == 2
    assert ledger["20250102_000000"]["customers_updated"] == 1
    assert sum(r["sales_loaded"] for r in ledger.values()) == 6
    tables_equal_build(spark, f, store)
    keys = [r["sale_key"] for r in L.warehouse_tables(spark, store)["fact_sales"].collect()]
    assert len(set(keys)) == len(keys)
    assert L.run_once(spark, f, store) == 0
    assert L.ledger(spark, store).count() == 3


def test_sales_are_linked_once(spark, monkeypatch):
    """Surrogate keys are sorted out before sales are linked, as a sort by range reads its input twice."""
    sorted_columns, number = {}, keys.sequence_keys

    def noted(df, order, key_col, start, cut):
        sorted_columns[key_col] = df.columns
        return number(df, order, key_col, start, cut)

    monkeypatch.setattr(keys, "sequence_keys", noted)
    store = L.Store(tempfile.mkdtemp(prefix="load-"))
    L.run_once(spark, feeds(spark), store)
    assert "customer_version" not in sorted_columns["sale_key"]
    fact = L.warehouse_tables(spark, store)["fact_sales"].orderBy("batch_order", "line_no").collect()
    assert [r.sale_key for r in fact] == list(range(1, 7)) and all(r.customer_version for r in fact)


def test_stopped_run_resumes_from_batch_start(spark):
    f = feeds(spark)
    store = L.Store(tempfile.mkdtemp(prefix="restart-"))
    L.run_once(spark, f, store, max_batches=1)
    for step in ("staging", "fact", "ledger"):
        with pytest.raises(L.LoadInterrupted):
            L.run_once(spark, f, store, max_batches=1, stop_before=step)
        assert L.ledger(spark, store).count() == 1
    L.load_all(spark, f, store)
    assert L.ledger(spark, store).count() == 3
    tables_equal_build(spark, f, store)


def test_late_batch_keeps_every_version_and_link(spark):
    f = feeds(spark)
    store = L.Store(tempfile.mkdtemp(prefix="late-"))
    late = "20250102_000000"
    L.load_all(spark, {k: df.where(df.batch_ts != late) for k, df in f.items()}, store)
    before = {t: set(map(tuple, L.latest_snapshot(spark, store, t).select(key, "version", "effective_date").collect()))
              for t, key in (("customer_history", "customer_id"), ("product_history", "product_id"))}
    L.load_all(spark, f, store)
    tables = L.warehouse_tables(spark, store)
    for table, key in (("customer_history", "customer_id"), ("product_history", "product_id")):
        rows = sorted(map(tuple, tables[table].select(key, "effective_date", "expiration_date", "is_current", "version").collect()))
        assert before[table] <= {(r[0], r[4], r[1]) for r in rows}
        for a, b in zip(rows, rows[1:]):
            assert a[3] if a[0] != b[0] else (a[2] == b[1] and not a[3])
        assert rows[-1][3]
    assert {r["batch_ts"] for r in L.ledger(spark, store).collect()} == {"20250101_000000", late, "20250103_000000"}


def test_all_pending_batches_share_one_run(spark):
    stamps = [f"202501{day:02d}_{hour:02d}0000" for day in range(1, 19) for hour in (0, 8, 16)]
    f = {"customers": feed(spark, "customers", [customer(1, batch_ts=b) for b in stamps]),
         "products": feed(spark, "products", [product(1, batch_ts=b) for b in stamps]),
         "sales": feed(spark, "sales", [sale(i, 1, 1, batch_ts=b) for i, b in enumerate(stamps)])}
    ledger = L.load_all(spark, f, L.Store(tempfile.mkdtemp(prefix="load-"))).collect()
    assert sorted((r["batch_ts"], r["sales_loaded"]) for r in ledger) == [(b, 1) for b in stamps]
    assert len({r["run_id"] for r in ledger}) == 1
