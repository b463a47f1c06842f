"""Reading landed CSV feed files: exact text, record numbers, columns by name, refused files."""

import csv
import io
import os
import random

import pytest

from helpers import feed, product
from tallyspark.sources import csv_feeds as C
from tallyspark.sources.feeds import FEED_COLUMNS

STAMP = "20250101_060000"
PRODUCTS = FEED_COLUMNS["products"]


def put(folder, entity, text, stamp=STAMP):
    os.makedirs(folder / entity, exist_ok=True)
    (folder / entity / f"{entity}_{stamp}.csv").write_bytes(text.encode())


def as_csv(rows, **options):
    out = io.StringIO()
    csv.writer(out, **options).writerows(rows)
    return out.getvalue()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_that_lie_across_blocks_keep_text_and_number(spark, tmp_path, end):
    rnd = random.Random(5)
    parts = ["a", "é", "𝒳", '"', '""', ",", "\n", "\n\n", "\r\n", "\r", "\\", " ", "\t", "'", "x" * 90]
    rows = [["".join(rnd.choice(parts) for _ in range(rnd.randrange(6))) for _ in PRODUCTS] for _ in range(600)]
    put(tmp_path, "products", as_csv([PRODUCTS, *rows], lineterminator=end))
    (tmp_path / "products" / "notes.csv").write_text("not a feed")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        records = C.read_records(spark, str(tmp_path)).checkpoint()
        assert C._lines(spark, str(tmp_path)).select("block").distinct().count() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    found = {r.record_no: r.fields for r in C.named_fields(records, "products").collect()}
    assert found == {i: row for i, row in enumerate(rows, 2)}
    assert {tuple(r) for r in records.select("batch_ts", "source_file").distinct().collect()} == {
        (STAMP, f"products/products_{STAMP}.csv")}


def test_columns_go_by_name_and_files_without_a_required_one_are_refused(spark, tmp_path):
    put(tmp_path, "products", "﻿" + as_csv([["tier", *reversed(PRODUCTS[:-1])], ["x", *"987654321"]]))
    put(tmp_path, "sales", as_csv([["sale_id", "Customer_id"], ["1", "2"], ["3", "4"]]))
    put(tmp_path, "customers", as_csv([FEED_COLUMNS["customers"]]))
    feeds, findings = C.read_landed(spark, str(tmp_path))
    row = feeds["products"].first()
    assert [row[c] for c in PRODUCTS] == [*"123456789", None] and row.line_no == 2
    assert feeds["sales"].count() == feeds["customers"].count() == 0
    found = {r.entity: r for r in findings.collect()}
    assert (found["products"].missing_columns, found["products"].undeclared_columns) == (["row_hash"], ["tier"])
    assert not found["products"].refused and found["products"].records_accepted == 1
    assert found["sales"].refused and found["sales"].records_accepted == 0
    assert "customer_id" in found["sales"].missing_columns and found["sales"].undeclared_columns == ["Customer_id"]
    assert not found["customers"].refused and found["customers"].missing_columns == []


def test_written_files_read_back_alike(spark, tmp_path):
    lines = feed(spark, "products", [product(1, brand=' "a",\r\n b '), product(2, supplier="\\"), product(3, row_hash="")]
                 + [product(4, batch_ts="20250102_000000", line_no=2)])
    C.write_feed_csv(lines, str(tmp_path), "products")
    back = C.read_landed(spark, str(tmp_path))[0]["products"]
    columns = ["batch_ts", "source_file", "line_no", *PRODUCTS]
    want = lines.replace("", None).select(*columns).collect()
    assert sorted(map(tuple, back.select(*columns).collect())) == sorted(map(tuple, want))
    assert C.list_csv_files(spark, str(tmp_path)).count() == 2
