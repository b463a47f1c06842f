import datetime as dt
import decimal

from pyspark.sql import functions as F

from tallyspark.functions.dates import parse_iso_date_or_datetime, parse_iso_datetime, parse_ymd, stamp_time
from tallyspark.functions.numbers import is_number, parse_decimal, parse_truncated_int
from tallyspark.functions.text import canonical_uuid, clean_text, title_case, trim_ws, trim_ws_sql


def one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_canonical_uuid_forms(spark):
    base = "f8c4334e-0e6d-4dbd-b442-b339d24f02a5"
    raw = [base, base.upper(), "{" + base + "}", "urn:uuid:" + base, base.replace("-", ""), "  " + base + "\t",
           "CUST-00042", "", None, "f8c4334e-0e6d-1dbd-b442-b339d24f02a5", "{{" + base + "}}"]
    got = one(spark, canonical_uuid("v"), raw)
    assert got[:6] == [base] * 6
    assert got[6:] == [None, None, None, None, None]


def test_title_case_letter_runs(spark):
    got = one(spark, title_case("v"), ["o'neil mary-jane", "JOHN", "élodie", None, "3rd"])
    assert got == ["O'Neil Mary-Jane", "John", "Élodie", None, "3Rd"]


def test_trim_any_white_space(spark):
    got = one(spark, clean_text("v"), ["\t john \n", " x ", "   ", None])
    assert got == ["john", "x", None, None]
    assert one(spark, trim_ws("v"), [" a b "]) == ["a b"]


def test_trim_takes_every_unicode_white_space_without_a_pattern(spark):
    kinds = spark.range(0xD800).where("id > 0").selectExpr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE') AS c").withColumn(
        "v", F.concat("c", F.lit("a b"), "c"))
    assert kinds.where(~trim_ws("v").eqNullSafe(F.regexp_replace("v", r"(?U)^\s+|\s+$", ""))).count() == 0
    assert "regexp" not in trim_ws_sql("v")


def test_numbers_are_guarded(spark):
    vals = ["42", " 42.7 ", "-1", "1e3", "NaN", "inf", "1,299.00", "abc", "", ".5", "12.345"]
    assert one(spark, is_number("v"), vals) == [True, True, True, True, False, False, False, False, False, True,
                                                 True]
    assert one(spark, parse_truncated_int("v"), vals[:4]) == [42, 42, -1, 1000]
    got = one(spark, parse_decimal("v", 2), ["12.345", "0.125", "-0.125", "abc"])
    assert got == [decimal.Decimal("12.35"), decimal.Decimal("0.13"), decimal.Decimal("-0.13"), None]


def test_dates(spark):
    vals = ["2024-01-15T10:30:00", "2024-01-15 10:30:00", "2024-01-15T10:30:00.123456", "2024-01-15",
            "2025-02-30T00:00:00", "31/12/2025 10:00", "2024-01-15 junk"]
    dts = one(spark, parse_iso_datetime("v"), vals)
    assert dts[:3] == [dt.datetime(2024, 1, 15, 10, 30), dt.datetime(2024, 1, 15, 10, 30),
                       dt.datetime(2024, 1, 15, 10, 30, 0, 123456)]
    assert dts[3:] == [None, None, None, None]
    both = one(spark, parse_iso_date_or_datetime("v"), vals)
    assert both[3] == dt.datetime(2024, 1, 15) and both[4] is None
    assert one(spark, parse_ymd("v"), ["1990-2-5", "1990-13-01", "02/05/1990", "1990-02-05"]) == [
        dt.date(1990, 2, 5), None, None, dt.date(1990, 2, 5)]
    assert one(spark, stamp_time("v"), ["20250101_063000", "bad"]) == [dt.datetime(2025, 1, 1, 6, 30), None]


def test_digits_beyond_the_tenth_decimal_never_round_up(spark):
    from tallyspark.functions.numbers import parse_decimal, parse_truncated_int
    df = spark.createDataFrame([("0.99999999999",), ("0.00499999999999",), ("-1.99999999999",), ("1e2",)], "x string")
    got = df.select(parse_truncated_int("x").alias("i"), parse_decimal("x", 2).alias("d")).collect()
    assert [(r.i, float(r.d)) for r in got] == [(0, 1.0), (0, 0.0), (-1, -2.0), (100, 100.0)]


def test_exponents_move_digits_before_any_are_cut(spark):
    vals = ["9.99999999999999e-1", "4.99999999999999e-3", "1.00000000000001e2", "-12.5E+1", "1e-90", "1e90", ".5e1", "12e0",
            "0." + "9" * 30 + "e0"]
    D = decimal.Decimal
    assert one(spark, parse_truncated_int("v"), vals) == [0, 0, 100, -125, 0, None, 5, 12, 0]
    assert one(spark, parse_decimal("v", 2), vals[:4]) == [D("1.00"), D("0.00"), D("100.00"), D("-125.00")]
    assert one(spark, parse_decimal("v"), vals[:4]) == [D("0.9999999999"), D("0.0049999999"), D("100.0000000000"), D("-125")]
