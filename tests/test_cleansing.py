"""Hand-worked edge cases of the cleansing rules, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.functions import cleanse as C
from tallyhouse.functions.keys import match_key


def _one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_amount_and_price_repair(spark):
    # (sales, quantity, price) -> (sales out, price out)
    cases = [
        ((100, 2, 50), (100, 50)),
        ((None, 2, 50), (100, 50)),
        ((-100, 2, 50), (100, 50)),
        ((90, 2, 50), (100, 50)),
        ((100, 2, -50), (100, 50)),
        ((101, 2, None), (101, 50)),
        ((90, 2, -50), (100, 45)),
        ((100, 2, 0), (0, 50)),
        ((None, 2, -50), (100, None)),
        ((100, 0, None), (100, None)),
        ((-7, 2, None), (None, -3)),
        ((100, None, 5), (100, 5)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "s int, q int, p int")
    out = df.select(
        C.repaired_sales("s", "q", "p").alias("s2"), C.repaired_price("s", "q", "p").alias("p2")
    ).collect()
    assert [tuple(r) for r in out] == [c[1] for c in cases]


def test_decoders(spark):
    assert _one_col(spark, [" f ", "Male", None, "m"], "string", C.decode_crm_gender) == ["Female", "n/a", "n/a", "Male"]
    assert _one_col(spark, [" f ", "Male", "", None, "female "], "string", C.normalize_erp_gender) == [
        "Female", "Male", "n/a", "n/a", "Female"]
    assert _one_col(spark, ["de", "USA ", " ", " Peru", None, "us"], "string", C.normalize_country) == [
        "Germany", "United States", "n/a", "Peru", "n/a", "United States"]
    assert _one_col(spark, ["s", " M", "x", None], "string", C.decode_marital_status) == [
        "Single", "Married", "n/a", "n/a"]
    assert _one_col(spark, ["r ", "t", "S", "m", "q"], "string", C.decode_product_line) == [
        "Road", "Touring", "Sport", "Mountain", "n/a"]


def test_trim_keeps_tabs(spark):
    assert _one_col(spark, ["  Ann\t", " Bo "], "string", C.trim_spaces) == ["Ann\t", "Bo"]


def test_product_key_split(spark):
    assert _one_col(spark, ["AB-CD-EF-12", "AB"], "string", C.category_id_of) == ["AB_CD", "AB"]
    assert _one_col(spark, ["AB-CD-EF-12", "AB"], "string", C.product_number_of) == ["EF-12", ""]


def test_int_dates(spark):
    got = _one_col(spark, [20240229, 0, 2024011, 20230229, 20600101, None, -1234567], "int", C.parse_int_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, dt.date(2060, 1, 1), None, None]


def test_prefix_and_separator(spark):
    assert _one_col(spark, ["NASNAS1", "XNAS1", None, "nasCU1"], "string", C.strip_prefix) == [
        "NAS1", "XNAS1", None, "CU1"]
    assert _one_col(spark, ["CU-1-2", "CU3"], "string", C.strip_separator) == ["CU12", "CU3"]


def test_future_birth_dates(spark):
    as_of = C.as_of_literal("2026-01-01 00:00:00")
    got = _one_col(spark, [dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(1900, 1, 1)], "date",
                   lambda c: C.null_after(c, as_of))
    assert got == [dt.date(2026, 1, 1), None, dt.date(1900, 1, 1)]


def test_gender_resolution(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")], "m string, f string")
    assert [r[0] for r in df.select(C.resolve_gender("m", "f")).collect()] == ["Male", "Female", "n/a", "Male"]


def test_match_key_ignores_case_and_trailing_spaces(spark):
    assert _one_col(spark, ["ab-1  ", " Ab-1", "AB-1"], "string", match_key) == ["AB-1", " AB-1", "AB-1"]


def test_generic_checks(spark):
    from tallyhouse.operators import quality as Q

    df = spark.createDataFrame([(" a", 1, 2), ("b ", 3, 2), ("c", None, 5), (None, 9, None)], "t string, x int, y int")
    assert [r.t for r in Q.check_whitespace(df, ["t"]).collect()] == [" a", "b "]
    assert [r.t for r in Q.check_whitespace(df, ["t"], leading_only=True).collect()] == [" a"]
    assert sorted(r.x for r in Q.check_event_order(df, "x", ["y"]).collect()) == [3]
    dom = {r.t: r.row_count for r in Q.profile_domain(df, "t").collect()}
    assert dom == {" a": 1, "b ": 1, "c": 1, None: 1}
    ints = spark.createDataFrame([(0,), (4711,), (20240231,), (None,), (20991231,), (-1,)], "d int")
    bad = {r.bad_value: r.row_count for r in Q.check_int_dates(ints, cols=["d"]).collect()}
    assert bad == {0: 1, 4711: 1, 20991231: 1, -1: 1}
