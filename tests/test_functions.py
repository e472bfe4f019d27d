"""Column expressions on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxspark.functions import columns as C


def one(spark, expr, rows, schema="v string"):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("o")).collect()]


def test_parse_count(spark):
    got = one(spark, C.parse_count("v"), [("12.7",), (" 12 ",), ("abc",), ("N/A",), ("1,2O4",), (None,), ("-3.9",), ("--",)])
    assert got == [12, 12, None, None, None, None, -3, None]


def test_parse_strict_int(spark):
    got = one(spark, C.parse_strict_int("v"), [("12.7",), (" 12 ",), ("+7",), ("x",), (None,)])
    assert got == [None, 12, 7, None, None]


@pytest.mark.parametrize("name,code", [
    ("Smith", "S530"), ("Smyth", "S530"), ("Ashcraft", "A261"), ("Tymczak", "T522"),
    ("Pfister", "P236"), ("SMITH ", "S530"), ("Hawkins", "H252"), ("Lee", "L000"),
])
def test_soundex_known_codes(spark, name, code):
    assert one(spark, C.soundex_code("v"), [(name,)]) == [code]


def test_soundex_never_matches_blank_or_non_letter(spark):
    assert one(spark, C.soundex_code("v"), [(None,), ("",), ("   ",), ("Élodie",), ("9ine",)]) == [None] * 5


def test_canonicalize_first_match_and_pass_through(spark):
    rows = [("DEXAMETHAS",), ("PREDNISON",), ("PREDNISOLO",), ("A-METHAPRED",), ("SOLU-CORTE",),
            ("ALBUTEROL ",), (None,), ("UNKNOWN",)]
    got = one(spark, C.canonicalize("v", C.FULL_NAME_RULES), rows)
    assert got == ["DEXAMETHASONE", "PREDNISONE", "PREDNISOLO", "METHYLPREDNISOLONE", "HYDROCORTISONE",
                   "ALBUTEROL ", None, "UNKNOWN"]
    short = one(spark, C.canonicalize("v", C.SHORT_NAME_RULES), rows)
    assert short[:3] == ["DEXAMETHASONE", "PREDNISONE", "PREDNISOLO"]


def test_canonicalize_is_idempotent(spark):
    rows = [(n,) for n in ("DEXAMETHA", "PREDNISONE", "SOLU-MEDRO", "X", None)]
    df = spark.createDataFrame(rows, "v string")
    once = df.select(C.canonicalize("v").alias("v"))
    twice = once.select(C.canonicalize("v").alias("v"))
    assert once.collect() == twice.collect()


def test_age_and_weight_units(spark):
    df = spark.createDataFrame([(6.0, "DEC", 100.0, "KG"), (18.0, "MON", 150.0, "LBS"), (26.0, "WK", 0.0, "KG"),
                                (730.0, "DY", None, None), (12.0, "HR", 1.0, None)],
                               "age double, age_cod string, wt double, wt_cod string")
    rows = df.select(C.zero_to_null(C.age_in_years("age", "age_cod")).alias("a"),
                     C.zero_to_null(C.weight_in_lbs("wt", "wt_cod")).alias("w")).collect()
    assert [round(r.a, 9) if r.a is not None else None for r in rows] == [60.0, 1.5, 0.5, 2.0, None]
    assert [round(r.w, 9) if r.w is not None else None for r in rows] == [220.462262, 150.0, None, None, 1.0]


def test_surrogate_id_is_stable(spark):
    df = spark.createDataFrame([("17",), ("17",), ("18",)], "v string")
    ids = [r[0] for r in df.select(C.surrogate_id("v")).collect()]
    assert ids[0] == ids[1] != ids[2] and all(i >= 0 for i in ids)


def test_unit_draw_range_and_determinism(spark):
    df = spark.range(2000).select(C.unit_draw(7, "id").alias("u"))
    vals = [r.u for r in df.collect()]
    assert all(0.0 <= v < 1.0 for v in vals)
    again = spark.range(2000).repartition(5).select("id", C.unit_draw(7, "id").alias("u")).orderBy("id")
    assert vals == [r.u for r in again.collect()]
    assert 0.4 < sum(vals) / len(vals) < 0.6


def test_count_join_pairs_equals_counting_the_join(spark):
    from rxspark.operators import relational as rel

    # Made-up rows: key 1 is hot on both sides, NULL keys and NULL group values included.
    left = spark.createDataFrame([(1, "a")] * 30 + [(1, "b"), (2, "a"), (None, "a"), (3, None), (3, None)],
                                 "k int, g string")
    right = spark.createDataFrame([(1, "x")] * 20 + [(1, "y"), (3, "x"), (None, "x"), (4, "x")], "k int, h string")
    got = sorted(rel.count_join_pairs(left, right, "k", ["g"], ["h"]).collect(), key=str)
    want = sorted(left.join(right, "k").groupBy("g", "h").agg(F.count("*").alias("n")).collect(), key=str)
    assert got == want


def test_load_typed_diverts_rejects_and_honours_limit(spark, tmp_path):
    from pyspark.sql import types as T

    from rxspark.plans.loading import load_typed

    # Made-up rows: "12x" and "1.5" are not integers, "abc" is not a double; NULLs are fine.
    src = spark.createDataFrame([("1", "2.5"), ("12x", "1"), (None, None), ("1.5", "abc"), ("-7", "3")],
                                "a string, b string")
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("x", T.DoubleType())])
    failed = load_typed(src, schema, str(tmp_path / "t1"), str(tmp_path / "e1"), max_errors=0)
    assert not failed.written and failed.rejected_count == 2
    assert not (tmp_path / "t1").exists()
    assert sorted((r.a, r.reason) for r in failed.rejected.collect()) == [
        ("1.5", "type mismatch: n,x"), ("12x", "type mismatch: n")]
    ok = load_typed(src, schema, str(tmp_path / "t2"), str(tmp_path / "e2"), max_errors=2)
    assert ok.written
    assert sorted(ok.accepted.collect(), key=str) == sorted([(1, 2.5), (None, None), (-7, 3.0)], key=str)
