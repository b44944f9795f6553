"""Column routines on hand-written inputs, including odd ones."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from marquee.functions import text as X
from marquee.functions.random import stable_uniform
from marquee.plans.sql import YEAR_SQL, normalize_key_sql


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_key_examples(spark):
    got = one_col(spark, ["Amélie", "Straße", "東京", None, "ÆØÅ łódź", "Þór Œuvre"], X.normalize_key)
    assert got == ["amelie", "strasse", "東京", None, "aeoa lodz", "thor oeuvre"]


def test_normalize_key_matches_python_statement_and_is_idempotent(spark):
    samples = ["Crème Brûlée", "İstanbul", "ÀÉÎÕÜ ñ ç", "Ǆemal", "ǅ", "Привет", "a—b", "ﬁn", "ẞig"]
    once = one_col(spark, samples, X.normalize_key)
    assert once == [X.normalize_key_py(s) for s in samples]
    assert one_col(spark, once, X.normalize_key) == once
    # Case law: texts that differ only in letter case give one key. Python's
    # lower() turns "İ" into "i" plus a combining dot, which is more than a
    # case change, so such texts are left out here.
    cased = [s for s in samples if len(s.lower()) == len(s) == len(s.upper())]
    assert one_col(spark, [s.upper() for s in cased], X.normalize_key) == \
        one_col(spark, [s.lower() for s in cased], X.normalize_key)


def test_normalize_key_sql_statement_agrees():
    samples = ["Amélie", "Straße", "東京", "Crème Brûlée", "ÆØÅ łódź"]
    con = duckdb.connect()
    for s in samples:
        got = con.execute(f"SELECT {normalize_key_sql('?')}", [s]).fetchone()[0]
        assert got == X.normalize_key_py(s)


def test_strip_accents_examples(spark):
    got = one_col(spark, ["Amélie", "Straße", "ﬁn", "Łódź", None], X.strip_accents)
    assert got == ["Amelie", "Straße", "fin", "Łodz", None]


def test_strip_punctuation_keeps_non_ascii(spark):
    got = one_col(spark, ["Hello, World!", "¿Qué? — «sí»", "!!!", "a_b-c"], X.strip_punctuation)
    assert got == ["Hello World", "¿Qué — «sí»", "", "abc"]


def test_first_int(spark):
    got = one_col(spark, ["142 min", "1,440 min", "unknown", "(I) 2004", "", "99999999999 min", None],
                  X.first_int)
    assert got == [142, 1, None, 2004, None, None, None]


def test_count_items(spark):
    got = one_col(spark, ["a,b,c", "", None, "a,,b", "a, b, c"], X.count_items)
    assert got == [3, 1, None, 3, 3]


def test_repaired_year(spark):
    token = "\\N"
    rows = [("1999", token), (token, "2004"), (None, "2004"), (token, token), (" 0042 ", None),
            ("19999", "2000"), ("", "abc")]
    df = spark.createDataFrame(rows, "startYear string, endYear string")
    got = [r[0] for r in df.select(X.repaired_year()).collect()]
    assert got == [1999, 2004, 2004, None, 42, 2000, None]
    con = duckdb.connect()
    for (s, e), want in zip(rows, got):
        q = YEAR_SQL.replace("startYear", "s").replace("endYear", "e")
        assert con.execute(f"SELECT {q} FROM (SELECT ?::VARCHAR AS s, ?::VARCHAR AS e)", [s, e]).fetchone()[0] == want


def test_stable_uniform_known_value_and_partitioning(spark):
    df = spark.createDataFrame([(7,)], "k int")
    assert df.select(stable_uniform(42, "k")).first()[0] == pytest.approx(0.32816208130680025)
    many = spark.range(200).withColumn("u", stable_uniform(42, "id"))
    a = dict(many.collect())
    b = dict(many.repartition(7).collect())
    assert a == b
    assert all(0.0 <= v < 1.0 for v in a.values())


def test_certificate_flags_by_equality(spark):
    from marquee.functions.flags import certificate_flags

    df = spark.createDataFrame([("Approved",), (None,), (" R",), ("pg-13",), ("R",)], "c string")
    got = [tuple(r) for r in df.select(*certificate_flags("c")).collect()]
    # Columns: not_rated, r, pg_13, passed, approved.
    assert got == [(0, 0, 0, 0, 1), (1, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 1, 0, 0), (0, 1, 0, 0, 0)]
