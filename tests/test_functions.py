"""Column functions on small made-up values, including odd ones."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from margelle.functions import (
    clean_state,
    parse_decimal,
    parse_int_list,
    parse_price,
    rep_display,
    rep_key,
    round2_exact,
    round2_scaled,
    shortest_number,
)


def _texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("t", StringType())]))


def _doubles(spark, values):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("x", DoubleType())]))


def test_parse_price(spark):
    values = ["12,5", "12.50", "1 234,50", "1.234,50", "12€", "NaN", "nan", "inf", "-", "", None, "abc", ".5", "-3", "0"]
    got = [r[0] for r in _texts(spark, values).select(parse_price("t")).collect()]
    assert got == [12.5, 12.5, None, None, None, None, None, None, None, None, None, None, 0.5, -3.0, 0.0]


def test_parse_decimal_rejects_commas_and_words(spark):
    values = ["12,5", "12.5", "12d", "inf", "NaN", "1e3", " 12", None]
    got = [r[0] for r in _texts(spark, values).select(parse_decimal("t")).collect()]
    assert got == [None, 12.5, None, None, None, None, None, None]


def test_parse_int_list(spark):
    values = ["1|2|3", "12.5|3", "1e3", "x", "", "4|", "-2|+3", None]
    got = [r[0] for r in _texts(spark, values).select(parse_int_list("t")).collect()]
    assert got == [[1, 2, 3], None, None, None, None, None, [-2, 3], None]


def test_rep_key_and_display(spark):
    values = ["Arthur PITAULT", "pitault  arthur", "PITAULT\tArthur", " Jean-Pierre DURAND ", None, "   ", "", "élise Émile"]
    rows = _texts(spark, values).select(rep_key("t").alias("k")).select("k", rep_display("k").alias("d")).collect()
    keys = [r["k"] for r in rows]
    assert keys[:3] == ["arthur pitault"] * 3
    assert keys[3] == "durand jean-pierre"
    assert keys[4:7] == ["(sans commercial)"] * 3
    assert keys[7] == "élise émile"
    assert rows[3]["d"] == "Durand Jean-pierre"
    assert rows[4]["d"] == "(Sans commercial)"
    assert rows[7]["d"] == "Élise Émile"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZéÉ-", min_size=1, max_size=6), min_size=1, max_size=4), st.randoms())
def test_rep_key_ignores_word_order_and_case(spark, words, rnd):
    shuffled = words[:]
    rnd.shuffle(shuffled)
    a = " ".join(words)
    b = "\t".join(w.upper() for w in shuffled)
    rows = spark.createDataFrame([(a,), (b,)], "t string").select(rep_key("t")).collect()
    assert rows[0][0] == rows[1][0]


def test_clean_state(spark):
    values = [" valide ", "\tvalide ", None, "   ", "Valide"]
    got = [r[0] for r in _texts(spark, values).select(clean_state("t")).collect()]
    assert got == ["valide", "valide", "(Inconnu)", "", "Valide"]


def test_two_roundings(spark):
    values = [2.675, 9.025, 1.005, 0.125, -2.675, 902.5 / 100]
    rows = _doubles(spark, values).select(round2_exact(F.col("x")), round2_scaled(F.col("x"))).collect()
    exact = [r[0] for r in rows]
    scaled = [r[1] for r in rows]
    # Half to even on the exact binary value, like Python's round().
    assert exact == [round(v, 2) for v in values]
    assert scaled[-1] == 9.02 and scaled[0] == 2.68


@settings(max_examples=40, deadline=None)
@given(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
def test_round2_exact_matches_python(spark, x):
    got = spark.createDataFrame([(x,)], "x double").select(round2_exact(F.col("x"))).collect()[0][0]
    assert got == round(x, 2)


def test_shortest_number(spark):
    got = [r[0] for r in _doubles(spark, [10.0, 7.5, -2.0, 100.0, 0.1]).select(shortest_number("x")).collect()]
    assert got == ["10", "7.5", "-2", "100", "0.1"]


def test_round2_exact_near_ties(spark):
    import math

    values = []
    for k in range(1, 400):
        for base in (k / 1000, (2 * k + 1) / 200, k / 1000 + 1e6):
            values += [math.nextafter(base, 0), base, math.nextafter(base, 1e300)]
    values += [1e12 + 0.005, 123456789012.345, 4.5e15 + 0.5, -2.675]
    got = [r[0] for r in _doubles(spark, values).select(round2_exact(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in values]
