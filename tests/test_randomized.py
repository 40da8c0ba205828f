"""Randomized checks of expressions and merges against plain Python versions."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from donorlens.functions.hashing import hash_bucket, java_string_hash, keyed_sample_hash
from donorlens.functions.text import parse_money
from donorlens.operators.aggregates import merge_averages
from test_properties import java_hash

NUMBER_TEXT = st.one_of(
    st.decimals(min_value=-10**9, max_value=10**9, places=4, allow_nan=False).map(str),
    st.from_regex(r"\A *[+-]?[0-9]{0,6}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})? *\Z"),
    st.sampled_from(["", " ", "$5", "NaN", "Infinity", "1,5", "--1", "1e", ".", "+", "0x1F",
                     "\t5", "5\t", "1.2.3", "1e5.5", "5\n", "\n5", "5\r", "0E40", "-0.0e99",
                     "12E14", "12E15", "1234E-40"]),
)


def expected_money(text: str):
    trimmed = text.strip(" ")
    import re

    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trimmed):
        return None
    try:
        value = Decimal(trimmed).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 16 else None


@settings(max_examples=60, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=30))
def test_parse_money_matches_decimal(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["m"] for r in df.select(parse_money("t").alias("m")).collect()]
    assert got == [expected_money(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=30))
def test_hashes_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(
        java_string_hash("s").alias("h"),
        hash_bucket("s", 3).alias("b"),
        keyed_sample_hash("s", "seed").alias("k"),
    ).collect()
    import hashlib

    for text, row in zip(texts, rows):
        assert row["h"] == java_hash(text)
        assert row["b"] == (java_hash(text) & 0x7FFFFFFF) % 3
        digest = hashlib.md5(f"seed:{text}".encode("utf-8")).hexdigest()
        assert row["k"] == int(digest[:8], 16)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["CA", "ca", "NY", ""]),
                          st.floats(min_value=-1e4, max_value=1e4, allow_nan=False),
                          st.integers(min_value=1, max_value=500)), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=5))
def test_merging_any_split_gives_the_same_mean(spark, partials, parts):
    df = spark.createDataFrame(partials, "state string, average double, count int")
    whole = {r["state"]: (r["average"], r["count"])
             for r in merge_averages(df, ["state"]).collect()}
    rng = random.Random(parts)
    labelled = spark.createDataFrame(
        [(rng.randrange(parts), *p) for p in partials],
        "part int, state string, average double, count int")
    first = merge_averages(labelled, ["part", "state"]).drop("part")
    merged = {r["state"]: (r["average"], r["count"])
              for r in merge_averages(first, ["state"]).collect()}
    assert set(merged) == set(whole)
    for state, (average, count) in whole.items():
        assert merged[state][1] == count
        assert math.isclose(merged[state][0], average, rel_tol=1e-9, abs_tol=1e-6)


def test_parse_money_fixed_forms(spark):
    texts = ["0E40", "-0.0e99", ".0E50", "12E14", "12E15", "1234E-40", "2e2", " 0 ", "1.005",
             "-0.005", "9999999999999999.99", "9999999999999999.995", "NaN", "", "$5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["m"] for r in df.select(parse_money("t").alias("m")).collect()]
    assert got == [expected_money(t) for t in texts]
