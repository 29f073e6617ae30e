"""Property test: the text casts agree with a plain-Python reading of the rules on
generated text (numbers in many spellings, padding, signs, junk)."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from vesselflow.functions.parsing import text_to_double, text_to_id

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
FLOAT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:infinity)")


def py_id(text):
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    if not DECIMAL.fullmatch(t):
        return None
    whole = t.split(".", 1)[0]
    value = 0 if whole in ("", "+", "-") else int(whole)
    return value if -(2**63) <= value < 2**63 else None


def py_double(text):
    if text is None or not FLOAT.fullmatch(text):
        return None
    return float(text)


pieces = st.sampled_from(["", "+", "-", " ", "\t", "0", "7", "12", "007", ".", "5", "e", "E", "3", "NaN", "nan",
                          "Infinity", "-INFINITY", "inf", "abc", "1e400", "99999999999999999999", "x", ",", "d"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=5).map("".join), st.text(max_size=6))


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=20, max_size=40))
def test_casts_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", text_to_id("t").alias("i"), text_to_double("t").alias("d")).collect()
    for r in rows:
        assert r.i == py_id(r.t), r.t
        want = py_double(r.t)
        if want is None or r.d is None:
            assert r.d == want, r.t
        elif math.isnan(want):
            assert math.isnan(r.d), r.t
        else:
            assert r.d == want, r.t
