"""Column functions against plain Python references on generated values."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeworks.functions.numeric import ratio_half_up
from lakeworks.functions.text import capitalize_first, clean_name, snake_case, url_id

PAIRS = st.lists(
    st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=60
)


@settings(max_examples=5, deadline=None)
@given(PAIRS, st.integers(0, 3))
def test_ratio_half_up_matches_decimal_rounding(spark, pairs, places):
    # Ties on purpose: x.5 at the last kept place must round away from zero.
    pairs = pairs + [(5, 2), (-5, 2), (1005, 1000), (-1005, 1000), (0, 7)]
    df = spark.createDataFrame(pairs, "p long, q long")
    got = [r.v for r in df.select(ratio_half_up("p", "q", places).alias("v")).collect()]
    quantum = Decimal(1).scaleb(-places)
    want = [float((Decimal(p) / Decimal(q)).quantize(quantum, rounding=ROUND_HALF_UP)) for p, q in pairs]
    assert got == want


def test_ratio_half_up_null_on_zero_divisor_and_decimal_type(spark):
    df = spark.createDataFrame([(1, 0), (2, 3)], "p long, q long")
    rows = df.select(ratio_half_up("p", "q", 2, as_decimal=(5, 2)).alias("v")).collect()
    assert rows[0].v is None and str(rows[1].v) == "0.67"


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("  Bulba-SAUR ", "https://x.org/api/v2/creature/12/"), ("électrique", "https://x.org/api/v2/creature/"),
         ("fire", "https://x.org/api/v2/creature/99999999999/"), (None, None)],
        "name string, url string",
    )
    rows = df.select(
        clean_name("name").alias("c"), url_id("url", "creature").alias("i"), capitalize_first("name").alias("d")
    ).collect()
    assert [(r.c, r.i) for r in rows] == [("bulba-saur", 12), ("électrique", None), ("fire", None), (None, None)]
    assert rows[1].d == "Électrique" and rows[0].d == "  Bulba-SAUR "
    assert [snake_case(n) for n in ["dateString", "utcOffset", "sysTime", "_id", "already_snake"]] == [
        "date_string", "utc_offset", "sys_time", "_id", "already_snake"]
