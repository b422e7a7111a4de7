"""The half-even rounding helper equals Python's correctly rounded ``round``."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candleforge.functions.rounding import fixed, round_half_even


def spark_round(spark, values, n):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return [r[0] for r in df.select(round_half_even("x", n)).collect()]


def test_ties_and_near_ties(spark):
    values = [0.125, 0.375, 2.5, 3.5, -2.5, 2.675, 1.005, 1.015, 0.0005, 1e-9, -0.0001, 123456.789125, 1e17,
              450359962.88671875, 900719925.4740993, 1e15 + 0.5]
    for n in (0, 2, 3, 4):
        got = spark_round(spark, values, n)
        assert got == [round(v, n) + 0.0 for v in values]


def test_random_prices_match_python(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-1000, 1000), rng.randint(1, 7)) for _ in range(3000)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(1000)]
    for n in (1, 2, 4, 6, 8):
        got = spark_round(spark, values, n)
        want = [round(v, n) + 0.0 for v in values]
        assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=50),
       st.integers(min_value=0, max_value=8))
def test_property(spark, values, n):
    assert spark_round(spark, values, n) == [round(v, n) + 0.0 for v in values]


def test_fixed_text_matches_python_format(spark):
    values = [2.5, 3.5, 1204.5, 3.1749999, 0.5, 1.005, 20.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(fixed(F.col("x"), 2).alias("a")).collect()]
    assert got == [f"{v:.2f}" for v in values]
    got0 = [r[0] for r in df.select(fixed(F.col("x"), 0).alias("a")).collect()]
    assert got0 == [f"{v:.0f}" for v in values]


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(round_half_even("x", 2)).collect()[0][0] is None
    assert not math.isnan(spark_round(spark, [-0.0001], 2)[0])
