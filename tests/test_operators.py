"""Generic operators against brute-force versions on small generated tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.gapfill import date_spine, fill_dates
from tessera.operators.latest import latest_per_key
from tessera.operators.windows import bucketed_rank, next_strictly_later, trailing_mean

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(st.tuples(st.sampled_from([None, 1, 2, 3]), st.integers(0, 40), st.integers(0, 20)),
                         min_size=0, max_size=40)


@SETTINGS
@given(rows=rows_strategy, width=st.sampled_from([1, 3, 7, 1 << 16]))
def test_bucketed_rank_equals_rank(spark, rows, width):
    df = spark.createDataFrame(rows, "g int, v long, x int")
    got = sorted((tuple(r) for r in bucketed_rank(df, ["g"], "v", "rk", width).collect()), key=repr)
    want = sorted((tuple(r) for r in df.withColumn("rk", F.rank().over(Window.partitionBy("g").orderBy("v"))
                                                      .cast("int")).collect()), key=repr)
    assert got == want


@SETTINGS
@given(rows=rows_strategy)
def test_next_strictly_later_equals_self_join(spark, rows):
    base = dt.date(2023, 1, 1)
    data = [(g, base + dt.timedelta(days=v), x) for g, v, x in rows]
    df = spark.createDataFrame(data, "g int, d date, x int")
    got = sorted((tuple(r) for r in next_strictly_later(df, ["g"], "d", "x", "nxt").select("g", "d", "x", "nxt")
                  .collect()), key=repr)
    # As in a self-join on the key, a NULL key has no later rows.
    want = sorted(((g, d, x, min((x2 for g2, d2, x2 in data if g is not None and g2 == g and d2 > d), default=None))
                   for g, d, x in data), key=repr)
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 9), st.integers(0, 99)), max_size=40))
def test_latest_per_key_takes_the_greatest_order(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], ["t", "v"]).collect()}
    want = {}
    for k, t, v in rows:
        if k not in want or (t, v) > want[k]:
            want[k] = (t, v)
    assert got == want


def test_date_spine_fills_gaps(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 27), 3), (dt.date(2024, 3, 2), 4)], "d date, n long")
    out = fill_dates(df, date_spine(df, "d"), "d", {"n": 0}).orderBy("d").collect()
    assert [(r.d.day, r.n) for r in out] == [(27, 3), (28, 0), (29, 0), (1, 0), (2, 4)]
    assert date_spine(df.where("n > 10"), "d").count() == 0


def test_trailing_mean_needs_full_windows(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(5)] + [(2, 0, 1.0)], "g int, o int, v double")
    out = {(r.g, r.o): r.m for r in trailing_mean(df, F.col("v"), ["g"], [F.col("o")], 3, "m").collect()}
    assert out[(1, 0)] is None and out[(1, 1)] is None and out[(1, 2)] == 1.0 and out[(1, 4)] == 3.0
    assert out[(2, 0)] is None
