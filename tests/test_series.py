"""Chunked series helpers agree with a whole-series computation for any chunk size."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import series as S


@pytest.fixture(scope="module")
def frame(spark):
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for sym, n in (("A", 50), ("B", 7), ("C", 1)):
        for i in range(n):
            v = None if (i % 5 in (0, 1) or sym == "C") else float(i)
            rows.append((sym, base + dt.timedelta(minutes=37 * i), v, float(i % 3)))
    return spark.createDataFrame(rows, "symbol string, timestamp timestamp, v double, w double")


@pytest.mark.parametrize("chunk", [1000, 3, 1])
def test_fill_and_running_sum(spark, frame, chunk):
    d = S.with_halo(S.number_rows(frame), chunk, halo=2, lookahead=1)
    d = S.fill_forward(d, "v", "f", backward=True, default=F.lit(-1.0))
    d = S.running_sum(d, "w", "cs")
    got = {(r.symbol, r.rn): (r.f, r.cs) for r in S.core_rows(d).collect()}
    for sym in ("A", "B", "C"):
        rows = sorted((r for r in frame.collect() if r.symbol == sym), key=lambda r: r.timestamp)
        vals = [r.v for r in rows]
        tot = 0.0
        for i, r in enumerate(rows):
            tot += r.w
            prev = [x for x in vals[: i + 1] if x is not None]
            nxt = [x for x in vals[i:] if x is not None]
            want = prev[-1] if prev else (nxt[0] if nxt else -1.0)
            assert got[(sym, i + 1)] == (want, tot)


@pytest.mark.parametrize("chunk", [1000, 2])
def test_batched_fill_matches_single(spark, frame, chunk):
    d = S.with_halo(S.number_rows(frame), chunk, halo=0, lookahead=0)
    one = S.fill_forward(d, "v", "f", backward=True, default=F.lit(0.0))
    many = S.fill_forward_many(d.withColumn("v2", F.col("v")), {"f": ("v", 0.0), "g": ("v2", 0.0)}, backward=True)
    a = {(r.symbol, r.rn): r.f for r in S.core_rows(one).collect()}
    b = {(r.symbol, r.rn): (r.f, r.g) for r in S.core_rows(many).collect()}
    assert all(b[k] == (v, v) for k, v in a.items()) and len(a) == len(b)


def test_a_long_series_is_cut_into_parts_of_bounded_size(spark):
    rows = spark.range(400_000).select(F.lit("A").alias("symbol"), (F.col("id") + 1).alias(S.RN), F.lit(400_000).alias(S.N))
    sizes = [r["count"] for r in S.with_halo(rows).groupBy("symbol", S.PART).count().collect()]
    assert len(sizes) == 4 and max(sizes) <= 150_000
