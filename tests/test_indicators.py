import os

import pandas as pd
import pytest

from tests import brute
from tidemark.plans import market


def _by_key(df):
    pdf = df.toPandas()
    return {(r.symbol, pd.Timestamp(r.timestamp)): r for r in pdf.itertuples(index=False)}


@pytest.fixture(scope="module")
def expected(sf001):
    t = pd.read_parquet(os.path.join(sf001, "market_ticks.parquet"))
    return brute.series(t)


def _check(got, expected, name, fn):
    n = 0
    for sym, g in expected.items():
        want = fn(g)
        for ts, w in zip(g["timestamp"], want):
            row = got[(sym, pd.Timestamp(ts))]
            assert brute.close_enough(w, getattr(row, name)), (sym, ts, name, w, getattr(row, name))
            n += 1
    assert n == len(got)


@pytest.mark.parametrize("chunk_rows", [1_000_000, 300])
def test_rsi_macd_atr_adx(spark, sf001, expected, chunk_rows):
    got = _by_key(market.rsi_by_symbol(spark, sf001, chunk_rows=chunk_rows))
    _check(got, expected, "rsi", lambda g: brute.rsi(list(g.close)))
    got = _by_key(market.macd_by_symbol(spark, sf001, chunk_rows=chunk_rows))
    _check(got, expected, "macd", lambda g: brute.macd(list(g.close))[0])
    _check(got, expected, "macd_signal", lambda g: brute.macd(list(g.close))[1])
    got = _by_key(market.atr_by_symbol(spark, sf001, chunk_rows=chunk_rows))
    _check(got, expected, "atr", lambda g: brute.atr(list(g.high), list(g.low), list(g.close)))
    got = _by_key(market.adx_by_symbol(spark, sf001, chunk_rows=chunk_rows))
    _check(got, expected, "adx", lambda g: brute.adx(list(g.high), list(g.low), list(g.close)))


@pytest.mark.parametrize("chunk_rows", [1_000_000, 300])
def test_window_indicators(spark, sf001, expected, chunk_rows):
    got = _by_key(market.moving_averages_by_symbol(spark, sf001, chunk_rows=chunk_rows))

    def sma(g):
        c = list(g.close)
        return [sum(c[i - 19 : i + 1]) / 20 if i >= 19 else None for i in range(len(c))]

    _check(got, expected, "sma", sma)
    _check(got, expected, "ema", lambda g: [v if i >= 19 else None for i, v in enumerate(brute.ema_list(list(g.close), 20))])
    got = _by_key(market.obv_by_symbol(spark, sf001, chunk_rows=chunk_rows))

    def obv(g):
        c, v, out, tot = list(g.close), list(g.volume), [], 0.0
        for i in range(len(c)):
            tot += -v[i] if i > 0 and c[i] < c[i - 1] else v[i]
            out.append(tot)
        return out

    _check(got, expected, "obv", obv)
    got = _by_key(market.alligator_by_symbol(spark, sf001, chunk_rows=chunk_rows))

    def jaw(g):
        c = list(g.close)
        return [sum(c[i - 20 : i - 7]) / 13 if i >= 20 else None for i in range(len(c))]

    _check(got, expected, "alligator_jaw", jaw)


def test_frame_indicators(spark, sf001, expected):
    import numpy as np

    def stoch(g):
        c, h, lo = list(g.close), list(g.high), list(g.low)
        out = []
        for i in range(len(c)):
            if i < 13:
                out.append(None)
                continue
            hh, ll = max(h[i - 13 : i + 1]), min(lo[i - 13 : i + 1])
            out.append(None if hh == ll else 100 * (c[i] - ll) / (hh - ll))
        return out

    def signal(g):
        s = stoch(g)
        return [sum(s[i - 2 : i + 1]) / 3 if i >= 2 and all(x is not None for x in s[i - 2 : i + 1]) else None for i in range(len(s))]

    got = _by_key(market.stochastic_by_symbol(spark, sf001))
    _check(got, expected, "stoch", stoch)
    _check(got, expected, "stoch_signal", signal)
    got = _by_key(market.bollinger_by_symbol(spark, sf001))
    _check(got, expected, "bb_hband", lambda g: [float(np.mean(g.close[i - 19 : i + 1]) + 2 * np.std(g.close[i - 19 : i + 1])) if i >= 19 else None for i in range(len(g))])
    got = _by_key(market.pivots_by_symbol(spark, sf001))

    def piv(g, k):
        out = [None]
        for i in range(1, len(g)):
            h, lo, c = g.high[i - 1], g.low[i - 1], g.close[i - 1]
            p = (h + lo + c) / 3
            out.append({"pivot": p, "r1": 2 * p - lo, "s1": 2 * p - h, "r2": p + (h - lo), "s2": p - (h - lo)}[k])
        return out

    for k in ("pivot", "r1", "s1", "r2", "s2"):
        _check(got, expected, k, lambda g, k=k: piv(g, k))
    _check(got, expected, "r3", lambda g: [None] * len(g))
    got = _by_key(market.fibonacci_by_symbol(spark, sf001))
    _check(got, expected, "fib_382", lambda g: [max(g.high) - 0.382 * (max(g.high) - min(g.low))] * len(g))
    got = _by_key(market.alligator_by_symbol(spark, sf001))

    def c_(g):
        return list(g.close)

    _check(got, expected, "alligator_teeth", lambda g: [sum(c_(g)[i - 12 : i - 4]) / 8 if i >= 12 else None for i in range(len(g))])
    _check(got, expected, "alligator_lips", lambda g: [sum(c_(g)[i - 7 : i - 2]) / 5 if i >= 7 else None for i in range(len(g))])
    got = _by_key(market.stop_levels(spark, sf001))
    _check(got, expected, "stop", lambda g: [None if a is None else c - 2 * a for c, a in zip(g.close, brute.atr(list(g.high), list(g.low), list(g.close)))])
