"""Filled features and frame indicators against pandas versions of their definitions."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tests import brute
from tidemark.plans import market


@pytest.fixture(scope="module")
def series(sf001):
    return brute.series(pd.read_parquet(os.path.join(sf001, "market_ticks.parquet")))


def ffill_default(vals, default):
    out, last = [], None
    for v in vals:
        if v is not None and not (isinstance(v, float) and (math.isnan(v) or math.isinf(v))):
            last = v
        out.append(last if last is not None else default)
    return out


def expected(g):
    c, h, lo, v = g.close.to_numpy(), g.high.to_numpy(), g.low.to_numpy(), g.volume.to_numpy()
    n = len(c)
    e = {}
    hh = pd.Series(h).rolling(14, min_periods=1).max().to_numpy()
    ll = pd.Series(lo).rolling(14, min_periods=1).min().to_numpy()
    e["momentum_wr"] = ffill_default([-100 * (hh[i] - c[i]) / (hh[i] - ll[i]) if hh[i] != ll[i] else None for i in range(n)], -50.0)
    e["momentum_roc"] = ffill_default([0.0 if i < 12 else (100 * (c[i] - c[i - 12]) / c[i - 12] if c[i - 12] != 0 else None) for i in range(n)], 0.0)
    e["others_dr"] = ffill_default([0.0 if i == 0 else (100 * (c[i] / c[i - 1] - 1) if c[i - 1] > 0 else None) for i in range(n)], 0.0)
    e["others_cr"] = ffill_default([100 * (c[i] / c[0] - 1) if c[0] > 0 else None for i in range(n)], 0.0)
    dch = pd.Series(h).rolling(20, min_periods=1).max().to_numpy()
    dcl = pd.Series(lo).rolling(20, min_periods=1).min().to_numpy()
    mc = pd.Series(c).rolling(20, min_periods=1).mean().to_numpy()
    e["volatility_dcw"] = ffill_default([100 * (dch[i] - dcl[i]) / mc[i] if mc[i] != 0 else None for i in range(n)], 0.0)
    e["volatility_dcp"] = ffill_default([(c[i] - dcl[i]) / (dch[i] - dcl[i]) if dch[i] != dcl[i] else None for i in range(n)], 0.0)
    tp = (h + lo + c) / 3
    cci = []
    for i in range(n):
        w = tp[max(0, i - 19) : i + 1]
        m = w.mean()
        d = np.abs(w - m).mean()
        cci.append((tp[i] - m) / (0.015 * d) if d != 0 else None)
    e["trend_cci"] = ffill_default(cci, 0.0)
    mfv = np.where(h == lo, 0.0, v * ((c - lo) - (h - c)) / np.where(h == lo, 1, h - lo))
    e["volume_adi"] = list(np.cumsum(mfv))
    cmf = []
    for i in range(n):
        vs = v[max(0, i - 19) : i + 1].sum()
        cmf.append(mfv[max(0, i - 19) : i + 1].sum() / vs if vs != 0 else None)
    e["volume_cmf"] = ffill_default(cmf, 0.0)
    vw = []
    for i in range(n):
        vs = v[max(0, i - 13) : i + 1].sum()
        vw.append((tp * v)[max(0, i - 13) : i + 1].sum() / vs if vs != 0 else None)
    e["volume_vwap"] = ffill_default(vw, 0.0)
    rets = [None] + [c[i] / c[i - 1] - 1 if c[i - 1] != 0 else None for i in range(1, n)]
    vol = []
    for i in range(n):
        w = rets[i - 13 : i + 1] if i >= 14 else None
        vol.append(float(np.std(w, ddof=1)) if w is not None and all(x is not None for x in w) else 0.0)
    e["volatility"] = vol
    e["target"] = [1 if i + 1 < n and c[i + 1] > c[i] else 0 for i in range(n)]
    return e


QUERIES = [
    (market.williams_r, ["momentum_wr"]),
    (market.rate_of_change, ["momentum_roc"]),
    (market.daily_returns, ["others_dr", "others_cr"]),
    (market.donchian_channel, ["volatility_dcw", "volatility_dcp"]),
    (market.commodity_channel, ["trend_cci"]),
    (market.money_flow_volume, ["volume_adi", "volume_cmf"]),
    (market.vwap, ["volume_vwap"]),
    (market.rolling_volatility, ["volatility"]),
    (market.direction_labels, ["target"]),
]


@pytest.mark.parametrize("job,cols", QUERIES)
def test_filled_feature(spark, sf001, series, job, cols):
    got = {(r.symbol, pd.Timestamp(r.timestamp)): r for r in job(spark, sf001).toPandas().itertuples(index=False)}
    assert len(got) == sum(len(g) for g in series.values())
    for sym, g in series.items():
        e = expected(g)
        for i, ts in enumerate(g.timestamp):
            row = got[(sym, pd.Timestamp(ts))]
            for col in cols:
                assert brute.close_enough(float(e[col][i]), float(getattr(row, col)), 1e-6), (sym, i, col, e[col][i], getattr(row, col))


def test_gap_fill_quotes(spark, sf01):
    s = brute.settle(pd.read_parquet(os.path.join(sf01, "market_ticks.parquet"))).sort_values("timestamp")
    want = {}
    for sym, g in s.groupby("symbol"):
        for col in ("bid_price", "ask_price"):
            g[col] = g[col].astype(float).ffill().bfill().fillna(0.0)
        for r in g.itertuples():
            want[(sym, pd.Timestamp(r.timestamp).tz_localize(None))] = (r.bid_price, r.ask_price)
    got = {(r.symbol, pd.Timestamp(r.timestamp)): (r.bid_price, r.ask_price) for r in market.gap_filled_quotes(spark, sf01).collect()}
    assert got == want
