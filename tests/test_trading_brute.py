"""Trading evaluations against pandas versions built on merge_asof."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tidemark.plans import trading


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _prices(base):
    t = pd.read_parquet(os.path.join(base, "market_ticks.parquet")).drop_duplicates("seq").sort_values("seq")
    t["timestamp"] = t.timestamp.astype("datetime64[ns, UTC]")
    last = t.groupby(["symbol", "timestamp"]).tail(1)[["symbol", "timestamp", "price"]]
    last = last[last.price.notna()].copy()
    last["price"] = last.price.astype(float)
    return last.sort_values("timestamp")


def _evaluated(base, require_prediction):
    s = pd.read_parquet(os.path.join(base, "prediction_signals.parquet"))
    if require_prediction:
        s = s[s.prediction.notna()]
    s["timestamp"] = s.timestamp.astype("datetime64[ns, UTC]")
    s = s.sort_values("seq").groupby(["model_version", "symbol", "timestamp"]).tail(1).copy()
    p = _prices(base)
    s = s.sort_values("timestamp")
    a = pd.merge_asof(s, p.rename(columns={"price": "c0"}), on="timestamp", by="symbol", direction="backward")
    a["_t1"] = a.timestamp + pd.Timedelta(minutes=5)
    a = pd.merge_asof(a.sort_values("_t1"), p.rename(columns={"price": "c1", "timestamp": "_t1"}), on="_t1", by="symbol", direction="backward")
    return a


def test_equity_curve_and_kpis(spark, base):
    a = _evaluated(base, False)
    a = a[a.c0.notna() & a.c1.notna() & (a.c0 != 0)].copy()
    a["r"] = a.c1 / a.c0 - 1
    a["g"] = np.where(a.prediction == 1, 1 + a.r, 1.0)
    a = a.sort_values(["model_version", "symbol", "timestamp"])
    a["equity"] = a.groupby(["model_version", "symbol"]).g.cumprod()
    got = {(r.model_version, r.symbol, pd.Timestamp(r.timestamp)): (r.r, r.equity) for r in trading.equity_curve(spark, base).collect()}
    want = {(r.model_version, r.symbol, pd.Timestamp(r.timestamp).tz_localize(None)): (r.r, r.equity) for r in a.itertuples()}
    assert got.keys() == want.keys()
    for k, (r, e) in want.items():
        assert math.isclose(got[k][0], r, rel_tol=1e-9, abs_tol=1e-12) and math.isclose(got[k][1], e, rel_tol=1e-9)
    a["peak"] = np.maximum(1.0, a.groupby(["model_version", "symbol"]).equity.cummax())
    kp = {r.model_version: r for r in trading.trading_kpis(spark, base).collect()}
    for mv, g in a.groupby("model_version"):
        final = g.groupby("symbol").equity.last()
        assert math.isclose(kp[mv].pnl, 100_000 * (final - 1).sum(), rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(kp[mv].max_drawdown, (1 - g.equity / g.peak).max(), rel_tol=1e-9, abs_tol=1e-12)
    s = pd.read_parquet(os.path.join(base, "prediction_signals.parquet"))
    ok = s[s.confidence.notna() & (s.confidence > 0.75) & s.prediction.isin([0, 1])]
    for mv, n in ok.groupby("model_version").size().items():
        assert kp[mv].orders == n


def test_class_report_and_auc(spark, base):
    a = _evaluated(base, True)
    a = a[a.c0.notna() & a.c1.notna()].copy()
    a["actual"] = (a.c1 > a.c0).astype(int)
    rep = {(r.model_version, r["class"]): r for r in trading.classification_report(spark, base).collect()}
    for mv, g in a.groupby("model_version"):
        acc = (g.prediction == g.actual).mean()
        for k in (0, 1):
            tp = ((g.actual == k) & (g.prediction == k)).sum()
            pp, sup = (g.prediction == k).sum(), (g.actual == k).sum()
            prec = tp / pp if pp else 0.0
            rec = tp / sup if sup else 0.0
            row = rep[(mv, str(k))]
            assert math.isclose(row.precision, prec) and math.isclose(row.recall, rec) and row.support == sup
            assert math.isclose(row.accuracy, acc)
    b = _evaluated(base, False)
    b = b[b.c0.notna() & b.c1.notna()].copy()
    b["actual"] = (b.c1 > b.c0).astype(int)
    auc = {r.model_version: r for r in trading.roc_auc(spark, base).collect()}
    for mv, g in b.groupby("model_version"):
        pos, neg = g[g.actual == 1].probability.to_numpy(), g[g.actual == 0].probability.to_numpy()
        assert auc[mv].positives == len(pos) and auc[mv].negatives == len(neg)
        if len(pos) and len(neg):
            want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
            assert math.isclose(auc[mv].auc, want, rel_tol=1e-12)
        else:
            assert auc[mv].auc is None
