"""The backtest equals a replay of one signal and one price at a time."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from tidemark.operators import positions as P
from tidemark.plans import market, trading

START = dt.datetime(2025, 3, 3)
SIGNALS = "seq long, model_version string, symbol string, timestamp timestamp, signal string, probability double"
PRICES = "symbol string, timestamp timestamp, rn long, close double, stop double"


def plain_ledger(signals, prices, capital=100_000.0):
    """``signals`` and ``prices`` as lists of rows with the columns of their schemas."""
    latest = {}
    for s in sorted(signals, key=lambda s: s["seq"]):
        latest[s["model_version"], s["symbol"], s["timestamp"]] = s
    rows = []
    for model, symbol in sorted({k[:2] for k in latest}):
        events = [(p["timestamp"], 0, p) for p in prices if p["symbol"] == symbol]
        events += [(t, 1, s) for (m, x, t), s in latest.items() if (m, x) == (model, symbol) and s["signal"] in ("long", "short", "close")]
        held = price = None
        for at, kind, e in sorted(events, key=lambda e: e[:2]):
            if kind == 0:
                price = e
                if held and held["stop"] is not None and e["close"] <= held["stop"]:
                    rows.append((*held["row"], at, e["close"], "stop"))
                    held = None
                continue
            if held and e["signal"] != held["side"]:
                rows.append((*held["row"], at, price["close"], "signal"))
                held = None
            if held is None and e["signal"] != "close" and price and price["close"] > 0:
                p = e["probability"]
                size = None if p is None or math.isnan(p) else capital * 0.02 * (0.5 if p < 0.6 else 1.0 if p < 0.8 else 1.5)
                stop = price["stop"] if e["signal"] == "long" else None
                held = {"side": e["signal"], "stop": stop, "row": (model, symbol, at, e["signal"], price["close"], size, stop)}
        if held:
            rows.append((*held["row"], None, None, "open"))
    out = []
    for r in rows:
        gain = None if r[8] is None or r[5] is None else r[5] * (r[8] / r[4] - 1)
        out.append((*r, gain if gain is None or r[3] == "long" else -gain))
    return out


def assert_same(found, want):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in found}
    want = {r[:3]: r[3:] for r in want}
    assert found.keys() == want.keys()
    close = lambda a, b: a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))
    wrong = [(k, found[k], want[k]) for k in want if not all(map(close, found[k], want[k]))]
    assert not wrong, wrong[:3]


def made_up(seed):
    rng = random.Random(seed)
    prices, signals = [], []
    for symbol in ("A", "B", "C"):
        close = 100.0
        for i in range({"A": 220, "B": 40, "C": 1}[symbol]):
            close = 0.0 if symbol == "B" and i == 20 else max(1.0, (close or 50.0) + rng.choice([-2, -1, 0, 1, 2]))
            stop = None if i < 5 else close - rng.choice([0.5, 3, 12, 60])
            prices.append((symbol, START + dt.timedelta(minutes=3 * i + 1), i + 1, close, stop))
    for i in range(400):
        at = START + dt.timedelta(minutes=rng.randrange(0, 700))
        kind = rng.choice(["long"] * 5 + ["short", "close", "hold", "Long", "", None])
        signals.append((i, rng.choice(["m1", "m2"]), rng.choice(["A", "A", "B", "C", "D"]), at, kind, rng.choice([0.5, 0.7, 0.9, None, float("nan")])))
    return signals, prices


@pytest.mark.parametrize("chunk", [1_000_000, 17, 4])
def test_ledger_equals_a_plain_replay(spark, chunk):
    signals, prices = made_up(chunk)
    found = P.position_ledger(spark.createDataFrame(signals, SIGNALS), spark.createDataFrame(prices, PRICES), chunk_rows=chunk).collect()
    names = lambda schema: [c.split()[0] for c in schema.split(", ")]
    dicts = lambda rows, schema: [dict(zip(names(schema), r, strict=True)) for r in rows]
    want = plain_ledger(dicts(signals, SIGNALS), dicts(prices, PRICES))
    assert {r[9] for r in want} == {"stop", "signal", "open"}
    assert_same(found, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_of_stored_signals(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    signals = [r.asDict() for r in spark.read.parquet(os.path.join(base, "prediction_signals.parquet")).collect()]
    prices = [{**r.asDict(), "stop": r["stop"] if r["atr"] else None} for r in market.stop_levels(spark, base).collect()]
    assert_same(trading.position_ledger(spark, base).collect(), plain_ledger(signals, prices))


def test_first_price_at_or_below_a_level():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 7, 64, 129):
        values = rng.integers(0, 50, n).astype(float)
        start, level = rng.integers(0, n + 2, 200), rng.integers(-1, 50, 200).astype(float)
        plain = [next((i for i in range(s, n) if values[i] <= at), -1) for s, at in zip(start, level, strict=True)]
        assert P.first_at_most(values, start, level).tolist() == plain
