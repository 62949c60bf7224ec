"""Row-at-a-time versions of the indicator definitions, used only as test oracles."""

import math

import pandas as pd


def settle(ticks: pd.DataFrame) -> pd.DataFrame:
    t = ticks.drop_duplicates("seq").sort_values("seq")
    g = t.groupby(["symbol", "timestamp"], sort=False)
    first = g.first()  # first non-null is wrong for NULL values, so use nth
    first = g.nth(0).set_index(["symbol", "timestamp"])
    last = g.nth(-1).set_index(["symbol", "timestamp"])
    out = first.copy()
    out["price"] = last["price"]
    out["volume"] = last["volume"]
    return out.reset_index()


def series(ticks: pd.DataFrame) -> dict:
    s = settle(ticks)
    s = s.dropna(subset=["price", "open_price", "high", "low", "volume"])
    out = {}
    for sym, g in s.sort_values("timestamp").groupby("symbol"):
        out[sym] = pd.DataFrame(
            {
                "timestamp": g["timestamp"].values,
                "close": g["price"].astype(float).values,
                "high": g["high"].astype(float).values,
                "low": g["low"].astype(float).values,
                "volume": g["volume"].astype(float).values,
            }
        )
    return out


def rsi(c):
    n = len(c)
    res = [None] * n
    g = lo = None
    for i in range(n):
        d = 0.0 if i == 0 else c[i] - c[i - 1]
        gi, li = max(d, 0.0), max(-d, 0.0)
        if i == 0:
            g, lo = gi, li
        else:
            g = g + (gi - g) / 14
            lo = lo + (li - lo) / 14
        if i >= 13:
            res[i] = 100.0 if lo == 0 else 100 - 100 / (1 + g / lo)
    return res


def ema_list(x, span, start=0):
    a = 2 / (span + 1)
    y = [None] * len(x)
    for i in range(start, len(x)):
        y[i] = x[i] if i == start else y[i - 1] + a * (x[i] - y[i - 1])
    return y


def macd(c):
    n = len(c)
    e12, e26 = ema_list(c, 12), ema_list(c, 26)
    m = [e12[i] - e26[i] if i >= 25 else None for i in range(n)]
    sig = [None] * n
    if n >= 26:
        s = ema_list([0.0] * 25 + m[25:], 9, start=25)
        sig = [s[i] if i >= 33 else None for i in range(n)]
    diff = [m[i] - sig[i] if sig[i] is not None else None for i in range(n)]
    return m, sig, diff


def true_range(h, lo, c):
    tr = []
    for i in range(len(c)):
        if i == 0:
            tr.append(h[i] - lo[i])
        else:
            tr.append(max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])))
    return tr


def atr(h, lo, c):
    n = len(c)
    if n < 14:
        return [None] * n
    tr = true_range(h, lo, c)
    out = [0.0] * n
    out[13] = sum(tr[:14]) / 14
    for i in range(14, n):
        out[i] = (13 * out[i - 1] + tr[i]) / 14
    return out


def adx(h, lo, c):
    n = len(c)
    if n < 28:
        return [None] * n
    tr = true_range(h, lo, c)
    pdm, ndm = [0.0] * n, [0.0] * n
    for i in range(1, n):
        up, dn = h[i] - h[i - 1], lo[i - 1] - lo[i]
        pdm[i] = up if up > dn and up > 0 else 0.0
        ndm[i] = dn if dn > up and dn > 0 else 0.0
    sm = []
    for x in (tr, pdm, ndm):
        s = [None] * n
        s[14] = sum(x[1:15])
        for i in range(15, n):
            s[i] = s[i - 1] - s[i - 1] / 14 + x[i]
        sm.append(s)
    dx = [0.0] * n
    for i in range(14, n):
        dip = 100 * sm[1][i] / sm[0][i] if sm[0][i] else 0.0
        din = 100 * sm[2][i] / sm[0][i] if sm[0][i] else 0.0
        dx[i] = 100 * abs(dip - din) / (dip + din) if dip + din else 0.0
    out = [0.0] * n
    out[27] = sum(dx[14:28]) / 14
    for i in range(28, n):
        out[i] = (13 * out[i - 1] + dx[i]) / 14
    return out


def close_enough(a, b, tol=1e-7):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None:
        return False
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
