"""Per-symbol technical indicators over the settled tick series.

Frame indicators (moving means, bands, channels, lags) are Spark window
expressions over the chunk partitions of :mod:`tidemark.operators.series`;
smoothing recurrences (EMA, Wilder) run in one Arrow-batched kernel per
chunk. Values that cannot be computed yet are NULL; a column never goes
missing because a symbol is short.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import recurrence as rec
from tidemark.operators import series as S

KEY = ["symbol"]

# Fibonacci retracement ratios between the highest high (0) and lowest low (1).
FIB_LEVELS = {"fib_236": 0.236, "fib_382": 0.382, "fib_50": 0.5, "fib_618": 0.618, "fib_786": 0.786}

RECURRENCE_COLUMNS = ("rsi", "ema", "macd", "macd_signal", "macd_diff", "atr", "adx")


def prepared_series(
    ticks: DataFrame,
    chunk_rows: int = S.DEFAULT_CHUNK_ROWS,
    halo: int = S.DEFAULT_HALO,
) -> DataFrame:
    """Settled OHLCV series with row numbers, cut into chunk partitions."""
    return S.shared(S.with_halo(S.number_rows(S.ohlcv_series(ticks)), chunk_rows, halo))


def _prev(col: str) -> F.Column:
    return F.lag(col, 1).over(S.part_window(KEY))


def add_sma(df: DataFrame, n: int = 20) -> DataFrame:
    return df.withColumn("sma", S.full_frame(F.col("close"), KEY, n, F.avg))


def add_bollinger(df: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    w = S.frame(KEY, n)
    full = F.col(S.RN) >= n
    return (
        df.withColumn("bb_mavg", F.when(full, F.avg("close").over(w)))
        .withColumn("_sd", F.when(full, F.stddev_pop("close").over(w)))
        .withColumn("bb_hband", F.col("bb_mavg") + k * F.col("_sd"))
        .withColumn("bb_lband", F.col("bb_mavg") - k * F.col("_sd"))
        .drop("_sd")
    )


def add_stochastic(df: DataFrame, n: int = 14, smooth: int = 3) -> DataFrame:
    w = S.frame(KEY, n)
    hh = F.max("high").over(w)
    ll = F.min("low").over(w)
    stoch = F.when(
        (F.col(S.RN) >= n) & (hh != ll), F.lit(100.0) * (F.col("close") - ll) / (hh - ll)
    )
    d = df.withColumn("stoch", stoch)
    ws = S.frame(KEY, smooth)
    return d.withColumn(
        "stoch_signal", F.when(F.count("stoch").over(ws) == smooth, F.avg("stoch").over(ws))
    )


def add_alligator(df: DataFrame) -> DataFrame:
    pw = S.part_window(KEY)
    out = df
    # name, first lag, last lag: mean of close over rows n-first .. n-last
    for name, far, near in (("alligator_jaw", 20, 8), ("alligator_teeth", 12, 5), ("alligator_lips", 7, 3)):
        out = out.withColumn(
            name, F.when(F.col(S.RN) > far, F.avg("close").over(pw.rowsBetween(-far, -near)))
        )
    return out


def add_pivots(df: DataFrame) -> DataFrame:
    h, low, c = _prev("high"), _prev("low"), _prev("close")
    d = df.withColumn("_ph", h).withColumn("_pl", low).withColumn("_pc", c)
    p = (F.col("_ph") + F.col("_pl") + F.col("_pc")) / 3
    rng = F.col("_ph") - F.col("_pl")
    return (
        d.withColumn("pivot", p)
        .withColumn("r1", 2 * F.col("pivot") - F.col("_pl"))
        .withColumn("s1", 2 * F.col("pivot") - F.col("_ph"))
        .withColumn("r2", F.col("pivot") + rng)
        .withColumn("s2", F.col("pivot") - rng)
        .withColumn("r3", F.lit(None).cast("double"))
        .withColumn("s3", F.lit(None).cast("double"))
        .drop("_ph", "_pl", "_pc")
    )


def add_obv(df: DataFrame) -> DataFrame:
    sv = F.when(F.col("close") < _prev("close"), -F.col("volume")).otherwise(F.col("volume"))
    return S.running_sum(df.withColumn("_sv", sv), "_sv", "obv", KEY).drop("_sv")


def add_fibonacci(df: DataFrame) -> DataFrame:
    """Levels over each symbol's whole range (they see the symbol's future)."""
    df = S.shared(df)
    rng = df.where(F.col(S.CORE)).groupBy(*KEY).agg(F.max("high").alias("fib_0"), F.min("low").alias("fib_1"))
    for name, r in FIB_LEVELS.items():
        rng = rng.withColumn(name, F.col("fib_0") - r * (F.col("fib_0") - F.col("fib_1")))
    rng = rng.select(*KEY, "fib_0", *FIB_LEVELS, "fib_1")
    return df.join(rng, KEY, "left")


def _true_range(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    h = pdf["high"].to_numpy(float)
    low = pdf["low"].to_numpy(float)
    c = pdf["close"].to_numpy(float)
    pc = np.concatenate([[np.nan], c[:-1]])
    tr = np.fmax(h - low, np.fmax(np.abs(h - pc), np.abs(low - pc)))
    return tr, pc


def recurrence_kernel(wanted: Iterable[str]):
    """Kernel computing the requested smoothing indicators for one chunk."""
    wanted = set(wanted)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        rn = pdf[S.RN].to_numpy(np.int64)
        n_rows = pdf[S.N].to_numpy(np.int64)
        c = pdf["close"].to_numpy(float)
        m = len(c)
        first = m > 0 and rn[0] == 1
        out = pdf
        if "rsi" in wanted:
            dc = np.diff(c, prepend=c[0] if m else 0.0)
            gain = np.maximum(dc, 0.0)
            loss = np.maximum(-dc, 0.0)
            g = rec.wilder(gain, rn, 14)
            lo = rec.wilder(loss, rn, 14)
            with np.errstate(divide="ignore", invalid="ignore"):
                r = np.where(lo == 0, 100.0, 100.0 - 100.0 / (1.0 + g / lo))
            out["rsi"] = np.where(rn >= 14, r, np.nan)
        if "ema" in wanted:
            out["ema"] = np.where(rn >= 20, rec.ema(c, rn, 20), np.nan)
        if wanted & {"macd", "macd_signal", "macd_diff"}:
            macd = rec.ema(c, rn, 12) - rec.ema(c, rn, 26)
            macd = np.where(rn >= 26, macd, np.nan)
            sig = rec.ema(np.nan_to_num(macd), rn, 9, start=26)
            sig = np.where(rn >= 34, sig, np.nan)
            out["macd"] = macd
            out["macd_signal"] = sig
            out["macd_diff"] = macd - sig
        if wanted & {"atr", "adx"}:
            tr, pc = _true_range(pdf)
            if m:
                tr[0] = pdf["high"].iat[0] - pdf["low"].iat[0] if first else tr[0]
                if not np.isfinite(tr[0]):
                    tr[0] = pdf["high"].iat[0] - pdf["low"].iat[0]
        if "atr" in wanted:
            seed = tr[:14].mean() if first and m >= 14 else (tr[0] if m else np.nan)
            a = rec.seeded(tr / 14.0, 13.0 / 14.0, rn, 14, seed, seed)
            a = np.where(rn < 14, 0.0, a)
            out["atr"] = np.where(n_rows >= 14, a, np.nan)
        if "adx" in wanted:
            h = pdf["high"].to_numpy(float)
            low = pdf["low"].to_numpy(float)
            up = h - np.concatenate([[np.nan], h[:-1]])
            down = np.concatenate([[np.nan], low[:-1]]) - low
            pdm = np.where((up > down) & (up > 0), up, 0.0)
            ndm = np.where((down > up) & (down > 0), down, 0.0)
            smooth = []
            for x in (tr, pdm, ndm):
                x = np.nan_to_num(x)
                seed = x[1:15].sum() if first and m >= 15 else (14.0 * x[0] if m else np.nan)
                smooth.append(rec.seeded(x, 13.0 / 14.0, rn, 15, seed, seed))
            s_tr, s_p, s_n = smooth
            with np.errstate(divide="ignore", invalid="ignore"):
                dip = np.where(s_tr != 0, 100.0 * s_p / s_tr, 0.0)
                din = np.where(s_tr != 0, 100.0 * s_n / s_tr, 0.0)
                tot = dip + din
                dx = np.where(tot != 0, 100.0 * np.abs(dip - din) / tot, 0.0)
            dx = np.where(rn >= 15, dx, 0.0)
            if first and m >= 28:
                seed = dx[14:28].mean()
            else:
                seed = dx[0] if m else np.nan
            adx = rec.seeded(dx / 14.0, 13.0 / 14.0, rn, 28, seed, seed)
            adx = np.where(rn < 28, 0.0, adx)
            out["adx"] = np.where(n_rows >= 28, adx, np.nan)
        return out

    return fn


def add_recurrences(df: DataFrame, wanted: Iterable[str] = RECURRENCE_COLUMNS) -> DataFrame:
    """Add smoothing indicators and keep only core rows."""
    wanted = [c for c in RECURRENCE_COLUMNS if c in set(wanted)]
    out = rec.apply_kernel(df, KEY, recurrence_kernel(wanted), wanted)
    # pandas NaN means "not computed": store NULL
    for c in wanted:
        out = out.withColumn(c, F.when(~F.isnan(c), F.col(c)))
    return out.drop(S.PART, S.CHUNK, S.CORE)


INDICATOR_COLUMNS = (
    "rsi",
    "macd",
    "macd_signal",
    "macd_diff",
    "stoch",
    "stoch_signal",
    "sma",
    "ema",
    "bb_hband",
    "bb_lband",
    "bb_mavg",
    "atr",
    "adx",
    "obv",
    "supertrend",
    "supertrend_trend",
    "alligator_jaw",
    "alligator_teeth",
    "alligator_lips",
    "pivot",
    "r1",
    "s1",
    "r2",
    "s2",
    "r3",
    "s3",
    "fib_0",
    "fib_236",
    "fib_382",
    "fib_50",
    "fib_618",
    "fib_786",
    "fib_1",
)


def indicators_by_symbol(
    ticks: DataFrame,
    chunk_rows: int = S.DEFAULT_CHUNK_ROWS,
    halo: int = S.DEFAULT_HALO,
) -> DataFrame:
    """The full indicator table: every indicator per symbol and tick.

    ``supertrend`` and ``supertrend_trend`` are placeholders (0.0, 'up'),
    and ``r3``/``s3`` are always NULL; they keep the table's declared shape.
    """
    d = prepared_series(ticks, chunk_rows, halo)
    return indicators_from_prepared(d).select("symbol", "timestamp", "open", "high", "low", "close", "volume", *INDICATOR_COLUMNS)


def indicators_from_prepared(d: DataFrame) -> DataFrame:
    """All indicators over a numbered, chunked series (core rows out, ``rn`` and ``n_rows`` kept)."""
    d = add_sma(d)
    d = add_bollinger(d)
    d = add_stochastic(d)
    d = add_alligator(d)
    d = add_pivots(d)
    d = add_obv(d)
    d = add_fibonacci(d)
    d = add_recurrences(d)
    return d.withColumn("supertrend", F.lit(0.0)).withColumn("supertrend_trend", F.lit("up"))

