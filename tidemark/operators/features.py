"""Filled per-symbol features: labels, returns, volatility, channels and oscillators.

These follow the "filled" convention of a wide feature bundle: frames may be
partial at the start of a symbol, and a value that is undefined (a zero
divisor, an infinite log) takes the previous row's value, or a fixed
default when there is none. All frames are Spark window expressions over
chunk partitions; the carry of a fill across chunks uses
:func:`tidemark.operators.series.fill_forward`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import series as S

KEY = ["symbol"]


def _w(n: int):
    return S.frame(KEY, n)


def _prev(col: str, k: int = 1) -> Column:
    return F.lag(col, k).over(S.part_window(KEY))


def _finite(x: Column) -> Column:
    """NULL for NaN and infinities (undefined values that a fill replaces)."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(math.inf)), x)


def filled(df: DataFrame, raw: str, out: str, default: float) -> DataFrame:
    """``out`` = ``raw`` where defined, else the previous defined value, else ``default``."""
    return S.fill_forward(df, raw, out, KEY, default=F.lit(float(default))).drop(raw)


def coerce_ohlcv(df: DataFrame, close: str = "close") -> DataFrame:
    """Make an OHLCV frame usable: an absent open, high or low column takes the
    raw close, an absent volume is 0, and unparsable values become NULL."""
    out = df
    for c in ("open", "high", "low"):
        if c not in out.columns:
            out = out.withColumn(c, F.col(close))
    if "volume" not in out.columns:
        out = out.withColumn("volume", F.lit(0.0))
    return out.withColumns({c: F.col(c).cast("string").try_cast("double") for c in (close, "open", "high", "low", "volume")})


def add_forward_return(df: DataFrame) -> DataFrame:
    """``next close / close - 1`` per symbol; 0 on the last row or a zero close."""
    nxt = F.lead("close", 1).over(S.part_window(KEY))
    return df.withColumn("forward_return", F.coalesce(F.try_divide(nxt, F.col("close")) - 1, F.lit(0.0)))


def add_direction_label(df: DataFrame) -> DataFrame:
    nxt = F.lead("close", 1).over(S.part_window(KEY))
    return df.withColumn("target", F.when(nxt > F.col("close"), 1).otherwise(0).cast("int"))


def add_simple_return(df: DataFrame, out: str = "ret") -> DataFrame:
    pc = _prev("close")
    return df.withColumn(out, F.when(pc != 0, F.col("close") / pc - 1))


def add_rolling_volatility(df: DataFrame, n: int = 14) -> DataFrame:
    """Sample deviation of the last ``n`` simple returns; 0 before row n+1 or with a gap."""
    d = add_simple_return(df, "_ret")
    w = _w(n)
    full = (F.col(S.RN) >= n + 1) & (F.count("_ret").over(w) == n)
    return d.withColumn("volatility", F.when(full, F.stddev_samp("_ret").over(w)).otherwise(F.lit(0.0))).drop("_ret")


def add_money_flow(df: DataFrame, n: int = 20) -> DataFrame:
    h, low, c, v = F.col("high"), F.col("low"), F.col("close"), F.col("volume")
    mfv = F.when(h == low, F.lit(0.0)).otherwise(v * ((c - low) - (h - c)) / (h - low))
    d = df.withColumn("_mfv", mfv)
    d = S.running_sum(d, "_mfv", "volume_adi", KEY)
    w = _w(n)
    vs = F.sum("volume").over(w)
    d = d.withColumn("_cmf", F.when(vs != 0, F.sum("_mfv").over(w) / vs))
    return filled(d, "_cmf", "volume_cmf", 0.0).drop("_mfv")


def add_vwap(df: DataFrame, n: int = 14) -> DataFrame:
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    w = _w(n)
    d = df.withColumn("_tpv", tp * F.col("volume"))
    vs = F.sum("volume").over(w)
    d = d.withColumn("_vwap", F.when(vs != 0, F.sum("_tpv").over(w) / vs))
    return filled(d, "_vwap", "volume_vwap", 0.0).drop("_tpv")


def add_williams_r(df: DataFrame, n: int = 14) -> DataFrame:
    w = _w(n)
    hh, ll = F.max("high").over(w), F.min("low").over(w)
    d = df.withColumn("_wr", F.when(hh != ll, F.lit(-100.0) * (hh - F.col("close")) / (hh - ll)))
    return filled(d, "_wr", "momentum_wr", -50.0)


def add_rate_of_change(df: DataFrame, n: int = 12) -> DataFrame:
    c0 = _prev("close", n)
    raw = F.when(F.col(S.RN) <= n, F.lit(0.0)).when(c0 != 0, F.lit(100.0) * (F.col("close") - c0) / c0)
    return filled(df.withColumn("_roc", raw), "_roc", "momentum_roc", 0.0)


def add_returns(df: DataFrame) -> DataFrame:
    first_close = (
        df.where(F.col(S.CORE))
        .groupBy(*KEY)
        .agg(F.min_by("close", S.RN).alias("_c1"))
    )
    d = df.join(first_close, KEY, "left")
    pc = _prev("close")
    c = F.col("close")
    first = F.col(S.RN) == 1
    dr = F.when(first, F.lit(0.0)).when(pc > 0, F.lit(100.0) * (c / pc - 1))
    dlr = F.when(first, F.lit(0.0)).when((pc > 0) & (c > 0), F.lit(100.0) * F.log(c / pc))
    cr = F.when(F.col("_c1") > 0, F.lit(100.0) * (c / F.col("_c1") - 1))
    d = d.withColumn("_dr", _finite(dr)).withColumn("_dlr", _finite(dlr)).withColumn("_cr", _finite(cr))
    d = filled(d, "_dr", "others_dr", 0.0)
    d = filled(d, "_dlr", "others_dlr", 0.0)
    d = filled(d, "_cr", "others_cr", 0.0)
    return d.drop("_c1")


def add_donchian(df: DataFrame, n: int = 20) -> DataFrame:
    w = _w(n)
    d = (
        df.withColumn("volatility_dch", F.max("high").over(w))
        .withColumn("volatility_dcl", F.min("low").over(w))
        .withColumn("volatility_dcm", (F.col("volatility_dch") + F.col("volatility_dcl")) / 2)
        .withColumn("_mc", F.avg("close").over(w))
    )
    rng = F.col("volatility_dch") - F.col("volatility_dcl")
    d = d.withColumn("_dcw", F.when(F.col("_mc") != 0, F.lit(100.0) * rng / F.col("_mc")))
    d = d.withColumn("_dcp", F.when(rng != 0, (F.col("close") - F.col("volatility_dcl")) / rng))
    d = filled(d, "_dcw", "volatility_dcw", 0.0)
    return filled(d, "_dcp", "volatility_dcp", 0.0).drop("_mc")


def add_cci(df: DataFrame, n: int = 20, c: float = 0.015) -> DataFrame:
    w = _w(n)
    d = df.withColumn("_tp", (F.col("high") + F.col("low") + F.col("close")) / 3)
    d = d.withColumn("_m", F.avg("_tp").over(w)).withColumn("_tps", F.collect_list("_tp").over(w))
    mad = F.aggregate("_tps", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("_m"))) / F.size("_tps")
    d = d.withColumn("_d", mad)
    d = d.withColumn("_cci", F.when(F.col("_d") != 0, (F.col("_tp") - F.col("_m")) / (F.lit(c) * F.col("_d"))))
    return filled(d, "_cci", "trend_cci", 0.0).drop("_tp", "_m", "_tps", "_d")
