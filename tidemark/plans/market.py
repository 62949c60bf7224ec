"""Market jobs: settled ticks, bars and per-symbol indicators.

Every function takes ``(spark, base)`` where ``base`` is the folder holding
the landed Parquet tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import sinks
from tidemark.operators import decisions as D
from tidemark.operators import features as FT
from tidemark.operators import indicators as I
from tidemark.operators import series as S
from tidemark.operators.settle import settle_daily_bars, settle_ticks
from tidemark.sources.tables import read_table

TICK_COLUMNS = ("symbol", "timestamp", "venue", "price", "open_price", "high", "low", "bid_price", "ask_price", "volume")


def ticks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "market_ticks")


def settled_ticks(spark: SparkSession, base: str) -> DataFrame:
    """One row per (symbol, timestamp): price/volume from the last landing, the rest from the first."""
    return settle_ticks(ticks(spark, base)).select(*TICK_COLUMNS)


def run_settled_ticks(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Upsert the landed ticks into the tick table, replacing only the days they touch, and return that table.

    Without ``store`` the table is a new one under the shared checkpoint folder.
    """
    path = os.path.join(store or sinks.staging_path(spark, "market"), "market_ticks")
    return sinks.upsert_tick_table(spark, ticks(spark, base), path).select(*TICK_COLUMNS)


def settled_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """One row per (symbol, date): close/volume from the last poll, the rest from the first."""
    return settle_daily_bars(read_table(spark, base, "daily_bars"))


def daily_candles(spark: SparkSession, base: str) -> DataFrame:
    """Daily OHLCV candles per symbol rolled up from settled ticks (UTC days)."""
    t = ticks(spark, base).select("seq", "symbol", "timestamp", "price", "volume")
    s = t.groupBy("symbol", "timestamp").agg(
        F.max_by("price", "seq").alias("price"), F.max_by("volume", "seq").alias("volume")
    )
    s = s.where(F.col("price").isNotNull()).withColumn("day", F.to_date("timestamp"))
    return s.groupBy("symbol", "day").agg(
        F.min_by("price", "timestamp").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "timestamp").alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0).cast("decimal(28,8)")).alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    )


def _series(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS, halo: int = S.DEFAULT_HALO) -> DataFrame:
    return I.prepared_series(ticks(spark, base), chunk_rows, halo)


def _recurrence_report(spark, base, cols, chunk_rows=S.DEFAULT_CHUNK_ROWS, halo=S.DEFAULT_HALO):
    d = I.add_recurrences(_series(spark, base, chunk_rows, halo), cols)
    return d.select("symbol", "timestamp", *cols)


def rsi_by_symbol(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """14-row Wilder RSI of close per symbol."""
    return _recurrence_report(spark, base, ["rsi"], chunk_rows)


def macd_by_symbol(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """MACD (12, 26, 9): line, signal and histogram per symbol."""
    return _recurrence_report(spark, base, ["macd", "macd_signal", "macd_diff"], chunk_rows)


def atr_by_symbol(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """14-row average true range with Wilder smoothing."""
    return _recurrence_report(spark, base, ["atr"], chunk_rows)


def adx_by_symbol(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """14-row average directional index."""
    return _recurrence_report(spark, base, ["adx"], chunk_rows)


def moving_averages_by_symbol(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """20-row simple and exponential moving averages of close."""
    d = I.add_sma(_series(spark, base, chunk_rows))
    d = I.add_recurrences(d, ["ema"])
    return d.select("symbol", "timestamp", "sma", "ema")


def _window_report(spark, base, fn, cols, chunk_rows=S.DEFAULT_CHUNK_ROWS):
    d = fn(_series(spark, base, chunk_rows))
    return S.core_rows(d).select("symbol", "timestamp", *cols)


def stochastic_by_symbol(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """14-row stochastic oscillator and its 3-row signal."""
    return _window_report(spark, base, I.add_stochastic, ["stoch", "stoch_signal"], chunk_rows)


def bollinger_by_symbol(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """20-row Bollinger bands at two population deviations."""
    return _window_report(spark, base, I.add_bollinger, ["bb_mavg", "bb_hband", "bb_lband"], chunk_rows)


def obv_by_symbol(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """On-balance volume per symbol."""
    return _window_report(spark, base, I.add_obv, ["obv"], chunk_rows)


def alligator_by_symbol(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Alligator jaw, teeth and lips."""
    return _window_report(
        spark, base, I.add_alligator, ["alligator_jaw", "alligator_teeth", "alligator_lips"], chunk_rows
    )


def pivots_by_symbol(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Classic pivot levels from the previous row."""
    return _window_report(spark, base, I.add_pivots, ["pivot", "r1", "s1", "r2", "s2", "r3", "s3"], chunk_rows)


def fibonacci_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Fibonacci retracement levels over each symbol's whole high-low range."""
    d = S.ohlcv_series(ticks(spark, base))
    rng = d.groupBy("symbol").agg(F.max("high").alias("fib_0"), F.min("low").alias("fib_1"))
    for name, r in I.FIB_LEVELS.items():
        rng = rng.withColumn(name, F.col("fib_0") - r * (F.col("fib_0") - F.col("fib_1")))
    return d.select("symbol", "timestamp").join(rng, "symbol").select(
        "symbol", "timestamp", "fib_0", *I.FIB_LEVELS, "fib_1"
    )


def indicator_table(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """All per-symbol indicators for every settled tick."""
    return I.indicators_by_symbol(ticks(spark, base), chunk_rows)


# --- filled features -------------------------------------------------------



def _feature_report(spark, base, fn, cols, chunk_rows=S.DEFAULT_CHUNK_ROWS):
    d = fn(_series(spark, base, chunk_rows))
    return S.core_rows(d).select("symbol", "timestamp", *cols)


def direction_labels(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """1 when the next close is strictly higher, else 0 (last row 0)."""
    return _feature_report(spark, base, FT.add_direction_label, ["close", "target"], chunk_rows)


def forward_returns(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Return from each row's close to the symbol's next close; 0 on the last row."""
    return _feature_report(spark, base, FT.add_forward_return, ["forward_return"], chunk_rows)


def rolling_volatility(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Sample deviation of the last 14 simple returns per symbol."""
    return _feature_report(spark, base, FT.add_rolling_volatility, ["volatility"], chunk_rows)


def money_flow_volume(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Accumulation/distribution line and 20-row Chaikin money flow."""
    return _feature_report(spark, base, FT.add_money_flow, ["volume_adi", "volume_cmf"], chunk_rows)


def vwap(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """14-row volume-weighted typical price, filled."""
    return _feature_report(spark, base, FT.add_vwap, ["volume_vwap"], chunk_rows)


def williams_r(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """14-row Williams %R, filled."""
    return _feature_report(spark, base, FT.add_williams_r, ["momentum_wr"], chunk_rows)


def rate_of_change(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """12-row percentage rate of change of close, filled."""
    return _feature_report(spark, base, FT.add_rate_of_change, ["momentum_roc"], chunk_rows)


def daily_returns(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Simple, log and cumulative returns in percent, filled."""
    return _feature_report(spark, base, FT.add_returns, ["others_dr", "others_dlr", "others_cr"], chunk_rows)


def donchian_channel(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """20-row Donchian channel with width and position, filled."""
    cols = ["volatility_dch", "volatility_dcl", "volatility_dcm", "volatility_dcw", "volatility_dcp"]
    return _feature_report(spark, base, FT.add_donchian, cols, chunk_rows)


def commodity_channel(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """20-row commodity channel index of typical price, filled."""
    return _feature_report(spark, base, FT.add_cci, ["trend_cci"], chunk_rows)


def stop_levels(spark: SparkSession, base: str, multiplier: float = 2.0, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Long-side stop: close minus ``multiplier`` times the 14-row ATR."""
    d = I.add_recurrences(_series(spark, base, chunk_rows), ["atr"])
    return d.select("symbol", "timestamp", "close", "atr", (F.col("close") - multiplier * F.col("atr")).alias("stop"))


def priced_stops(spark: SparkSession, base: str, multiplier: float = 2.0, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Numbered price rows with the stop that a long position opened there gets; none while the ATR is unknown or 0."""
    d = I.add_recurrences(_series(spark, base, chunk_rows), ["atr"])
    stop = F.when(F.col("atr") != 0, D.stop_loss(F.col("close"), F.col("atr"), multiplier))
    return d.select("symbol", "timestamp", S.RN, "close", stop.alias("stop"))


def gap_filled_quotes(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Bid and ask per settled tick: forward fill, then backward fill, then 0."""
    s = S.settled_bucketed(ticks(spark, base)).select(
        "symbol",
        S.BUCKET,
        "timestamp",
        F.col("bid_price").cast("double").alias("bid_raw"),
        F.col("ask_price").cast("double").alias("ask_raw"),
    )
    d = S.with_halo(S.number_rows(s), chunk_rows, halo=0, lookahead=0)
    d = S.fill_forward_many(d, {"bid_price": ("bid_raw", 0.0), "ask_price": ("ask_raw", 0.0)}, "symbol", backward=True)
    return S.core_rows(d).select("symbol", "timestamp", "bid_price", "ask_price")


# --- checks and counts ------------------------------------------------------

REQUIRED_PRICE_COLUMNS = ("symbol", "timestamp", "price", "open_price", "high", "low", "volume")


def ohlcv_report(df: DataFrame, required=REQUIRED_PRICE_COLUMNS, min_rows: int = 100) -> DataFrame:
    """One-row input check: missing columns, row and symbol counts, NULL prices."""
    missing = [c for c in required if c not in df.columns]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs.append(F.countDistinct("symbol").alias("symbols") if "symbol" in df.columns else F.lit(0).cast("long").alias("symbols"))
    aggs.append(F.count_if(F.col("price").isNull()).alias("null_prices") if "price" in df.columns else F.lit(0).cast("long").alias("null_prices"))
    r = df.agg(*aggs)
    miss = F.array(*[F.lit(m) for m in missing]) if missing else F.array().cast("array<string>")
    return r.select(
        miss.alias("missing_columns"),
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") == 0).alias("empty"),
        F.col("symbols").cast("long").alias("symbols"),
        F.col("null_prices").cast("long").alias("null_prices"),
        (F.col("rows") < min_rows).alias("few_rows"),
        (F.lit(len(missing) == 0) & (F.col("rows") > 0)).alias("ok"),
    )


class InvalidInput(ValueError):
    """Raised when an input check fails; the job must not run on the input."""


def require_valid(report: DataFrame) -> None:
    """Stop the calling job when the one-row check says the input is unusable."""
    row = report.first()
    if row is None or not row["ok"]:
        raise InvalidInput(f"input check failed: {row.asDict() if row else 'no report'}")


def validate_ticks(spark: SparkSession, base: str) -> DataFrame:
    return ohlcv_report(ticks(spark, base))


def trading_hours(
    spark: SparkSession,
    base: str,
    zone: str = "America/New_York",
    start: str = "15:30:00",
    end: str = "22:00:00",
) -> DataFrame:
    """Flag landings whose local time of day lies in [start, end], both included."""
    t = ticks(spark, base).select("seq", "symbol", "timestamp")
    t = t.groupBy("seq").agg(F.first("symbol").alias("symbol"), F.first("timestamp").alias("timestamp"))
    return t.select("seq", "symbol", "timestamp", in_hours(F.col("timestamp"), zone, start, end).alias("in_hours"))


def in_hours(ts: Column, zone: str, start: str, end: str) -> Column:
    tod = F.date_format(F.from_utc_timestamp(ts, zone), "HH:mm:ss.SSSSSS")
    return tod.between(F.lit(start + ".000000"), F.lit(end + ".000000"))



def feature_bundle(spark: SparkSession, base: str, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The wide, filled technical feature bundle per symbol and row."""
    from tidemark.operators.bundle import BUNDLE_COLUMNS, add_bundle

    d = I.prepared_series(ticks(spark, base), chunk_rows)
    d = add_bundle(d)
    d = d.where(F.col(S.CHUNK) == F.col(S.PART))
    # NaN from the recurrence kernel and NULL from frames both mean "not defined yet"
    cols = [F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(0.0)).alias(c) for c in BUNDLE_COLUMNS]
    return d.select("symbol", "timestamp", "open", "high", "low", "close", "volume", *cols)


# Reference SQL (DuckDB dialect, tables registered as views under their names).
UPSERT_TICKS_SQL = """
SELECT symbol, "timestamp",
       arg_min_null(venue, seq) AS venue, arg_max_null(price, seq) AS price,
       arg_min_null(open_price, seq) AS open_price, arg_min_null(high, seq) AS high,
       arg_min_null(low, seq) AS low, arg_min_null(bid_price, seq) AS bid_price,
       arg_min_null(ask_price, seq) AS ask_price, arg_max_null(volume, seq) AS volume
FROM market_ticks
GROUP BY symbol, "timestamp"
"""

DAILY_CANDLES_SQL = """
WITH settled AS (
  SELECT symbol, "timestamp", arg_max_null(price, seq) AS price, arg_max_null(volume, seq) AS volume
  FROM market_ticks GROUP BY symbol, "timestamp"
)
SELECT symbol, CAST("timestamp" AS DATE) AS day,
       arg_min(price, "timestamp") AS open, max(price) AS high, min(price) AS low,
       arg_max(price, "timestamp") AS close, coalesce(sum(volume), 0) AS volume, count(*) AS ticks
FROM settled WHERE price IS NOT NULL
GROUP BY symbol, CAST("timestamp" AS DATE)
"""

SETTLED_DAILY_BARS_SQL = """
WITH o AS (
  SELECT *,
         row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at, seq) AS r_first,
         row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, seq DESC) AS r_last,
         count(*) OVER (PARTITION BY symbol, date) AS polls,
         min(fetched_at) OVER (PARTITION BY symbol, date) AS first_fetched_at,
         max(fetched_at) OVER (PARTITION BY symbol, date) AS last_fetched_at
  FROM daily_bars
)
SELECT f.symbol, f.date, f.venue, f.open_price, f.high, f.low, l.close_price, l.volume,
       f.first_fetched_at, f.last_fetched_at, f.polls
FROM o f JOIN o l ON f.symbol = l.symbol AND f.date = l.date AND f.r_first = 1 AND l.r_last = 1
"""

TRADING_HOURS_SQL = """
SELECT DISTINCT seq, symbol, "timestamp",
       CAST(timezone('America/New_York', "timestamp") AS TIME) BETWEEN TIME '15:30:00' AND TIME '22:00:00' AS in_hours
FROM market_ticks
"""
