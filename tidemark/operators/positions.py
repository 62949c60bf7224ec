"""Backtest of trading signals: positions with size, stop and outcome.

Whether a position survives to a signal depends on the positions before it,
so signals are replayed in order. What a position's stop does depends on
prices alone, so it is found for all signals side by side: each searches the
price series for the first close at or below its stop. Series are cut into
chunks for both steps:

* A stop not met in its signal's own chunk of prices is searched for once
  more, in the first later chunk whose lowest close is low enough.
* Every chunk of signals is replayed as if nothing were open before it. Those
  that in fact begin with an open position are replayed again with it, until
  no beginning changes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import series as S
from tidemark.operators.asof import asof_values
from tidemark.operators.decisions import CAPITAL, latest_signals, position_size

KEY = ["model_version", "symbol"]
OPENED = "opened_at timestamp, side string, entry_price double, size double, stop_price double, stop_at timestamp, stop_close double"
CLOSED = "closed_at timestamp, exit_price double, reason string"


def first_at_most(values: np.ndarray, start: np.ndarray, level: np.ndarray) -> np.ndarray:
    """For each search, the first place from ``start`` on whose value is at most ``level``; -1 if there is none."""
    lowest = [np.append(values, np.full(-len(values) % 2, np.inf))]
    while len(lowest[-1]) > 1:
        pairs = lowest[-1].reshape(-1, 2).min(1)
        lowest.append(np.append(pairs, np.full(len(pairs) % 2 if len(pairs) > 1 else 0, np.inf)))
    node, height = np.minimum(start, len(values)), np.full(len(start), -1)
    searching = np.flatnonzero(start < len(values))
    for k, low in enumerate(lowest):
        at = node[searching]
        inside = at < len(low)
        searching, at = searching[inside], at[inside]
        # a left half is searched with its right half, one step up
        tested = (at % 2 == 1) | (k == len(lowest) - 1)
        hit = tested & (low[at] <= level[searching])
        height[searching[hit]] = k
        node[searching] = np.where(hit, at, (at + tested) // 2)
        searching = searching[~hit]
    for k in range(len(lowest) - 1, 0, -1):
        down = np.flatnonzero(height == k)
        left = node[down] * 2
        node[down] = np.where(lowest[k - 1][left] <= level[down], left, left + 1)
        height[down] = k - 1
    return np.where(height == 0, node, -1)


def stops_met(searches: DataFrame, prices: DataFrame, chunk_rows: int) -> DataFrame:
    """The first price row that meets each search's stop: ``seq``, ``stop_at``, ``stop_close``.

    ``searches`` has ``seq``, ``symbol``, ``stop`` and the row numbers ``after``
    and ``until`` between which to look; ``prices`` has ``symbol``, ``rn``,
    ``timestamp`` and ``close``. Searches without a hit have no row.
    """
    chunk = lambda row: F.floor((row - 1) / chunk_rows).cast("long")
    prices = prices.select("symbol", "rn", "timestamp", "close", chunk(F.col("rn")).alias("chunk"))
    searches = searches.where("after < until").withColumn("chunk", chunk(F.col("after") + 1))

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rn")
        first = rows["rn"].iloc[0] if len(rows) else 0
        start = np.maximum(wanted["after"].to_numpy() + 1 - first, 0)
        at = first_at_most(rows["close"].to_numpy(), start, wanted["stop"].to_numpy()) if len(rows) else np.full(len(wanted), -1)
        hit = (at >= 0) & (at + first <= wanted["until"].to_numpy())
        met = rows.iloc[at[hit]]
        return pd.DataFrame({"seq": wanted["seq"].to_numpy()[hit], "stop_at": met["timestamp"].to_numpy(), "stop_close": met["close"].to_numpy()})

    by_chunk = lambda df: df.groupBy("symbol", "chunk")
    in_chunk = lambda wanted: by_chunk(prices).cogroup(by_chunk(wanted)).applyInPandas(search, "seq long, stop_at timestamp, stop_close double")
    near = S.shared(in_chunk(searches))
    left = searches.where(chunk(F.col("until")) > F.col("chunk")).join(near, "seq", "left_anti")
    lowest = prices.groupBy("symbol", F.col("chunk").alias("later")).agg(F.min("close").alias("lowest"))
    reached = (F.col("later") > F.col("chunk")) & (F.col("later") <= chunk(F.col("until"))) & (F.col("lowest") <= F.col("stop"))
    far = left.join(lowest, "symbol").where(reached).groupBy("seq").agg(F.min("later").alias("later"))
    return near.unionByName(in_chunk(left.join(far, "seq").withColumn("chunk", F.col("later")).drop("later")))


def replayed(signals: DataFrame) -> DataFrame:
    """Positions that signals open and close, chunk by chunk; what a chunk leaves open has no ``reason`` and is its ``last``."""
    opened, closed = ([f.split()[0] for f in part.split(", ")] for part in (OPENED, CLOSED))
    schema = f"model_version string, symbol string, _chunk long, {OPENED}, {CLOSED}, last boolean"

    def replay(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("timestamp")
        held, out = None, []
        if rows["before"].iloc[0] is not None:
            held = [rows["before"].iloc[0][c] for c in opened]
        columns = [rows[c].astype(object).where(rows[c].notna(), None) for c in ("timestamp", "signal", "close", "size", "stop", "stop_at", "stop_close")]
        for at, signal, close, size, stop, stop_at, stop_close in zip(*columns, strict=True):
            if held and held[5] is not None and held[5] <= at:
                out.append((*held, held[5], held[6], "stop", False))
                held = None
            elif held and signal != held[1]:
                out.append((*held, at, close, "signal", False))
                held = None
            if not held and signal != "close" and close is not None and close > 0:
                held = [at, signal, close, size, stop, stop_at, stop_close]
        out.append((*(held or [None] * len(opened)), None, None, None, True))
        found = pd.DataFrame(out, columns=[*opened, *closed, "last"])
        for c in ("opened_at", "stop_at", "closed_at"):
            found[c] = pd.to_datetime(found[c])
        return found.assign(model_version=key[0], symbol=key[1], _chunk=key[2])

    return signals.groupBy(*KEY, S.CHUNK).applyInPandas(replay, schema)


def position_ledger(signals: DataFrame, prices: DataFrame, capital: float = CAPITAL, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per position that ``signals`` open against ``prices``.

    ``prices`` has ``symbol``, ``timestamp``, ``rn`` (row number by time),
    ``close`` and ``stop``. Per model version and symbol the latest signal of a
    time counts if it is long, short or close. A long or short signal opens a
    position when none is open, at the latest close; a long one with that row's
    stop. It ends when a later close meets the stop, or with a close or opposite
    signal, which then opens its own. Stops come before signals of equal time.
    Signals without a price, or with one of 0 or less, open nothing. Positions
    still open have NULL for ``closed_at``, ``exit_price`` and ``profit``.
    """
    signals = latest_signals(signals).where(F.col("signal").isin("long", "short", "close"))
    signals = S.shared(signals.select(*KEY, "timestamp", "seq", "signal", position_size(F.col("probability"), capital).alias("size")))
    prices = S.shared(prices.select("symbol", "timestamp", "rn", "close", "stop"))
    row = F.struct("rn", "close", "stop").alias("at")
    at = asof_values(signals, prices.select("symbol", "timestamp", row), ["symbol"], "timestamp", "timestamp", "at", "at", "seq", chunk_rows=chunk_rows)
    signals = signals.join(at, ["symbol", "seq"], "left").select(*KEY, "timestamp", "seq", "signal", "size", "at.*")
    numbered = S.number_rows(signals.withColumnRenamed("rn", "price_row"), KEY)
    signals = S.with_halo(numbered, chunk_rows, halo=0, lookahead=0)
    # a long position is over at the next signal of another kind, so its stop is searched for up to there
    other = F.last(F.when(F.col("signal") != "long", F.col("price_row")), ignorenulls=True).over(S.reversed_part_window(KEY))
    signals = signals.withColumn("stop", F.when((F.col("signal") == "long") & (F.col("close") > 0), F.col("stop"))).withColumn("_until", other)
    signals = S.shared(signals)
    size = prices.groupBy("symbol").agg(F.max("rn").alias("_rows"))
    searches = signals.where("stop IS NOT NULL").join(size, "symbol")
    searches = searches.select("seq", "symbol", "stop", F.col("price_row").alias("after"), F.coalesce("_until", "_rows").alias("until"))
    signals = S.shared(signals.join(stops_met(searches, prices, chunk_rows), "seq", "left"))

    nothing = F.lit(None).cast(f"struct<{OPENED.replace(' ', ':').replace(',:', ',')}>")
    found = S.shared(replayed(signals.withColumn("before", nothing)))
    opened = F.struct(*[f.split()[0] for f in OPENED.split(", ")])
    used = None
    while True:
        ends = found.where("last").select(*KEY, S.CHUNK, F.when(F.col("opened_at").isNotNull(), opened).alias("left_open"))
        before = F.lag("left_open").over(Window.partitionBy(*KEY).orderBy(S.CHUNK)).alias("before")
        begins = S.shared(ends.select(*KEY, S.CHUNK, before).where("before IS NOT NULL"))
        changed = begins if used is None else begins.exceptAll(used).union(used.join(begins, [*KEY, S.CHUNK], "left_anti").withColumn("before", nothing))
        changed = S.shared(changed)
        if changed.isEmpty():
            break
        again = replayed(signals.join(changed, [*KEY, S.CHUNK]))
        found = S.shared(found.join(changed, [*KEY, S.CHUNK], "left_anti").unionByName(again))
        used = begins
    final = F.max(S.CHUNK).over(Window.partitionBy(*KEY)) == F.col(S.CHUNK)
    found = found.withColumn("_final", final).where("opened_at IS NOT NULL AND (NOT last OR _final)")
    met = F.col("last") & F.col("stop_at").isNotNull()
    found = found.withColumns({
        "closed_at": F.when(met, F.col("stop_at")).otherwise(F.col("closed_at")),
        "exit_price": F.when(met, F.col("stop_close")).otherwise(F.col("exit_price")),
        "reason": F.when(met, "stop").otherwise(F.coalesce("reason", F.lit("open"))),
    })
    gain = F.col("size") * (F.col("exit_price") / F.col("entry_price") - 1)
    profit = F.when(F.col("side") == "short", -gain).otherwise(gain)
    return found.select(*KEY, "opened_at", "side", "entry_price", "size", "stop_price", "closed_at", "exit_price", "reason", profit.alias("profit"))
