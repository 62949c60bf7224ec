"""Settling repeated keys: the upsert semantics of the landed tables.

Landings are merged on a natural key. Some columns take the first landing
(the row that created the key) and others the last one (the columns a later
poll updates). A landing repeated with the same sequence number is one
landing, so ``min_by``/``max_by`` on the sequence give the same result for
copies. The merge is a single hash aggregation with map-side partial
aggregation, so repeated keys collapse before the shuffle and a hot symbol
is spread over many (symbol, timestamp) groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TICK_KEY = ("symbol", "timestamp")
TICK_LAST = ("price", "volume")
TICK_FIRST = ("venue", "open_price", "high", "low", "bid_price", "ask_price")

BAR_KEY = ("symbol", "date")
BAR_LAST = ("close_price", "volume")
BAR_FIRST = ("venue", "open_price", "high", "low")


def merge_first_last(
    df: DataFrame,
    key: Sequence[str],
    first: Sequence[str],
    last: Sequence[str],
    order: Column | str,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: ``first`` columns from the lowest ``order``, ``last`` from the highest.

    ``max_by``/``min_by`` return the value of the winning row even when that
    value is NULL, which is what an ``UPDATE`` of the column would store.
    """
    o = F.col(order) if isinstance(order, str) else order
    aggs = [F.min_by(F.col(c), o).alias(c) for c in first]
    aggs += [F.max_by(F.col(c), o).alias(c) for c in last]
    aggs += list(extra)
    return df.groupBy(*key).agg(*aggs)


def settle_ticks(ticks: DataFrame) -> DataFrame:
    """Merge market ticks on (symbol, timestamp) in landing (seq) order.

    Price and volume come from the highest seq; venue, open, high, low, bid
    and ask from the lowest. Applying it to its own output changes nothing.
    """
    cols = [c for c in ("seq",) + TICK_KEY + TICK_FIRST + TICK_LAST if c in ticks.columns]
    t = ticks.select(*cols)
    if "seq" not in t.columns:
        return t
    out = merge_first_last(t, TICK_KEY, [c for c in TICK_FIRST if c in t.columns], TICK_LAST, "seq")
    return out.select(*TICK_KEY, *[c for c in TICK_FIRST + TICK_LAST if c in t.columns])


def settle_daily_bars(bars: DataFrame) -> DataFrame:
    """Merge daily bar polls on (symbol, date) in (fetched_at, seq) order."""
    order = F.struct("fetched_at", "seq")
    return merge_first_last(
        bars,
        BAR_KEY,
        BAR_FIRST,
        BAR_LAST,
        order,
        extra=[
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.count(F.lit(1)).alias("polls"),
        ],
    ).select(
        "symbol",
        "date",
        "venue",
        "open_price",
        "high",
        "low",
        "close_price",
        "volume",
        "first_fetched_at",
        "last_fetched_at",
        "polls",
    )


def settle_writes(
    writes: DataFrame,
    key: Sequence[str],
    first: Sequence[str],
    last: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Merge a stream of writes: the first write sets every column, later ones only ``last``."""
    o = F.struct(*order)
    return merge_first_last(writes, key, first, last, o).select(*key, *first, *last)
