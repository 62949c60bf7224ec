"""Per-symbol time series that stay parallel when one symbol is huge.

A window ``partitionBy('symbol')`` puts a whole symbol into one task. When a
single symbol holds a third of all rows that task is the job. This module
instead gives every row its global 1-based position ``rn`` inside its
symbol and cuts each symbol into fixed-size chunks of ``chunk_rows`` rows:

* ``rn`` comes from per-(symbol, time bucket) counts (a small partially
  aggregated table), their running offsets, and a row number inside each
  bucket, so no task ever orders a whole symbol.
* Each chunk is processed as one partition ``(symbol, _part)`` together with
  the ``halo`` rows that precede it. Row frames of up to ``halo`` rows and
  smoothings whose weight vanishes within ``halo`` rows are therefore
  complete for every core row of the chunk.
* Quantities that run from the first row (running sums, forward fills) are
  carried across chunks through a per-chunk summary table whose size is the
  number of chunks, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.settle import TICK_FIRST, TICK_LAST, merge_first_last
from tidemark.session import checkpoint_dir

# Bounds what a task holds at a time; the halo below adds an eighth to the rows of a long series.
DEFAULT_CHUNK_ROWS = 1 << 17
# A Wilder smoothing over 14 rows scales its seed by (13/14)**16384, which is 0 in
# double precision. Ratios of two smoothings, such as RSI, so stay right after long
# stretches without a price move, when both sums are tiny.
DEFAULT_HALO = 16384

RN = "rn"
N = "n_rows"
PART = "_part"
CHUNK = "_chunk"
CORE = "_core"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def shared(df: DataFrame) -> DataFrame:
    """Write a frame that several branches of one plan read to the shared checkpoint folder, once.

    Without this each branch would compute everything upstream again. Nothing
    is left in Spark's cache, so a later call reads the tables as they are then.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


SMALL_TABLE_ROWS = 500_000


def small(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if its rows are few, so that the large side of a join stays where it is."""
    return F.broadcast(table) if table.count() <= SMALL_TABLE_ROWS else table


BUCKET = "_bucket"


def settled_bucketed(ticks: DataFrame, bucket: str = "hour") -> DataFrame:
    """Settled ticks, hash-partitioned by (symbol, time bucket), with the bucket column.

    Landings are shuffled once by (symbol, bucket); the merge on
    (symbol, timestamp) and the later row numbering both run inside that
    partitioning, so neither needs another exchange.
    """
    t = ticks.withColumn(BUCKET, F.date_trunc(bucket, F.col("timestamp"))).repartition("symbol", BUCKET)
    first = [c for c in TICK_FIRST if c in t.columns]
    return merge_first_last(t, ("symbol", BUCKET, "timestamp"), first, TICK_LAST, "seq")


def ohlcv_series(ticks: DataFrame, bucket: str = "hour") -> DataFrame:
    """Settled ticks with a complete bar: the series every indicator reads.

    Keys whose price, open_price, high, low or volume is NULL are dropped;
    values become doubles and ``price`` is renamed ``close``.
    """
    s = settled_bucketed(ticks, bucket)
    s = s.where(
        F.col("price").isNotNull()
        & F.col("open_price").isNotNull()
        & F.col("high").isNotNull()
        & F.col("low").isNotNull()
        & F.col("volume").isNotNull()
    )
    return s.select(
        "symbol",
        BUCKET,
        "timestamp",
        F.col("price").cast("double").alias("close"),
        F.col("open_price").cast("double").alias("open"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        F.col("volume").cast("double").alias("volume"),
    )


def number_rows(
    df: DataFrame,
    key: str | Sequence[str] = "symbol",
    order: str | Sequence[str] = "timestamp",
    bucket: str = "hour",
) -> DataFrame:
    """Add ``rn`` (1-based position by ``order`` within ``key``) and ``n_rows``.

    ``order`` must be unique within a key. Rows are first numbered inside
    each (key, ``date_trunc(bucket, order)``) group, the groups' sizes form a
    small table whose running offsets are joined back, and ``rn`` is offset
    plus local number. A frame that already carries ``_bucket`` is taken as
    hash-partitioned by (key, bucket), which every step here reuses; the two
    branches read one shared shuffle.
    """
    keys = _keys(key)
    orders = _keys(order)
    b = BUCKET
    d = df
    if b not in d.columns:
        d = d.withColumn(b, F.date_trunc(bucket, F.col(orders[0]))).repartition(*keys, b)
    d = shared(d.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, b).orderBy(*orders))))
    counts = d.groupBy(*keys, b).agg(F.max("_local").alias("_cnt"))
    wk = Window.partitionBy(*keys).orderBy(b)
    counts = counts.select(
        *keys,
        b,
        F.coalesce(F.sum("_cnt").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias(N),
    )
    d = d.join(counts, [*keys, b])
    return d.withColumn(RN, (F.col("_offset") + F.col("_local")).cast("long")).drop(b, "_offset", "_local")


def with_halo(
    df: DataFrame,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    halo: int = DEFAULT_HALO,
    lookahead: int = 1,
) -> DataFrame:
    """Assign rows to chunk partitions, copying each chunk's ``halo`` predecessors into it.

    Adds ``_chunk`` (the row's own chunk), ``_part`` (the partition it is
    processed in) and ``_core`` (``_part == _chunk``). A row is a halo copy
    in every later partition whose first row is at most ``halo`` rows after
    it, and a look-ahead copy in the partition before when it is among its
    chunk's first ``lookahead`` rows (so ``lead`` works at chunk ends).
    """
    i = F.col(RN) - 1
    c = F.floor(i / F.lit(chunk_rows))
    first = F.greatest(F.floor((i - F.lit(lookahead)) / F.lit(chunk_rows)), F.lit(0))
    last = F.floor(F.least(i + F.lit(halo), F.col(N) - 1) / F.lit(chunk_rows))
    return (
        df.withColumn(CHUNK, c.cast("long"))
        .withColumn(PART, F.explode(F.sequence(first.cast("long"), last.cast("long"))))
        .withColumn(CORE, F.col(PART) == F.col(CHUNK))
    )


def cut_series(df: DataFrame, key: str | Sequence[str] = "symbol") -> DataFrame:
    """The rows of series that lie in several chunks. In all others there is nothing to carry on."""
    keys = _keys(key)
    return df.join(F.broadcast(df.where(F.col(PART) > 0).select(*keys).distinct()), keys, "left_semi")


def part_window(key: str | Sequence[str] = "symbol") -> Window:
    """Window over one chunk partition in row order."""
    return Window.partitionBy(*_keys(key), PART).orderBy(RN)


def reversed_part_window(key: str | Sequence[str] = "symbol") -> Window:
    """From the partition's last row back to the current one (a growing frame in reverse order)."""
    return Window.partitionBy(*_keys(key), PART).orderBy(F.desc(RN)).rowsBetween(Window.unboundedPreceding, 0)


def frame(key: str | Sequence[str], n: int) -> Window:
    """The last ``n`` rows, current included, within a chunk partition."""
    return part_window(key).rowsBetween(1 - n, 0)


def full_frame(value: Column, key: str | Sequence[str], n: int, agg) -> Column:
    """``agg`` over the last ``n`` rows, NULL unless all ``n`` rows exist and are non-null."""
    w = frame(key, n)
    return F.when((F.col(RN) >= n) & (F.count(value).over(w) == n), agg(value).over(w))


def core_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col(CORE)).drop(PART, CHUNK, CORE)


_RUNNING = {
    "sum": (F.sum, 0.0, lambda a, b: a + b),
    "product": (F.product, 1.0, lambda a, b: a * b),
    "max": (F.max, None, lambda a, b: F.greatest(a, b)),
}


def running_agg(
    df: DataFrame, value: str, out: str, key: str | Sequence[str] = "symbol", kind: str = "sum"
) -> DataFrame:
    """``out`` = sum, product or max of ``value`` from the key's first row to the current row.

    Each chunk aggregates its own core rows; the aggregate of all earlier
    chunks comes from a per-chunk table, so the result is exact for any
    chunk size.
    """
    agg, unit, combine = _RUNNING[kind]
    keys = _keys(key)
    df = shared(df)
    v = F.when(F.col(CORE), F.col(value))
    if unit is not None:
        v = v.otherwise(F.lit(unit))
    local = agg(v).over(part_window(keys).rowsBetween(Window.unboundedPreceding, 0))
    d = df.withColumn("_local", local)
    totals = (
        df.where(F.col(CORE))
        .groupBy(*keys, CHUNK)
        .agg(agg(value).alias("_tot"))
        .select(
            *keys,
            F.col(CHUNK).alias(PART),
            agg("_tot")
            .over(Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carry"),
        )
    )
    d = d.join(totals, [*keys, PART], "left")
    res = F.when(F.col("_carry").isNull(), F.col("_local")).otherwise(combine(F.col("_local"), F.col("_carry")))
    return d.withColumn(out, res).drop("_local", "_carry")


def running_sum(df: DataFrame, value: str, out: str, key: str | Sequence[str] = "symbol") -> DataFrame:
    """``out`` = sum of ``value`` from the key's first row to the current row."""
    return running_agg(df, value, out, key, "sum")


def fill_forward(
    df: DataFrame,
    value: str,
    out: str,
    key: str | Sequence[str] = "symbol",
    backward: bool = False,
    default: Column | None = None,
) -> DataFrame:
    """``out`` = ``value`` or the latest earlier non-null one (then, with
    ``backward``, the earliest later one), then ``default``.

    The carry from other chunks comes from a per-chunk table of first and
    last non-null values, so the fill reaches across any number of rows.
    """
    keys = _keys(key)
    df = shared(df)
    pw = part_window(keys)
    v = F.when(F.col(CORE), F.col(value))
    d = df.withColumn("_ff", F.last(v, ignorenulls=True).over(pw.rowsBetween(Window.unboundedPreceding, 0)))
    if backward:
        d = d.withColumn("_bf", F.last(v, ignorenulls=True).over(reversed_part_window(keys)))
    nn = F.col(value).isNotNull()
    summ = (
        df.where(F.col(CORE))
        .groupBy(*keys, CHUNK)
        .agg(
            F.max(F.when(nn, F.struct(F.col(RN).alias("r"), F.col(value).alias("v")))).getField("v").alias("_lastv"),
            F.min(F.when(nn, F.struct(F.col(RN).alias("r"), F.col(value).alias("v")))).getField("v").alias("_firstv"),
        )
    )
    wc = Window.partitionBy(*keys).orderBy(CHUNK)
    # Chunks whose values are all NULL are in the table with NULL summaries;
    # ignorenulls walks past them to the nearest chunk that has a value.
    carry = summ.select(
        *keys,
        F.col(CHUNK).alias(PART),
        F.last("_lastv", ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
        F.last("_firstv", ignorenulls=True)
        .over(Window.partitionBy(*keys).orderBy(F.desc(CHUNK)).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_next"),
    )
    if not backward:
        carry = carry.drop("_next")
    d = d.join(carry, [*keys, PART], "left")
    parts = [F.col("_ff"), F.col("_prev")]
    if backward:
        parts += [F.col("_bf"), F.col("_next")]
    if default is not None:
        parts.append(default)
    drop = ["_ff", "_prev"] + (["_bf", "_next"] if backward else [])
    return d.withColumn(out, F.coalesce(*parts)).drop(*drop)


def fill_forward_many(
    df: DataFrame, specs: dict, key: str | Sequence[str] = "symbol", backward: bool | Collection[str] = False, cut: DataFrame | None = None
) -> DataFrame:
    """Forward fill several columns in one pass: ``specs`` maps out -> (raw column, default).

    With ``backward`` (for all columns, or those it names) a value still
    missing takes the earliest later non-null value. Halo rows are filled like
    the rows they copy, so frames over filled columns are right at chunk edges. One window expression per column and direction, and a single
    per-chunk carry table joined once, so the plan stays small however many
    columns are filled.

    ``df`` is stored, as it is read twice, unless ``cut`` has the same columns
    for the rows of :func:`cut_series`; then only the carry table is.
    """
    keys = _keys(key)
    df = shared(df) if cut is None else df
    pw = part_window(keys)
    back = set(specs) if backward is True else set(backward or ())
    windows = {"_from": F.min(RN).over(pw.rowsBetween(Window.unboundedPreceding, 0))}
    for out, (raw, _) in specs.items():
        windows["_ff_" + out] = F.last(raw, ignorenulls=True).over(pw.rowsBetween(Window.unboundedPreceding, 0))
        if out in back:
            windows["_bf_" + out] = F.last(raw, ignorenulls=True).over(reversed_part_window(keys))
    d = df.withColumns(windows)
    aggs = []
    for out, (raw, _) in specs.items():
        tagged = F.when(F.col(raw).isNotNull(), F.struct(F.col(RN).alias("r"), F.col(raw).alias("v")))
        aggs.append(F.max(tagged).getField("v").alias("_l_" + out))
        if out in back:
            aggs.append(F.min(tagged).getField("v").alias("_f_" + out))
    summ = (df if cut is None else cut).where(F.col(CORE)).groupBy(*keys, CHUNK).agg(*aggs)
    wc = Window.partitionBy(*keys).orderBy(CHUNK)
    # later chunks, nearest first: a growing frame in reverse order (a shrinking
    # "current to unbounded following" frame would be quadratic)
    wc_rev = Window.partitionBy(*keys).orderBy(F.desc(CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
    carries = []
    for out in specs:
        carries.append(F.last("_l_" + out, ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, -1)).alias("_p_" + out))
        if out in back:
            carries.append(F.last("_f_" + out, ignorenulls=True).over(wc_rev).alias("_n_" + out))
    carry = summ.select(*keys, F.col(CHUNK).alias(PART), *carries)
    d = d.join(carry if cut is None else F.broadcast(shared(carry)), [*keys, PART], "left")
    filled = {}
    for out, (raw, default) in specs.items():
        # a partition that starts at the series' first row has nothing before it to carry
        parts = [F.col("_ff_" + out), F.when(F.col("_from") > 1, F.col("_p_" + out))]
        if out in back:
            parts += [F.col("_bf_" + out), F.col("_n_" + out)]
        filled[out] = F.coalesce(*parts, F.lit(float(default)))
    d = d.withColumns(filled)
    drop = [p + out for out in specs for p in ("_ff_", "_p_", "_bf_", "_n_")] + [raw for raw, _ in specs.values()]
    return d.drop("_from", *drop)


def running_many(df: DataFrame, specs: dict, key: str | Sequence[str] = "symbol", kind: str = "sum", cut: DataFrame | None = None) -> DataFrame:
    """Running sums (or products) of several columns with one carry join: out -> value column.

    ``cut`` is as for :func:`fill_forward_many`.
    """
    agg, unit, combine = _RUNNING[kind]
    keys = _keys(key)
    df = shared(df) if cut is None else df
    pw = part_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    d = df.withColumns({"_loc_" + out: agg(F.when(F.col(CORE), F.col(val)).otherwise(F.lit(unit))).over(pw) for out, val in specs.items()})
    summ = (df if cut is None else cut).where(F.col(CORE)).groupBy(*keys, CHUNK).agg(*[agg(val).alias("_t_" + out) for out, val in specs.items()])
    wc = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summ.select(*keys, F.col(CHUNK).alias(PART), *[agg("_t_" + out).over(wc).alias("_c_" + out) for out in specs])
    d = d.join(carry if cut is None else F.broadcast(shared(carry)), [*keys, PART], "left")
    d = d.withColumns(
        {out: F.when(F.col("_c_" + out).isNull(), F.col("_loc_" + out)).otherwise(combine(F.col("_loc_" + out), F.col("_c_" + out))) for out in specs}
    )
    return d.drop(*[p + out for out in specs for p in ("_loc_", "_c_")])
