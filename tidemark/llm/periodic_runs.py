"""Periodic runs of words, found on a grammar of the text.

A run is a stretch of words that repeats its own beginning at least four
times over: words ``period`` apart are the same, no shorter period holds, and
neither neighbour continues it. Texts are compressed by Re-Pair: the most
frequent pair of neighbouring symbols becomes a new symbol, until no pair
repeats; what is left is joined into a balanced tree. Every run then crosses
the boundary between the two halves of some symbol that holds it whole. So
the runs across each symbol's boundary are computed once, translated to every
place where the symbol stands, and overlapping pieces are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
BATCH_WORDS = 1 << 21

RUNS = "runs array<struct<start long, length long, period long>>, collapsed string"


def agreement(ids: np.ndarray, one: np.ndarray, two: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words agree in a row from each of ``one`` and ``two`` on (``step`` 1) or back (-1), up to ``room``."""
    length = np.zeros(len(one), np.int64)
    active, width = np.flatnonzero(room > 0), 4
    while len(active):
        take = np.minimum(width, room[active] - length[active])
        first = np.cumsum(take) - take
        offset = np.arange(take.sum()) - np.repeat(first, take) + np.repeat(length[active], take)
        same = ids[np.repeat(one[active], take) + step * offset] == ids[np.repeat(two[active], take) + step * offset]
        whole = np.logical_and.reduceat(same, first)
        stop = np.minimum.reduceat(np.where(same, np.iinfo(np.int64).max, offset), first)
        length[active] = np.where(whole, length[active] + take, stop)
        active, width = active[whole & (length[active] < room[active])], width * 2
    return length


def crossing_runs(ids: np.ndarray, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs across ``middle`` within ``[begin, end)`` of each symbol, as (symbol, start, end, period).

    At least two periods of such a run lie on one side of the boundary, so a
    period is tried only if the words next to the boundary repeat after it.
    """
    found = []
    for after in (True, False):
        most = np.minimum((end - middle if after else middle - begin) // 2, (end - begin) // MIN_PERIODS)
        symbol = np.repeat(np.arange(len(begin)), most)
        period = np.arange(len(symbol)) - np.repeat(np.cumsum(most) - most, most) + 1
        for part in (lambda q: 0, lambda q: q - 1, lambda q: q // 2, lambda q: q // 4, lambda q: 3 * q // 4):
            at = middle[symbol] + part(period) if after else middle[symbol] - 1 - part(period)
            same = ids[at] == ids[at + period if after else at - period]
            symbol, period = symbol[same], period[same]
        while len(symbol):
            head = np.flatnonzero(np.diff(symbol, prepend=-1))
            s, q = symbol[head], period[head]
            base = middle[s] if after else middle[s] - q
            lo = base - agreement(ids, base - 1, base - 1 + q, base - begin[s], -1)
            hi = base + agreement(ids, base, base + q, end[s] - q - base, 1) + q
            beside = hi - middle[s] if after else middle[s] - lo
            good = (hi - lo >= np.maximum(MIN_WORDS, MIN_PERIODS * q)) & (beside >= 2 * q)
            found.append((s[good], lo[good], hi[good], q[good]))
            # a longer period that repeats inside this run is a multiple of this one
            of = np.cumsum(np.diff(symbol, prepend=-1) > 0) - 1
            inside = middle[symbol] + 2 * period <= hi[of] if after else middle[symbol] - 2 * period >= lo[of]
            inside[head] = True
            symbol, period = symbol[~inside], period[~inside]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def most_frequent(rank: np.ndarray) -> np.ndarray:
    """Positions of pairs that outrank the pairs they overlap; in a stretch of one pair, every second position."""
    first = np.flatnonzero(np.diff(rank, prepend=-1))
    value = np.concatenate([[0], rank[first], [0]])
    wins = (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:])
    size = np.diff(first, append=len(rank))
    offset = np.arange(len(rank)) - np.repeat(first, size)
    return np.flatnonzero(np.repeat(wins, size) & (offset % 2 == 0))


def grammar(ids: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Re-Pair on many texts at once: ``text`` numbers the text of each word.

    Yields the places of new symbols as (rule, begin, middle, end), one round
    at a time. A round replaces every pair that is more frequent in its text
    than all pairs it overlaps, which one by one would be replaced likewise.
    """
    symbol, begin, end, fresh = ids.astype(np.int64), np.arange(len(ids)), np.arange(len(ids)) + 1, len(ids)
    settled = []
    while len(symbol):
        beside = np.flatnonzero(text[:-1] == text[1:])
        pair = (text[beside] * fresh + symbol[beside]) * fresh + symbol[beside + 1]
        _, rule, count = np.unique(pair, return_inverse=True, return_counts=True)
        rank = np.zeros(len(symbol), np.int64)
        rank[beside] = np.where(count[rule] > 1, count[rule] * len(count) + rule + 1, 0)
        chosen = most_frequent(rank)
        compressible = np.zeros(text[-1] + 1, bool)
        compressible[text[chosen]] = True
        yield rank[chosen], begin[chosen], end[chosen], end[chosen + 1]
        symbol[chosen] = fresh + np.unique(rank[chosen], return_inverse=True)[1]
        fresh += len(count)
        end[chosen] = end[chosen + 1]
        keep = np.ones(len(symbol), bool)
        keep[chosen + 1] = False
        live = compressible[text]
        settled.append((begin[keep & ~live], end[keep & ~live], text[keep & ~live]))
        symbol, begin, end, text = (x[keep & live] for x in (symbol, begin, end, text))
        if len(symbol):
            symbol = np.unique(symbol, return_inverse=True)[1]
            fresh = symbol.max() + 1
    begin, end, text = (np.concatenate(x) for x in zip(*settled, strict=True)) if settled else (begin, end, text)
    order = np.argsort(begin)
    begin, end, text = begin[order], end[order], text[order]
    while len(begin):
        first = np.flatnonzero(np.diff(text, prepend=-1))
        offset = np.arange(len(text)) - np.repeat(first, np.diff(first, append=len(text)))
        chosen = np.flatnonzero((offset[:-1] % 2 == 0) & (text[:-1] == text[1:]))
        if not len(chosen):
            return
        yield np.arange(len(chosen)), begin[chosen], end[chosen], end[chosen + 1]
        end[chosen] = end[chosen + 1]
        keep = np.ones(len(text), bool)
        keep[chosen + 1] = False
        begin, end, text = begin[keep], end[keep], text[keep]


def merged(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of one period that overlap by a whole period, joined; sorted by start, then period."""
    if not len(start):
        return start, end, period
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    apart = period * (end.max() + 1)
    reach = np.maximum.accumulate(end + apart) - apart
    new = np.ones(len(start), bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] > reach[:-1] - period[1:])
    first = np.flatnonzero(new)
    start, end, period = start[first], np.maximum.reduceat(end, first), period[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def runs_of_words(ids: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """All runs (start, end, period) in numbered words; none reaches over two texts."""
    pieces = [(np.zeros(0, np.int64),) * 3]
    for rule, begin, middle, end in grammar(ids, text):
        long = end - begin >= MIN_WORDS
        rule, begin, middle, end = rule[long], begin[long], middle[long], end[long]
        if not len(rule):
            continue
        order = np.argsort(rule, kind="stable")
        first = order[np.flatnonzero(np.diff(rule[order], prepend=-1))]
        symbol, lo, hi, period = crossing_runs(ids, begin[first], middle[first], end[first])
        size = np.diff(np.flatnonzero(np.diff(rule[order], prepend=-1)), append=len(rule))
        times = size[symbol]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        place = begin[order[np.repeat((np.cumsum(size) - size)[symbol], times) + nth]] - np.repeat(begin[first][symbol], times)
        pieces.append((np.repeat(lo, times) + place, np.repeat(hi, times) + place, np.repeat(period, times)))
    return merged(*(np.concatenate(x) for x in zip(*pieces, strict=True)))


def find_in_batch(words: list[list[bytes]]) -> Iterator[tuple[list[dict], str]]:
    """Each text's runs and what is left of it when every run keeps only its first period."""
    sizes = np.array([len(w) for w in words])
    ids = pd.factorize(np.array([w for ws in words for w in ws] + [None], dtype=object)[:-1])[0].astype(np.int64)
    start, end, period = runs_of_words(ids, np.repeat(np.arange(len(words)), sizes))
    drop = np.zeros(len(ids) + 1, np.int64)
    np.add.at(drop, start + period, 1)
    np.add.at(drop, end, -1)
    dropped = np.cumsum(drop) > 0
    first = np.cumsum(sizes) - sizes
    edge = np.searchsorted(start, np.append(first, len(ids)))
    for i, ws in enumerate(words):
        at = slice(edge[i], edge[i + 1])
        runs = [
            {"start": int(s), "length": int(n), "period": int(q)}
            for s, n, q in zip(start[at] - first[i], end[at] - start[at], period[at], strict=True)
        ]
        if runs:
            ws = [w for w, gone in zip(ws, dropped[first[i] : first[i] + sizes[i]].tolist(), strict=True) if not gone]
        yield runs, b" ".join(ws).decode("utf-8", "replace")


def runs_in_texts(texts: pd.Series) -> pd.DataFrame:
    """``runs`` and ``collapsed`` of each text, some ``BATCH_WORDS`` words at a time."""
    out: list[tuple[list[dict], str]] = []
    waiting: list[list[bytes]] = []
    size = 0
    for text in texts:
        waiting.append((text or "").encode("utf-8", "replace").split())
        size += len(waiting[-1])
        if size >= BATCH_WORDS:
            out += find_in_batch(waiting)
            waiting, size = [], 0
    if waiting:
        out += find_in_batch(waiting)
    return pd.DataFrame(out, columns=["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """A text's ``runs`` (start and period in words, length in words) and its ``collapsed`` form.

    Words are split at ASCII white space. ``collapsed`` joins by single spaces
    the words that remain when each run keeps its first period only. NULL,
    empty and blank texts have no runs and collapse to an empty string.
    """
    return F.pandas_udf(runs_in_texts, RUNS)(text)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its strongest one, and digests of the runs and the collapsed text.

    The strongest run has the greatest length in periods; of equals, the first
    start and then the shortest period. A document without runs has NULL there.
    ``runs_sha256`` covers ``start,length,period`` lines in order of start and period.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    strength = lambda r: F.struct((r["length"] / r["period"]).alias("times"), -r["start"], -r["period"], r.alias("run"))
    best = F.array_max(F.transform("runs", strength))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
