"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent letter n-grams in order. A
document is given the language whose profile has its own most frequent
n-grams least out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
EDGE = 1
PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else the word edge."""
    codes = np.arange(0x110000, dtype=np.int64)
    return np.where(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000), codes, EDGE)


def gram_counts(text: str, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter n-grams of 1 to ``longest`` (at most 3) characters, as integers, with their counts.

    Letters are lower-cased; everything else marks a word edge, which takes
    part in n-grams at either end. Long texts are counted in pieces.
    """
    totals: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    for start in range(0, len(text), PIECE):
        codes = _letters()[np.frombuffer(text[start : start + PIECE + longest - 1].lower().encode("utf-32-le", "replace"), "<u4")]
        codes = np.concatenate(([EDGE], codes, [EDGE]))
        codes = codes[np.concatenate(([True], (codes[1:] != EDGE) | (codes[:-1] != EDGE)))]
        if len(codes) < 2:
            continue
        grams = [codes[codes != EDGE]]
        if longest > 1:
            grams.append(codes[:-1] << 21 | codes[1:])
        if longest > 2:
            grams.append((codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[codes[1:-1] != EDGE])
        found = np.sort(np.concatenate(grams))
        first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
        totals = merge_counts([totals, (found[first], np.diff(np.append(first, len(found))))]) if len(totals[0]) else (found[first], np.diff(np.append(first, len(found))))
    return totals


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by the n-gram itself."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, longest: int = 3, size: int = 300) -> dict[str, list[int]]:
    """Profiles by language from all rows of ``docs`` (``text``, ``lang``); rows with a NULL are skipped.

    The corpus is counted on the executors. Only ``size`` n-grams for each
    language come to the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list] = {}

        def flush(lang: str) -> pd.DataFrame:
            grams, counts = merge_counts(held.pop(lang))
            return pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                parts = held.setdefault(lang, [])
                parts.append(gram_counts(text, longest))
                if len(parts) == 256:
                    parts[:] = [merge_counts(parts)]
                    if len(parts[0][0]) > 500_000:
                        yield flush(lang)
        for lang in list(held):
            yield flush(lang)

    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    totals = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for r in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


def identify(text: Column, profiles: dict[str, list[int]], longest: int = 3, size: int = 300) -> Column:
    """Struct of ``lang`` and ``score`` for each text.

    ``score`` is how much nearer the best profile is than the second: 0 for a
    tie (the first name in order wins), 1 for a perfect match or if there is
    only one profile. A NULL text, one without letters, or an empty set of
    profiles gives ``und`` and 0.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
    ranks = np.full((len(known) + 1, len(langs)), -1, np.int64)
    for k, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def one(value: str | None) -> tuple[str, float]:
        grams = ranked(*gram_counts(value or "", longest), size)
        if not len(grams) or not langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(known, grams)
        at[np.append(known, -1)[at] != grams] = len(known)
        there = ranks[at]
        apart = np.where(there < 0, size, np.abs(there - np.arange(len(grams))[:, None])).sum(0)
        order = np.argsort(apart, kind="stable")
        if len(langs) == 1:
            return langs[0], 1.0
        best, second = apart[order[:2]]
        return langs[order[0]], float(1 - best / second) if second else 0.0

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=["lang", "score"])

    return predict(text)
