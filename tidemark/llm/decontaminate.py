"""Benchmark decontamination: BM25 over an inverted index of test items with block-max bounds.

The test items are the indexed side. Every document is cut into overlapping
passages and each passage is a query. Scores are scaled so that a passage
holding all of an item's words reaches 1. Bounds skip what can't reach the
threshold: first the sum of each word's best score in the whole index, then
its best score in each block of items. What remains is scored in full, and an
item is reported only if the passage repeats enough of its word shingles, in
the question and in the answer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
UNIT_WORDS = 64
BLOCK_UNITS = 8
QUERIES_AT_ONCE = 512
INDEX_ITEMS = 2000
INDEX_BYTES = 16 << 20
SEPARATORS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words; white space and ASCII punctuation separate them."""
    return text.lower().encode("utf-8", "replace").translate(SEPARATORS).split()


def shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


class ItemIndex:
    """An inverted index of test items. Items over ``UNIT_WORDS`` words are indexed in units of that length."""

    def __init__(self, items: list[tuple[int, str]], threshold: float = 0.75, overlap: float = 0.8, shingle_words: int = 5):
        self.threshold, self.overlap, self.shingle_words = threshold, overlap, shingle_words
        self.items, self.parts, self.unit_item, units = [], [], [], []
        for item_id, text in items:
            question, _, answer = (text or "").rpartition("?")
            parts = [words_of(question), words_of(answer)]
            words = [w for p in parts for w in p]
            if not words:
                continue
            self.parts.append((len(words), [s for p in parts if (s := shingles(p, shingle_words))]))
            for at in range(0, len(words), UNIT_WORDS):
                self.unit_item.append(len(self.items))
                units.append(Counter(words[at : at + UNIT_WORDS]))
            self.items.append(item_id)
        self.terms = {t: i for i, t in enumerate(sorted({t for u in units for t in u}))}
        held = np.zeros(len(self.terms))
        for u in units:
            held[[self.terms[t] for t in u]] += 1
        idf = np.log(1 + (len(units) - held + 0.5) / (held + 0.5))
        mean = np.mean([u.total() for u in units]) if units else 1.0
        term, unit, score = [], [], []
        for k, u in enumerate(units):
            ids, tf = np.array([self.terms[t] for t in u]), np.array(list(u.values()), float)
            s = idf[ids] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * u.total() / mean))
            term.append(ids)
            unit.append(np.full(len(ids), k))
            score.append(s / s.sum())
        self.unit = np.concatenate(unit) if units else np.zeros(0, int)
        term = np.concatenate(term) if units else np.zeros(0, int)
        score = np.concatenate(score) if units else np.zeros(0)
        order = np.lexsort((self.unit, term))
        self.unit, self.score = self.unit[order], score[order]
        self.first = np.searchsorted(term[order], np.arange(len(self.terms) + 1))
        self.best = np.zeros(len(self.terms) + 1, np.float32)
        np.maximum.at(self.best, term[order], self.score.astype(np.float32))
        self.block_best = np.zeros((len(self.terms) + 1, -(-len(units) // BLOCK_UNITS)), np.float32)
        np.maximum.at(self.block_best, (term[order], self.unit // BLOCK_UNITS), self.score.astype(np.float32))

    def score_open(self, terms: np.ndarray, blocks: np.ndarray) -> list[tuple[int, float]]:
        """(unit, score) of the units in open ``blocks`` that a passage with these distinct terms scores at the threshold or above."""
        at = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in terms])
        at = at[blocks[self.unit[at] // BLOCK_UNITS]]
        total = np.bincount(self.unit[at], self.score[at])
        return [(int(u), float(total[u])) for u in np.flatnonzero(total >= self.threshold)]

    def candidates(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """(first word of the passage, unit, score) for passages of two unit lengths, one starting at each unit length."""
        none = len(self.terms)
        halves = max(2, -(-len(words) // UNIT_WORDS))
        ids = np.full(halves * UNIT_WORDS, none, np.int32)
        ids[: len(words)] = np.fromiter(map(self.terms.get, words, repeat(none)), np.int32, len(words))
        halved = ids.reshape(halves, UNIT_WORDS)
        for at in range(0, halves - 1, QUERIES_AT_ONCE):
            part = halved[at : at + QUERIES_AT_ONCE + 1]
            passages = np.sort(np.hstack([part[:-1], part[1:]]), axis=1)
            passages[:, 1:][passages[:, 1:] == passages[:, :-1]] = none
            for k in np.flatnonzero(self.best[passages].sum(1) >= self.threshold - 1e-4):
                terms = passages[k][passages[k] != none]
                blocks = self.block_best[terms].sum(0) >= self.threshold - 1e-4
                if blocks.any():
                    for unit, score in self.score_open(terms, blocks):
                        yield (at + k) * UNIT_WORDS, unit, score

    def matches(self, text: str | None) -> list[tuple[int, float, float]]:
        """(item id, score, shingle overlap) for each item that the text repeats."""
        words = words_of(text or "")
        found: dict[int, tuple[float, float]] = {}
        for start, unit, score in self.candidates(words) if words and self.items else ():
            item = self.unit_item[unit]
            length, parts = self.parts[item]
            near = words[max(0, start - length) : start + 2 * UNIT_WORDS + length]
            share = min(len(p & shingles(near, len(next(iter(p))))) / len(p) for p in parts)
            if share >= self.overlap:
                found[item] = max(found.get(item, (0.0, 0.0)), (score, share))
        return [(self.items[i], *found[i]) for i in sorted(found)]


def item_indexes(items: DataFrame, **options) -> list[ItemIndex]:
    """Indexes over all of ``items`` (``item_id``, ``text``), each of bounded size.

    Rows come to the driver as a stream and are cut into indexes of at most
    ``INDEX_ITEMS`` items and ``INDEX_BYTES`` of text (or one longer item), so
    what is sent to the executors at once has a fixed bound. NULL texts match
    nothing.
    """
    found, part, size = [], [], 0
    for r in items.where("text IS NOT NULL").select("item_id", "text").orderBy("item_id", "text").toLocalIterator():
        if part and (len(part) == INDEX_ITEMS or size + len(r["text"]) > INDEX_BYTES):
            found.append(ItemIndex(part, **options))
            part, size = [], 0
        part.append((r["item_id"], r["text"]))
        size += len(r["text"])
    return [*found, ItemIndex(part, **options)] if part else found


def item_matches(text: Column, index: ItemIndex) -> Column:
    """For each text an array of (``item_id``, ``score``, ``overlap``); empty for NULL and for clean texts."""

    @F.pandas_udf("array<struct<item_id: long, score: double, overlap: double>>")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "score", "overlap"), m, strict=True)) for m in index.matches(t)] for t in texts])

    return match(text)


def contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """One row (``doc_id``, ``item_id``, ``score``, ``overlap``) for each test item that a document repeats."""
    found = docs.sparkSession.createDataFrame([], docs.select("doc_id").schema.add("item_id", "long").add("score", "double").add("overlap", "double"))
    for index in item_indexes(items, **options):
        found = found.union(docs.select("doc_id", F.inline(item_matches(F.col("text"), index))))
    return found


def without_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs``, all columns, without the rows that repeat a test item."""
    for index in item_indexes(items, **options):
        docs = docs.where(F.size(item_matches(F.col("text"), index)) == 0)
    return docs
