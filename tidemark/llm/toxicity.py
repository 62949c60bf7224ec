"""Toxicity by a support vector machine on a gapped subsequence kernel.

Two words are alike when they share many three-letter subsequences; a gap
costs a constant factor for each letter it spans, so "idxiot" stays close to
"idiot". Marks put between letters are dropped and single letters spelled out
with spaces are read as one word. Landmark words chosen from labelled
sentences give a Nystrom approximation of the kernel, on which a linear
support vector machine separates toxic sentences from others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

DECAY = 0.7
SPAN = 6
ALIKE = 0.7
CUTOFF = 0.3
CACHE = 1_000_000

SENTENCE_END = re.compile(r"[.!?\n]+\s")
SPELLED = re.compile(r"(?<!\S)\w(?:\s\w){2,}(?!\S)")


def letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def subsequences(words: Sequence[str], wanted: np.ndarray | None = None, span: int = SPAN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word index, subsequence code, weight) of every word's three-letter subsequences.

    A mark for the start of the word counts as its first letter. A
    subsequence that occurs several times is listed as often. ``wanted``
    keeps only codes for which it holds true. ``span`` limits the letters
    that a subsequence reaches over.
    """
    size = np.array([len(w) + 1 for w in words], np.int64)
    codes = np.frombuffer("".join("`" + w for w in words).encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    codes = np.where((codes >= 96) & (codes <= 122), codes - 96, 27 + codes % 5)
    of = np.repeat(np.arange(len(words)), size)
    found = []
    for last in range(2, span):
        inside = np.flatnonzero(of[: max(0, len(of) - last)] == of[last:])
        ends = codes[inside] << 10 | codes[inside + last]
        for middle in range(1, last):
            code = ends | codes[inside + middle] << 5
            keep = slice(None) if wanted is None else np.flatnonzero(wanted[code])
            found.append((of[inside[keep]], code[keep], np.full(len(code[keep]), DECAY ** (last - 2))))
    word, code, weight = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(word, kind="stable")
    return word[order], code[order], weight[order]


@dataclass
class ToxicityModel:
    """Landmark features, the separating direction over landmark similarities, and the score's scale."""

    table: np.ndarray
    landmarks: np.ndarray
    direction: np.ndarray
    bias: float
    scale: np.ndarray

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Kernel values between words and landmarks, 1 if a landmark is part of the word; below ``ALIKE`` they count as none.

        Only words with some subsequence of a landmark in a row are compared.
        """
        out = np.zeros((len(words), self.landmarks.shape[1]))
        near = np.unique(subsequences(words, self.table >= 0, 3)[0])
        word, code, weight = subsequences([words[i] for i in near], self.table >= 0)
        if len(word):
            word = near[word]
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            out[word[first]] = np.add.reduceat(self.landmarks[self.table[code]] * weight[:, None], first)
        return np.where(out >= ALIKE, np.minimum(out, 1), 0)


def words_of(text: str) -> list[str]:
    """Lower-case words, and words spelled out in single letters."""
    low = text.lower()
    return low.split() + ["".join(m.group().split()) for m in SPELLED.finditer(low)]


class WordSimilarities:
    """Similarities of words that resemble some landmark, remembered between texts up to a fixed number of words."""

    def __init__(self, model: ToxicityModel):
        self.model, self.seen, self.near = model, set(), {}

    def learn(self, texts: Iterable[list[str]]) -> None:
        if len(self.seen) > CACHE:
            self.seen, self.near = set(), {}
        new = list(set().union(*texts) - self.seen)
        self.seen.update(new)
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            found = self.model.similarities([letters(w) for w in part])
            for i in np.flatnonzero(found.any(1)):
                self.near[part[i]] = found[i]

    def evidence(self, text: str, words: list[str]) -> tuple[float, float]:
        """The largest signed distance from the separating plane among a text's sentences, and the logarithm of the share of toxic words."""
        model, best, toxic = self.model, self.model.bias, 0
        if not self.near.keys().isdisjoint(words):
            for sentence in SENTENCE_END.split(text):
                near = [self.near[w] for w in words_of(sentence) if w in self.near]
                if near:
                    best = max(best, float(np.max(near, 0) @ model.direction + model.bias))
                    toxic += int((np.array(near) @ model.direction + model.bias > 0).sum())
        return best, float(np.log((toxic + 0.2) / (len(words) + 20)))


def _separate(x: np.ndarray, y: np.ndarray, cost: float = 1.0, epochs: int = 10, seed: int = 5) -> tuple[np.ndarray, float]:
    """Direction and bias of a linear support vector machine, by dual coordinate descent on the hinge loss."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    norm, held, w = (x1**2).sum(1), np.zeros(len(x1)), np.zeros(x1.shape[1])
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(x1)):
            new = min(max(held[i] - (y[i] * (x1[i] @ w) - 1) / norm[i], 0.0), cost)
            w += (new - held[i]) * y[i] * x1[i]
            held[i] = new
    return w[:-1], float(w[-1])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights (the last a constant) of a logistic regression, by Newton steps with a light penalty."""
    d = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(d.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(d @ w, -30, 30)))
        w -= np.linalg.solve((d * (p * (1 - p))[:, None]).T @ d + 0.01 * np.eye(len(w)), d.T @ (p - y) + 0.01 * w)
    return w


def choose_landmarks(rows: Sequence[tuple[int, set[str]]], most: int) -> list[str]:
    """Word beginnings (whole words included) that mark toxic texts, the most telling first.

    ``rows`` has each text's label and distinct words. A beginning must occur
    in three toxic texts and in a fiftieth of them, and be at least five times
    as common there as elsewhere. One that begins another is taken only once.
    """
    n1 = sum(y for y, _ in rows)
    n0 = len(rows) - n1
    stems = [{w[:n] for w in words for n in range(3, min(len(w), 12) + 1)} for _, words in rows]
    toxic = Counter(s for (y, _), found in zip(rows, stems, strict=True) if y for s in found)
    toxic = {s: c for s, c in toxic.items() if c >= max(3, n1 / 50)}
    clean = Counter(s for (y, _), found in zip(rows, stems, strict=True) if not y for s in found & toxic.keys())
    surplus = {s: (c / n1 - clean[s] / n0) / np.sqrt(c + clean[s]) for s, c in toxic.items() if c / n1 >= 5 * clean[s] / n0}
    chosen: list[str] = []
    for stem in sorted(surplus, key=lambda s: (-round(surplus[s], 9), -len(s), s)):
        if len(chosen) < most and not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return chosen


def train(examples: Sequence[tuple[str, int]], landmarks: int = 48) -> ToxicityModel | None:
    """Fit the machine to (text, label) pairs; None if a label is missing from them or no word tells them apart.

    Sentences carry their text's label. All that resemble a landmark are
    trained on, and one of the others for each text, as those are all alike.
    """
    rows = [(t, y, {letters(w) for w in words_of(t)}) for t, y in examples]
    if len({y for _, y, _ in rows}) < 2:
        return None
    chosen = choose_landmarks([(y, words) for _, y, words in rows], landmarks)
    if not chosen:
        return None
    word, code, weight = subsequences(chosen)
    codes, at = np.unique(code, return_inverse=True)
    table = np.full(32768, -1, np.int64)
    table[codes] = np.arange(len(codes))
    matrix = np.zeros((len(codes), len(chosen)))
    np.add.at(matrix, (at, word), weight)
    matrix /= (matrix**2).sum(0)
    unit = matrix / np.sqrt((matrix**2).sum(0))
    values, vectors = np.linalg.eigh(unit.T @ unit)
    whiten = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0) + 0.1)) @ vectors.T
    model = ToxicityModel(table, matrix, np.zeros(len(chosen)), 0.0, np.zeros(3))
    near = WordSimilarities(model)
    near.learn(words_of(t) for t, _, _ in rows)
    x, y = [], []
    for text, label, _ in rows:
        plain = True
        for sentence in SENTENCE_END.split(text):
            found = [near.near[w] for w in words_of(sentence) if w in near.near]
            if found or plain:
                x.append(np.max(found, 0) if found else np.zeros(len(chosen)))
                y.append(2 * label - 1)
                plain = plain and bool(found)
    direction, model.bias = _separate(np.array(x) @ whiten, np.array(y, float))
    model.direction = whiten @ direction
    model.scale = _logistic(np.array([near.evidence(t, words_of(t)) for t, _, _ in rows]), np.array([y for _, y, _ in rows], float))
    return model


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Probability (0 to 1) that each text is toxic, from its most toxic sentence and its share of toxic words.

    NULL counts as the empty text. Without a trained model every text gets 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        similar = WordSimilarities(model)
        for texts in batches:
            out = []
            for at in range(0, len(texts), 256):
                part = [t or "" for t in texts.iloc[at : at + 256]]
                words = [words_of(t) for t in part]
                similar.learn(words)
                out += [similar.evidence(t, w) for t, w in zip(part, words, strict=True)]
            yield pd.Series(1 / (1 + np.exp(-(np.array(out, float).reshape(-1, 2) @ model.scale[:2] + model.scale[2]))))

    return score(text)
