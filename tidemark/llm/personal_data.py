"""Personal data in text: exact patterns, and a semi-Markov conditional random field for looser forms.

The patterns find e-mail addresses, IPv4 addresses, card numbers and phone
numbers as they are usually written. The random field scores whole candidate
spans around digits and at-signs by features of the span as a whole and picks
the best set of non-overlapping spans with their kinds. It learns from the
spans that the patterns find, some of them rewritten into forms that the
patterns miss, such as "ann at mail dot example dot com".
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SAMPLE_TEXTS = 1000
SAMPLE_TEXT_CHARS = 20_000
LONGEST = 40
MARGIN = 24

Span = tuple[str, int, int]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PLUS = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s|[^\w\s]|_")
HINT = re.compile(r"[0-9](?:[^\w\n]{0,2}[0-9]){5,}|@|\b(?:at|AT)\b(?=[^.\n]{1,40}\b(?:dot|DOT)\b)")


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """What the exact patterns find, as (kind, start, end) in code points, in order of start and then kind.

    Within a kind, matches are taken from the left without overlap. A match
    that fails its kind's check (address parts up to 255, 12 to 19 digits with
    a valid check digit, 9 to 15 digits) is dropped.
    """
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    for m in DOTTED.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in DIGITS.finditer(text):
        if 12 <= len(d := _digits(m.group())) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    for m in PLUS.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            found.append(("phone", *m.span()))
    return in_order(found)


def in_order(spans: Sequence[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches around digits and at-signs that can hold personal data, with some text on both sides."""
    found: list[tuple[int, int]] = []
    for m in HINT.finditer(text):
        start, end = max(0, m.start() - MARGIN), min(len(text), m.end() + 2 * MARGIN)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def span_features(text: str, start: int, end: int) -> list[str] | None:
    """Features of a whole candidate span; None if it can't be personal data."""
    span = text[start:end]
    first, last = span[0], span[-1]
    if not (first.isalnum() or first in "+(") or not last.isalnum():
        return None
    words = span.lower().split()
    mail = "@" in span or "at" in words[1:-1]
    digits = _digits(span)
    if words[-1] in ("at", "dot") or words[0] in ("at", "dot"):
        return None
    if not mail and (len(digits) < 4 or any(c.isalpha() for c in span)):
        return None
    before, after = text[start - 1 : start], text[end : end + 1]
    cut = ("cut " if before.isalnum() or after.isalnum() or before in tuple("+@.-_%") and before else "") + ("mail" if mail else "number")
    if mail:
        dots = span.count(".") + words.count("dot")
        strays = [w for w in re.split(r"[\s.@_%+-]+", span.lower()) if w]
        gaps = sum(a.isalnum() and b.isalnum() and {a, b}.isdisjoint({"at", "dot"}) for a, b in zip(words, words[1:], strict=False))
        longer = bool(re.match(r"(?:\.|\s+dot\s+)\w", text[end : end + 8])) or bool(re.search(r"\w(?:\.|\s+dot\s+)$", text[max(0, start - 8) : start]))
        return [cut, f"ats {min(3, span.count('@') + words.count('at'))}", f"dots {min(2, dots)}", f"apart {min(2, gaps)}", f"short {len(strays) < 3}", f"longer {longer}"]
    parts = re.split(r"[^0-9]+", span.strip("+("))
    dotted = re.fullmatch(r"[0-9.]+", span) is not None
    byte = all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    marks = "".join(sorted(set(re.sub(r"[0-9 ]", "", span))))[:4]
    size = len(digits)
    kind = "card" if 12 <= size <= 19 and luhn(digits) else "long" if size > 15 else "mid" if size > 8 else "short"
    return [cut, f"dotted {dotted} parts {min(5, len(parts))} byte {byte}", f"digits {kind}", f"digits {kind} plus {first == '+'} round {'(' in marks}", f"parts {min(6, len(parts))} plus {first == '+'}", f"marks {marks}"]


class SpanField:
    """A semi-Markov conditional random field over tokens with spans of up to ``LONGEST`` tokens."""

    def __init__(self) -> None:
        self.names: dict[str, int] = {}
        self.weights = np.zeros((1, len(KINDS)))

    def candidates(self, text: str, learn: bool = False) -> tuple[int, list[tuple[int, int, int, int]], np.ndarray]:
        """Tokens, candidate spans as (first token, end token, start, end) by end, and their feature numbers (0: unknown)."""
        tokens = [m.span() for m in TOKEN.finditer(text)]
        spans, rows = [], []
        for j in range(1, len(tokens) + 1):
            for i in range(j - 1, max(-1, j - 1 - LONGEST), -1):
                if text[tokens[i][0]] == "\n":
                    break
                features = span_features(text, tokens[i][0], tokens[j - 1][1])
                if features:
                    spans.append((i, j, tokens[i][0], tokens[j - 1][1]))
                    rows.append([self.names.setdefault(f, len(self.names) + 1) if learn else self.names.get(f, 0) for f in ["any", *features]])
        return len(tokens), spans, np.array(rows, np.int64).reshape(len(rows), 7)

    def best(self, text: str) -> list[Span]:
        """The highest-scoring set of non-overlapping spans and their kinds."""
        n, spans, features = self.candidates(text)
        if not spans:
            return []
        scores = self.weights[features].sum(1)
        kind = scores.argmax(1)
        top, back, at = np.zeros(n + 1), [-1] * (n + 1), 0
        for j in range(1, n + 1):
            top[j] = top[j - 1]
            while at < len(spans) and spans[at][1] == j:
                if top[spans[at][0]] + scores[at, kind[at]] > top[j]:
                    top[j], back[j] = top[spans[at][0]] + scores[at, kind[at]], at
                at += 1
        found, j = [], n
        while j:
            k = back[j]
            if k >= 0:
                found.append((KINDS[kind[k]], spans[k][2], spans[k][3]))
            j = spans[k][0] if k >= 0 else j - 1
        return found[::-1]

    def fit(self, examples: Sequence[tuple[str, list[Span]]], epochs: int = 12, rate: float = 0.3) -> SpanField:
        """Raise the probability of each example's spans by gradient steps, with all other ways to cut it summed up exactly."""
        data = []
        for text, spans in examples:
            n, found, features = self.candidates(text, learn=True)
            if found:
                at = {(s, e): k for k, (_, _, s, e) in enumerate(found)}
                data.append((n, found, features, [(at[s, e], KINDS.index(kind)) for kind, s, e in spans if (s, e) in at]))
        self.weights = np.zeros((len(self.names) + 1, len(KINDS)))
        square = np.ones_like(self.weights)
        rng = np.random.default_rng(11)
        for _ in range(epochs):
            for k in rng.permutation(len(data)):
                n, found, features, truth = data[k]
                scores = self.weights[features].sum(1)
                whole = np.logaddexp.reduce(scores, axis=1)
                left, right, at = np.zeros(n + 1), np.zeros(n + 1), 0
                for j in range(1, n + 1):
                    left[j] = left[j - 1]
                    while at < len(found) and found[at][1] == j:
                        left[j] = np.logaddexp(left[j], left[found[at][0]] + whole[at])
                        at += 1
                by_start = sorted(range(len(found)), key=lambda x: -found[x][0])
                at = 0
                for i in range(n - 1, -1, -1):
                    right[i] = right[i + 1]
                    while at < len(by_start) and found[by_start[at]][0] == i:
                        right[i] = np.logaddexp(right[i], right[found[by_start[at]][1]] + whole[by_start[at]])
                        at += 1
                ends = np.array([(i, j) for i, j, _, _ in found])
                slope = np.exp(left[ends[:, 0]] + right[ends[:, 1]] - left[n])[:, None] * np.exp(scores - whole[:, None]) * np.exp(whole)[:, None]
                for c, kind in truth:
                    slope[c, kind] -= 1
                gradient = np.zeros_like(self.weights)
                np.add.at(gradient, features, slope[:, None])
                gradient += 1e-3 * self.weights
                square += gradient**2
                self.weights -= rate * gradient / np.sqrt(square)
                self.weights[0] = 0
        return self


def looser(text: str, spans: list[Span], turn: int) -> tuple[str, list[Span]]:
    """The same text with its spans rewritten into forms that the exact patterns miss."""
    out, moved, done = "", [], 0
    for kind, start, end in spans:
        if start < done:
            continue
        value = text[start:end]
        if kind == "email":
            value = value.replace("@", " at ").replace(".", " dot ") if turn % 2 else value.replace("@", " @ ")
        elif kind == "phone":
            value = value.lstrip("+") if turn % 2 else value.replace("-", "/")
        elif kind == "card":
            d = _digits(value)
            value = ("." if turn % 2 else "/").join(d[i : i + 4] for i in range(0, len(d), 4))
        out += text[done:start]
        moved.append((kind, len(out), len(out) + len(value)))
        out, done = out + value, end
    return out + text[done:], moved


def learn_field(docs: DataFrame, texts: int = SAMPLE_TEXTS) -> SpanField:
    """Fit a field to up to ``texts`` texts of at most ``SAMPLE_TEXT_CHARS`` characters that hold digits or an at-sign."""
    rows = docs.where(F.col("text").rlike("@|[0-9]{4}|[0-9][.][0-9]") & (F.length("text") <= SAMPLE_TEXT_CHARS))
    hashed = rows.select(F.xxhash64("text").alias("hash"), "text")
    drawn = hashed.select("hash").distinct().orderBy("hash").limit(texts)
    found = hashed.join(F.broadcast(drawn), "hash").groupBy("hash").agg(F.min("text").alias("text")).collect()
    examples = []
    for turn, r in enumerate(sorted(found, key=lambda r: r["hash"])):
        for start, end in regions(r["text"])[:20]:
            part = r["text"][start:end]
            spans = pattern_spans(part)
            examples += [(part, spans), looser(part, spans, turn)] if spans else [(part, [])]
    return SpanField().fit(examples[: 2 * texts])


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """(pattern spans, all spans). The field only adds spans that touch no pattern span."""
    exact = pattern_spans(text)
    added: list[Span] = []
    for start, end in regions(text):
        for at in range(start, end, 2000):
            for kind, s, e in field.best(text[at : min(end, at + 2000)]):
                if all(at + e <= b or at + s >= f for _, b, f in exact + added):
                    added.append((kind, at + s, at + e))
    return exact, in_order(exact + added)


def find_personal_data(text: Column, field: SpanField) -> Column:
    """For each text two arrays of (``kind``, ``start``, ``end``): ``exact`` and ``spans``, which has the exact ones too.

    Positions are in code points, ends exclusive. NULL counts as the empty text.
    """
    span = "array<struct<kind: string, start: long, end: long>>"

    @F.pandas_udf(f"exact {span}, spans {span}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]
        for texts in batches:
            found = [all_spans(t or "", field) for t in texts]
            yield pd.DataFrame({"exact": [named(a) for a, _ in found], "spans": [named(b) for _, b in found]})

    return find(text)
