"""Packing of tokenised documents into as few fixed-length sequences as possible.

What goes together depends on piece lengths alone, so the plan is made from
the number of pieces of each length, which is never longer than a sequence.
Exact complements come first: a piece is joined by one, two or three others
that fill its sequence to the last token, and such a combination is used as
often as the pieces last. What finds no complement is packed best fit. The
pieces themselves stay distributed: each is numbered within its length and
looks its place up in the plan.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidemark.llm.rows import id_and_text, stored

SEQUENCE = 4096
END_ID = 1
KNOWN_WORDS = 400_000
KNOWN_STEMS = 400_000
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
SALT = 64

_encoders: dict[int, WordEncoder] = {}


def _signs() -> dict[int, str]:
    """Byte-level tokenizers write a byte that can't be printed as one of their further signs, in order."""
    alphabet = sorted(ByteLevel.alphabet())
    return dict(zip((b for b in range(256) if chr(b) not in alphabet), (c for c in alphabet if ord(c) > 255), strict=True))


SIGNS = _signs()


def byte_signs(word: str) -> str:
    """A word as a byte-level tokenizer's model sees it."""
    return word if word.isascii() else word.encode().decode("latin-1").translate(SIGNS)


def packed(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit ids."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Token ids of texts, word by word, with the ids of recent words remembered.

    Suits tokenizers that join characters neither across white space nor
    between a letter or digit and a mark after it: a text's ids are then its
    words' ids in a row, and a word's those of its stem and closing marks.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known, self.stems = Tokenizer.from_str(tokenizer_json), {}, {}
        ids = lambda t: self.tokenizer.encode(t, add_special_tokens=False).ids
        if ids("a b,c!") != [*ids("a"), *ids("b"), *ids(","), *ids("c"), *ids("!")]:
            raise ValueError("this tokenizer's ids depend on what stands beside a word")
        self.normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.caseless = ids("AB") == ids("ab")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if any(t[:1].isalpha() for t in self.special):
            raise ValueError("this tokenizer has special tokens that look like words")
        self.direct = all([t.id for t in self.tokenizer.model.tokenize(byte_signs(w))] == ids(w) for w in ("words", "stra\u00dfe", "\u65e5\u672c"))

    def ends_plain(self, stem: str) -> bool:
        """Whether the last character is still a letter or digit after normalising; some become a letter and a combining mark, which joins marks after it."""
        last = stem[-1:]
        return last.isascii() or self.normal(last)[-1:].isalnum()

    def words(self, text: str) -> list[bytes]:
        data = text.encode()
        low = data.lower() if self.caseless else data
        return (data if any(t.lower().encode() in low for t in self.special) else low).split()

    def learn(self, texts: list[list[bytes]]) -> None:
        words = set().union(*texts)
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        if len(self.stems) > KNOWN_STEMS:
            self.stems = {}
        known, stems, split, new = self.known, self.stems, {}, set()
        for word in words:
            if word in known:
                continue
            text = word.decode()
            stem = text.rstrip(MARKS)
            if not (stem.isalpha() or stem[-1:].isalnum() and not any(t in text for t in self.special)) or not self.ends_plain(stem):
                stem = text
            marks = text[len(stem) :]
            split[word] = (stem, marks)
            new.update(part for part in (stem, marks) if part not in stems)
        others = []
        for part in new:
            if self.direct and part.isalpha() and part == part.lower() and is_normalized("NFC", part):  # the model gets such a word's bytes as they are
                stems[part] = packed([t.id for t in self.tokenizer.model.tokenize(byte_signs(part))])
            else:
                others.append(part)
        for part, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            stems[part] = packed(e.ids)
        for word, (stem, marks) in split.items():
            known[word] = stems[stem] + stems[marks]

    def ids(self, words: list[bytes]) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        return b"".join(map(self.known.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Documents as token ids followed by ``end_id``, cut where they exceed ``length``.

    One row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids
    before it), ``length``, ``ids_crc32`` and, if asked for, ``ids``
    (little-endian unsigned 32-bit). NULL counts as the empty text, which has
    the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = zlib.crc32(shared.value.encode())
        encoder = _encoders.setdefault(key, None) or WordEncoder(shared.value)
        _encoders[key] = encoder
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.iloc[at : at + 64]
                words = [encoder.words(t) for t in part["text"]]
                encoder.learn(words)
                rows = []
                for doc_id, w in zip(part["doc_id"], words, strict=True):
                    ids = encoder.ids(w) + end
                    for k, start in enumerate(range(0, len(ids), 4 * length)):
                        piece = ids[start : start + 4 * length]
                        rows.append((doc_id, k, start // 4, len(piece) // 4, zlib.crc32(piece), piece)[: len(columns)])
                yield pd.DataFrame(rows, columns=columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


class Lengths:
    """How many pieces of each length are left, with an index of the lengths that two of them add up to."""

    def __init__(self, counts: dict[int, int], longest: int):
        self.have = np.zeros(longest + 1, np.int64)
        for size, n in counts.items():
            self.have[size] = n
        self.index()

    def index(self) -> None:
        """List the sums of two available lengths. It stays complete as pieces are used up, but may then list sums that are gone."""
        there = np.minimum(self.have, 1).astype(np.float32)
        self.sums = np.zeros(len(there), bool)
        for size in np.flatnonzero(there):
            self.sums[size:] |= there[: len(there) - size] > 0

    def pair(self, gap: int) -> list[int]:
        """Two available lengths that add up to ``gap``, the larger as large as can be."""
        if gap < 2 or not self.sums[gap]:
            return []
        small = np.arange(1, gap // 2 + 1)
        fits = (self.have[small] > 0) & (self.have[gap - small] > (small == gap - small))
        at = int(fits.argmax())
        return [gap - at - 1, at + 1] if fits[at] else []

    def fill(self, gap: int) -> list[int]:
        """Available lengths for a gap: one, two or three that fill it exactly, else the largest that fits and so on."""
        chosen: list[int] = []
        while gap:
            if self.have[gap]:
                chosen.append(gap)
                break
            if pair := self.pair(gap):
                chosen += pair
                break
            fitting = np.flatnonzero(self.have[: gap + 1])
            if not len(fitting):
                break
            triple: list[int] = []
            for first in fitting[self.sums[gap - fitting]][::-1]:
                self.have[first] -= 1
                pair = self.pair(gap - first)
                self.have[first] += 1
                if pair:
                    triple = [int(first), *pair]
                    break
            if triple:
                chosen += triple
                break
            chosen.append(int(fitting[-1]))
            self.have[fitting[-1]] -= 1
            gap -= int(fitting[-1])
        return chosen


def packing_plan(counts: dict[int, int], length: int = SEQUENCE) -> list[tuple[int, dict[int, int]]]:
    """How many sequences to fill with which lengths: (sequences, {length: pieces in each}), using up ``counts``."""
    left, plan = Lengths(counts, length), []
    for size in range(length, 0, -1):
        while left.have[size]:
            if len(plan) % 64 == 63:
                left.index()
            before = left.have.copy()
            left.have[size] -= 1
            mix = Counter([size, *left.fill(length - size)])
            left.have = before
            times = min(int(before[s]) // n for s, n in mix.items())
            for s, n in mix.items():
                left.have[s] -= times * n
            plan.append((times, dict(mix)))
    return plan


def pack(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length``, ...) with ``sequence_id`` and ``offset``.

    Offsets run from 0 without a gap. Pieces of one length are numbered in
    ``SALT`` groups whose sizes are added up, so a length that most pieces
    have is not handled by one task.
    """
    pieces = stored(pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALT))))
    sizes = pieces.groupBy("length", "salt").count()
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(sizes.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    used: Counter = Counter()
    slots, sequences = [], 0
    for times, mix in packing_plan(counts, length):
        offset = 0
        for size, n in mix.items():
            slots.append((size << 40 | used[size], sequences, n, offset))
            used[size] += times * n
            offset += size * n
        sequences += times
    first, sequence, each, offset = np.array(sorted(slots), np.int64).reshape(-1, 4).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = size.to_numpy(np.int64) << 40 | rank.to_numpy(np.int64)
        at = np.searchsorted(first, key, "right") - 1
        nth = key - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + nth // each[at], "offset": offset[at] + nth % each[at] * size.to_numpy(np.int64)})

    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", *(["ids_crc32"] if "ids_crc32" in pieces.columns else []))
    ranked = pieces.withColumn("nth", F.row_number().over(order) - 1).join(sizes.drop("count"), ["length", "salt"])
    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(*[c for c in pieces.columns if c != "salt"], "place.sequence_id", "place.offset")
