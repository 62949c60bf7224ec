"""Alignment of two tokenizers on the same texts.

Both tokenizers cut a text at some byte offsets. Where both cut, a group of
tokens ends. The ends are matched by galloping intersection: the shorter list
drives, and each of its ends is looked up in the longer one by steps that
double until they pass it, then by binary search between the last two. The
ranks found say which tokens overlap: a token's partners run from the rank of
its start to the rank of its end.

How often two ids overlap is counted over the whole corpus. Texts are handled
in portions; a portion numbers its own distinct id pairs, and only these
travel to be counted and back.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tidemark.llm.rows import id_and_text, stored

PORTION_BYTES = 1 << 23
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"
KNOWN_WORDS = 400_000

_readers: dict[tuple[str, str], PairReader] = {}


def sign_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, further signs the rest in order."""
    alphabet = sorted(ByteLevel.alphabet())
    rest = (b for b in range(256) if chr(b) not in alphabet)
    return {c: ord(c) if ord(c) < 256 else next(rest) for c in alphabet}


class Spellings:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens])
        self.start = np.cumsum(self.size) - self.size
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def __len__(self) -> int:
        return len(self.size)

    def joined(self, ids: np.ndarray) -> bytes:
        size = self.size[ids]
        place = np.repeat(self.start[ids] - np.cumsum(size) + size, size)
        return self.flat[place + np.arange(len(place))].tobytes()


class ByteTokenizer:
    """A byte-level BPE read from a tokenizer's JSON file; its special tokens are ordinary text here."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        model, sign = described["model"], sign_bytes()
        special = {t["content"] for t in described["added_tokens"]}
        ranks = {bytes(sign[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        made = [model["vocab"]["".join(p)] for p in pairs]
        if described["pre_tokenizer"]["type"] != "ByteLevel" or described["normalizer"] or any(a >= b for a, b in zip(made, made[1:], strict=False)):
            raise ValueError("not a plain byte-level BPE whose ids follow the order of its merges")
        self.encoding = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        tokens = {i: t for t, i in ranks.items()}
        self.bytes = Spellings([tokens.get(i, b"") for i in range(max(tokens) + 1)])

    def read(self, texts: list[str]) -> Iterator[np.ndarray | None]:
        """Each text's ids with a space before it, or None if they don't give its bytes back."""
        for text in texts:
            ids = self.encoding.encode_to_numpy(" " + text).astype(np.int64)
            yield ids if self.bytes.joined(ids) == b" " + text.encode() else None


class PieceTokenizer:
    """A sentencepiece model, which puts a space before each text by itself.

    Only pieces made of spaces go on after a space. Where no two spaces meet, a
    text's ids are therefore those of its words in a row, and words met before
    needn't be encoded again.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        if any(SPACE in p[1:] and p.strip(SPACE) for p in pieces):
            raise ValueError("this model has pieces that reach over a space")
        self.bytes = Spellings([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)])
        self.known: dict[str, bytes] = {}
        self.altered: set[str] = set()

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words, and which words the ids don't give back."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.altered = {}, set()
        new = [w for w in words if w not in self.known]
        found = self.model.encode(new, num_threads=1)
        flat = np.fromiter(chain.from_iterable(found), "<u2")
        data, at = flat.tobytes(), 0
        for word, ids in zip(new, found, strict=True):
            self.known[word] = data[at : (at := at + 2 * len(ids))]
        if self.bytes.joined(flat) != "".join([f" {w}" for w in new]).encode():
            self.altered.update(w for w, ids in zip(new, found, strict=True) if self.bytes.joined(np.array(ids, int)) != b" " + w.encode())

    def read(self, texts: list[str]) -> Iterator[np.ndarray | None]:
        """Each text's ids with a space before it, or None if they don't give its bytes back."""
        for at in range(0, len(texts), 64):
            part = [(t, [t] if "  " in f" {t} " else t.split(" ")) for t in texts[at : at + 64]]
            self.learn(set().union(*(words for text, words in part if words[0] != text)))
            for text, words in part:
                if words[0] == text:
                    ids = np.array(self.model.encode(text), np.int64)
                    yield ids if self.bytes.joined(ids) == b" " + text.encode() else None
                else:
                    ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u2")
                    yield ids.astype(np.int64) if self.altered.isdisjoint(words) else None


def gallop(short: list[int], long: list[int]) -> list[int]:
    """For each end in ``short``, how many in ``long`` lie before it. Both ascend and close with the same end."""
    ranks, at, last = [], 0, len(long) - 1
    for end in short:
        if long[at] < end:
            at += 1
            if long[at] < end:
                step = 1
                while at + step < last and long[at + step] < end:
                    step += step
                at = bisect_left(long, end, at + (step >> 1) + 1, min(at + step, last))
        ranks.append(at)
    return ranks


def overlaps(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(tokens of ``short``, tokens of ``long``) that overlap, pair by pair, and where groups end in either list."""
    rank = np.array(gallop(short.tolist(), long.tolist()))
    common = long[rank] == short
    first = np.zeros_like(rank)
    first[1:] = rank[:-1] + common[:-1]
    size = rank - first + 1
    one = np.repeat(np.arange(len(short)), size)
    other = np.arange(len(one)) - np.repeat(np.cumsum(size) - size - first, size)
    return one, other, np.flatnonzero(common), rank[common]


class PairReader:
    """Two tokenizers that read the same texts."""

    def __init__(self, byte_json: str, piece_model: str):
        self.a, self.b = ByteTokenizer(byte_json), PieceTokenizer(piece_model)
        self.written = np.array([f"{i}{mark}" for i in range(max(len(self.a.bytes), len(self.b.bytes))) for mark in ",|;"], "S")

    def spelled(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray) -> bytes:
        """Groups as ``a1,a2|b1;a3|b2,b3``."""
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[end_a], mark_b[end_b] = 1, 2
        before_a = np.repeat(np.append(0, end_b[:-1] + 1), np.diff(end_a, prepend=-1))
        before_b = np.repeat(end_a + 1, np.diff(end_b, prepend=-1))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_a] = 3 * a + mark_a
        order[np.arange(len(b)) + before_b] = 3 * b + mark_b
        return self.written[order].tobytes().replace(b"\0", b"")[:-1]

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Each text's tokens of either kind, groups, digest of the groups, and linked id pairs as single numbers."""
        for text, a, b in zip(texts, self.a.read(texts), self.b.read(texts), strict=True):
            if not text or a is None or b is None:
                yield 0, 0, 0, "", np.zeros(0, np.int64)
                continue
            ends_a, ends_b = np.cumsum(self.a.bytes.size[a]), np.cumsum(self.b.bytes.size[b])
            if len(a) <= len(b):
                one, other, end_a, end_b = overlaps(ends_a, ends_b)
            else:
                other, one, end_b, end_a = overlaps(ends_b, ends_a)
            groups = hashlib.sha256(self.spelled(a, b, end_a, end_b)).hexdigest()
            yield len(a), len(b), len(end_a), groups, a[one] * len(self.b.bytes) + b[other]


def _reader(byte_json: str, piece_model: str) -> PairReader:
    if (byte_json, piece_model) not in _readers:
        _readers[byte_json, piece_model] = PairReader(byte_json, piece_model)
    return _readers[byte_json, piece_model]


def aligned_portions(docs: DataFrame, byte_json: str, piece_model: str) -> DataFrame:
    """One row for each portion of the texts: its documents, its distinct id pairs with counts, and its links as numbers of these."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def portion(ids: list, texts: list[str]) -> dict:
        found = list(_reader(byte_json, piece_model).align(texts))
        link, pairs = pd.factorize(np.concatenate([f[4] for f in found]))
        count = np.bincount(link, minlength=len(pairs))
        common = np.argsort(-count, kind="stable")
        number = np.empty(len(pairs), "<u4")
        number[common] = np.arange(len(pairs))
        described = [{"doc_id": i, "n_a": f[0], "n_b": f[1], "n_groups": f[2], "groups_sha256": f[3], "n_links": len(f[4])} for i, f in zip(ids, found, strict=True)]
        links = zstandard.ZstdCompressor(level=1).compress(number[link].tobytes())
        return {"portion": uuid.uuid4().hex, "docs": described, "links": links, "pairs": pairs[common], "counts": count[common]}

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                ids.append(None if pd.isna(doc_id) else doc_id)
                texts.append(text)
                size += len(text)
                if size >= PORTION_BYTES:
                    yield pd.DataFrame([portion(ids, texts)])
                    ids, texts, size = [], [], 0
        if ids:
            yield pd.DataFrame([portion(ids, texts)])

    described = f"array<struct<doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long>>"
    return id_and_text(docs).mapInPandas(read, f"portion string, docs {described}, links binary, pairs array<long>, counts array<long>")


def align_tokenizers(docs: DataFrame, byte_json: str | None = None, piece_model: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the stretches between
    offsets where both end, ``n_links`` the overlapping token pairs. An id
    pair's count is its links in all documents: ``count_sum`` adds these over
    the document's links, and ``n_best`` counts links whose pair is the most
    frequent of its second id, ties included. ``groups_sha256`` digests the
    ids group by group.

    The files must lie at the same place on all machines; by default they are
    looked for in the folder that ``TOKENIZER_DIR`` names. NULL and empty
    texts, and those that a tokenizer doesn't render byte for byte, have no
    tokens: zeros and an empty digest.
    """
    byte_json = byte_json or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_model = piece_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    second_ids = len(PieceTokenizer(piece_model).bytes)
    portions = stored(aligned_portions(docs, byte_json, piece_model))
    counted = portions.select(F.inline(F.arrays_zip("pairs", "counts"))).groupBy("pairs").agg(F.sum("counts").alias("count"))
    counted = stored(counted.withColumn("second", F.col("pairs") % second_ids))
    most = counted.groupBy("second").agg(F.max("count").alias("most"))
    weights = counted.join(most, "second").select("pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    wanted = portions.select("portion", F.posexplode("pairs").alias("number", "pairs")).join(weights, "pairs")
    known = wanted.groupBy("portion").agg(F.collect_list(F.struct("number", "count", "best")).alias("known"))
    known = known.select("portion", "known.number", "known.count", "known.best")

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                rows = pd.DataFrame(list(row.docs), columns=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links"])
                count, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if row.number is not None:
                    order = np.argsort(row.number)
                    count, best = np.asarray(row.count)[order].astype(np.int64), np.asarray(row.best)[order].astype(np.int64)
                link = np.frombuffer(zstandard.ZstdDecompressor().decompress(row.links), "<u4")
                edge = np.append(0, np.cumsum(rows["n_links"].to_numpy(np.int64)))
                for name, values in (("n_best", best), ("count_sum", count)):
                    rows[name] = np.diff(np.append(0, np.cumsum(values[link]))[edge])
                yield rows

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    found = portions.select("portion", "docs", "links").join(known, "portion", "left").drop("portion").mapInPandas(summed, schema)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
