"""Removal of passages that repeat an earlier one, wherever their lines begin or end.

A passage is a run of ``PASSAGE`` words or more; white space, line breaks
included, only separates words. Every text keeps the smallest hash of each
window of ``ANCHORS`` runs of ``GRAM`` words, so that two texts which share a
passage always share such an anchor. Only around anchors that occur more than
once are all runs of ``PASSAGE`` words compared, by their 64-bit hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from tidemark.llm.line_dedup import split_by_repeats, with_new_text
from tidemark.llm.rows import marked, stored
from tidemark.session import checkpoint_dir

PASSAGE = 50
GRAM = 25
ANCHORS = PASSAGE - GRAM + 1
CHARS_AT_ONCE = 1 << 18
BASE = np.uint64(0x2545F4914F6CDD1D)
MIX = np.uint64(0xD6E8FEB86659FD93)

# What a character is: 0 part of a word, 1 white space, 2 a word by itself (scripts written without spaces).
KIND = np.zeros(0x110000, np.uint8)
KIND[[i for i in range(0x3001) if chr(i).isspace()]] = 1
for _first, _last in ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF), (0x0E00, 0x0EFF)):
    KIND[_first : _last + 1] = 2


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * MIX
    return (values ^ values >> np.uint64(32)) * MIX


def _parts(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """(number of the first text, texts) in parts of bounded size, or of one longer text."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHARS_AT_ONCE:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, texts[first:]


def word_places(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, first character, end, hash) of all words of ``texts``."""
    codes = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), "<u4")
    kind = KIND[codes]
    before = np.concatenate((np.ones(1, np.uint8), kind[:-1]))
    start = np.flatnonzero((kind != 1) & ((before != 0) | (kind == 2)))
    if not len(start):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    codes, letters, own = codes[start[0] :], kind[start[0] :] != 1, start - start[0]
    inside = np.arange(len(codes)) - np.repeat(own, np.diff(own, append=len(codes)))
    power = np.concatenate((np.ones(1, np.uint64), np.multiply.accumulate(np.full(int(inside.max()) + 1, BASE))))
    value = np.add.reduceat(_mixed(codes.astype(np.uint64) + np.uint64(1)) * power[inside] * letters, own)
    end = start + np.add.reduceat(letters.astype(np.int64), own)
    first = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    text = np.searchsorted(first, start, "right") - 1
    return text, start - first[text], end - first[text], _mixed(value)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words."""
    count = max(0, len(words) - n + 1)
    value = np.zeros(count, np.uint64)
    for k in range(n if count else 0):
        value = value * BASE + words[k : k + count]
    return _mixed(value)


def anchors(text: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of the runs of ``GRAM`` words that are the smallest of some window within one text."""
    grams = run_hashes(words, GRAM)
    count = len(words) - PASSAGE + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.uint64((1 << 28) - 1)
    placed = grams & ~low | np.arange(len(grams), dtype=np.uint64)
    least = placed[:count]
    for k in range(1, ANCHORS):
        least = np.minimum(least, placed[k : k + count])
    at = np.unique((least[text[:count] == text[PASSAGE - 1 :]] & low).astype(np.int64))
    return at, grams[at].view(np.int64)


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], list(columns))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        for first, texts in _parts(batch["text"].to_pylist()):
            text, _, _, words = word_places(texts)
            at, anchor = anchors(text, words)
            yield _batch({"key": keys[first + text[at]], "anchor": anchor})


def _passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, shared = batch["key"].to_numpy(), batch["anchors"]
        for first, texts in _parts(batch["text"].to_pylist()):
            text, start, end, words = word_places(texts)
            at, anchor = anchors(text, words)
            wanted = shared.slice(first, len(texts)).flatten().to_numpy()
            at = at[np.isin(anchor, wanted)]
            begin = np.unique((at[:, None] - np.arange(ANCHORS)).ravel())
            begin = begin[(begin >= 0) & (begin <= len(words) - PASSAGE)]
            begin = begin[text[begin] == text[begin + PASSAGE - 1]]
            number = begin - np.searchsorted(text, text[begin])
            passage = run_hashes(words, PASSAGE)[begin].view(np.int64)
            row = first + text[begin]
            spans = {"passage": passage, "at": number, "start": start[begin], "end": end[begin + PASSAGE - 1]}
            yield _batch({"key": keys[row], "doc_id": batch["doc_id"].take(pa.array(row)), **spans})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(``key``, ``spans``): for each row of ``docs`` (``key``, ``doc_id``, ``text``) that repeats passages, its ``key`` and their characters.

    The first place of a passage stays: the one in the smallest ``doc_id``, and
    there the topmost. Copies that overlap the first one stay as well. Rows with
    the same ``key`` are one document and lose the same passages.

    What occurs more than once is stored before it is joined, so that Spark can
    split a frequent anchor or passage over tasks.
    """
    texts = docs.where("text IS NOT NULL")
    found = stored(texts.select("text", "key").mapInArrow(_anchor_rows, "key long, anchor long"))
    often = stored(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    shared = marked(found, "anchor", often).where("near").join(often, "anchor")
    shared = stored(shared.groupBy("key").agg(F.collect_set("anchor").alias("anchors")))
    near = marked(texts, "key", shared).where("near").join(shared, "key").select("text", "key", "doc_id", "anchors")
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = near.mapInArrow(_passage_rows, f"key long, doc_id {kind}, passage long, at long, start long, end long")
    runs = stored(runs.select("passage", "start", "end", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key", "at").alias("place")))
    first = runs.groupBy("passage").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    first = stored(first.where("first <> last").drop("last"))
    apart = (F.col("place.key") != F.col("first.key")) | (F.col("place.at") >= F.col("first.at") + PASSAGE)
    again = marked(runs, "passage", first).where("near").join(first, "passage").where(apart)
    return again.groupBy("place.key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_spans(text: str, spans: list) -> tuple[str, int]:
    """``text`` without the characters in ``spans``, and the number of lines that lost some; emptied lines go."""
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, [s["start"] for s in spans], 1)
    np.add.at(edge, [s["end"] for s in spans], -1)
    gone = np.cumsum(edge) > 0
    lines, cut, at = [], 0, 0
    for line in text.split("\n"):
        part = gone[at : at + len(line)]
        at += len(line) + 1
        if part.any():
            cut += 1
            kept, after = [], False
            for char, out in zip(line, part.tolist(), strict=True):
                after = out or after and char.isspace()
                if not after:
                    kept.append(char)
            line = "".join(kept).rstrip()
            if not line:
                continue
        lines.append(line)
    return "\n".join(lines), cut


@F.pandas_udf(StructType().add("text", StringType()).add("lines", IntegerType()))
def _cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    found = [(t, 0) if s is None else without_spans(t, s) for t, s in zip(text, spans, strict=True)]
    return pd.DataFrame(found, columns=["text", "lines"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines (up to a few edits) and then without repeated passages.

    ``dropped_lines`` counts the lines taken out in whole or in part. All rows
    and other columns stay, and so do NULL and empty texts. Texts that lose lines
    in the first step are written to the shared checkpoint folder, as the second
    reads them more than once.
    """
    path = f"{checkpoint_dir(docs.sparkSession)}/lines-{uuid.uuid4().hex}"
    same, changed = split_by_repeats(docs)
    changed.write.parquet(path)
    left = same.unionByName(docs.sparkSession.read.parquet(path))
    spans = stored(repeated_passages(left.select("key", "row.doc_id", "text")))
    left = marked(left, "key", spans)
    cut = left.where("near").join(spans, "key", "left").withColumn("cut", _cut("text", "spans"))
    cut = cut.select("row", F.col("cut.text").alias("text"), (F.col("dropped") + F.col("cut.lines")).alias("dropped"))
    return with_new_text(left.where("NOT near").select("row", "text", "dropped").unionByName(cut))
