"""SimHash near-duplicate groups found by pigeonring filtering.

A document's fingerprint is the bitwise majority of its word shingles'
64-bit hashes. Two fingerprints link when at most ``max_bits`` bits differ.
The 64 bits form a ring of ``max_bits + 1`` segments. If two fingerprints
link, then from some segment on every chain of consecutive segments stays
within its proportional budget: no difference in the first, at most one in
the first two, two in the first three, and so on round the ring. The first
segment and one half of the second are therefore equal, which is the key that
fingerprints are grouped by; the rest of the chain prunes candidates before
the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.rows import row_key, stored

SEED = 42
BLOCK = 2048


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles, as a signed 64-bit integer.

    ASCII letters are lower-cased and words split at ASCII white space. A
    text with fewer words than a shingle is one shingle; one without words
    has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    total = np.zeros(64, np.int64)
    for start in range(0, n, 65536):
        part = words[start : min(start + 65536, n) + shingle_words - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)), strict=False)) if n > 1 or len(words) == shingle_words else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(total * 2 > n, bitorder="little")
    return int(bits.view("<i8")[0])


def segments(max_bits: int) -> list[int]:
    """Masks of ``max_bits + 1`` consecutive, nearly equal segments of 64 bits."""
    edges = np.linspace(0, 64, max_bits + 2).round().astype(int).tolist()
    return [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]


def key_masks(max_bits: int) -> list[tuple[int, int]]:
    """(first segment, mask): each first segment with either half of the segment after it."""
    ring = segments(max_bits)
    if len(ring) == 1:
        return [(0, ring[0])]
    out = []
    for i, first in enumerate(ring):
        second = ring[(i + 1) % len(ring)]
        low = second & -second
        half = (low << (second.bit_count() // 2)) - low
        out += [(i, first | half), (i, first | (second ^ half))]
    return out


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def linked(one: np.uint64, others: np.ndarray, start: int, max_bits: int) -> np.ndarray:
    """Which of ``others`` differ from ``one`` in at most ``max_bits`` bits and keep every chain budget from ``start``."""
    ring = segments(max_bits)
    diff = others ^ one
    passed = np.ones(len(others), bool)
    count = np.zeros(len(others), np.int64)
    for step in range(len(ring)):
        count += np.bitwise_count(diff & np.uint64(ring[(start + step) % len(ring)]))
        passed &= count <= (step + 1) * max_bits // len(ring)
    return passed & (np.bitwise_count(diff) <= max_bits)


def spanning_links(group: np.ndarray, start: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what is reachable within one group: fewer than its members, however many pairs link."""
    links, waiting = [], np.unique(group.astype(np.int64)).view(np.uint64)
    frontier: list[np.uint64] = []
    while len(waiting):
        if not frontier:
            frontier, waiting = [waiting[0]], waiting[1:]
        one = frontier.pop()
        near = linked(one, waiting, start, max_bits)
        found = waiting[near]
        links += [(int(one.astype(np.int64)), int(x)) for x in found.astype(np.int64)]
        frontier += list(found)
        waiting = waiting[~near]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one distinct ``print`` per row. Groups of over ``BLOCK``
    members are cut into blocks and every pair of blocks becomes a task-sized
    group of its own, so no member is dropped and no group is unbounded.
    """
    masks = key_masks(max_bits)
    keys = F.array(*[F.struct(F.lit(i).alias("k"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("v")) for i, (_, m) in enumerate(masks)])
    keyed = prints.select("print", F.inline(keys))
    shared = keyed.groupBy("k", "v").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    rows = keyed.join(shared, ["k", "v"]).withColumn("blocks", blocks).withColumn("own", own)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = rows.groupBy("k", "v", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(F.collect_list("print").alias("prints"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for k, group in zip(batch["k"], batch["prints"], strict=True) if len(group) > 1 for x in spanning_links(np.asarray(group), masks[k][0], max_bits)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return groups.select("k", "prints").mapInPandas(links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest ``doc_id`` (of any orderable type)
    reachable over links. NULL and blank texts share fingerprint 0. Rows with
    a NULL ``doc_id`` are grouped too and never lend a group their id unless
    it has no other. Repeated rows are returned as often as they occur.
    """

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    rows = stored(docs.select("doc_id", prints("text").alias("print")))
    least = stored(rows.groupBy("print").agg(F.min("doc_id").alias("least")))
    parts = connected_components(fingerprint_links(least.select("print"), max_bits))
    of = least.join(parts.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    heads = of.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = of.join(heads, "component").select("print", "component_id")
    return rows.join(by_print, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest ``doc_id``.

    All columns are kept. Between rows of one id a hash of the whole row
    decides, and rows repeated in full count as one.
    """
    key = row_key(docs)
    ids = docs.select(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", key.alias("key")).alias("doc_id"), "text")
    groups = near_duplicate_groups(ids, shingle_words, max_bits)
    heads = stored(groups.where("doc_id = component_id").groupBy("doc_id.key").count())
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
    once = whole.join(heads.where("count = 1"), "key", "left_semi").select("row.*")
    repeated = heads.where("count > 1")
    if repeated.isEmpty():
        return once
    return once.union(whole.join(repeated, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row")).select("row.*"))
