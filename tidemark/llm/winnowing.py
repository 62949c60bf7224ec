"""Document fingerprints by winnowing, in DataFrame functions only.

Every run of ``gram`` words is hashed from its words' hashes, and every window
of ``window`` such hashes keeps its smallest one, the rightmost on a tie,
together with its position. Two texts that share a run of
``gram + window - 1`` words therefore always share a kept hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 8
LAST = (1 << 31) - 1

# White space separates words; scripts written without it count each character as a word.
WORD_END = r"\s+|(?<=[぀-ヿ㐀-鿿가-힯฀-໿])(?=\S)"


def _named(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept hashes of each text as an array of 64-bit integers in text order.

    The upper half of an entry is the hash (32 bits) and the lower 31 bits
    are the last position minus its position, so the smallest entry is the
    smallest hash and, on a tie, the rightmost. A text with fewer words than
    ``gram`` is hashed as one; NULL and blank texts have an empty array.
    """

    def grams(words: Column) -> Column:
        long = F.transform(F.slice(words, 1, F.size(words) - (gram - 1)), lambda h, i: F.xxhash64(h, *[words[i + k] for k in range(1, gram)]))
        return F.when(F.size(words) >= gram, long).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))

    def placed(h: Column, i: Column) -> Column:
        return F.shiftleft(F.shiftrightunsigned(h, 32), 31).bitwiseOR(F.lit(LAST).cast("long") - i)

    def least(entries: Column) -> Column:
        long = F.transform(F.slice(entries, 1, F.size(entries) - (window - 1)), lambda e, i: F.least(e, *[entries[i + k] for k in range(1, window)]))
        return F.when(F.size(entries) >= window, F.array_distinct(long)).when(F.size(entries) > 0, F.array(F.array_min(entries))).otherwise(entries)

    words = F.filter(F.split(F.coalesce(text, F.lit("")), WORD_END), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    entries = _named(hashes, lambda h: F.transform(grams(h), placed))
    return _named(entries, least) if window > 1 else entries


def fingerprint_text(kept: Column) -> Column:
    """Kept hashes as text: ``hash@position`` joined by spaces, hashes in hexadecimal, positions in words from 0."""
    entry = lambda e: F.concat(F.lower(F.hex(F.shiftright(e, 31))), F.lit("@"), (F.lit(LAST) - e.bitwiseAND(LAST)).cast("string"))
    return F.array_join(F.transform(kept, entry), " ")


def likeness(a: Column, b: Column) -> Column:
    """Twice the number of shared hashes over the number of both (0 to 1); 1 if neither text has any."""
    hashes = lambda kept: F.array_distinct(F.transform(kept, lambda e: F.shiftright(e, 31)))
    share = lambda x: F.when(F.size(x["a"]) + F.size(x["b"]) == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(x["a"], x["b"])) / (F.size(x["a"]) + F.size(x["b"])))
    return _named(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), share)
