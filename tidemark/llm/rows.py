"""Helpers that every corpus operator shares: input columns, row keys and checkpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir

BITS = 1 << 15
MOST_MAPS = 4096


def id_and_text(docs: DataFrame, *extra: str) -> DataFrame:
    """``doc_id``, ``text`` (NULL becomes empty) and ``extra``; other columns are left behind."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), *extra)


def row_key(docs: DataFrame) -> Column:
    """A 64-bit hash of all of a row's columns: the same for rows repeated in full."""
    return F.xxhash64(*[F.to_json(F.struct(F.col(f"`{c}`"))) if "map<" in t else F.col(f"`{c}`") for c, t in docs.dtypes])


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there (survives lost executors)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def marked(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` with ``near``: false only if the hash in ``column`` isn't among those in that column of ``keys``.

    Joins that concern few rows then needn't shuffle the others. The hashes are
    looked up in a broadcast bit table of two bytes a key, 16 MiB at most. With
    over eight million keys it lets more rows pass, which the join then sorts out.
    ``keys`` should be stored, as it is read twice.
    """
    # Flipping 56 reverses the bytes of each 64-bit number, which are read with the highest first.
    maps = max(1, min(MOST_MAPS, -(-keys.count() * 16 // BITS)))
    place = F.pmod(F.col(column), F.lit(maps * BITS))
    bit = (place % BITS).cast("int")
    table = keys.groupBy(F.floor(place / BITS).alias("map")).agg(F.bitmap_construct_agg(bit.bitwiseXOR(F.lit(56))).alias("bytes"))
    number = lambda i: F.conv(F.hex(F.substring("bytes", i * 8 + 1, F.lit(8))), 16, -10).cast("long")
    table = table.select("map", F.transform(F.sequence(F.lit(0), F.lit(BITS // 64 - 1)), number).alias("bits"))
    found = rows.withColumn("map", F.floor(place / BITS)).join(F.broadcast(stored(table)), "map", "left")
    there = F.getbit(F.get("bits", F.floor(bit / 64).cast("int")), bit % 64) == 1
    return found.withColumn("near", F.coalesce(there, F.lit(False))).drop("map", "bits")


def bucket_of(column: str, n: int) -> Column:
    """crc32 of a column's text form, modulo ``n``: a stable split that needs no stored state."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % n
