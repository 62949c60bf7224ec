"""Which of many keywords occur in which texts, by search or as an equality join of substrings.

Keywords match anywhere in a text ("pineapple" contains "apple"). A few
keywords are looked for in each text one by one, where the text lies. For
longer lists each text is cut into all its substrings of the lengths that
keywords have, and these are joined to the keywords. The work for a text then
doesn't depend on how many keywords there are, and Spark broadcasts the
keywords only while they are small. Texts that occur repeatedly are cut once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 256
# Up to this many keywords, searching a text for each is quicker than cutting it up.
FEW_KEYWORDS = 64
SYMBOLS = "array<struct<symbol:string,symbol_rank:int>>"


def watched_keywords(watchlist: DataFrame, most_symbols: int) -> DataFrame:
    """One row per lower-cased keyword, with the first ``most_symbols`` symbols that list it, by rank."""
    rows = watchlist.select(F.struct("symbol_rank", "symbol").alias("listed"), F.explode("keywords").alias("keyword"))
    rows = rows.withColumn("keyword", F.lower("keyword")).where("keyword <> ''")
    symbols = F.slice(F.array_sort(F.collect_set("listed")), 1, most_symbols)
    return rows.groupBy("keyword").agg(symbols.alias("listed"))


def few_keywords(words: DataFrame) -> Column | None:
    """The rows of :func:`watched_keywords` as one constant array, or None if there are too many."""
    rows = words.limit(FEW_KEYWORDS + 1).collect()
    if len(rows) > FEW_KEYWORDS:
        return None
    listed = lambda row: F.array(*[F.struct(F.lit(s["symbol_rank"]).alias("symbol_rank"), F.lit(s["symbol"]).alias("symbol")) for s in row["listed"]])
    words_of = F.array(*[F.struct(F.lit(r["keyword"]).alias("keyword"), listed(r).alias("listed")) for r in rows])
    return words_of.cast("array<struct<keyword:string,listed:array<struct<symbol_rank:int,symbol:string>>>>")


def _first_symbols(listed: Column, most_symbols: int) -> Column:
    """The first symbols by rank of several keywords' lists."""
    first = F.slice(F.array_sort(F.array_distinct(F.flatten(listed))), 1, most_symbols)
    return F.transform(first, lambda s: F.struct(s["symbol"].alias("symbol"), s["symbol_rank"].alias("symbol_rank")))


def with_matches(texts: DataFrame, text: str, few: Column, most_symbols: int) -> DataFrame:
    """Add ``hits`` and ``symbols`` of the column ``text`` as in :func:`keyword_matches`; 0 and none without a match."""

    def once(value: Column, found: Callable[[Column], Column]) -> Column:
        """``found`` of ``value``, which is computed a single time however often ``found`` uses it."""
        return F.transform(F.array(value), found)[0]

    def counted(t: Column, present: Column) -> Column:
        taken = lambda w: F.length(t) - F.length(F.replace(t, w["keyword"], F.lit("")))
        hits = F.aggregate(present, F.lit(0).cast("long"), lambda n, w: n + (taken(w) / F.length(w["keyword"])).cast("long"))
        symbols = _first_symbols(F.transform(present, lambda w: w["listed"]), most_symbols)
        return F.struct(hits.alias("hits"), symbols.cast(SYMBOLS).alias("symbols"))

    found = once(F.col(text), lambda t: once(F.filter(few, lambda w: F.contains(t, w["keyword"])), lambda present: counted(t, present)))
    return texts.withColumn("_found", found).withColumns({"hits": F.col("_found.hits"), "symbols": F.col("_found.symbols")}).drop("_found")


def substrings(text: Column, lengths: list[int]) -> Column:
    """Every substring of ``text`` that has one of ``lengths``, as (place, keyword). Long texts are cut piece by piece."""
    longest = max(lengths)
    starts = F.sequence(F.lit(0), F.greatest(F.length(text) - 1, F.lit(0)), F.lit(PIECE_CHARS))

    def of_length(piece: Column, start: Column, n: int) -> Column:
        last = F.least(F.lit(PIECE_CHARS), F.length(piece) - n + 1)
        places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.struct((start + i).alias("place"), F.substring(piece, i, F.lit(n)).alias("keyword")))

    pieces = F.transform(starts, lambda s: F.struct(s.alias("start"), F.substring(text, s + 1, F.lit(PIECE_CHARS + longest - 1)).alias("piece")))
    return F.flatten(F.transform(pieces, lambda p: F.concat(*[of_length(p["piece"], p["start"], n) for n in lengths])))


def keyword_matches(texts: DataFrame, watchlist: DataFrame, most_symbols: int) -> DataFrame:
    """For each ``text`` (lower case) with a keyword in it: ``text_key``, ``hits`` and the first ``most_symbols`` symbols by rank.

    ``hits`` adds up the occurrences of every keyword, counted from left to
    right without overlap. A keyword listed by several symbols counts once.
    ``text_key`` is :func:`text_key` of the text. Texts without a match, NULL
    and empty ones have no row.
    """
    words = watched_keywords(watchlist, most_symbols)
    once = texts.select("text").where("text <> ''").distinct().select(text_key(F.col("text")).alias("text_key"), "text")
    few = few_keywords(words)
    if few is not None:
        return with_matches(once, "text", few, most_symbols).where("hits > 0").select("text_key", "hits", "symbols")
    lengths = sorted(r[0] for r in words.select(F.length("keyword")).distinct().collect())
    # short texts cut into many rows: spread them by number, as their size would put them into one task
    once = once.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "text_key")
    cut = once.select("text_key", F.inline(substrings(F.col("text"), lengths)))
    found = cut.join(words, "keyword").groupBy("text_key", "keyword").agg(F.array_sort(F.collect_list("place")).alias("places"), F.first("listed").alias("listed"))
    start = F.struct(F.lit(0).cast("long").alias("hits"), F.lit(0).alias("free"))
    after = lambda at, place: F.struct((at["hits"] + 1).alias("hits"), (place + F.length("keyword")).alias("free"))
    hits = F.aggregate("places", start, lambda at, place: F.when(place >= at["free"], after(at, place)).otherwise(at))["hits"]
    matches = found.withColumn("hits", hits).groupBy("text_key").agg(F.sum("hits").alias("hits"), F.collect_list("listed").alias("listed"))
    return matches.select("text_key", "hits", _first_symbols(F.col("listed"), most_symbols).alias("symbols"))


def text_key(text: Column) -> Column:
    return F.sha2(text, 256)
