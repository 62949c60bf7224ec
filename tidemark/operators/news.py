"""News operators: text, dedup, keyword relevance, symbol tags, articles, bans.

Keywords match anywhere in the lower-cased text ("pineapple" hits "apple"); see
:mod:`tidemark.operators.keywords`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import series as S
from tidemark.operators.keywords import few_keywords, keyword_matches, text_key, watched_keywords, with_matches

RELEVANCE_THRESHOLD = 2.5
MAX_TAGS = 5
TITLE_CHARS = 255
CONTENT_CHARS = 1024
GUID_CHARS = 255
SENTIMENT_TEXT_CHARS = 5000
BAN_SECONDS = 86_400
ARRIVAL = ("attempted_at", "fetch_seq", "position")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware), unlike ``trim``."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def raw_text(title: Column | str = "title", description: Column | str = "description") -> Column:
    t = F.col(title) if isinstance(title, str) else title
    d = F.col(description) if isinstance(description, str) else description
    return strip_ws(F.concat(F.coalesce(t, F.lit("")), F.lit(" "), F.coalesce(d, F.lit(""))))


def guid(entry_id: Column | str = "entry_id", link: Column | str = "link") -> Column:
    e = F.col(entry_id) if isinstance(entry_id, str) else entry_id
    ln = F.col(link) if isinstance(link, str) else link
    chosen = F.when(F.coalesce(e, F.lit("")).rlike(r"(?U)\S"), e).otherwise(F.coalesce(ln, F.lit("")))
    return F.substring(chosen, 1, GUID_CHARS)


def published(raw: Column | str = "published_raw", fallback: Column | str = "attempted_at") -> Column:
    """Publication instant in UTC from RFC 822 (numeric zone or GMT) or ISO 8601."""
    r = strip_ws(F.col(raw) if isinstance(raw, str) else raw)
    no_day = F.regexp_replace(r, r"^[A-Za-z]{3},\s*", "")
    fb = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.coalesce(
        F.try_to_timestamp(no_day, F.lit("d MMM yyyy HH:mm:ss Z")),
        F.try_to_timestamp(no_day, F.lit("d MMM yyyy HH:mm:ss 'GMT'")),
        F.try_to_timestamp(no_day, F.lit("d MMM yyyy HH:mm:ss 'UT'")),
        F.try_to_timestamp(r),
        fb,
    )


# --- watchlist keywords -------------------------------------------------------


def score_entries(entries: DataFrame, watchlist: DataFrame, text: Column | None = None) -> DataFrame:
    """Add ``raw_text``, ``relevance``, ``relevant`` and ``tags`` (first five matching symbols).

    Keywords are looked up in ``text``, by default the entry's own ``raw_text``.
    """
    d = entries.withColumn("raw_text", raw_text()).withColumn("_text", F.lower(F.col("raw_text") if text is None else text))
    few = few_keywords(watched_keywords(watchlist, MAX_TAGS))
    own = [F.col(c) for c in d.columns if c != "_text"]
    if few is not None:
        # a struct keeps the entries' own columns apart from the search's
        d = with_matches(d.select(F.struct(*own).alias("_entry"), "_text"), "_text", few, MAX_TAGS)
        scored = d.select("_entry.*", F.col("hits").cast("double").alias("relevance"), F.col("symbols").alias("tags"))
        return scored.withColumn("relevant", F.col("relevance") >= RELEVANCE_THRESHOLD)
    d = S.shared(d)
    found = keyword_matches(d.select(F.col("_text").alias("text")), watchlist, MAX_TAGS)
    found = found.withColumnsRenamed({c: f"_{c}" for c in found.columns})
    d = d.withColumn("_text_key", text_key(F.col("_text"))).join(found, "_text_key", "left")
    none = F.array().cast(found.schema["_symbols"].dataType)
    scored = d.withColumn("relevance", F.coalesce("_hits", F.lit(0)).cast("double")).withColumn("tags", F.coalesce("_symbols", none))
    return scored.withColumn("relevant", F.col("relevance") >= RELEVANCE_THRESHOLD).drop("_text", "_text_key", "_hits", "_symbols")


# --- dedup, articles, links ---------------------------------------------------


def first_ten(entries: DataFrame, k: int = 10) -> DataFrame:
    return entries.where(F.col("position") <= k)


def exact_dedup(entries: DataFrame, scope: Sequence[str] = ("cycle",)) -> DataFrame:
    """Keep the first arrival of every exact ``raw_text`` within ``scope``.

    One aggregation keyed by (scope, hash of the text), so that each text is
    moved once; map-side partial aggregation collapses copies before the
    shuffle, so a text repeated across a third of all rows does not gather in
    one task.
    """
    given = "raw_text" in entries.columns
    others = [c for c in entries.columns if c not in (*scope, *ARRIVAL)]
    key = text_key(F.col("raw_text") if given else raw_text()).alias("_text_key")
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL], *[F.col(c) for c in others]))
    d = entries.groupBy(*scope, key).agg(first.alias("_e")).select(*scope, "_e.*")
    return d.select(*scope, (F.col("raw_text") if given else raw_text()).alias("raw_text"), *ARRIVAL, *[c for c in others if c != "raw_text"])


def stored_candidates(entries: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Deduplicated, relevant, tagged entries of the first ten per fetch."""
    e = exact_dedup(first_ten(entries))
    e = score_entries(e, watchlist)
    return e.where(F.col("relevant") & (F.size("tags") > 0)).withColumn("guid", guid())


def stored_articles(entries: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One article per guid: the earliest arrival, with its lowest-rank symbol."""
    c = stored_candidates(entries, watchlist)
    c = c.select(
        "guid",
        F.struct(*[F.col(x) for x in ARRIVAL]).alias("_arr"),
        F.col("tags")[0]["symbol"].alias("symbol"),
        F.col("feed_url").alias("source"),
        F.substring("title", 1, TITLE_CHARS).alias("title"),
        F.substring("description", 1, CONTENT_CHARS).alias("content"),
        published().alias("published"),
    )
    first = F.min(F.struct("_arr", "symbol", "source", "title", "content", "published"))
    return c.groupBy("guid").agg(first.alias("_a")).select(
        "guid", "_a.symbol", "_a.source", "_a.title", "_a.content", "_a.published"
    )


def article_links(entries: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Distinct (news_guid, symbol) links with the earliest detection time."""
    e = exact_dedup(first_ten(entries))
    e = score_entries(e, watchlist).where(F.col("relevant")).withColumn("guid", guid())
    x = e.select("guid", "attempted_at", F.explode("tags").alias("t"))
    return x.groupBy(F.col("guid").alias("news_guid"), F.col("t.symbol").alias("symbol")).agg(
        F.min("attempted_at").alias("detected_at")
    )


def first_arrival_articles(entries: DataFrame) -> DataFrame:
    """Per guid the earliest arrival of any entry (no relevance or dedup filter)."""
    e = entries.withColumn("guid", guid())
    first = F.min(
        F.struct(*[F.col(x) for x in ARRIVAL], "title", "description", "feed_url", "entry_id", "link", "published_raw", "cycle")
    )
    return e.groupBy("guid").agg(first.alias("_a")).select("guid", "_a.*")


def sentiment_text(title: Column | str = "title", description: Column | str = "description") -> Column:
    t = F.col(title) if isinstance(title, str) else title
    d = F.col(description) if isinstance(description, str) else description
    return F.substring(
        F.concat(F.substring(F.coalesce(t, F.lit("")), 1, TITLE_CHARS), F.lit(" "), F.substring(F.coalesce(d, F.lit("")), 1, CONTENT_CHARS)),
        1,
        SENTIMENT_TEXT_CHARS,
    )


# --- reputation, priority -------------------------------------------------------


def source_reputation(kept: DataFrame, start: float = 1.0, up: float = 0.1, down: float = 0.2, lo: float = 0.1, hi: float = 5.0) -> DataFrame:
    """Clamped step update per (cycle, feed_url) over kept entries in arrival order.

    The clamp applies at every step, so it is an ordered fold, not a sum; each
    group holds at most the entries of one feed's fetches in one cycle.
    """
    steps = F.array_sort(F.collect_list(F.struct(*[F.col(x) for x in ARRIVAL], "relevant")))
    rep = F.aggregate(
        steps,
        F.lit(start),
        lambda r, e: F.least(F.lit(hi), F.greatest(F.lit(lo), r + F.when(e["relevant"], F.lit(up)).otherwise(F.lit(-down)))),
    )
    return kept.groupBy("cycle", "feed_url").agg(rep.alias("reputation"), F.count(F.lit(1)).alias("entries"))


def priority(relevance: Column, published_at: Column, as_of: Column) -> Column:
    age = F.greatest(F.lit(0.0), F.unix_micros(as_of).cast("double") / 1e6 - F.unix_micros(published_at).cast("double") / 1e6)
    return F.lit(0.7) * relevance + F.lit(0.3) / (age + 1)


# --- feeds and bans ---------------------------------------------------------------


def live_bans(bans: DataFrame, as_of: Column) -> DataFrame:
    """Bans younger than one day at ``as_of`` (later-dated bans count too)."""
    age = F.unix_micros(as_of) - F.unix_micros(F.col("banned_at"))
    return bans.where(age < F.lit(BAN_SECONDS * 1_000_000))


def unbanned_fetches(fetches: DataFrame, bans: DataFrame) -> DataFrame:
    """The fetches made while their feed was not banned.

    A ban lasts one day from ``banned_at`` and does not reach back to earlier
    fetches. Besides the stored ``bans``, a failed fetch bans its feed, unless
    the feed was banned already: such a fetch neither counts nor renews the ban.
    """
    day = BAN_SECONDS * 1_000_000
    at = F.unix_micros("attempted_at")

    def banned(rows: DataFrame, bans: DataFrame) -> DataFrame:
        hit = rows.select("seq", "feed_url", at.alias("_at")).join(bans, "feed_url")
        return hit.where((F.col("_at") > F.col("_ban")) & (F.col("_at") < F.col("_ban") + day)).select("seq").distinct()

    # the fetched documents stay where they are: only times are compared
    times = S.shared(fetches.select("seq", "feed_url", "attempted_at", "outcome"))
    before = S.shared(banned(times, bans.select(F.col("url").alias("feed_url"), F.unix_micros("banned_at").alias("_ban")).distinct()))
    live = times.join(before, "seq", "left_anti")
    failures = live.where(F.col("outcome") != "ok").groupBy("feed_url").agg(F.array_sort(F.collect_set(at)).alias("_f"))
    starts = F.aggregate(
        "_f",
        F.array().cast("array<bigint>"),
        lambda kept, t: F.when((F.size(kept) == 0) | (t >= F.try_element_at(kept, F.lit(-1)) + day), F.concat(kept, F.array(t))).otherwise(kept),
    )
    skipped = S.shared(before.union(banned(live, failures.select("feed_url", F.explode(starts).alias("_ban")))))
    return fetches.join(S.small(skipped), "seq", "left_anti")


def feed_health(fetches: DataFrame) -> DataFrame:
    """Per feed: attempts, DNS/HTTP failures, timeouts, and the last HTTP outcome."""
    o = F.col("outcome")
    last_http = F.max(F.when(o.isin("ok", "http_error"), F.struct("attempted_at", "seq", o.alias("o"))))
    return fetches.groupBy("feed_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(o.isin("dns_error", "http_error")).alias("failures"),
        F.count_if(o == "timeout").alias("timeouts"),
        last_http.alias("_l"),
    ).select(
        "feed_url",
        "attempts",
        "failures",
        "timeouts",
        F.when(F.col("_l").isNull(), F.lit(None)).when(F.col("_l.o") == "ok", 1).otherwise(0).cast("int").alias("health"),
    )

