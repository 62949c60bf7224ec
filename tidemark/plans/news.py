"""News jobs over the fetch log: feeds, entries, dedup, relevance, articles, bans."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import sinks
from tidemark.operators import news as N
from tidemark.operators import textdedup as TD
from tidemark.operators.ranking import global_rank
from tidemark.operators.series import shared, small
from tidemark.plans.sentiment import routed
from tidemark.sources import feeds as FD
from tidemark.sources.tables import read_table


def _entries(spark: SparkSession, base: str) -> DataFrame:
    return FD.feed_entries(read_table(spark, base, "feed_fetches"))


def _watchlist(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "watchlist")


def feed_catalog(spark: SparkSession, base: str) -> DataFrame:
    """One trimmed URL per configured feed list item, repeats kept."""
    return FD.feed_catalog(read_table(spark, base, "feed_lists"))


def _scalar(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


def active_feeds(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Catalog feeds without a ban younger than one day at ``as_of`` (default: latest ban)."""
    bans = read_table(spark, base, "feed_bans")
    if as_of is None:
        as_of = _scalar(bans.agg(F.max("banned_at")))
    cat = feed_catalog(spark, base)
    if as_of is None:
        return cat
    live = N.live_bans(bans, F.lit(as_of).cast("timestamp")).select("url").distinct()
    return cat.join(live, "url", "left_anti").select("list_id", "position", "asset_class", "url")


def entries(spark: SparkSession, base: str) -> DataFrame:
    """Every RSS item and Atom entry of ok fetches, in document order."""
    return _entries(spark, base).select(*FD.ENTRY_COLUMNS)


def run_entries(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """:func:`entries`, with the number of ok fetches that are no feed written to the table ``feed_report`` in ``store``.

    Without ``store`` the table is a new one under the shared checkpoint folder.
    """
    report = FD.non_feed_count(read_table(spark, base, "feed_fetches"))
    sinks.append(report, os.path.join(store or sinks.staging_path(spark, "news"), "feed_report"))
    return entries(spark, base)


def first_entries(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The first ``k`` entries of each fetched feed document."""
    return N.first_ten(_entries(spark, base), k).select("fetch_seq", "position", "feed_url", "title")


def deduplicated_entries(spark: SparkSession, base: str) -> DataFrame:
    """First arrival of every exact raw text within each poll cycle."""
    e = N.exact_dedup(N.first_ten(_entries(spark, base)))
    return e.select("fetch_seq", "position", "cycle", "feed_url", "raw_text")


def relevance_scores(spark: SparkSession, base: str) -> DataFrame:
    """Keyword hits per entry; relevant at three or more."""
    e = N.score_entries(_entries(spark, base), _watchlist(spark, base))
    return e.select("fetch_seq", "position", "relevance", "relevant")


def symbol_tags(spark: SparkSession, base: str) -> DataFrame:
    """Up to five watchlist symbols per entry, by symbol rank."""
    e = N.score_entries(_entries(spark, base), _watchlist(spark, base))
    return e.select("fetch_seq", "position", F.posexplode("tags").alias("_i", "_t")).select(
        "fetch_seq", "position", F.col("_t.symbol").alias("symbol"), (F.col("_i") + 1).cast("int").alias("tag_rank")
    )


def normalized_articles(spark: SparkSession, base: str) -> DataFrame:
    """Storable article fields per entry: guid, cut title/content, UTC publish time."""
    e = _entries(spark, base)
    return e.select(
        "fetch_seq",
        "position",
        N.guid().alias("guid"),
        F.col("feed_url").alias("source"),
        F.substring("title", 1, N.TITLE_CHARS).alias("title"),
        F.substring("description", 1, N.CONTENT_CHARS).alias("content"),
        N.published().alias("published"),
    )


def source_reputation(spark: SparkSession, base: str) -> DataFrame:
    """Per cycle and feed, reputation after the clamped step fold over kept entries."""
    e = N.exact_dedup(N.first_ten(_entries(spark, base)))
    e = N.score_entries(e, _watchlist(spark, base))
    return N.source_reputation(e)


def feed_health(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: attempts, failures, timeouts and last HTTP outcome."""
    return N.feed_health(read_table(spark, base, "feed_fetches"))


def refreshed_bans(spark: SparkSession, base: str, cycle: int | None = None) -> DataFrame:
    """Unexpired bans plus this cycle's failed feeds, keeping original ban times."""
    f = read_table(spark, base, "feed_fetches")
    if cycle is None:
        cycle = _scalar(f.agg(F.max("cycle")))
    cf = f.where(F.col("cycle") == F.lit(cycle))
    as_of = _scalar(cf.agg(F.max("attempted_at")))
    bans = read_table(spark, base, "feed_bans")
    old = N.live_bans(bans, F.lit(as_of).cast("timestamp")).select("url", F.lit(0).alias("_k"), "banned_at")
    new = cf.where(F.col("outcome") != "ok").select(F.col("feed_url").alias("url"), F.lit(1).alias("_k"), F.col("attempted_at").alias("banned_at"))
    u = old.unionByName(new)
    return u.groupBy("url").agg(F.min(F.struct("_k", "banned_at")).alias("_b")).select("url", F.col("_b.banned_at").alias("banned_at"))


def new_articles(spark: SparkSession, base: str) -> DataFrame:
    """One stored article per guid: first arrival, first symbol."""
    return N.stored_articles(_entries(spark, base), _watchlist(spark, base)).select(
        "guid", "symbol", "source", "title", "content", "published"
    )


def article_symbol_links(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (news_guid, symbol) links with their first detection time."""
    return N.article_links(_entries(spark, base), _watchlist(spark, base))


def run_new_articles(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Append the articles whose guid is not stored yet, and return the articles table.

    Without ``store`` the table is a new one under the shared checkpoint folder.
    """
    path = os.path.join(store or sinks.staging_path(spark, "news"), "market_news")
    return sinks.append_new_keys(spark, new_articles(spark, base), path, ["guid"])


def run_article_links(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Append the article-symbol links not stored yet, and return the links table. ``store`` as in :func:`run_new_articles`."""
    path = os.path.join(store or sinks.staging_path(spark, "news"), "news_symbols")
    return sinks.append_new_keys(spark, article_symbol_links(spark, base), path, ["news_guid", "symbol"])


def news_priority(spark: SparkSession, base: str, cycle: int | None = None, batch_size: int = 100) -> DataFrame:
    """Rank each cycle's relevant, tagged entries by relevance and freshness; cut them into batches.

    Every cycle is ranked by itself, as of its latest fetch; ``cycle`` returns that one only.
    """
    f = read_table(spark, base, "feed_fetches")
    if cycle is not None:
        f = f.where(F.col("cycle") == F.lit(cycle))
    as_of = f.groupBy("cycle").agg(F.max("attempted_at").alias("as_of"))
    k = N.exact_dedup(N.first_ten(FD.feed_entries(f)))
    k = N.score_entries(k, _watchlist(spark, base)).where(F.col("relevant"))
    items = k.select(
        "cycle",
        "fetch_seq",
        "position",
        "attempted_at",
        "relevance",
        N.published().alias("published"),
        F.explode("tags").alias("t"),
    ).select("*", F.col("t.symbol").alias("symbol"), F.col("t.symbol_rank").alias("symbol_rank")).drop("t")
    items = items.join(as_of, "cycle").withColumn("priority", N.priority(F.col("relevance"), F.col("published"), F.col("as_of")))
    r = global_rank(items, [F.desc("priority"), "attempted_at", "fetch_seq", "position", "symbol_rank"], within=["cycle"])
    return r.select(
        "cycle", "fetch_seq", "position", "symbol", "priority", "rank", ((F.col("rank") - 1) / batch_size).cast("long").alias("batch")
    )


def latest_news(spark: SparkSession, base: str) -> DataFrame:
    """Stored articles newest first with symbol and source."""
    a = new_articles(spark, base)
    r = global_rank(a, [F.desc("published"), "guid"])
    return r.select("guid", "symbol", "source", "title", "published", "rank")


def _dedup_docs(spark, base):
    return shared(_as_docs(N.exact_dedup(N.first_ten(_entries(spark, base)))))


def _as_docs(entries: DataFrame) -> DataFrame:
    return entries.select(
        "cycle",
        F.concat_ws(":", F.col("fetch_seq").cast("string"), F.col("position").cast("string")).alias("doc"),
        F.struct("attempted_at", "fetch_seq", "position").alias("arrival"),
        "fetch_seq",
        "position",
        "feed_url",
        "raw_text",
    )


def _near_copies(docs: DataFrame, threshold: float = TD.THRESHOLD, within: Sequence[str] = ()) -> DataFrame:
    vec = TD.tfidf(docs, "doc", "raw_text", ["cycle"], within).join(docs.select("doc", "arrival"), "doc")
    return TD.exact_edges(vec, "doc", "arrival", ["cycle"], threshold)


def semantic_dedup(spark: SparkSession, base: str, threshold: float = TD.THRESHOLD) -> DataFrame:
    """Per cycle, in arrival order, drop an entry whose TF-IDF cosine with an earlier kept entry exceeds the threshold."""
    docs = _dedup_docs(spark, base)
    kept = TD.greedy_keep(docs, _near_copies(docs, threshold), "doc")
    return kept.select("fetch_seq", "position", "cycle", "feed_url", "raw_text", "kept")


def approx_semantic_dedup(spark: SparkSession, base: str, threshold: float = TD.THRESHOLD) -> DataFrame:
    """As :func:`semantic_dedup` with candidate pairs from hashed embeddings."""
    docs = _dedup_docs(spark, base)
    vec = TD.tfidf(docs, "doc", "raw_text", ["cycle"]).join(docs.select("doc", "arrival"), "doc")
    edges = TD.banded_edges(vec, "doc", "arrival", ["cycle"], threshold)
    kept = TD.greedy_keep(docs, edges, "doc")
    return kept.select("fetch_seq", "position", "cycle", "feed_url", "raw_text", "kept")


def approx_dedup_miss_rate(spark: SparkSession, base: str, threshold: float = TD.THRESHOLD) -> DataFrame:
    """Edges the hashed search missed and entries whose keep/drop differs from the exact result."""
    docs = _dedup_docs(spark, base)
    vec = TD.tfidf(docs, "doc", "raw_text", ["cycle"]).join(docs.select("doc", "arrival"), "doc")
    exact, hashed = (shared(find(vec, "doc", "arrival", ["cycle"], threshold).select("a", "b")) for find in (TD.exact_edges, TD.banded_edges))
    missed, total = exact.join(hashed, ["a", "b"], "left_anti").count(), exact.count()
    e, a = (TD.greedy_keep(docs.select("doc"), edges, "doc") for edges in (exact, hashed))
    diff = e.join(a.select("doc", F.col("kept").alias("also")), "doc").where("kept <> also").count()
    return spark.createDataFrame(
        [(total, missed, (missed / total) if total else 0.0, diff)], "exact_edges long, missed_edges long, edge_miss_rate double, differing_entries long"
    )


def cycle_entries(fetches: DataFrame, watchlist: DataFrame, translations: DataFrame, alone: bool = False) -> DataFrame:
    """What each poll cycle keeps of its fetches, with language, relevance, tags and the feed's reputation.

    Exact copies and near copies within a cycle are dropped. Keywords are
    looked up in the supplied English version of a foreign entry
    (``translated``), or in its own text if there is none. With ``alone``, a
    cycle's result depends on its own fetches only: words are weighed for the
    near-copy search within the cycle instead of over all cycles.
    """
    e = N.exact_dedup(N.first_ten(FD.feed_entries(fetches))).withColumn("guid", N.guid())
    # texts are stored once; what is found out about an entry goes by its row number
    e = sinks.stored(e.withColumn("_row", F.monotonically_increasing_id()))
    docs = _as_docs(e)
    near = _near_copies(docs, within=["cycle"] if alone else [])
    near = TD.greedy_keep(docs.select("doc", "fetch_seq", "position"), near, "doc").where("kept").select("fetch_seq", "position")
    kept = shared(e.select("_row", "cycle", "guid", *N.ARRIVAL).join(near, ["fetch_seq", "position"], "left_semi"))
    first = shared(kept.groupBy("cycle", "guid").agg(F.min_by("_row", F.struct(*N.ARRIVAL)).alias("_row")).select("_row"))
    in_cycle = F.concat_ws(":", "cycle", "guid")
    articles = e.select("_row", in_cycle.alias("guid"), F.col("guid").alias("story"), "title", "description").join(small(first), "_row", "left_semi")
    routes = routed(articles, translations, F.col("story")).select(F.col("guid").alias("_in_cycle"), "lang", "translated", F.when(F.col("translated"), F.col("translation")).alias("_english"))
    routes = shared(kept.select("_row", in_cycle.alias("_in_cycle")).join(routes, "_in_cycle").drop("_in_cycle"))
    e = e.join(small(routes), "_row")
    scored = N.score_entries(e, watchlist, F.when(F.col("translated"), F.col("_english")).otherwise(F.col("raw_text")))
    found = shared(scored.select("_row", "cycle", "feed_url", *N.ARRIVAL, "lang", "translated", "relevance", "tags", "relevant"))
    found = found.join(N.source_reputation(found).select("cycle", "feed_url", "reputation"), ["cycle", "feed_url"], "left")
    texts = e.select("_row", "guid", "raw_text", "title", "description", "entry_id", "link", "published_raw")
    return found.join(texts, "_row").drop("_row")


def listed_fetches(fetches: DataFrame, feed_lists: DataFrame) -> DataFrame:
    """The fetches of feeds that the configured lists name."""
    return fetches.join(small(FD.feed_catalog(feed_lists).select(F.col("url").alias("feed_url")).distinct()), "feed_url", "left_semi")


def news_cycle(spark: SparkSession, base: str, cycle: int | None = None, alone: bool = False) -> DataFrame:
    """Every poll cycle end to end: active feeds, entries, dedup, translation, relevance,
    reputation and tags; returns each cycle's kept entries with their outcome.

    Entries of feeds banned at the time are skipped; see :func:`cycle_entries`
    for the rest. ``stored`` marks the entries that become articles (relevant,
    tagged, first arrival of their guid in any cycle). ``cycle`` returns that one only.
    """
    fetches = listed_fetches(read_table(spark, base, "feed_fetches"), read_table(spark, base, "feed_lists"))
    fetches = N.unbanned_fetches(fetches, read_table(spark, base, "feed_bans"))
    e = cycle_entries(fetches, _watchlist(spark, base), read_table(spark, base, "translations"), alone)
    first = e.where(F.col("relevant") & (F.size("tags") > 0)).groupBy("guid").agg(
        F.min(F.struct(*[F.col(x) for x in N.ARRIVAL])).alias("_f")
    ).select("guid", F.col("_f.fetch_seq").alias("_fs"), F.col("_f.position").alias("_fp"))
    out = e.join(first, "guid", "left").withColumn(
        "stored", F.coalesce((F.col("_fs") == F.col("fetch_seq")) & (F.col("_fp") == F.col("position")), F.lit(False))
    )
    if cycle is not None:
        out = out.where(F.col("cycle") == F.lit(cycle))
    return out.select(
        "cycle", "fetch_seq", "position", "feed_url", "guid", "lang", "translated", "relevance", "relevant", "reputation",
        F.transform("tags", lambda t: t["symbol"]).alias("symbols"), "stored",
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).
FEED_HEALTH_SQL = """
WITH last_http AS (
  SELECT feed_url, outcome,
         row_number() OVER (PARTITION BY feed_url ORDER BY attempted_at DESC, seq DESC) AS r
  FROM feed_fetches WHERE outcome IN ('ok', 'http_error')
)
SELECT f.feed_url,
       count(*) AS attempts,
       count(*) FILTER (WHERE outcome IN ('dns_error', 'http_error')) AS failures,
       count(*) FILTER (WHERE outcome = 'timeout') AS timeouts,
       (SELECT CASE WHEN l.outcome = 'ok' THEN 1 ELSE 0 END FROM last_http l WHERE l.feed_url = f.feed_url AND l.r = 1) AS health
FROM feed_fetches f
GROUP BY f.feed_url
"""

FEED_CATALOG_SQL = """
WITH items AS (
  SELECT list_id, asset_class, trim(u, ' \t\n\r') AS url, i
  FROM feed_lists, unnest(string_split(urls, ',')) WITH ORDINALITY AS t(u, i)
)
SELECT list_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY i) AS INTEGER) AS position, asset_class, url
FROM items WHERE url <> ''
"""
