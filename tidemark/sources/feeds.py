"""Feed documents (RSS 2.0 and Atom) landed in the fetch log -> entries.

Bodies are parsed with Spark's ``from_xml`` against one declared schema that
covers both formats: an RSS document fills ``channel.item`` and an Atom one
fills ``entry``; any other body (an HTML error page, truncated text) fills
neither and yields no entries. Entities are decoded by the parser and
surrounding white space is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RSS_ITEM = "struct<title: string, link: string, description: string, guid: string, pubDate: string>"
ATOM_ENTRY = "struct<title: string, link: struct<_href: string>, summary: string, id: string, updated: string>"
FEED_SCHEMA = f"channel struct<item: array<{RSS_ITEM}>>, entry array<{ATOM_ENTRY}>"
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

ENTRY_COLUMNS = (
    "fetch_seq",
    "cycle",
    "feed_url",
    "attempted_at",
    "position",
    "title",
    "description",
    "entry_id",
    "link",
    "published_raw",
)


def _s(x):
    return F.coalesce(x, F.lit(""))


def parsed_feeds(fetches: DataFrame) -> DataFrame:
    """Ok fetches with their body parsed into a uniform array of entries."""
    ok = fetches.where((F.col("outcome") == "ok") & F.col("body").isNotNull())
    x = F.from_xml("body", FEED_SCHEMA, XML_OPTIONS)
    rss = F.transform(
        F.col("_x.channel.item"),
        lambda i: F.struct(
            _s(i["title"]).alias("title"),
            _s(i["description"]).alias("description"),
            _s(i["guid"]).alias("entry_id"),
            _s(i["link"]).alias("link"),
            _s(i["pubDate"]).alias("published_raw"),
        ),
    )
    atom = F.transform(
        F.col("_x.entry"),
        lambda e: F.struct(
            _s(e["title"]).alias("title"),
            _s(e["summary"]).alias("description"),
            _s(e["id"]).alias("entry_id"),
            _s(e["link"]["_href"]).alias("link"),
            _s(e["updated"]).alias("published_raw"),
        ),
    )
    return (
        ok.select("seq", "cycle", "feed_url", "attempted_at", x.alias("_x"))
        .withColumn("entries", F.coalesce(rss, atom))
        .withColumn("is_feed", F.col("entries").isNotNull())
        .drop("_x")
    )


def feed_entries(fetches: DataFrame) -> DataFrame:
    """One row per RSS item or Atom entry, numbered 1.. in document order."""
    p = parsed_feeds(fetches).where(F.col("is_feed"))
    e = p.select(
        F.col("seq").alias("fetch_seq"),
        "cycle",
        "feed_url",
        "attempted_at",
        F.posexplode("entries").alias("pos", "e"),
    )
    return e.select(
        "fetch_seq",
        "cycle",
        "feed_url",
        "attempted_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        "e.title",
        "e.description",
        "e.entry_id",
        "e.link",
        "e.published_raw",
    )


def non_feed_count(fetches: DataFrame) -> DataFrame:
    """Ok fetches whose body is not an RSS or Atom feed."""
    return parsed_feeds(fetches).agg(F.count_if(~F.col("is_feed")).alias("non_feed_fetches"))


def feed_catalog(feed_lists: DataFrame) -> DataFrame:
    """Configured comma-separated feed lists -> one trimmed URL per row, repeats kept.

    Items are trimmed and blanks dropped inside the array, so positions count
    kept items and no shuffle is needed.
    """
    items = F.filter(
        F.transform(F.split("urls", ","), lambda u: F.regexp_replace(u, r"^\s+|\s+$", "")),
        lambda u: u != "",
    )
    return feed_lists.select("list_id", "asset_class", F.posexplode(items).alias("_p", "url")).select(
        "list_id", (F.col("_p") + 1).cast("int").alias("position"), "asset_class", "url"
    )
