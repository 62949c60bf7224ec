"""Hand-built cases for the news, decision, vote and settle operators."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from tidemark.operators import news as N
from tidemark.operators import sentiment as SN
from tidemark.operators.settle import settle_ticks
from tidemark.sources.feeds import feed_catalog, feed_entries

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def naive(*a):
    return dt.datetime(*a)


@pytest.fixture(scope="module")
def watchlist(spark):
    rows = [
        ("AAPL", "stock", 1, "AAPL", "equity_venue", "AAPL", ["apple"], ts(2024, 1, 1)),
        ("BTC", "crypto", 2, "BTCUSD", "crypto_venue", "XXBTZUSD", ["btc", "bitcoin"], ts(2024, 1, 1)),
    ]
    schema = "symbol string, asset_class string, symbol_rank int, market_symbol string, venue string, venue_pair string, keywords array<string>, listed_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_keyword_hits_inside_words(spark, watchlist):
    e = spark.createDataFrame([("Pineapple BTC bitcoin", "")], "title string, description string")
    r = N.score_entries(e, watchlist).first()
    assert r["relevance"] == 3.0 and r["relevant"]
    assert [t["symbol"] for t in r["tags"]] == ["AAPL", "BTC"]


def test_feed_parsing_rss_atom_and_html(spark):
    # made-up feed documents for the test, including an HTML error page
    rss = (
        "<?xml version='1.0'?><rss version='2.0'><channel><item><title>  A &amp; B </title>"
        "<link>https://x/1</link><description>d1</description><guid isPermaLink='false'> </guid>"
        "<pubDate>Mon, 03 Mar 2025 04:00:26 -0500</pubDate></item><item><title>T2</title></item></channel></rss>"
    )
    atom = "<feed><entry><title>E</title><link href='https://y/1'/><id>id-1</id><updated>2025-03-02T12:26:24Z</updated></entry></feed>"
    rows = [
        (1, 7, "u1", ts(2025, 3, 4), "ok", 200, rss),
        (2, 7, "u2", ts(2025, 3, 4), "ok", 200, atom),
        (3, 7, "u3", ts(2025, 3, 4), "ok", 200, "<html><body>oops</body></html>"),
        (4, 7, "u4", ts(2025, 3, 4), "timeout", None, None),
    ]
    f = spark.createDataFrame(rows, "seq long, cycle long, feed_url string, attempted_at timestamp, outcome string, http_status int, body string")
    e = feed_entries(f).orderBy("fetch_seq", "position").collect()
    assert [(r.fetch_seq, r.position) for r in e] == [(1, 1), (1, 2), (2, 1)]
    assert e[0].title == "  A & B " and e[1].description == "" and e[2].link == "https://y/1"
    art = feed_entries(f).select("fetch_seq", "position", N.guid().alias("g"), N.published().alias("p"), N.raw_text().alias("t"))
    got = {(r.fetch_seq, r.position): r for r in art.collect()}
    assert got[(1, 1)].g == "https://x/1"
    assert got[(1, 1)].p == naive(2025, 3, 3, 9, 0, 26)
    assert got[(1, 1)].t == "A & B  d1"
    assert got[(2, 1)].g == "id-1" and got[(2, 1)].p == naive(2025, 3, 2, 12, 26, 24)
    assert got[(1, 2)].p == naive(2025, 3, 4)


def test_feed_catalog_trims_and_keeps_repeats(spark):
    fl = spark.createDataFrame([(1, "stock", " a , b ,, a ,")], "list_id long, asset_class string, urls string")
    assert [(r.position, r.url) for r in feed_catalog(fl).orderBy("position").collect()] == [(1, "a"), (2, "b"), (3, "a")]


def test_ban_age_boundary(spark):
    as_of = ts(2025, 5, 2)
    bans = spark.createDataFrame(
        [("young", as_of - dt.timedelta(seconds=86_399)), ("old", as_of - dt.timedelta(seconds=86_400))],
        "url string, banned_at timestamp",
    )
    live = {r.url for r in N.live_bans(bans, F.lit(as_of)).collect()}
    assert live == {"young"}


def test_reputation_clamps_every_step(spark):
    rows = [(1, "f", ts(2025, 1, 1, 0, 0, i), i, i, False) for i in range(1, 9)] + [(1, "f", ts(2025, 1, 1, 0, 1), 9, 9, True)]
    e = spark.createDataFrame(rows, "cycle long, feed_url string, attempted_at timestamp, fetch_seq long, position int, relevant boolean")
    r = N.source_reputation(e).first()
    assert math.isclose(r["reputation"], 0.2) and r["entries"] == 9


def test_settle_ticks_first_and_last(spark):
    rows = [
        (1, "v", "S", ts(2025, 1, 1), 1.0, 1.0, 2.0, 1.0, None, None, 3.0),
        (2, "v", "S", ts(2025, 1, 1), 4.0, 9.0, 5.0, 1.0, None, None, 6.0),
        (2, "v", "S", ts(2025, 1, 1), 4.0, 9.0, 5.0, 1.0, None, None, 6.0),
        (3, "v", "S", ts(2025, 1, 2), None, 1.0, 1.0, 1.0, 1.0, 1.0, None),
    ]
    schema = "seq long, venue string, symbol string, timestamp timestamp, price double, open_price double, high double, low double, bid_price double, ask_price double, volume double"
    t = spark.createDataFrame(rows, schema)
    s = {r.timestamp: r for r in settle_ticks(t).collect()}
    r = s[naive(2025, 1, 1)]
    assert (r.price, r.high, r.volume, r.open_price) == (4.0, 2.0, 6.0, 1.0)
    assert s[naive(2025, 1, 2)].price is None
    again = settle_ticks(settle_ticks(t).withColumn("seq", F.lit(1))).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, settle_ticks(t).collect()))


@pytest.mark.parametrize(
    "a_label,a_conf,want",
    [("neutral", 0.7, ("neutral", 0.7, "arbiter")), ("negative", 0.6, ("negative", 0.6, "vote")), ("neutral", 0.6, ("positive", 0.6, "vote"))],
)
def test_hybrid_vote_branches(spark, a_label, a_conf, want):
    v = spark.createDataFrame(
        [("g", "positive", 0.9, "negative", 0.3, a_label, a_conf)],
        "guid string, m_label string, m_conf double, l_label string, l_conf double, a_label string, a_conf double",
    )
    r = SN.hybrid(v).first()
    assert (r.sentiment, r.confidence, r.method) == want


def test_local_vote_and_agreement(spark):
    v = spark.createDataFrame(
        [("a", "positive", 0.6, "positive", 0.2), ("b", "positive", 0.5, "negative", 0.5), ("c", "neutral", 0.1, "negative", 0.4)],
        "guid string, m_label string, m_conf double, l_label string, l_conf double",
    )
    got = {r.guid: (r.sentiment, round(r.confidence, 6)) for r in SN.local_vote(v).collect()}
    assert got == {"a": ("positive", 0.4), "b": ("positive", 0.5), "c": ("negative", 0.4)}


def test_softmax_top_first_max_and_invalid(spark):
    df = spark.createDataFrame([([1.0, 1.0, 0.0],), ([1.0, None, 0.0],), ([1.0, 2.0],), (None,)], "logits array<double>")
    got = [r.v for r in df.select(SN.softmax_top(F.col("logits")).alias("v")).collect()]
    assert got[0]["label"] == "positive" and math.isclose(got[0]["probability"], math.e / (2 * math.e + 1))
    assert got[1:] == [None, None, None]
