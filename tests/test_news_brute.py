"""News jobs against a row-at-a-time version built on the standard XML parser."""

import datetime as dt
import email.utils
import os
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from tidemark.plans import news

ATOM = "{http://www.w3.org/2005/Atom}"


def _text(el, tag):
    x = el.find(tag)
    return "" if x is None or x.text is None else x.text


def parse(body):
    try:
        root = ET.fromstring(body.encode("utf-8"))
    except ET.ParseError:
        return None
    tag = root.tag.split("}")[-1]
    out = []
    if tag == "rss":
        for it in root.iter("item"):
            out.append((_text(it, "title"), _text(it, "description"), _text(it, "guid"), _text(it, "link"), _text(it, "pubDate")))
    elif tag == "feed":
        ns = ATOM if root.tag.startswith("{") else ""
        for e in root.iter(ns + "entry"):
            link = e.find(ns + "link")
            out.append((_text(e, ns + "title"), _text(e, ns + "summary"), _text(e, ns + "id"), "" if link is None else link.get("href", ""), _text(e, ns + "updated")))
    else:
        return None
    return out


def published(raw, fallback):
    r = raw.strip()
    if not r:
        return fallback
    try:
        if "T" in r and r[:4].isdigit():
            return pd.Timestamp(r).tz_convert("UTC").tz_localize(None).to_pydatetime()
        t = email.utils.parsedate_to_datetime(r)
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    except Exception:
        return fallback


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf01(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def brute(sf01):
    f = pd.read_parquet(os.path.join(sf01, "feed_fetches.parquet"))
    w = pd.read_parquet(os.path.join(sf01, "watchlist.parquet")).sort_values("symbol_rank")
    kws = []
    for ks in w.keywords:
        for k in ks:
            if k.lower() not in kws:
                kws.append(k.lower())
    rows = []
    for r in f[f.outcome == "ok"].itertuples():
        if r.body is None:
            continue
        ents = parse(r.body)
        for i, (title, desc, eid, link, pub) in enumerate(ents or []):
            raw = (title + " " + desc).strip()
            low = raw.lower()
            rel = float(sum(low.count(k) for k in kws))
            tags = [s for s, ks in zip(w.symbol, w.keywords) if any(k.lower() in low for k in ks)][:5]
            guid = (eid if eid.strip() else link)[:255]
            rows.append(
                dict(fetch_seq=r.seq, position=i + 1, cycle=r.cycle, feed_url=r.feed_url, attempted_at=r.attempted_at.tz_localize(None).to_pydatetime(),
                     title=title, desc=desc, raw=raw, relevance=rel, tags=tags, guid=guid, published=published(pub, r.attempted_at.tz_localize(None).to_pydatetime()))
            )
    e = pd.DataFrame(rows)
    first10 = e[e.position <= 10].sort_values(["attempted_at", "fetch_seq", "position"])
    kept = first10.drop_duplicates(["cycle", "raw"], keep="first")
    return e, kept


def test_relevance_and_tags(spark, sf01, brute):
    e, _ = brute
    got = {(r.fetch_seq, r.position): r.relevance for r in news.relevance_scores(spark, sf01).collect()}
    assert got == {(a, b): c for a, b, c in zip(e.fetch_seq, e.position, e.relevance)}
    tags = {}
    for r in news.symbol_tags(spark, sf01).collect():
        tags.setdefault((r.fetch_seq, r.position), []).append((r.tag_rank, r.symbol))
    want = {(a, b): t for a, b, t in zip(e.fetch_seq, e.position, e.tags) if t}
    assert {k: [s for _, s in sorted(v)] for k, v in tags.items()} == want


def test_normalized_articles(spark, sf01, brute):
    e, _ = brute
    got = {(r.fetch_seq, r.position): (r.guid, r.title, r.content, r.published) for r in news.normalized_articles(spark, sf01).collect()}
    want = {(r.fetch_seq, r.position): (r.guid, r.title[:255], r.desc[:1024], r.published) for r in e.itertuples()}
    assert got == want


def test_dedup_articles_links_reputation(spark, sf01, brute):
    _, kept = brute
    got = {(r.fetch_seq, r.position) for r in news.deduplicated_entries(spark, sf01).collect()}
    assert got == set(zip(kept.fetch_seq, kept.position))
    stored = kept[(kept.relevance >= 2.5) & (kept.tags.map(len) > 0)].sort_values(["attempted_at", "fetch_seq", "position"])
    first = stored.drop_duplicates("guid", keep="first")
    want = {r.guid: (r.tags[0], r.feed_url, r.title[:255], r.desc[:1024], r.published) for r in first.itertuples()}
    got = {r.guid: (r.symbol, r.source, r.title, r.content, r.published) for r in news.new_articles(spark, sf01).collect()}
    assert got == want
    links = {}
    for r in kept[kept.relevance >= 2.5].itertuples():
        for s in r.tags:
            k = (r.guid, s)
            links[k] = min(links.get(k, r.attempted_at), r.attempted_at)
    got = {(r.news_guid, r.symbol): r.detected_at for r in news.article_symbol_links(spark, sf01).collect()}
    assert got == links
    rep = {}
    for r in kept.sort_values(["attempted_at", "fetch_seq", "position"]).itertuples():
        k = (r.cycle, r.feed_url)
        v, n = rep.get(k, (1.0, 0))
        v = min(5.0, max(0.1, v + (0.1 if r.relevance >= 2.5 else -0.2)))
        rep[k] = (v, n + 1)
    got = {(r.cycle, r.feed_url): (round(r.reputation, 9), r.entries) for r in news.source_reputation(spark, sf01).collect()}
    assert got == {k: (round(v, 9), n) for k, (v, n) in rep.items()}


def test_bans_priority_latest(spark, sf01, brute):
    e, kept = brute
    f = pd.read_parquet(os.path.join(sf01, "feed_fetches.parquet"))
    c = f.cycle.max()
    as_of = f[f.cycle == c].attempted_at.max()
    bans = pd.read_parquet(os.path.join(sf01, "feed_bans.parquet"))
    old = bans[(as_of - bans.banned_at).dt.total_seconds() < 86_400].groupby("url").banned_at.min()
    new = f[(f.cycle == c) & (f.outcome != "ok")].groupby("feed_url").attempted_at.min()
    want = dict(new.items())
    want.update(old.items())
    got = {r.url: pd.Timestamp(r.banned_at) for r in news.refreshed_bans(spark, sf01).collect()}
    assert got == {k: pd.Timestamp(v).tz_localize(None) for k, v in want.items()}

    w = pd.read_parquet(os.path.join(sf01, "watchlist.parquet"))
    rank_of = dict(zip(w.symbol, w.symbol_rank))
    want = {}
    for c, kc in kept[kept.relevance >= 2.5].groupby("cycle"):
        now = f[f.cycle == c].attempted_at.max().tz_localize(None).to_pydatetime()
        items = []
        for r in kc.itertuples():
            age = max(0.0, (now - r.published).total_seconds())
            for s in r.tags:
                items.append((-(0.7 * r.relevance + 0.3 / (age + 1)), r.attempted_at, r.fetch_seq, r.position, rank_of[s], s))
        items.sort()
        want |= {(c, it[2], it[3], it[5]): (i + 1, i // 100) for i, it in enumerate(items)}
    rows = news.news_priority(spark, sf01).collect()
    assert len({k[0] for k in want}) > 1 and len(rows) == len(want)
    assert {(r.cycle, r.fetch_seq, r.position, r.symbol): (r.rank, r.batch) for r in rows} == want

    stored = kept[(kept.relevance >= 2.5) & (kept.tags.map(len) > 0)].sort_values(["attempted_at", "fetch_seq", "position"]).drop_duplicates("guid")
    order = sorted(zip(stored.published, stored.guid), key=lambda x: (-x[0].timestamp(), x[1]))
    want = {g: i + 1 for i, (_, g) in enumerate(order)}
    got = {r.guid: r.rank for r in news.latest_news(spark, sf01).collect()}
    assert got == want


def test_active_feeds_and_health(spark, sf01):
    lists = pd.read_parquet(os.path.join(sf01, "feed_lists.parquet"))
    bans = pd.read_parquet(os.path.join(sf01, "feed_bans.parquet"))
    as_of = bans.banned_at.max()
    banned = set(bans[(as_of - bans.banned_at).dt.total_seconds() < 86_400].url)
    want = set()
    for r in lists.itertuples():
        items = [u.strip() for u in r.urls.split(",")]
        for i, u in enumerate([u for u in items if u]):
            if u not in banned:
                want.add((r.list_id, i + 1, r.asset_class, u))
    got = {(r.list_id, r.position, r.asset_class, r.url) for r in news.active_feeds(spark, sf01).collect()}
    assert got == want


def test_entries_match_parser(spark, sf01):
    f = pd.read_parquet(os.path.join(sf01, "feed_fetches.parquet"))
    want = {}
    for r in f[f.outcome == "ok"].itertuples():
        for i, ent in enumerate((parse(r.body) or []) if r.body else []):
            want[(r.seq, i + 1)] = ent
    got = {(r.fetch_seq, r.position): (r.title, r.description, r.entry_id, r.link, r.published_raw) for r in news.entries(spark, sf01).collect()}
    assert got == want
    first = {(r.fetch_seq, r.position) for r in news.first_entries(spark, sf01).collect()}
    assert first == {k for k in want if k[1] <= 10}
