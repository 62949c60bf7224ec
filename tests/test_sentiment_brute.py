"""Sentiment jobs against row-at-a-time versions of their definitions."""

import json
import math
import os
import re

import pandas as pd
import pytest
from pyspark.ml.feature import StopWordsRemover

from tests.test_news_brute import parse
from tidemark.plans import sentiment

LETTERS = re.compile(r"[^\W\d_]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def num(x):
    try:
        v = float(str(x).strip())
        return 0.0 if math.isnan(v) else v
    except (TypeError, ValueError):
        return 0.0


@pytest.fixture(scope="module")
def lexicon(base):
    s = pd.read_parquet(os.path.join(base, "lexicon_sheet.parquet")).sort_values("row_no")
    out = {}
    for r in s.itertuples():
        w = (r.word or "").strip().lower()
        if not w:
            continue
        vals = {c: num(getattr(r, c)) for c in ("average_proportion", "std_dev", "doc_count", "positive", "negative", "complexity", "syllables")}
        out[w] = vals
    for w, v in out.items():
        v["weight"] = v["average_proportion"] / (v["std_dev"] + 1) * math.log1p(v["doc_count"]) / ((v["complexity"] + 1) * (v["syllables"] + 1))
    return out


@pytest.fixture(scope="module")
def articles(base):
    f = pd.read_parquet(os.path.join(base, "feed_fetches.parquet"))
    best = {}
    for r in f[f.outcome == "ok"].itertuples():
        for i, (title, desc, eid, link, _) in enumerate(parse(r.body) or [] if r.body else []):
            g = (eid if eid.strip() else link)[:255]
            key = (r.attempted_at, r.seq, i + 1)
            if g not in best or key < best[g][0]:
                best[g] = (key, (title[:255] + " " + desc[:1024])[:5000])
    return {g: t for g, (_, t) in best.items()}


def test_lexicon_prepare(spark, base, lexicon):
    got = {r.word: (r.weight, r.polarity) for r in sentiment.lexicon(spark, base).collect()}
    assert set(got) == set(lexicon)
    for w, v in lexicon.items():
        pol = "positive" if v["positive"] > v["negative"] else "negative" if v["negative"] > v["positive"] else "neutral"
        assert got[w][1] == pol
        assert math.isclose(got[w][0], v["weight"], rel_tol=1e-9, abs_tol=1e-15) or (math.isnan(v["weight"]) and got[w][0] is None)


def test_lexicon_sentiment(spark, base, lexicon, articles):
    stops = set(StopWordsRemover.loadDefaultStopWords("english"))
    got = {r.guid: (r.score, r.label, r.matches) for r in sentiment.lexicon_sentiment(spark, base).collect()}
    assert set(got) == set(articles)
    for g, text in articles.items():
        toks = [t.lower() for t in LETTERS.findall(text)]
        m = [lexicon[t] for t in toks if t not in stops and t in lexicon]
        den = sum(x["weight"] for x in m)
        score = sum((x["positive"] - x["negative"]) * x["weight"] for x in m) / den if m and den else 0.0
        label = "positive" if score >= 0.1 else "negative" if score <= -0.1 else "neutral"
        assert math.isclose(got[g][0], score, rel_tol=1e-9, abs_tol=1e-12) and got[g][1] == label and got[g][2] == len(m), g


def test_logits_and_arbiter(spark, base):
    s = pd.read_parquet(os.path.join(base, "article_scores.parquet"))
    got = {r.seq: (r.label, r.probability) for r in sentiment.model_labels(spark, base).collect()}
    for r in s.itertuples():
        lg = r.logits
        if lg is None or len(lg) != 3 or any(x is None or math.isnan(x) for x in lg):
            assert got[r.seq] == (None, None)
            continue
        ex = [math.exp(x - max(lg)) for x in lg]
        i = list(lg).index(max(lg))
        assert got[r.seq][0] == ("positive", "neutral", "negative")[i]
        assert math.isclose(got[r.seq][1], ex[i] / sum(ex), rel_tol=1e-12)
    a = pd.read_parquet(os.path.join(base, "arbiter_responses.parquet"))
    got = {r.seq: (r.label, r.confidence, r.ok) for r in sentiment.arbiter_labels(spark, base).collect()}
    for r in a.itertuples():
        want = ("neutral", 0.0, False)
        if r.status == "ok" and r.body:
            try:
                b = json.loads(r.body)
                snt = b.get("Sentiment") if isinstance(b, dict) else None
                if isinstance(snt, str) and snt.upper() in ("POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED"):
                    sc = (b.get("SentimentScore") or {}).get(snt.capitalize())
                    if isinstance(sc, (int, float)) and not isinstance(sc, bool):
                        want = ("neutral" if snt.upper() == "MIXED" else snt.lower(), float(sc), True)
            except json.JSONDecodeError:
                pass
        assert got[r.seq] == want, (r.seq, r.body)


def test_votes(spark, base):
    lex = {r.guid: (r.label, r.confidence) for r in sentiment.lexicon_sentiment(spark, base).collect()}
    s = pd.read_parquet(os.path.join(base, "article_scores.parquet"))
    model = {}
    for r in s.sort_values(["scored_at", "seq"]).itertuples():
        lg = r.logits
        if lg is None or len(lg) != 3 or any(x is None or math.isnan(x) for x in lg):
            continue
        ex = [math.exp(x - max(lg)) for x in lg]
        i = list(lg).index(max(lg))
        model[r.news_guid] = (("positive", "neutral", "negative")[i], ex[i] / sum(ex))
    arb = {}
    verdicts = {r.seq: r for r in sentiment.arbiter_labels(spark, base).collect()}
    a = pd.read_parquet(os.path.join(base, "arbiter_responses.parquet"))
    for r in a.sort_values(["requested_at", "seq"]).itertuples():
        v = verdicts[r.seq]
        if v.ok:
            arb[r.news_guid] = (v.label, v.confidence)
    hybrid, local, audit = {}, {}, {}
    for g, (ml, mc) in model.items():
        if g not in lex:
            continue
        ll, lc = lex[g]
        local[g] = (ml, (mc + lc) / 2) if ml == ll else ((ml, mc) if mc >= lc else (ll, lc))
        if ml == ll:
            hybrid[g] = (ml, round((mc + lc) / 2, 3), "agree")
            audit[g] = ("agree", f"model={ml},lexicon={ll}")
        elif g in arb:
            al, ac = arb[g]
            if ac >= 0.7:
                hybrid[g] = (al, round(ac, 3), "arbiter")
            else:
                if al in (ml, ll):
                    lab = al
                else:
                    lab = ml if mc >= lc and mc >= ac else (ll if lc >= ac else al)
                hybrid[g] = (lab, round((mc + lc + ac) / 3, 3), "vote")
            audit[g] = (hybrid[g][2], f"model={ml},lexicon={ll},arbiter={al}({ac:.2f})")
    got = {r.guid: (r.sentiment, r.confidence, r.method) for r in sentiment.hybrid_sentiment(spark, base).collect()}
    assert got.keys() == hybrid.keys()
    for g, w in hybrid.items():
        assert got[g][0] == w[0] and got[g][2] == w[2] and abs(got[g][1] - w[1]) <= 0.0011, g
    got = {r.guid: (r.sentiment, r.confidence) for r in sentiment.local_vote(spark, base).collect()}
    assert got.keys() == local.keys()
    assert all(got[g][0] == w[0] and math.isclose(got[g][1], w[1], rel_tol=1e-12) for g, w in local.items())
    got = {r.guid: (r.method, r.details) for r in sentiment.sentiment_audit(spark, base).collect()}
    assert got.keys() == audit.keys() and all(got[g][0] == w[0] for g, w in audit.items())


def test_tokens(spark, base, articles):
    stops = set(StopWordsRemover.loadDefaultStopWords("english"))
    want = {}
    for g, text in articles.items():
        for i, t in enumerate(LETTERS.findall(text)):
            want[(g, i + 1)] = (t.lower(), t.lower() in stops)
    got = {(r.guid, r.position): (r.token, r.is_stop) for r in sentiment.article_tokens(spark, base).collect()}
    assert got == want
