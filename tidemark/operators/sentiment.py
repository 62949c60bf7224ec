"""Sentiment: word-list scoring, text-model logits, arbiter responses and votes.

Tokens come from ``regexp_extract_all`` (runs of Unicode letters); the
cleaned lexicon is a small dimension table that Spark broadcasts once its
measured size is under the broadcast threshold, otherwise it shuffles.
Votes are ``when`` chains over one row per article.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS = ("positive", "neutral", "negative")
POSITIVE_AT = 0.1
ARBITER_MIN = 0.7
NUMERIC_CELLS = ("average_proportion", "std_dev", "doc_count", "positive", "negative", "complexity", "syllables")

# Function words that identify each supported language (lower case).
LANGUAGE_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "it", "for", "on", "with", "as", "at", "by", "this"],
    "fr": ["le", "la", "les", "et", "des", "une", "dans", "pour", "avec", "est", "sur", "du"],
    "de": ["der", "die", "das", "und", "ist", "nicht", "ein", "mit", "auf", "für", "den"],
    "es": ["el", "los", "las", "y", "en", "para", "con", "es", "una", "por", "del"],
}


def english_stop_words() -> list[str]:
    return StopWordsRemover.loadDefaultStopWords("english")


def prepare_lexicon(sheet: DataFrame) -> DataFrame:
    """One row per trimmed, lower-cased word (highest row_no wins) with scores, polarity, weight."""
    w = F.lower(F.regexp_replace("word", r"(?U)^\s+|\s+$", ""))
    cells = [F.coalesce(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "").try_cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_CELLS]
    d = sheet.select("row_no", w.alias("word"), *cells).where(F.col("word") != "")
    d = d.groupBy("word").agg(F.max_by(F.struct(*NUMERIC_CELLS), "row_no").alias("v")).select("word", "v.*")
    pol = F.when(F.col("positive") > F.col("negative"), "positive").when(F.col("negative") > F.col("positive"), "negative").otherwise("neutral")
    weight = (
        F.col("average_proportion") / (F.col("std_dev") + 1) * F.log1p(F.col("doc_count"))
        / ((F.col("complexity") + 1) * (F.col("syllables") + 1))
    )
    return d.withColumn("polarity", pol).withColumn("weight", weight)


def tokens(articles: DataFrame, text: Column) -> DataFrame:
    """(guid, position, token, is_stop): lower-cased runs of letters, 1-based positions."""
    stops = F.array(*[F.lit(s) for s in english_stop_words()])
    t = articles.select("guid", F.posexplode(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)).alias("_p", "_t"))
    t = t.select("guid", (F.col("_p") + 1).cast("int").alias("position"), F.lower("_t").alias("token"))
    return t.withColumn("is_stop", F.array_contains(stops, F.col("token")))


def lexicon_scores(toks: DataFrame, lexicon: DataFrame, articles: DataFrame) -> DataFrame:
    """Weighted word-list score per article: score, label, confidence, matches."""
    m = toks.where(~F.col("is_stop")).join(lexicon.select(F.col("word").alias("token"), "positive", "negative", "weight"), "token")
    agg = m.groupBy("guid").agg(
        F.sum((F.col("positive") - F.col("negative")) * F.col("weight")).alias("_num"),
        F.sum("weight").alias("_den"),
        F.count(F.lit(1)).alias("matches"),
    )
    a = articles.select("guid").join(agg, "guid", "left")
    score = F.when(F.col("_den").isNotNull() & (F.col("_den") != 0), F.col("_num") / F.col("_den")).otherwise(F.lit(0.0))
    a = a.withColumn("score", score)
    label = F.when(F.col("score") >= POSITIVE_AT, "positive").when(F.col("score") <= -POSITIVE_AT, "negative").otherwise("neutral")
    return a.select(
        "guid", "score", label.alias("label"), F.abs("score").alias("confidence"), F.coalesce("matches", F.lit(0)).cast("long").alias("matches")
    )


def softmax_top(logits: Column, labels=LABELS) -> Column:
    """struct(label, probability) of the first highest softmax class; NULL unless exactly 3 non-null logits."""
    valid = logits.isNotNull() & (F.size(logits) == len(labels)) & F.forall(logits, lambda x: x.isNotNull())
    mx = F.array_max(logits)
    ex = F.transform(logits, lambda x: F.exp(x - mx))
    tot = F.aggregate(ex, F.lit(0.0), lambda a, b: a + b)
    idx = F.array_position(logits, mx)
    lab = F.element_at(F.array(*[F.lit(x) for x in labels]), idx.cast("int"))
    prob = F.element_at(ex, idx.cast("int")) / tot
    return F.when(valid, F.struct(lab.alias("label"), prob.alias("probability")))


def model_verdicts(scores: DataFrame) -> DataFrame:
    """Per seq: top label and its softmax probability."""
    s = softmax_top(F.col("logits"))
    return scores.select("seq", "news_guid", s["label"].alias("label"), s["probability"].alias("probability"))


ARBITER_BODY = "struct<Sentiment: string, SentimentScore: map<string, double>>"


def arbiter_verdicts(responses: DataFrame) -> DataFrame:
    """Per seq: label (mixed read as neutral), that label's score, and whether the response is usable."""
    b = F.from_json(F.when(F.col("status") == "ok", F.col("body")), ARBITER_BODY)
    raw = F.upper(b["Sentiment"])
    key = F.initcap(F.lower(raw))
    conf = F.element_at(b["SentimentScore"], key)
    ok = raw.isin("POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED") & conf.isNotNull() & ~F.isnan(conf)
    d = responses.select("seq", "news_guid", "requested_at", F.coalesce(ok, F.lit(False)).alias("ok"), raw.alias("_raw"), conf.alias("_conf"))
    lab = F.when(F.col("_raw") == "MIXED", "neutral").otherwise(F.lower("_raw"))
    return d.select(
        "seq",
        "news_guid",
        "requested_at",
        F.when(F.col("ok"), lab).otherwise("neutral").alias("label"),
        F.when(F.col("ok"), F.col("_conf")).otherwise(F.lit(0.0)).alias("confidence"),
        "ok",
    )


def latest_model_vote(scores: DataFrame) -> DataFrame:
    v = scores.withColumn("_v", softmax_top(F.col("logits"))).where(F.col("_v").isNotNull())
    return v.groupBy(F.col("news_guid").alias("guid")).agg(F.max_by("_v", F.struct("scored_at", "seq")).alias("m")).select(
        "guid", F.col("m.label").alias("m_label"), F.col("m.probability").alias("m_conf")
    )


def latest_arbiter_vote(responses: DataFrame) -> DataFrame:
    v = arbiter_verdicts(responses).where(F.col("ok"))
    return v.groupBy(F.col("news_guid").alias("guid")).agg(
        F.max_by(F.struct("label", "confidence"), F.struct("requested_at", "seq")).alias("a")
    ).select("guid", F.col("a.label").alias("a_label"), F.col("a.confidence").alias("a_conf"))


def votes(model: DataFrame, lexicon: DataFrame, arbiter: DataFrame) -> DataFrame:
    """One row per guid with a model vote and a word-list vote, plus the arbiter vote if any."""
    lx = lexicon.select("guid", F.col("label").alias("l_label"), F.col("confidence").alias("l_conf"))
    return model.join(lx, "guid").join(arbiter, "guid", "left")


def hybrid(v: DataFrame) -> DataFrame:
    """Three-way vote: agree -> mean; else confident arbiter; else majority (split -> most confident)."""
    m, lb, a = F.col("m_label"), F.col("l_label"), F.col("a_label")
    cm, cl, ca = F.col("m_conf"), F.col("l_conf"), F.col("a_conf")
    agree = m == lb
    has_a = a.isNotNull()
    top = F.when((cm >= cl) & (cm >= ca), m).when(cl >= ca, lb).otherwise(a)
    majority = F.when(a == m, m).when(a == lb, lb).otherwise(top)
    label = F.when(agree, m).when(has_a & (ca >= ARBITER_MIN), a).when(has_a, majority)
    conf = F.when(agree, (cm + cl) / 2).when(has_a & (ca >= ARBITER_MIN), ca).when(has_a, (cm + cl + ca) / 3)
    method = F.when(agree, "agree").when(has_a & (ca >= ARBITER_MIN), "arbiter").when(has_a, "vote")
    details = F.when(agree, F.format_string("model=%s,lexicon=%s", m, lb)).when(
        has_a, F.format_string("model=%s,lexicon=%s,arbiter=%s(%.2f)", m, lb, a, ca)
    )
    return v.select(
        "guid",
        label.alias("sentiment"),
        F.round(conf, 3).alias("confidence"),
        method.alias("method"),
        details.alias("details"),
        "m_label",
        "m_conf",
        "l_label",
        "l_conf",
        "a_label",
        "a_conf",
    ).where(F.col("sentiment").isNotNull())


def local_vote(v: DataFrame) -> DataFrame:
    """Two-way vote without the arbiter: the more confident wins, the model on ties."""
    m, lb, cm, cl = F.col("m_label"), F.col("l_label"), F.col("m_conf"), F.col("l_conf")
    label = F.when(m == lb, m).when(cm >= cl, m).otherwise(lb)
    conf = F.when(m == lb, (cm + cl) / 2).otherwise(F.greatest(cm, cl))
    return v.select("guid", label.alias("sentiment"), conf.alias("confidence"))


def language_scores(toks: DataFrame) -> DataFrame:
    """Detected language per guid: the language whose function words occur most (ties: en, fr, de, es)."""
    prof = F.array(
        *[F.struct(F.lit(lang).alias("lang"), F.lit(i).alias("k"), F.array(*[F.lit(w) for w in words]).alias("words"))
          for i, (lang, words) in enumerate(LANGUAGE_WORDS.items())]
    )
    t = toks.select("guid", "token")
    hits = t.select("guid", F.explode(F.filter(prof, lambda p: F.array_contains(p["words"], F.col("token")))).alias("p"))
    c = hits.groupBy("guid", F.col("p.lang").alias("lang"), F.col("p.k").alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return c.groupBy("guid").agg(F.max(F.struct("n", (-F.col("k")).alias("nk"), "lang")).alias("b")).select("guid", F.col("b.lang").alias("lang"))
