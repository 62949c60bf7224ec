"""Sentiment jobs over stored articles, model outputs and arbiter responses."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import sinks
from tidemark.operators import news as N
from tidemark.operators import sentiment as SN
from tidemark.operators import textdedup as TD
from tidemark.operators import textml as TM
from tidemark.operators.series import shared
from tidemark.session import checkpoint_dir
from tidemark.sources.feeds import feed_entries
from tidemark.sources.tables import read_table


def articles(spark: SparkSession, base: str) -> DataFrame:
    """Per guid the earliest arrival, with its sentiment text."""
    a = N.first_arrival_articles(feed_entries(read_table(spark, base, "feed_fetches")))
    return a.withColumn("text", N.sentiment_text())


def lexicon(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned word sheet: one row per normalised word with polarity and weight."""
    return SN.prepare_lexicon(read_table(spark, base, "lexicon_sheet"))


def article_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Letter tokens of each article's sentiment text, stop words marked."""
    return SN.tokens(articles(spark, base), F.col("text"))


def lexicon_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Weighted word-list score, label and confidence per article."""
    a = articles(spark, base)
    return SN.lexicon_scores(SN.tokens(a, F.col("text")), lexicon(spark, base), a)


def model_labels(spark: SparkSession, base: str) -> DataFrame:
    """Top softmax label and probability per stored text-model output."""
    return SN.model_verdicts(read_table(spark, base, "article_scores"))


def arbiter_labels(spark: SparkSession, base: str) -> DataFrame:
    """Label and score per third-opinion response; failures are (neutral, 0, not ok)."""
    return SN.arbiter_verdicts(read_table(spark, base, "arbiter_responses"))


def _votes(spark, base):
    m = SN.latest_model_vote(read_table(spark, base, "article_scores"))
    lx = lexicon_sentiment(spark, base)
    a = SN.latest_arbiter_vote(read_table(spark, base, "arbiter_responses"))
    return SN.votes(m, lx, a)


def hybrid_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Three-way vote per article."""
    return SN.hybrid(_votes(spark, base)).select("guid", "sentiment", "confidence", "method")


def local_vote(spark: SparkSession, base: str) -> DataFrame:
    """Model-versus-word-list vote without the arbiter."""
    return SN.local_vote(_votes(spark, base))


def sentiment_audit(spark: SparkSession, base: str) -> DataFrame:
    """Which branch decided each article and the votes behind it."""
    return SN.hybrid(_votes(spark, base)).select("guid", "method", "details")


def language_routing(spark: SparkSession, base: str) -> DataFrame:
    """Detected language; English passes, others take the latest supplied translation or are flagged."""
    a = N.first_arrival_articles(feed_entries(read_table(spark, base, "feed_fetches")))
    return routed(a, read_table(spark, base, "translations")).drop("translation")


def routed(articles: DataFrame, translations: DataFrame, translated_guid: Column | None = None) -> DataFrame:
    """:func:`language_routing` of given articles, one per ``guid``, with the latest supplied ``translation``.

    Translations are found by ``translated_guid`` where it is another column than ``guid``.
    """
    a = articles.withColumn("_named", F.col("guid") if translated_guid is None else translated_guid)
    a = a.withColumn("_raw", F.concat(F.col("title"), F.lit(" "), F.col("description")))
    lang = SN.language_scores(SN.tokens(a, F.col("_raw")))
    latest = translations.groupBy(F.col("news_guid").alias("_named")).agg(
        F.max_by(F.concat(F.col("title"), F.lit(" "), F.col("content")), F.struct("translated_at", "translation_id")).alias("_tr")
    )
    d = a.join(lang, "guid", "left").withColumn("lang", F.coalesce("lang", F.lit("en"))).join(latest, "_named", "left")
    en = F.col("lang") == "en"
    return d.select(
        "guid",
        "lang",
        (~en & F.col("_tr").isNotNull()).alias("translated"),
        (~en & F.col("_tr").isNull()).alias("flagged"),
        F.when(en, F.col("_raw")).otherwise(F.col("_tr")).alias("text_en"),
        F.col("_tr").alias("translation"),
    )


def language_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Held-out accuracy of detected language against supplied translation labels."""
    r = language_routing(spark, base)
    lab = read_table(spark, base, "translations").groupBy(F.col("news_guid").alias("guid")).agg(F.first("source_lang").alias("truth"))
    j = r.join(lab, "guid").where(TM.held_out(F.col("guid")))
    return j.agg(F.avg((F.col("lang") == F.col("truth")).cast("double")).alias("accuracy"), F.count(F.lit(1)).alias("rows"))


def _sentiment_training(spark, base):
    a = N.first_arrival_articles(feed_entries(read_table(spark, base, "feed_fetches")))
    a = a.withColumn("text", F.concat(F.col("title"), F.lit(" "), F.col("description")))
    lab = SN.latest_arbiter_vote(read_table(spark, base, "arbiter_responses")).select("guid", F.col("a_label").alias("label"))
    return a.select("guid", "text"), a.select("guid", "text").join(lab, "guid").withColumn("label_idx", TM.label_index(F.col("label")))


def text_sentiment_model(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Fit on arbiter labels (held-out guids excluded), save the pipeline, score every article."""
    arts, labelled = _sentiment_training(spark, base)
    train = labelled.where(~TM.held_out(F.col("guid")))
    model = TM.sentiment_pipeline().fit(train)
    path = model_path or os.path.join(checkpoint_dir(spark), "models", "text_sentiment")
    model.write().overwrite().save(path)
    return TM.score_sentiment(model, arts)


def text_sentiment_accuracy(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Held-out accuracy of the text model and the majority-class share it must beat."""
    arts, labelled = _sentiment_training(spark, base)
    scored = text_sentiment_model(spark, base, model_path)
    test = labelled.where(TM.held_out(F.col("guid"))).select("guid", F.col("label").alias("truth")).join(scored, "guid")
    by_label = test.groupBy("truth").agg(F.count_if(F.col("label") == F.col("truth")).alias("right"), F.count(F.lit(1)).alias("n"))
    rows = F.sum("n")
    return by_label.agg((F.sum("right") / rows).alias("accuracy"), rows.alias("rows"), (F.max("n") / rows).alias("majority_share"))


def text_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """One vector of 256 numbers per article, close for texts with the same telling words; all zeros for a text without letters."""
    a = N.first_arrival_articles(feed_entries(read_table(spark, base, "feed_fetches")))
    a = shared(a.select("guid", N.raw_text().alias("text")))
    nothing = F.array_repeat(F.lit(0.0).cast("float"), TM.DIMENSIONS)
    found = TM.embeddings(TD.tfidf(a, "guid", "text", []), "guid")
    return a.select("guid").join(found, "guid", "left").select("guid", F.coalesce("embedding", nothing).alias("embedding"))


def sentiment_results(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Verdicts for stored articles, copied to every linked symbol."""
    entries = feed_entries(read_table(spark, base, "feed_fetches"))
    w = read_table(spark, base, "watchlist")
    stored = N.stored_articles(entries, w).select("guid")
    links = N.article_links(entries, w)
    v = SN.hybrid(_votes(spark, base)).join(stored, "guid")
    if as_of is None:
        as_of = read_table(spark, base, "feed_fetches").agg(F.max("attempted_at")).first()[0]
    out = v.join(links, v.guid == links.news_guid).select(
        "news_guid",
        "symbol",
        "sentiment",
        F.col("method"),
        F.col("details"),
        "confidence",
        F.lit(as_of).cast("timestamp").alias("analyzed_at"),
    )
    return out


def run_sentiment_job(spark: SparkSession, base: str, store: str, as_of=None) -> DataFrame:
    """Upsert one result per (news_guid, symbol): the latest analysis replaces the row."""
    r = sentiment_results(spark, base, as_of).withColumn("_part", F.col("symbol"))
    cols = ["sentiment", "method", "details", "confidence", "analyzed_at"]
    return sinks.upsert_keyed(spark, r, os.path.join(store, "news_sentiment_analysis"), ["news_guid", "symbol"], [], cols, ["analyzed_at"], "_part")


def sentiment_run_counts(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Completed and failed analyses of the stored articles in one run."""
    entries = feed_entries(read_table(spark, base, "feed_fetches"))
    stored = N.stored_articles(entries, read_table(spark, base, "watchlist")).select("guid")
    done = SN.hybrid(_votes(spark, base)).select("guid", F.lit(True).alias("_done"))
    j = stored.join(done, "guid", "left")
    if as_of is None:
        as_of = read_table(spark, base, "feed_fetches").agg(F.max("attempted_at")).first()[0]
    return j.agg(
        F.count_if(F.col("_done").isNotNull()).alias("completed"), F.count_if(F.col("_done").isNull()).alias("failed")
    ).select(F.lit(as_of).cast("timestamp").alias("run_at"), "completed", "failed")


def run_sentiment_by_article(spark: SparkSession, base: str, store: str, as_of=None) -> DataFrame:
    """Upsert one result per article: the five result columns follow the latest
    analysis, the symbol stays the one of the first analysis."""
    r = sentiment_results(spark, base, as_of)
    one = r.groupBy("news_guid").agg(F.min(F.struct("symbol", "sentiment", "method", "details", "confidence", "analyzed_at")).alias("_r"))
    one = one.select("news_guid", "_r.*").withColumn("_part", F.pmod(F.xxhash64("news_guid"), F.lit(64)).cast("int"))
    cols = ["sentiment", "method", "details", "confidence", "analyzed_at"]
    path = os.path.join(store, "news_sentiment_by_article")
    return sinks.upsert_keyed(spark, one, path, ["news_guid"], ["symbol"], cols, ["analyzed_at"], "_part")
