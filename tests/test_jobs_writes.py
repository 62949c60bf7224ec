"""Writers and small helpers: by-article sentiment upsert, training run, coercion, preview."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark import sinks
from tidemark.plans import  market, news, sentiment, trading
from tidemark.sources.tables import table_preview


def test_table_preview(spark, sf001):
    rows = table_preview(spark, sf001, "market_ticks", "seq", 10).collect()
    assert [r.seq for r in rows] == sorted(r.seq for r in rows) and len(rows) == 10


def test_sentiment_by_article_is_idempotent(spark, sf01):
    store = tempfile.mkdtemp(prefix="writes-")
    a = sentiment.run_sentiment_by_article(spark, sf01, store).select("news_guid", "symbol", "sentiment").collect()
    b = sentiment.run_sentiment_by_article(spark, sf01, store).select("news_guid", "symbol", "sentiment").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len({r.news_guid for r in a}) == len(a)


def test_sentiment_by_symbol_is_idempotent(spark, sf01):
    store = tempfile.mkdtemp(prefix="writes-")
    a = sentiment.run_sentiment_job(spark, sf01, store).select("news_guid", "symbol", "sentiment", "confidence").collect()
    b = sentiment.run_sentiment_job(spark, sf01, store).select("news_guid", "symbol", "sentiment", "confidence").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len({(r.news_guid, r.symbol) for r in a}) == len(a) > 0


@pytest.mark.parametrize(
    ("run", "plan", "times"),
    [
        (trading.run_order_intents, trading.order_intents, 1),
        (trading.run_trade_log, trading.trade_log, 2),
        (news.run_new_articles, news.new_articles, 1),
        (news.run_article_links, news.article_symbol_links, 1),
    ],
)
def test_stored_tables_after_a_rerun(spark, sf001, run, plan, times):
    """A rerun adds nothing to keyed tables and appends every record to the trade log again."""
    store = tempfile.mkdtemp(prefix="writes-")
    expected = sorted(map(repr, map(tuple, plan(spark, sf001).collect())))
    first = run(spark, sf001, store)
    assert first.columns == plan(spark, sf001).columns
    assert sorted(map(repr, map(tuple, first.collect()))) == expected
    assert len(expected) > 0
    assert sorted(map(repr, map(tuple, run(spark, sf001, store).collect()))) == sorted(expected * times)


@pytest.mark.parametrize(
    ("run", "plan", "other"),
    [
        (market.run_settled_ticks, market.settled_ticks, "market_ticks"),
    ],
)
def test_upserts_change_nothing_when_run_again(spark, sf001, run, plan, other):
    store = tempfile.mkdtemp(prefix="writes-")
    want = sorted(map(repr, map(tuple, plan(spark, sf001).collect())))
    table = lambda: sorted(map(repr, spark.read.parquet(os.path.join(store, other)).collect()))
    assert sorted(map(repr, map(tuple, run(spark, sf001, store).collect()))) == want
    before = table()
    assert before and sorted(map(repr, map(tuple, run(spark, sf001, store).collect()))) == want and table() == before


def test_bodies_that_are_no_feed_are_counted(spark, sf001):
    root = tempfile.mkdtemp(prefix="writes-")
    fetches = spark.read.parquet(os.path.join(sf001, "feed_fetches.parquet"))
    # deliberately corrupted for the test: every third body is a web page
    page = F.when((F.col("outcome") == "ok") & (F.col("seq") % 3 == 0), "<html><body>Sign in</body></html>").otherwise(F.col("body"))
    fetches.withColumn("body", page).write.parquet(os.path.join(root, "feed_fetches.parquet"))
    found = {r["fetch_seq"] for r in news.run_entries(spark, root, root).select("fetch_seq").distinct().collect()}
    ok = {r["seq"] for r in fetches.where("outcome = 'ok'").collect()}
    pages = {s for s in ok if s % 3 == 0}
    assert pages and not found & pages
    assert spark.read.parquet(os.path.join(root, "feed_report")).first()[0] >= len(pages)


def test_each_partition_is_written_together(spark, tmp_path):
    rows = spark.range(900).repartition(30).withColumn("day", F.col("id") % 3)
    sinks.replace_partitions(rows, str(tmp_path / "days"), "day")
    files = list((tmp_path / "days").glob("day=*/part-*"))
    assert len(files) == 3 and spark.read.parquet(str(tmp_path / "days")).count() == 900
