"""Landed tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import prepare

LANDED_TABLES = (
    "watchlist",
    "lexicon_sheet",
    "market_ticks",
    "daily_bars",
    "venue_payloads",
    "feed_lists",
    "feed_bans",
    "feed_fetches",
    "translations",
    "arbiter_responses",
    "article_scores",
    "prediction_signals",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the scan."""
    prepare(spark)
    return spark.read.parquet(table_path(base, name))


def table_preview(spark: SparkSession, base: str, name: str, order: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a table by ``order`` (a top-n, pushed into the scan's sort)."""
    return read_table(spark, base, name).orderBy(order).limit(n)
