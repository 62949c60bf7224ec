"""Trading jobs over stored prediction signals and settled tick prices."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import sinks
from tidemark.operators import decisions as D
from tidemark.operators import positions
from tidemark.operators import series as S
from tidemark.operators.series import shared
from tidemark.plans import market
from tidemark.sources.tables import read_table


def _signals(spark, base):
    return read_table(spark, base, "prediction_signals")


def _prices(spark, base):
    return D.settled_prices(read_table(spark, base, "market_ticks"))


def order_intents(spark: SparkSession, base: str) -> DataFrame:
    """Confident predictions as market, good-till-cancelled orders of 100."""
    return D.order_intents(_signals(spark, base))


def signal_routing(spark: SparkSession, base: str, capital: float = D.CAPITAL) -> DataFrame:
    """long/short open that position with a risk-based size; anything else is no action."""
    s = _signals(spark, base)
    a = D.route(F.col("signal"))
    return s.select(
        "seq",
        "symbol",
        "timestamp",
        a.alias("action"),
        F.when(a != "none", D.position_size(F.col("probability"), capital)).alias("size"),
    )


def position_sizes(spark: SparkSession, base: str, capital: float = D.CAPITAL, risk: float = D.RISK) -> DataFrame:
    """Risk-based position size per signal from its probability."""
    return _signals(spark, base).select("seq", "probability", D.position_size(F.col("probability"), capital, risk).alias("size"))


def position_ledger(spark: SparkSession, base: str, capital: float = D.CAPITAL, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The positions that stored signals would have opened, with size, stop, exit and profit."""
    return positions.position_ledger(_signals(spark, base), market.priced_stops(spark, base), capital, chunk_rows)


def trade_log(spark: SparkSession, base: str) -> DataFrame:
    """Eight-field trade records, one per order intent."""
    return D.trade_records(_signals(spark, base))


TRADE_LOG_DDL = (
    "seq BIGINT, symbol STRING, order_side STRING, quantity DECIMAL(18,8), order_timestamp TIMESTAMP, "
    "prediction STRING, confidence DOUBLE, reason STRING, additional_info STRING"
)


def append_trade_log(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Create the trade log when absent, then append records in the table's schema (no dedup)."""
    if not sinks._exists(spark, path):
        spark.createDataFrame([], TRADE_LOG_DDL).write.mode("overwrite").parquet(path)
    schema = spark.read.parquet(path).schema
    records.to(schema).write.mode("append").parquet(path)


def _evaluated(spark, base, require_prediction: bool):
    s = _signals(spark, base)
    if require_prediction:
        s = s.where(F.col("prediction").isNotNull())
    s = D.latest_signals(s)
    e = D.realized(s, _prices(spark, base))
    return e


def equity_curve(spark: SparkSession, base: str) -> DataFrame:
    """Long-or-flat equity per model version and symbol without costs."""
    e = D.equity_curve(_evaluated(spark, base, False))
    return e.select("model_version", "symbol", "timestamp", "r", "equity")


def trading_kpis(spark: SparkSession, base: str, capital: float = D.CAPITAL) -> DataFrame:
    """Orders, profit and loss and maximum drawdown per model version."""
    s = _signals(spark, base)
    orders = D.confident(s).groupBy("model_version").agg(F.count(F.lit(1)).alias("orders"))
    # the curve feeds three aggregates; keep it rather than recompute the as-of lookups
    curve = shared(D.equity_curve(_evaluated(spark, base, False)))
    final = curve.groupBy("model_version", "symbol").agg(F.max_by("equity", "timestamp").alias("_fe"))
    pnl = final.groupBy("model_version").agg((F.lit(capital) * F.sum(F.col("_fe") - 1)).alias("pnl"))
    dd = curve.groupBy("model_version").agg(F.max(1 - F.col("equity") / F.col("peak")).alias("max_drawdown"))
    versions = s.select("model_version").distinct()
    out = versions.join(orders, "model_version", "left").join(pnl, "model_version", "left").join(dd, "model_version", "left")
    return out.select(
        "model_version",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("pnl"), F.lit(0.0)).alias("pnl"),
        F.coalesce(F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"),
    )


def _actuals(spark, base, require_prediction):
    e = _evaluated(spark, base, require_prediction)
    e = e.where(F.col("c0").isNotNull() & F.col("c1").isNotNull())
    return e.withColumn("actual", F.when(F.col("c1") > F.col("c0"), 1).otherwise(0))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per model version: class metrics of stored predictions against realized direction."""
    return D.binary_report(_actuals(spark, base, True))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC of stored probabilities against realized direction, per model version."""
    return D.exact_auc(_actuals(spark, base, False))


def run_order_intents(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Append the intents of signals not yet in the intents table, and return that table.

    Without ``store`` the table is a new one under the shared checkpoint folder.
    """
    path = os.path.join(store or sinks.staging_path(spark, "trading"), "order_intents")
    return sinks.append_new_keys(spark, order_intents(spark, base), path, ["seq"])


def run_trade_log(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Append a record per order intent to the trade log, and return the log. ``store`` as in :func:`run_order_intents`."""
    path = os.path.join(store or sinks.staging_path(spark, "trading"), "trade_logs")
    append_trade_log(spark, trade_log(spark, base), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect, tables registered as views under their names).
ORDER_INTENTS_SQL = """
SELECT seq, symbol, "timestamp",
       CASE WHEN prediction = 1 THEN 'buy' ELSE 'sell' END AS side,
       100 AS qty, 'market' AS order_type, 'gtc' AS time_in_force, confidence
FROM prediction_signals
WHERE confidence IS NOT NULL AND NOT isnan(confidence) AND confidence > 0.75 AND prediction IN (0, 1)
"""

POSITION_SIZE_SQL = """
SELECT seq, probability,
       CASE WHEN probability IS NULL OR isnan(probability) THEN NULL
            WHEN probability < 0.6 THEN 100000 * 0.02 * 0.5
            WHEN probability < 0.8 THEN 100000 * 0.02 * 1.0
            ELSE 100000 * 0.02 * 1.5 END AS size
FROM prediction_signals
"""

SIGNAL_ROUTING_SQL = """
SELECT seq, symbol, "timestamp",
       CASE WHEN signal = 'long' THEN 'open_long' WHEN signal = 'short' THEN 'open_short' ELSE 'none' END AS action,
       CASE WHEN signal NOT IN ('long', 'short') OR signal IS NULL OR probability IS NULL OR isnan(probability) THEN NULL
            WHEN probability < 0.6 THEN 100000 * 0.02 * 0.5
            WHEN probability < 0.8 THEN 100000 * 0.02 * 1.0
            ELSE 100000 * 0.02 * 1.5 END AS size
FROM prediction_signals
"""
