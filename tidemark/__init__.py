"""tidemark: market data and financial news analytics on Apache Spark.

The package turns landed venue payloads, tick tables and news feed fetches
into settled tables, per-symbol technical indicators, tagged and scored
articles, direction models and risk-sized order intents, all as DataFrame
jobs that partition and shuffle on Spark.
"""

__version__ = "0.1.0"
