"""Jobs called again in one session see what has landed since, and searches end on heavy ties."""

import numpy as np
from tidemark.plans import market


def test_second_call_reads_newly_landed_rows(spark, sf001, tmp_path):
    ticks = spark.read.parquet(f"{sf001}/market_ticks.parquet")
    half = ticks.where("seq % 2 = 0")
    half.write.parquet(f"{tmp_path}/market_ticks.parquet")
    before = market.rsi_by_symbol(spark, str(tmp_path)).count()
    ticks.where("seq % 2 = 1").write.mode("append").parquet(f"{tmp_path}/market_ticks.parquet")
    assert market.rsi_by_symbol(spark, str(tmp_path)).count() == market.rsi_by_symbol(spark, sf001).count() > before
