"""Indicators and the feature bundle do not depend on where a long series is cut."""

import datetime as dt

import numpy as np
import pytest

from tests import brute
from tidemark.operators import series as S
from tidemark.plans import market

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A symbol whose price stands still for 5,000 rows between two lively stretches, and one with five rows."""
    rng = np.random.default_rng(3)
    rows = []
    for symbol, moves in (("LONG", [400, 5000, 400]), ("NEW", [5])):
        price = 100.0
        steps = [rng.normal(0, 1, n) if k % 2 == 0 else np.zeros(n) for k, n in enumerate(moves)]
        for i, step in enumerate(np.concatenate(steps).tolist()):
            price = max(1.0, price + step)
            wide = abs(step)
            at = START + dt.timedelta(minutes=i)
            rows.append((len(rows), symbol, at, "v", price, price - step / 2, price + wide, price - wide / 2, price, price, 10.0 + i % 7))
    names = "seq long, symbol string, timestamp timestamp, venue string, price double, open_price double, high double, low double, bid_price double, ask_price double, volume double"
    base = str(tmp_path_factory.mktemp("landed"))
    spark.createDataFrame(rows, names).write.parquet(f"{base}/market_ticks.parquet")
    return base


def same(whole, cut, columns):
    whole, cut = ({(r.symbol, r.timestamp): r for r in df.collect()} for df in (whole, cut))
    assert len(whole) == 5805 and whole.keys() == cut.keys()
    wrong = {c for k, r in whole.items() for c in columns if not brute.close_enough(r[c], cut[k][c], 1e-6)}
    assert not wrong


@pytest.mark.parametrize("job,column", [(market.rsi_by_symbol, "rsi"), (market.adx_by_symbol, "adx")])
def test_smoothing_after_a_still_stretch(spark, landed, job, column):
    same(job(spark, landed), job(spark, landed, chunk_rows=900), [column])


def test_bundle_stores_no_wide_rows(spark, landed, monkeypatch):
    stored, keep = [], S.shared
    monkeypatch.setattr(S, "shared", lambda df: stored.append(keep(df)) or stored[-1])
    market.feature_bundle(spark, landed, chunk_rows=2700)
    chunks = 3
    assert stored and all(len(df.columns) <= 16 or df.count() <= chunks for df in stored)
