"""Indicators against a version that follows every series bar by bar."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from barkeep.operators.indicators import trading_indicators
from barkeep.plans import history as jobs
from barkeep.plans.bars import RESAMPLE_ALL_SQL
from tests.helpers import assert_same_rows, data_dir, duckdb_result

KEY = ["symbol", "interval", "open_time"]
FIVE_MINUTES = 300_000


def bar_by_bar(bars):
    found = []
    for _, series in groupby(sorted(bars, key=lambda b: [b[k] for k in KEY]), key=lambda b: (b["symbol"], b["interval"])):
        ema, before, first, averages = None, None, [], None
        for bar in series:
            close, high, low = bar["close"], bar["high"], bar["low"]
            ema = close if ema is None else ema + (close - ema) * 2 / 21
            if before is not None:
                values = (max(close - before, 0), max(before - close, 0), max(high - low, abs(high - before), abs(low - before)))
                if averages:
                    averages = [a + (v - a) / 14 for a, v in zip(averages, values)]
                else:
                    first.append(values)
                    averages = [sum(column) / 14 for column in zip(*first)] if len(first) == 14 else None
            before = close
            gain, loss, atr = averages or (0, 0, None)
            found.append({**{k: bar[k] for k in KEY}, "ema_20": ema, "rsi_14": 100 * gain / (gain + loss) if gain + loss else None,
                          "atr_14": atr})
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_following_every_bar(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.trading_indicators(spark, d), bar_by_bar(duckdb_result(RESAMPLE_ALL_SQL, d)), key=KEY)


@pytest.mark.parametrize("slot_bars", [1, 4, 40, 1024])
def test_slots_do_not_change_results(spark, slot_bars):
    # Made-up prices: a walk with holes, one that never moves, one that only rises and one that falls silent.
    rng = random.Random(4)
    closes = {"walk": [100 + rng.uniform(-9, 9) for _ in range(300)], "flat": [5.0] * 60, "rise": [float(i) for i in range(1, 50)],
              "still": [3.0, 4.0] * 20 + [4.0] * 200, "new": [7.0]}
    bars = [{"symbol": symbol, "interval": "5m", "open_time": i * FIVE_MINUTES, "high": c + i % 3, "low": c - i % 2, "close": c}
            for symbol, own in closes.items() for i, c in enumerate(own) if symbol != "walk" or i % 50 > 20]
    table = spark.createDataFrame(bars, "symbol string, interval string, open_time long, high double, low double, close double")
    assert_same_rows(trading_indicators(table, slot_bars), bar_by_bar(bars), key=KEY)
    assert trading_indicators(table.limit(0), slot_bars).count() == 0
