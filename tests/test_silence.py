"""Silent markets: the same result for any micro-batches and after a stop."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from barkeep.schema import PAGES_SCHEMA
from barkeep.session import new_work_dir
from barkeep.streaming.archive_stream import page_stream
from barkeep.streaming.silence import SILENT_MARKETS_SQL, stream_silent_markets, watch_silence
from tests.helpers import assert_same_rows, data_dir, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, folder):
    assert_same_rows(stream_silent_markets(spark, data_dir(folder)), duckdb_result(SILENT_MARKETS_SQL, data_dir(folder)))


def test_micro_batches_and_stops_change_nothing(spark):
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    bars = '[[0,"1","1","1","1","1",59999,"1",1,"1","1"]]'
    # Made-up landings: hours after the start, market and payload.
    landed = [(0, "A", "[]"), (1, "B", bars), (20, "A", bars), (25, "B", "[]"), (50, "A", bars), (51, "A", bars), (60, "B", None),
              (90, "A", bars), (95, "B", bars), (96, "C", "oops"), (130, "B", bars)]
    rows = [(i, market, "1m", 1, start + timedelta(hours=hours), payload) for i, (hours, market, payload) in enumerate(landed)]
    expected = {("A", start + timedelta(hours=90), 2, True), ("B", start + timedelta(hours=130), 2, False), ("C", None, 1, True)}
    for size in (len(rows), 2):
        root, folder = new_work_dir(spark, "test-silence"), new_work_dir(spark, "test-landing")
        for stop in (6, len(rows)):  # the second run goes on where the first one stopped
            first = 0 if stop == 6 else 6
            for at in range(first, stop, size):
                part = spark.createDataFrame(rows[at:min(stop, at + size)], PAGES_SCHEMA).coalesce(1)
                part.write.mode("append").parquet(folder)
            found = watch_silence(spark, page_stream(spark, folder, 1), root)
        assert {(r.symbol, r.last_bars_at and r.last_bars_at.astimezone(timezone.utc), r.silences, r.silent) for r in found.collect()} == expected
