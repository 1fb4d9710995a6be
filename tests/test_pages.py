"""Landed pages: validation, decoding, versions and the reference SQL."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from barkeep.functions.parse import lenient_double, strict_long
from barkeep.operators.versions import replayed_pages, upstream_view
from barkeep.plans import pages as jobs
from barkeep.schema import PAGES_SCHEMA
from barkeep.sources.pages import decode_pages, decoded_bars, lenient_measures, payload_rows, rejected_pages
from tests.helpers import assert_same_rows, data_dir, duckdb_result

T0 = dt.datetime(2026, 5, 20, tzinfo=dt.timezone.utc)
# A raw candle row in the exchange's positional format, made up for these tests.
ROW = '[1700000040000,"3.50","4.25","3.125","4.00","12.5",1700000099999,"48.75",9,"6.25","24.5","ignored"]'


def _pages(spark, payloads, symbol="MADEUP"):
    rows = [(i + 1, symbol, "1m", 1, T0 + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_decode_example_row(spark):
    out = decode_pages(_pages(spark, [f"[{ROW}]"])).collect()
    assert len(out) == 1
    bar = out[0]
    assert (bar["symbol"], bar["interval"], bar["open"], bar["open_time"]) == ("MADEUP", "1m", 3.5, 1700000040000)
    assert bar["number_of_trades"] == 9 and bar["close_time"] == 1700000099999


def test_bad_measures_become_null_and_rows_stay(spark):
    payload = '[[0,"x","NaN","1d",1.5,"",59999,"n/a",3,"0.5d"], [60000, "1.5", 1.5, "-2e3", null, "1", 119999, "1", "4", "1", "1"]]'
    out = sorted(decode_pages(_pages(spark, [payload])).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in out] == [0, 1]
    first, second = out
    assert (first["open"], first["high"], first["low"], first["close"], first["volume"]) == (None, None, None, 1.5, None)
    assert first["taker_buy_quote_asset_volume"] is None  # a ten-field row
    assert second["open"] == second["high"] == 1.5 and second["low"] == -2000.0
    assert second["number_of_trades"] == 4


@pytest.mark.parametrize("payload,reason,code,bad", [
    (None, "null_payload", None, None),
    ("not json", "not_json", None, None),
    (f"[{ROW}] trailing", "not_json", None, None),
    (f"[{ROW}][{ROW}]", "not_json", None, None),
    (f"[{ROW}]]", "not_json", None, None),
    (f"[{ROW}], [{ROW}]", "not_json", None, None),
    (f"[{ROW}".replace('"', "'") + "]", "not_json", None, None),
    (f"[{ROW}]".replace('"3.50"', "NaN"), "not_json", None, None),
    (f"[{ROW}]".replace(",9,", ',"9\\n",'), "bad_integer", None, 0),
    ('{"code": -1003, "msg": "request weight exceeded"}', "error_object", -1003, None),
    ("[1, 2]", "not_rows", None, None),
    ('"text"', "not_rows", None, None),
    (f'[{ROW}, [1.5, "1", "1", "1", "1", "1", 1, "1", 1, "1", "1"]]', "bad_integer", None, 1),
    (f'[{ROW}, ["x", "1", "1", "1", "1", "1", 1, "1", 1, "1", "1"]]', "bad_integer", None, 1),
    (f'[[null, "1", "1", "1", "1", "1", 1, "1", 1, "1", "1"], {ROW}]', "bad_integer", None, 0),
    (f'[{ROW}, [1, "1", "1", "1", "1", "1", 1, "1"]]', "bad_integer", None, 1),
    (f'[{ROW}, [1, "1", "1", "1", "1", "1", "1.0", "1", 1, "1", "1"]]', "bad_integer", None, 1),
    (f'[{ROW}, [99999999999999999999, "1", "1", "1", "1", "1", 1, "1", 1, "1", "1"]]', "bad_integer", None, 1),
])
def test_rejected_pages(spark, payload, reason, code, bad):
    pages = _pages(spark, [payload])
    out = rejected_pages(pages).collect()
    assert [(r["reason"], r["code"], r["bad_position"]) for r in out] == [(reason, code, bad)]
    assert decode_pages(pages).count() == 0


def test_empty_and_spaced_pages_load(spark):
    spaced = ' [ [ 60000 , "1" , "2" , "0.5" , "1.5" , "3" , 119999 , "1" , "7" , "1" , "1" ] ] '
    pages = _pages(spark, ["[]", spaced])
    assert rejected_pages(pages).count() == 0
    out = decode_pages(pages).collect()
    assert len(out) == 1 and out[0]["number_of_trades"] == 7 and out[0]["page_id"] == 2


def test_payload_rows_keep_every_field_as_text(spark):
    rows = payload_rows(_pages(spark, [f"[{ROW}]", '[[1, "a", null]]', "[1]"])).orderBy("page_id").collect()
    assert [len(r["fields"]) for r in rows] == [12, 3]
    assert rows[0]["fields"][11] == "ignored" and rows[1]["fields"] == ["1", "a", None]


def test_payload_rows_keep_numbers_as_written(spark):
    payload = '[[0.09053300, 1e3, -0.50, "a \\" 1.50", "2.0", 12345678901234567890, null]]'
    assert payload_rows(_pages(spark, [payload])).first()["fields"] == [
        "0.09053300", "1e3", "-0.50", 'a " 1.50', "2.0", "12345678901234567890", None]


def test_a_line_feed_after_a_measure_is_junk(spark):
    assert lenient_measures(_pages(spark, [f"[{ROW}]".replace('"3.50"', '"3.50\\n"')])).first()["open"] is None


def test_measures_same_for_string_and_number(spark):
    out = lenient_measures(_pages(spark, ['[[0, "1.5", 1.5, "1.5", 1.5, "1", 0, "1", 0, "1", "1"]]'])).first()
    assert out["open"] == out["high"] == out["low"] == out["close"] == 1.5


def test_upstream_view_precedence_and_replays(spark):
    def row(close):
        return f'[0, "1", "1", "1", "{close}", "1", 59999, "1", 1, "1", "1"]'

    def page(pid, seq, landed, *closes):
        payload = "[" + ", ".join(row(c) for c in closes) + "]"
        return (pid, "A", "1m", seq, T0 + dt.timedelta(seconds=landed), payload)

    rows = [page(1, 2, 0, 10), page(2, 1, 50, 20), page(3, 2, 0, 30), page(4, 2, 5, 40, 45)]
    df = spark.createDataFrame(rows, PAGES_SCHEMA)
    win = upstream_view(decoded_bars(df)).collect()
    # highest batch, then latest landing, then page, then the later position
    assert len(win) == 1 and win[0]["page_id"] == 4 and win[0]["close"] == 45.0
    # an exact replay of a page does not change any value
    replay = spark.createDataFrame(rows + [(9, "A", "1m", 1, T0, rows[1][5])], PAGES_SCHEMA)
    assert upstream_view(decoded_bars(replay)).collect()[0]["close"] == 45.0


def test_replayed_pages_compare_exact_text(spark):
    df = _pages(spark, ["[[1]]", "[[1]]", "[ [1]]", None, None, "[[1]]"])
    out = replayed_pages(df).collect()
    assert [(r["first_page_id"], r["copies"], r["page_ids"]) for r in out] == [(1, 3, [1, 2, 6])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (jobs.decode_klines, jobs.DECODE_KLINES_SQL, ["page_id", "position"]),
    (jobs.scan_payloads, jobs.SCAN_PAYLOADS_SQL, ["page_id", "position"]),
    (jobs.quarantine_bad_pages, jobs.QUARANTINE_SQL, ["page_id"]),
    (jobs.coerce_measures, jobs.COERCE_MEASURES_SQL, ["page_id", "position"]),
    (jobs.strict_integers, jobs.STRICT_INTEGERS_SQL, ["page_id", "position"]),
    (jobs.dedup_keep_last, jobs.DEDUP_KEEP_LAST_SQL, ["symbol", "interval", "open_time"]),
    (jobs.detect_corrections, jobs.DETECT_CORRECTIONS_SQL, ["symbol", "interval", "open_time"]),
    (jobs.duplicate_pages, jobs.DUPLICATE_PAGES_SQL, ["first_page_id"]),
    (jobs.batch_extent_job, jobs.BATCH_EXTENT_SQL, ["symbol", "interval"]),
    (jobs.touched_years_job, jobs.TOUCHED_YEARS_SQL, None),
    (jobs.touched_buckets_job, jobs.TOUCHED_BUCKETS_SQL, None),
    (jobs.affected_base_rows_job, jobs.AFFECTED_BASE_ROWS_SQL, ["symbol", "interval", "open_time"]),
    (jobs.union_batches, jobs.UNION_BATCHES_SQL, None),
])
def test_jobs_match_reference_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duckdb_result(sql, d), key=key)


def _py_lenient(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
        return None
    return float(text)


def _py_strict(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def test_field_parsing_matches_a_python_model(spark):
    rng = random.Random(7)
    alphabet = "0123456789+-.eE xNa"
    texts = [None, "", "NaN", "1d", "0.5d", "12.3.4", "n/a", "9223372036854775807", "9223372036854775808",
             "-9223372036854775808", "1e3", "1.5E-5", "+1", "-0", "007", ".5", "5."]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 8))) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", lenient_double(F.col("t")).alias("d"), strict_long(F.col("t")).alias("n")).collect()
    for r in rows:
        assert r["d"] == _py_lenient(r["t"]), r["t"]
        assert r["n"] == _py_strict(r["t"]), r["t"]


@pytest.mark.parametrize("job", [rejected_pages, decode_pages])
def test_payloads_are_parsed_once_and_after_pages_are_spread(spark, job):
    plan = job(_pages(spark, [f"[{ROW}]"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert plan.index("from_json") < plan.index("RepartitionByExpression")
