"""Data-quality reports."""

from __future__ import annotations

import pytest

from barkeep.operators.quality import bar_quality
from barkeep.plans import quality as jobs
from barkeep.schema import BAR_SCHEMA
from tests.helpers import assert_same_rows, data_dir, duckdb_result


def test_quality_flags(spark):
    rows = [
        ("A", "1m", 0, 1.0, 1.0, 2.0, 1.0, 1.0, 59999, 1.0, 1, 1.0, 1.0),
        ("A", "1m", 90000, None, None, None, None, 0.0, 149999, 0.0, 0, 0.0, 0.0),
    ]
    out = bar_quality(spark.createDataFrame(rows, BAR_SCHEMA)).first()
    assert (out["bars"], out["inverted_range"], out["off_grid"], out["no_prices"], out["zero_volume"],
            out["odd_close_time"]) == (2, 1, 1, 1, 1, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (jobs.bar_quality_report, jobs.BAR_QUALITY_REPORT_SQL, ["symbol", "interval"]),
    (jobs.stale_markets, jobs.STALE_MARKETS_SQL, ["symbol"]),
    (jobs.derived_drift, jobs.DERIVED_DRIFT_SQL, ["symbol", "interval", "open_time"]),
])
def test_jobs_match_reference_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duckdb_result(sql, d), key=key)
