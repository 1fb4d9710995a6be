"""The archive's past states and correlations between markets."""

from __future__ import annotations

import pytest

from barkeep.operators.history import return_correlations
from barkeep.plans import history as jobs
from tests.helpers import assert_same_rows, data_dir, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (jobs.archive_history, jobs.ARCHIVE_HISTORY_SQL, ["symbol", "interval", "open_time", "version"]),
    (jobs.return_correlations, jobs.RETURN_CORRELATIONS_SQL, ["symbol_a", "symbol_b"]),
])
def test_jobs_match_reference_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duckdb_result(sql, d), key=key)


def test_returns_never_span_a_missing_hour(spark):
    hour = 3_600_000
    closes = {"A": {0: 1.0, 1: 2.0, 2: 3.0, 4: 9.0, 5: 6.0}, "B": {0: 10.0, 1: 20.0, 2: 30.0, 3: 1.0, 4: 3.0, 5: 2.0},
              "C": {0: 1.0, 1: 1.0, 2: 1.0}}
    rows = [(symbol, n * hour, close) for symbol, own in closes.items() for n, close in own.items()]
    found = {(r.symbol_a, r.symbol_b): (r.hours, r.correlation) for r in
             return_correlations(spark.createDataFrame(rows, "symbol string, open_time long, close double")).collect()}
    assert found[("A", "B")][0] == 3 and found[("A", "B")][1] == pytest.approx(1.0)
    assert found[("A", "C")] == found[("B", "C")] == (2, None)
