"""Portfolio of past allocations, drift of thresholds and review of retunings, against DuckDB and small made-up logs."""

import datetime as dt
import os

import pytest

from barsignals.operators import review
from barsignals.plans import history
from barsignals.sources.tables import SCHEMAS
from compare import assert_same

CASES = {
    "allocation_backtest": (review.ALLOCATION_BACKTEST_SQL, ["date"]),
    "threshold_drift": (review.THRESHOLD_DRIFT_SQL, ["ticker"]),
    "retuning_review": (review.RETUNING_REVIEW_SQL, ["id"]),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_equals_statement(spark, data_root, name, folder):
    statement, keys = CASES[name]
    assert assert_same(getattr(history, name)(spark, os.path.join(data_root, folder)), statement, os.path.join(data_root, folder), keys) > 0


def test_drift_counts_nudges_since_the_last_retuning(spark):
    at = lambda month, day=1: dt.datetime(2024, month, day)
    log = [(1, "A", 1.0, 2.0, at(1), "Initial threshold setting", None), (2, "A", 3.0, 4.0, at(2), "Automated change: better", 9.0),
           (3, "A", 3.25, 4.0, at(3), "Monthly update for March", None), (7, "A", 3.25, 4.0, at(3), "Monthly update for March", None),
           (4, "A", 9.0, 9.0, at(4), "no Automated change: by hand", None), (5, "A", 8.9, 9.5, at(5), "Monthly update for May", None),
           (6, "A", 1.0, 1.0, at(7), "Automated change: later", 1.0), (8, "B", 1.0, 1.0, at(5), "Monthly update for May", None),
           (9, "C", 1.0, 1.0, at(5, 31), "Automated change: x", None), (10, "D", 1.0, 1.0, at(8), None, None)]
    found = {r[0]: tuple(r)[1:] for r in review.threshold_drift(spark.createDataFrame(log, SCHEMAS["threshold_log"])).collect()}
    assert found == {"A": (8.9, 9.5, at(2), 3.0, 4.0, 2, 0.15, 0.5, 4), "B": (1.0, 1.0, None, None, None, None, None, None, None),
                     "C": (1.0, 1.0, at(5, 31), 1.0, 1.0, 0, 0.0, 0.0, 1)}
