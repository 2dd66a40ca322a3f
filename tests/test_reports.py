"""Markdown reports and their payloads: line order, totals, empty cases and chunking."""

import json
import os

from pyspark.sql import functions as F
from barsignals.operators import params
from barsignals.plans import daily


def text(lines):
    return [r.line for r in lines.orderBy("section", "sort_key").collect()]


def test_position_report_lines(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    positions = daily.position_sizing(spark, folder)
    out = text(daily.position_report(spark, folder))
    assert out[0] == "## Where this pay goes"
    rows = [x for x in out if x.startswith("| ") and not x.startswith("| Ticker")]
    assert len(rows) == positions.count()
    total = positions.agg(F.sum("allocation_pct")).first()[0]
    assert out[-1] == f"\nAll shares together: {total:.1f}%"
