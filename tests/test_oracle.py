"""Every metric with a SQL statement matches DuckDB on the sample folders."""

from __future__ import annotations

import os

import pytest

from mrrkit.operators import (activation, cohorts, grain, outlook, plan_changes, quality, revenue,
                              segments)
from mrrkit.plans import metrics

from oracle import assert_same_rows

MODULES = [activation, cohorts, grain, outlook, plan_changes, quality, revenue, segments]


def _statements() -> dict[str, str]:
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                found[attr[:-4].lower()] = getattr(module, attr)
    return found


STATEMENTS = _statements()
NAMES = sorted(n for n in STATEMENTS if hasattr(metrics, n))


def test_every_statement_has_a_job():
    assert len(NAMES) >= 50
    assert set(STATEMENTS) == set(NAMES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(metrics, name)(spark, data_dir)
    assert_same_rows(df, data_dir, STATEMENTS[name])
