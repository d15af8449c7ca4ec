"""Every report with an independent SQL statement matches it, on the regular and the odd-rows extracts."""

import os

import pytest

from unitlens import api
from unitlens.oracle import ORACLE_SQL

from compare import compare, duck_connection

EXTRACTS = ("sf0.01", "odd")
# Differences of large payrolls, which are exact to a hundredth of a cent.
ABSOLUTE = {"payroll_drivers": 1e-4}


@pytest.fixture(scope="module")
def connections(data_dir):
    return {e: duck_connection(os.path.join(data_dir, e)) for e in EXTRACTS
            if os.path.isdir(os.path.join(data_dir, e))}


@pytest.mark.parametrize("extract", EXTRACTS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_matches_sql(spark, data_dir, connections, extract, name):
    if extract not in connections:
        pytest.skip(f"no {extract} extract")
    base = os.path.join(data_dir, extract)
    count, diff = compare(getattr(api, name)(spark, base), connections[extract], ORACLE_SQL[name], abs_tol=ABSOLUTE.get(name, 1e-9))
    assert not diff, diff
    assert count > 0 or extract == "odd"
