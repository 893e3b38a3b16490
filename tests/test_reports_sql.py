"""Relational reports checked against their reference SQL run in DuckDB."""

import os

import pytest

from conftest import DATA_DIR, data
from helpers import assert_same_rows, duck
from hexfire.plans import fire_reports
from hexfire.plans.fire_reports_sql import REPORT_SQL

SCALES = ["sf0.01"] + (["odd"] if os.path.isdir(os.path.join(DATA_DIR, "odd")) else [])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_reference_sql(spark, name, scale):
    base = data(scale)
    got = getattr(fire_reports, name)(spark, base)
    expected = duck(base, REPORT_SQL[name])
    assert_same_rows(got, expected)
