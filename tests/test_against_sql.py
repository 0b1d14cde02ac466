"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import diff
from genoframe.plans import jobs
from genoframe.plans.oracles import ORACLE_SQL

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_at_small_scale(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert diff(df, sf001, ORACLE_SQL[name]) == ""


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert diff(df, odd, ORACLE_SQL[name]) == ""


def test_every_sql_names_a_job():
    for name in NAMES:
        assert callable(getattr(jobs, name)), name


def test_data_folder_has_tables(sf001):
    assert os.path.exists(os.path.join(sf001, "sam_records.parquet"))
