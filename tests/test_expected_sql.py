"""Every job that has a DuckDB expected-result statement returns exactly its rows."""

import pytest

from tally.plans import bank, logins, news
from tally.plans.expected_sql import expected_sql, expected_sql_names
from tests.compare import diff, duck

JOBS = {}
for module in (bank, logins, news):
    for name in expected_sql_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_statement_has_a_job():
    assert set(expected_sql_names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_expected_small(spark, sf0001, name):
    assert diff(JOBS[name](spark, sf0001), duck(sf0001), expected_sql(name)) is None


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_expected_odd_rows(spark, odd_dir, name):
    assert diff(JOBS[name](spark, odd_dir), duck(odd_dir), expected_sql(name)) is None
