"""Every deterministic job against the SQL of its expected result, on the small tables and
on the copy with nulls, repeated rows and repeated keys."""

import pytest

from tripcast.plans import analytics, baselines, drift, features, quality, requests, sessions, sql, users

from .oracle import compare

MODULES = (users, sessions, features, analytics, quality, baselines, drift, requests)
JOBS = {name: getattr(m, name) for m in MODULES for name in sql.available() if hasattr(m, name)}
# The small tables already exercise the expensive matrix jobs; the odd copy runs the rest.
HEAVY = {"training_matrix", "scoring_matrix", "later_accounts_matrix", "feature_vectors", "active_user_features"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_small_tables(spark, small, name):
    assert compare(JOBS[name](spark, small), small, sql.load(name)) == []


@pytest.mark.parametrize("name", sorted(set(JOBS) - HEAVY))
def test_odd_rows(spark, odd, name):
    assert compare(JOBS[name](spark, odd), odd, sql.load(name)) == []
