"""SQL stating the expected result of each deterministic job, one file per job, named after it.

Each file is a single DuckDB query over views named like the input tables
(``train_users``, ``test_users``, ``web_sessions``, ``timed_requests``,
``countries``, ``age_gender_bkts``). The tests run the Spark job and its SQL
on the same rows and compare the results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have an expected-result SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """Text of one job's expected-result SQL."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
