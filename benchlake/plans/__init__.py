"""End-to-end jobs: each takes a SparkSession and a data folder and returns a DataFrame.

Some jobs also have a plain SQL statement of their expected result next to their code
(``<job>.sql``), written over the raw tables as views. The test suite runs that SQL in DuckDB and
compares it with the Spark job, so every such job is checked against an independent statement of
what it must return.
"""

from __future__ import annotations

from importlib import resources


def expected_sql_names() -> list[str]:
    """Names of the jobs that have an expected-result SQL statement."""
    folder = resources.files(__name__)
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    """The expected-result SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
