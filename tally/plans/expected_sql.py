"""DuckDB SQL that states what a job returns, kept beside the jobs as ``sql/<name>.sql``.

Each statement reads the input tables registered as views under their own names.
They are independent formulations used to check the Spark jobs, not part of them.
"""

from __future__ import annotations

from importlib import resources


def expected_sql_names() -> list[str]:
    """Names of the jobs that have an expected-result statement."""
    folder = resources.files("tally.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    """The expected-result statement for job ``name``."""
    return resources.files("tally.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
