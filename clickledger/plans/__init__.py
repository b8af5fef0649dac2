"""Named jobs: each reads the raw tables of one folder and returns the result
DataFrame of one report, ``job(spark, tables_dir)``.

Reference SQL for a job, used by the tests as an independent statement of the
expected result, lives beside the job module as ``<job name>.sql`` (DuckDB
dialect, tables registered as views under their names).  One includes the SQL of
another job where a line is the job's name in braces, such as ``{campaign_mart}``.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"(?m)^\{(\w+)\}$", lambda included: reference_sql(included[1]), text)


def available_reference_sql() -> list[str]:
    """Names of the jobs that ship reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
