"""DuckDB SQL that states what some jobs return, kept as ``sql/<job>.sql`` beside the jobs.

The SQL runs over the input tables registered as views under their names and
serves as an independent check of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("wortwerk.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("wortwerk.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
