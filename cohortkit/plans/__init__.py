"""Reports and jobs as functions of ``(spark, root)``, with their DuckDB reference SQL.

``reference_sql(name)`` returns the SQL, written for DuckDB over the same tables registered as views
under their own names, that states what report ``name`` returns. Tests run it next to the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
