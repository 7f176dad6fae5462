"""SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside the job modules reads the tables as views named
after them. Tests run the SQL with DuckDB over the same Parquet files and
compare the rows with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str:
    return resources.files("sluice.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available_checks() -> list[str]:
    folder = resources.files("sluice.plans")
    return sorted(
        p.name[: -len(".sql")]
        for p in folder.iterdir()
        if p.name.endswith(".sql") and not p.name.endswith("_statement.sql")
    )
