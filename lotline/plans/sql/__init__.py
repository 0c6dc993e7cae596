"""Reference SQL stating what a report returns, one ``<report>.sql`` file per report.

Each file is a single SELECT over the stored tables registered under their own names. The
test-suite runs it in DuckDB over the same Parquet files and compares its rows with the Spark
job's, so every report is checked against an independent statement of its result. Reports with
a date parameter use their default: the last day present in the table.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
