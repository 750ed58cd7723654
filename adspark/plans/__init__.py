"""End-to-end jobs over a data folder: refreshes, incremental loads, reports.

Every job is a function of ``(spark, data_dir)`` returning a DataFrame.  Where
a job's result can be stated in plain SQL, a ``<job>.sql`` file in the ``sql``
folder beside its module holds that statement (DuckDB dialect, tables as views
by name); the tests compare the job against it.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent.parent
_FOLDERS = [_PACKAGE / "plans" / "sql", _PACKAGE / "streaming" / "sql"]


def job_sql(name: str) -> str:
    """The plain-SQL statement of a job's result."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def job_sql_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))
