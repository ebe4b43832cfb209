"""Specification SQL (DuckDB dialect) stating what the jobs compute.

``common.sql`` holds the shared steps as CTEs over the raw feed tables - the
merged keyed tables and the rollups - and each ``<job>.sql`` is the final
query of one job.  ``sql_for(job)`` joins them into one statement that runs
against views named after the raw feed tables.  Tests compare each job with
its statement; the SQL is a specification, not an execution path.

Times are handled as naive UTC timestamps so the statement does not depend
on the session zone.  ``AS_OF`` in a statement is the data's own clock (when
the last load finished), the same default the jobs use.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

AS_OF = ("(SELECT coalesce(max(timezone('UTC', finished_at)), max(timezone('UTC', started_at))) "
         "FROM load_runs)")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "common")


def sql_for(job: str, as_of: str | None = None) -> str:
    """The full statement for a job; ``as_of`` is an optional ISO UTC literal."""
    common = (_HERE / "common.sql").read_text().strip().rstrip(",")
    body = (_HERE / f"{job}.sql").read_text().strip().rstrip(";")
    clock = AS_OF if as_of is None else f"(TIMESTAMP '{as_of}')"
    body = body.replace("{AS_OF}", clock)
    common = common.replace("{AS_OF}", clock)
    if body.upper().startswith("WITH "):
        return f"WITH {common},\n{body[5:]}"
    return f"WITH {common}\n{body}"
