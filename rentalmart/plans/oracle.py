"""Reference SQL for the jobs whose result plain SQL can state.

Each constant ``<JOB>_SQL`` in the ``*_sql`` modules beside the plans computes,
in DuckDB over the source tables registered as views under their own names,
exactly what the job of that name returns (row order aside). Jobs whose keys
are free to choose, whose results are estimates, or whose meaning is a
sequential walk have no entry; their tests use brute-force models instead.
"""

from __future__ import annotations

from rentalmart.plans import desk_sql, mart_sql, rental_sql


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every job with a reference query."""
    out = {}
    for module in (mart_sql, rental_sql, desk_sql):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out
