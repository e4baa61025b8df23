"""Building small source tables in memory for the tests."""

from __future__ import annotations

import datetime as dt
import re

from rentalmart.sources.schemas import SOURCE_SCHEMAS
from rentalmart.sources.tables import Sources

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def hours(h: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=h)


def most_tasks(df) -> int:
    """Tasks of the shuffle that has most of them, before adaptive execution."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan))


def table(spark, name: str, rows: list[dict]):
    schema = SOURCE_SCHEMAS[name]
    full = [tuple(r.get(f.name, _default(name, f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def _default(table_name: str, col: str):
    if col == "last_update":
        return T0
    return None


def sources(spark, **rows: list[dict]) -> Sources:
    """Sources with the given rows; every other table is empty."""
    return Sources(spark, tables={name: table(spark, name, rows.get(name, [])) for name in SOURCE_SCHEMAS})


def geography():
    """One country, one city and the rows that reach them."""
    return {
        "country": [{"country_id": 1, "country": "Costa Rica"}],
        "city": [{"city_id": 10, "city": "San José", "country_id": 1}],
        "category": [{"category_id": 1, "name": "Drama"}, {"category_id": 2, "name": "Comedy"}],
    }
