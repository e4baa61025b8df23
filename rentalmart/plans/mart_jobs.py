"""Mart jobs over a folder of source exports: each takes (spark, folder) and returns a DataFrame.

``refresh_mart`` and ``mart_entry`` publish a new mart version under the shared
folder named by ``spark.checkpoint.dir``. ``fact_rental`` and ``fact_by_actor``
write the five tables there and read them; the checks delete them again. The reports group fact rows by the
natural values the keys stand for, read straight from the sources.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.operators import mart as M
from rentalmart.operators import reports as R
from rentalmart.operators import quality as Q
from rentalmart.plans.publish import MartStore
from rentalmart.session import new_run_dir, remove_own_folder
from rentalmart.sources.tables import Sources


def _mart(spark: SparkSession, folder: str) -> M.Mart:
    return M.build_mart(Sources(spark, folder))


def _facts(spark: SparkSession, folder: str) -> M.FactRows:
    return M.fact_values(Sources(spark, folder))


def _written(spark: SparkSession, folder: str, root: str | None = None) -> M.Mart:
    """The mart, written to the new folder ``root`` without being published."""
    root = root or new_run_dir(spark, "mart-tables")
    mart = M.build_mart_staged(Sources(spark, folder), root)
    mart.fact_rental.write.parquet(f"{root}/fact_rental")
    remove_own_folder(spark, f"{root}/{M.FACT_STAGE}")
    return replace(mart, fact_rental=spark.read.parquet(f"{root}/fact_rental"))


def _checked(spark: SparkSession, folder: str, check: Callable[[dict[str, DataFrame]], DataFrame]) -> DataFrame:
    """What ``check`` finds in a newly built mart, of which nothing else stays."""
    root, found = new_run_dir(spark, "mart-tables"), new_run_dir(spark, "mart-check")
    try:
        check(_written(spark, folder, root).tables()).write.parquet(found)
    finally:
        remove_own_folder(spark, root)
    return spark.read.parquet(found)


def refresh(spark: SparkSession, folder: str, root: str | None = None) -> tuple[MartStore, str]:
    """Rebuild the mart from ``folder`` and publish it under ``root`` (default: a new run folder)."""
    store = MartStore(spark, root or new_run_dir(spark, "mart"))
    version = store.refresh(Sources(spark, folder))
    return store, version


def refresh_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a new mart version; one row per table with the rows written."""
    store, version = refresh(spark, folder)
    return store.counts(version)


def mart_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mart, name its tables and the per-actor view for SQL, and count each through its name."""
    store, version = refresh(spark, folder)
    counts = []
    for name in store.name_views(version):
        amount = "coalesce(sum(amount), 0)" if name.startswith("fact_") else "NULL"
        counts.append(f"SELECT '{name}' AS view_name, count(*) AS row_count, CAST({amount} AS BIGINT) AS amount FROM {name}")
    return spark.sql(" UNION ALL ".join(counts))


def incremental_refresh(spark: SparkSession, folder: str, store: MartStore) -> DataFrame:
    """Bring the mart published in ``store`` up to date with the exports in ``folder``.

    Keys of dimension rows and facts already published are kept; one row per
    table with the rows of the new version.
    """
    version = store.refresh_incremental(Sources(spark, folder))
    return store.counts(version)


def mart_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the mart, then rentals and amount by category and month over the published facts."""
    store, version = refresh(spark, folder)
    return R.summarize(store.read(version), ["category", "year", "month"])


def dim_place(spark: SparkSession, folder: str) -> DataFrame:
    return M.dim_place(Sources(spark, folder))


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return M.dim_store(Sources(spark, folder))


def dim_film(spark: SparkSession, folder: str) -> DataFrame:
    return M.dim_film(Sources(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return M.dim_date(Sources(spark, folder))


def fact_rental(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder).fact_rental


def fact_by_actor(spark: SparkSession, folder: str) -> DataFrame:
    mart = _written(spark, folder)
    return M.fact_by_actor(mart.fact_rental, mart.dim_film)


def actor_names(spark: SparkSession, folder: str) -> DataFrame:
    return M.actor_names(M.dim_film(Sources(spark, folder)))


def _summary(by: list[str]):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return R.summarize(_facts(spark, folder), by)
    job.__doc__ = f"Rentals and charged amount per {', '.join(by)}, from the mart."
    return job


summary_category_month = _summary(["category", "year", "month"])
summary_store = _summary(["store_id"])
summary_store_month = _summary(["store_id", "year", "month"])
summary_store_category = _summary(["store_id", "category"])
summary_country = _summary(["country"])
summary_city = _summary(["country", "city"])
summary_film = _summary(["category", "title"])
summary_day = _summary(["year", "month", "day"])
summary_year = _summary(["year"])
summary_actor = _summary(["actor"])
summary_actor_category = _summary(["actor", "category"])


def summary_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals and amount per country and category for the rentals of 2024."""
    return R.summarize(_facts(spark, folder), ["country", "category"], "year = 2024")


def category_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_share_by_month(_facts(spark, folder))


def monthly_running_amount(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_running_amount(_facts(spark, folder))


def top_titles_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_titles_by_amount(_facts(spark, folder))


def places_without_rentals(spark: SparkSession, folder: str) -> DataFrame:
    return R.places_without_rentals(_facts(spark, folder))


def approx_distinct_titles_renting(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_distinct_titles(_facts(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, Q.check_not_null)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, Q.check_unique)


def check_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, Q.check_rows)


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, Q.check_references)


def source_references(spark: SparkSession, folder: str) -> DataFrame:
    return Q.source_references(Sources(spark, folder))


def mart_cube(spark: SparkSession, folder: str) -> DataFrame:
    """All subtotals by store, category and time, with the number of different customers.

    The sketches of customers per store, category and month are written first, for other questions to merge.
    """
    path = f"{new_run_dir(spark, 'mart_cube')}/customer_sketches"
    R.customer_sketches(_facts(spark, folder)).write.parquet(path)
    return R.cube(spark.read.parquet(path))
