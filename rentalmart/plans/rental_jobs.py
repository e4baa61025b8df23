"""Rental-table and catalogue jobs over a folder of source exports: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.operators import customers as C
from rentalmart.operators import demand as D
from rentalmart.operators import payments as P
from rentalmart.operators import rentals as RT
from rentalmart.operators import search as S
from rentalmart.operators import visits as V
from rentalmart.operators.film_index import FilmIndex
from rentalmart.session import new_run_dir
from rentalmart.sources.tables import Sources


def rental_charge(spark: SparkSession, folder: str) -> DataFrame:
    return RT.rental_charge(Sources(spark, folder))


def copy_availability(spark: SparkSession, folder: str) -> DataFrame:
    return RT.copy_availability(Sources(spark, folder))


def store_availability(spark: SparkSession, folder: str) -> DataFrame:
    return RT.store_availability(Sources(spark, folder))


def film_availability(spark: SparkSession, folder: str) -> DataFrame:
    return RT.film_availability(Sources(spark, folder))


def copies_open_twice(spark: SparkSession, folder: str) -> DataFrame:
    return RT.copies_open_twice(Sources(spark, folder))


def open_rentals_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return RT.open_rentals_by_customer(Sources(spark, folder))


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    return RT.customer_totals(Sources(spark, folder))


def rental_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return RT.rental_time_anomalies(Sources(spark, folder))


def dropped_rentals(spark: SparkSession, folder: str) -> DataFrame:
    return RT.dropped_rentals(Sources(spark, folder))


def late_returns_by_store(spark: SparkSession, folder: str, as_of: str = "2026-12-01 00:00:00") -> DataFrame:
    """Rentals still out at ``as_of`` for longer than usual in their store."""
    return RT.late_returns_by_store(Sources(spark, folder), F.lit(as_of).cast("timestamp_ntz"))


def stock_use(spark: SparkSession, folder: str, as_of: str = "2026-12-01 00:00:00") -> DataFrame:
    """How much of each store's stock was with customers, month by month, up to ``as_of``."""
    return RT.stock_use(Sources(spark, folder), F.lit(as_of).cast("timestamp_ntz"))


def payment_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return P.payment_anomalies(Sources(spark, folder))


def revenue_vs_payments(spark: SparkSession, folder: str) -> DataFrame:
    return P.revenue_vs_payments(Sources(spark, folder))


def approx_renters_store_month(spark: SparkSession, folder: str) -> DataFrame:
    return RT.approx_renters_store_month(Sources(spark, folder))


def approx_rental_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return RT.approx_rental_hours_quantiles(Sources(spark, folder))


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return C.duplicate_customers(Sources(spark, folder))


def search_films(spark: SparkSession, folder: str, title: str | None = "red") -> DataFrame:
    """Films whose title contains ``title`` (default 'red'), one row per category."""
    return S.search_films(Sources(spark, folder), title)


def search_films_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every film with each of its categories: the search with no title."""
    return S.search_films(Sources(spark, folder), None)


def search_films_sql(spark: SparkSession, folder: str, title: str = "matrix") -> DataFrame:
    """The search through its SQL table function: the rows for ``title``, then those for no title, told apart by ``asked``."""
    name = S.register_search_function(spark, Sources(spark, folder))
    return spark.sql(f"""
        SELECT :title AS asked, * FROM {name}(:title)
        UNION ALL SELECT CAST(NULL AS STRING) AS asked, * FROM {name}(CAST(NULL AS STRING))
    """, args={"title": title})


def related_films(spark: SparkSession, folder: str) -> DataFrame:
    """For every film, the ten films that most of its customers also rented."""
    return D.related_films(Sources(spark, folder))


def return_curve(spark: SparkSession, folder: str, as_of: str = "2026-12-01 00:00:00") -> DataFrame:
    """Per category, the share of rentals still out after each number of days, as seen at ``as_of``."""
    return RT.return_curve(Sources(spark, folder), F.lit(as_of).cast("timestamp_ntz"))


def customer_visits(spark: SparkSession, folder: str, gap: str = "6 hours") -> DataFrame:
    """Rentals that a customer took out on one visit to a store: each at most ``gap`` after the one before."""
    return V.customer_visits(Sources(spark, folder), gap)


def category_paths(spark: SparkSession, folder: str, least_share: float = 0.2) -> DataFrame:
    """Orders of two or three film categories that at least ``least_share`` of the customers follow."""
    return V.category_paths(Sources(spark, folder), least_share)


def search_ranked(spark: SparkSession, folder: str,
                  searches: tuple[str, ...] = ("lost ship river", "Astronaut dog", "velvet canyon betrayal")) -> DataFrame:
    """The ten films that fit each search best, by their words; writes the word index first."""
    index = FilmIndex.build(Sources(spark, folder).film, new_run_dir(spark, "film_index"))
    return index.search(list(searches))


def rental_forecast(spark: SparkSession, folder: str, as_of: str = "2026-11-03") -> DataFrame:
    """Rentals to expect per store and day over the four weeks from ``as_of`` on, for planning staff."""
    return RT.rental_forecast(Sources(spark, folder), F.lit(as_of).cast("date"))
