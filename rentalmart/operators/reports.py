"""Summary reports over the mart: rentals and charged amount by any attributes.

Facts are joined only to the dimensions a report needs. When the actor is one
of the attributes, the per-actor view is read instead of the facts; its
measures repeat per actor, so totals over actors are not totals over rentals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentalmart.operators.mart import FactRows, Mart, fact_by_actor, title_actor_names

# Which dimension (and key) carries each attribute a report can group or filter by.
ATTRIBUTES = {
    "country": ("dim_place", "place_key"),
    "city": ("dim_place", "place_key"),
    "address": ("dim_place", "place_key"),
    "store_id": ("dim_store", "store_key"),
    "category": ("dim_film", "film_key"),
    "title": ("dim_film", "film_key"),
    "year": ("dim_date", "date_key"),
    "month": ("dim_date", "date_key"),
    "day": ("dim_date", "date_key"),
    "actor": (None, None),
}


def _named(spark: SparkSession, where: str | Column | None) -> set[str]:
    """Attributes that a filter refers to: those without which Spark cannot resolve it."""
    if where is None:
        return set()

    def needed(name: str) -> bool:
        try:
            spark.range(0).select(*[F.lit(None).alias(other) for other in ATTRIBUTES if other != name]).where(where)
        except AnalysisException:
            return True
        return False

    return {name for name in ATTRIBUTES if needed(name)}


def summarize(mart: Mart | FactRows, by: Sequence[str], where: str | Column | None = None) -> DataFrame:
    """Rentals (sum of rental_count) and amount per distinct combination of ``by``.

    ``by`` is drawn from :data:`ATTRIBUTES`; ``where`` is an optional SQL text
    or Column over those attributes, applied before grouping. ``mart`` is a
    published (or built) star schema, or fact rows by natural values.
    """
    unknown = [c for c in by if c not in ATTRIBUTES]
    if unknown:
        raise ValueError(f"unknown attributes {unknown}; choose from {sorted(ATTRIBUTES)}")
    facts = mart.facts if isinstance(mart, FactRows) else mart.fact_rental
    used = set(by) | _named(facts.sparkSession, where)
    rows = _fact_rows(mart, used)
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(*by).agg(
        F.sum("rental_count").cast("long").alias("rentals"),
        F.sum("amount").cast("long").alias("amount"),
    )


def _fact_rows(mart: Mart | FactRows, used: set[str]) -> DataFrame:
    """Fact rows (per actor when the actor is used) carrying the ``used`` attributes."""
    if isinstance(mart, FactRows):
        if "actor" in used:
            return mart.facts.join(title_actor_names(mart.film_rows), ["category", "title"])
        return mart.facts
    rows = fact_by_actor(mart.fact_rental, mart.dim_film) if "actor" in used else mart.fact_rental
    tables = mart.tables()
    for dim in sorted({ATTRIBUTES[a][0] for a in used if ATTRIBUTES[a][0]}):
        key = next(k for a, (d, k) in ATTRIBUTES.items() if d == dim)
        attrs = [a for a in used if ATTRIBUTES[a][0] == dim]
        rows = rows.join(tables[dim].select(key, *attrs), key)
    return rows


def category_share_by_month(mart: Mart) -> DataFrame:
    """Each category's share of the month's rentals; shares of a month sum to 1."""
    monthly = summarize(mart, ["category", "year", "month"])
    month = Window.partitionBy("year", "month")
    return monthly.select("category", "year", "month", "rentals",
                          (F.col("rentals") / F.sum("rentals").over(month)).cast("double").alias("share"))


def monthly_running_amount(mart: Mart) -> DataFrame:
    """Amount per store and month with the store's running total in calendar order."""
    monthly = summarize(mart, ["store_id", "year", "month"])
    upto = (Window.partitionBy("store_id").orderBy("year", "month")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("store_id", "year", "month", "amount",
                          F.sum("amount").over(upto).cast("long").alias("running_amount"))


def top_titles_by_amount(mart: Mart, n: int = 10) -> DataFrame:
    """The ``n`` film rows with the largest amount; ties by rentals, then category and title."""
    order = [F.col("amount").desc(), F.col("rentals").desc(), F.col("category").asc(),
             F.col("title").asc()]
    top = summarize(mart, ["category", "title"]).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "category", "title", "rentals", "amount")


def places_without_rentals(mart: Mart | FactRows) -> DataFrame:
    """Places of the place dimension that no fact refers to."""
    place = ["country", "city", "address"]
    if isinstance(mart, FactRows):
        return mart.places.join(mart.facts.select(*place), place, "left_anti")
    return (mart.dim_place.join(mart.fact_rental.select("place_key"), "place_key", "left_anti")
            .select(*place))


def approx_distinct_titles(mart: Mart | FactRows, size: int = 14) -> DataFrame:
    """Estimated distinct titles rented per customer country and year (HyperLogLog sketch of 2**size registers)."""
    if isinstance(mart, FactRows):
        return mart.facts.groupBy("country", "year").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("title", size)).cast("double").alias("titles"))
    rows = (mart.fact_rental.select("place_key", "film_key", "date_key")
            .join(mart.dim_place.select("place_key", "country"), "place_key")
            .join(mart.dim_film.select("film_key", "title"), "film_key")
            .join(mart.dim_date.select("date_key", "year"), "date_key"))
    return rows.groupBy("country", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("title", size)).cast("double").alias("titles"))


SKETCH_SIZE = 14  # 2**14 registers: estimates are off by 0.8% as a rule


def customer_sketches(rows: FactRows) -> DataFrame:
    """Rentals, amount and a mergeable sketch of the customers per store, category and month."""
    return rows.facts.groupBy("store_id", "category", "year", "month").agg(
        F.sum("rental_count").cast("long").alias("rentals"), F.sum("amount").cast("long").alias("amount"),
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def cube(sketches: DataFrame) -> DataFrame:
    """Every subtotal of :func:`customer_sketches` over stores, categories and time, with the estimated ``renters``.

    Null stands for all stores, categories, years or months. A customer counts once in each subtotal.
    """
    by = ["store_id", "category", "year", "month"]
    sets = [[*store, *category, *time] for store in ([], by[:1]) for category in ([], by[1:2])
            for time in ([], by[2:3], by[2:])]
    return sketches.groupingSets([[F.col(name) for name in one] for one in sets], *by).agg(
        F.sum("rentals").alias("rentals"), F.sum("amount").alias("amount"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("renters")).select(
        *by, "rentals", "amount", "renters")
