"""The star-schema rental mart: four dimensions, the fact table and the per-actor view.

Grain and rules:

* ``dim_place`` holds every distinct (country, city, address) text over all
  addresses, ``dim_store`` every store that holds copies or patrons,
  ``dim_film`` one row per (category name, title) with the cast as one ordered
  text, ``dim_date`` every calendar day on which a rental started.
* ``fact_rental`` has one row per rental and category of the rented copy's
  film. Rentals missing any link (copy, film, customer, place, category, cast,
  start date) are dropped by the inner joins, as the original load does.
* The amount is the daily rate times complete 24-hour periods out, at least
  one period; open rentals are charged one period. Payments are ignored.

Every dimension and the fact table get dense surrogate keys from
:func:`rentalmart.functions.keys.assign_keys`, which depend only on the row
values, so a reload of the same sources reproduces every key.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.charge import charge
from rentalmart.functions.keys import assign_keys
from rentalmart.functions.text import COLLATION
from rentalmart.operators.sequencing import busy_keys, join_spread
from rentalmart.sources.schemas import FACT_FILE_SCHEMA, MART_SCHEMAS
from rentalmart.sources.tables import Sources


@dataclass(frozen=True)
class Mart:
    """The five mart tables of one refresh."""

    dim_place: DataFrame
    dim_store: DataFrame
    dim_film: DataFrame
    dim_date: DataFrame
    fact_rental: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


# ---------------------------------------------------------------- places

def customer_places(src: Sources) -> DataFrame:
    """(customer_id, country, city, address) of each patron's current address.

    Patrons whose address, city or country is missing are left out.
    """
    return (src.patron.select("customer_id", "address_id")
            .join(_address_places(src), "address_id")
            .select("customer_id", "country", "city", "address"))


def _address_places(src: Sources) -> DataFrame:
    cities = src.city.select("city_id", "city", "country_id")
    countries = src.country.select("country_id", "country")
    return (src.address.select("address_id", "address", "city_id")
            .join(cities, "city_id")
            .join(countries, "country_id")
            .select("address_id", "country", "city", "address"))


def place_rows(src: Sources) -> DataFrame:
    """Distinct (country, city, address) over every address with a known city and country."""
    return _address_places(src).select("country", "city", "address").distinct()


def dim_place(src: Sources) -> DataFrame:
    return assign_keys(place_rows(src), "place_key", ["country", "city", "address"])


# ---------------------------------------------------------------- stores

def store_rows(src: Sources) -> DataFrame:
    """Stores are the distinct store ids found in inventory or patron; there is no store table."""
    return (src.inventory.select("store_id")
            .unionByName(src.patron.select("store_id"))
            .where(F.col("store_id").isNotNull())
            .distinct())


def dim_store(src: Sources) -> DataFrame:
    return assign_keys(store_rows(src), "store_key", ["store_id"])


# ---------------------------------------------------------------- films

def film_categories(src: Sources) -> DataFrame:
    """(film_id, category_id, category, title) for every film and each category row that finds a category."""
    cats = src.film_category.select("film_id", "category_id").join(
        src.category.select("category_id", F.col("name").alias("category")), "category_id")
    return src.film.select("film_id", "title").join(cats, "film_id").select("film_id", "category_id", "category", "title")


_CAST_ORDER = (f"collate(first_name, '{COLLATION}'), collate(last_name, '{COLLATION}'), actor_id")


def film_rows(src: Sources) -> DataFrame:
    """One row per (category, title) with its cast as ``"First Last, First Last"``.

    Only films with at least one category and one cast row take part. Every
    cast row of every film in the group contributes its name once (repeated
    bridge rows are one cast row); names with a null part are skipped and an
    all-null cast gives a null text. Names are ordered by first name, then last
    name in Spanish collation, then actor id.
    """
    cast = src.film_actor_distinct.join(
        src.actor.select("actor_id", "first_name", "last_name"), "actor_id")
    rows = film_categories(src).join(cast, "film_id")
    name = "concat(first_name, ' ', last_name)"
    return rows.groupBy("category", "title").agg(
        F.expr(f"listagg({name}, ', ') WITHIN GROUP (ORDER BY {_CAST_ORDER})").alias("actors")
    ).select("category", "actors", "title")


def dim_film(src: Sources) -> DataFrame:
    return assign_keys(film_rows(src), "film_key", ["category", "title"])


# ---------------------------------------------------------------- dates

def date_parts(ts: str = "rental_date") -> list:
    return [F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month"),
            F.dayofmonth(ts).cast("int").alias("day")]


def day_rows(src: Sources) -> DataFrame:
    """Distinct (year, month, day) of every non-null rental start; gaps stay gaps."""
    return src.rental.where(F.col("rental_date").isNotNull()).select(*date_parts()).distinct()


def dim_date(src: Sources) -> DataFrame:
    return assign_keys(day_rows(src), "date_key", ["year", "month", "day"])


# ---------------------------------------------------------------- facts

def copy_film_keys(src: Sources, store: DataFrame, film: DataFrame) -> DataFrame:
    """(inventory_id, store_key, film_key, category_id) for each copy and each category of its film.

    The copy side is far smaller than the rentals, so its joins are done once
    here and the rentals are joined to the result in a single step.
    """
    film_keys = film_categories(src).join(film.select("film_key", "category", "title"),
                                          ["category", "title"]).select("film_id", "film_key", "category_id")
    return (src.inventory.select("inventory_id", "film_id", "store_id")
            .join(store.select("store_id", "store_key"), "store_id")
            .join(film_keys, "film_id")
            .select("inventory_id", "store_key", "film_key", "category_id"))


def customer_place_keys(src: Sources, place: DataFrame) -> DataFrame:
    return customer_places(src).join(place, ["country", "city", "address"]).select("customer_id", "place_key")


def fact_rows(src: Sources, place: DataFrame, store: DataFrame, film: DataFrame,
              date: DataFrame, repeats: bool = False, count: int | None = None) -> DataFrame:
    """Fact rows before the fact key: one per rental and category of its film, with their ids kept.

    With ``repeats`` a rental delivered twice gives its fact rows twice, and
    the caller drops them (see :func:`fact_rental_traced`), which saves a
    shuffle of the rentals on their id before the joins. With ``count``, about
    how many rentals there are, the joins are spread over as many tasks as
    these need, also for a customer or copy with very many rentals.
    """
    rental = src.rental if repeats else src.rental_distinct
    rentals = (rental.where(F.col("rental_date").isNotNull())
               .select("rental_id", "inventory_id", "customer_id", *date_parts(),
                       charge().alias("amount")))
    # dim_date has one row per calendar day, so its size is bounded by the
    # span of rental dates, not by the number of rentals.
    days = F.broadcast(date.select("date_key", "year", "month", "day"))
    copies, places = copy_film_keys(src, store, film), customer_place_keys(src, place)
    if count is None:
        linked = rentals.join(copies, "inventory_id").join(places, "customer_id")
    else:
        linked = join_spread(rentals, copies, "inventory_id", busy_keys(src.rental, "inventory_id"), count)
        linked = join_spread(linked, places, "customer_id", busy_keys(src.rental, "customer_id"), count)
    return (linked
            .join(days, ["year", "month", "day"])
            .select("rental_id", "category_id", "place_key", "store_key", "film_key", "date_key",
                    F.lit(1).cast("int").alias("rental_count"), "amount"))


# Two categories may share a name, and then a film row, so the film key alone won't do.
FACT_IDENTITY = ["rental_id", "film_key", "category_id"]

# Folders, beside the mart tables, holding joined rows before their keys.
FACT_STAGE = "_fact_rows"
DIM_STAGE = "_dimension_rows"


def fact_rental_traced(src: Sources, place: DataFrame, store: DataFrame, film: DataFrame,
                       date: DataFrame, stage: str | None = None) -> DataFrame:
    """The fact table with the ``rental_id`` and ``category_id`` each row comes from as last columns.

    The published fact files carry them so that a later incremental refresh
    can tell which facts it already holds; readers that use the declared mart
    schema never read these columns. ``stage`` is a folder where
    the joined rows are written once before keys are assigned (see
    :func:`rentalmart.functions.keys.assign_keys`).
    """
    count = src.rental.count()
    rows = fact_rows(src, place, store, film, date, repeats=True, count=count)
    keyed = assign_keys(rows, "fact_key", FACT_IDENTITY, stage=stage, distinct_on=FACT_IDENTITY, rows=count)
    return keyed.select(FACT_FILE_SCHEMA.fieldNames())


def fact_rental(src: Sources, place: DataFrame, store: DataFrame, film: DataFrame,
                date: DataFrame) -> DataFrame:
    return fact_rental_traced(src, place, store, film, date).select(MART_SCHEMAS["fact_rental"].fieldNames())


def build_mart(src: Sources) -> Mart:
    """The whole mart as lazy DataFrames; nothing is computed until an action."""
    place, store, film, date = dim_place(src), dim_store(src), dim_film(src), dim_date(src)
    return Mart(place, store, film, date, fact_rental_traced(src, place, store, film, date))


def build_mart_staged(src: Sources, folder: str, traced: bool = False) -> Mart:
    """The mart with its four dimensions written to ``folder`` first.

    The fact table is then built against the written dimensions, so every
    surrogate key is computed once and the fact plan joins plain scans. The
    joined fact rows are staged in ``folder/_fact_rows`` before their keys are
    assigned; that folder can be removed once the facts are written. With
    ``traced`` the fact table keeps the ids each row comes from (see
    :func:`fact_rental_traced`).
    """
    dims = {"dim_place": dim_place(src), "dim_store": dim_store(src),
            "dim_film": dim_film(src), "dim_date": dim_date(src)}
    read = write_dimensions(dims, folder)
    fact = fact_rental_traced(src, read["dim_place"], read["dim_store"], read["dim_film"], read["dim_date"],
                              stage=f"{folder}/{FACT_STAGE}")
    if not traced:
        fact = fact.select(MART_SCHEMAS["fact_rental"].fieldNames())
    return Mart(read["dim_place"], read["dim_store"], read["dim_film"], read["dim_date"], fact)


def write_dimensions(dims: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each dimension to ``folder/<name>`` and return the written tables.

    The dimensions do not depend on each other, so their jobs are submitted
    together and share the cluster instead of waiting for one another.
    """
    spark = next(iter(dims.values())).sparkSession

    def write(name: str) -> None:
        dims[name].to(MART_SCHEMAS[name]).write.parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        for done in [pool.submit(write, name) for name in dims]:
            done.result()
    return {name: spark.read.schema(MART_SCHEMAS[name]).parquet(f"{folder}/{name}") for name in dims}


# ---------------------------------------------------------------- facts by natural values

@dataclass(frozen=True)
class FactRows:
    """Fact rows carrying the natural values their keys stand for.

    Surrogate keys are a one-to-one renaming of these values, so any report
    through the keys equals the same report over this table; reports built
    straight from the sources use it and skip assigning and joining keys.
    """

    facts: DataFrame       # rental_id, customer_id, country, city, address, store_id, category, title, year, month, day, rental_count, amount
    film_rows: DataFrame   # category, actors, title
    places: DataFrame      # country, city, address


def fact_values(src: Sources) -> FactRows:
    rows = film_rows(src)
    films = film_categories(src).join(rows.select("category", "title"), ["category", "title"], "left_semi")
    copies = src.inventory.select("inventory_id", "film_id", "store_id").join(films, "film_id")
    rentals = (src.rental_distinct.where(F.col("rental_date").isNotNull())
               .select("rental_id", "inventory_id", "customer_id", *date_parts(), charge().alias("amount")))
    facts = (rentals.join(copies, "inventory_id")
             .join(customer_places(src), "customer_id")
             .select("rental_id", "customer_id", "country", "city", "address", "store_id", "category", "title",
                     "year", "month", "day", F.lit(1).cast("int").alias("rental_count"), "amount"))
    return FactRows(facts, rows, place_rows(src))


# ---------------------------------------------------------------- per-actor view

def film_actor_names(dim_film_df: DataFrame) -> DataFrame:
    """(film_key, actor): the cast text split on every comma, pieces trimmed, empty ones dropped.

    A name holding a comma, such as ``Al Roe, Jr``, becomes two actors.
    Repeated names stay repeated.
    """
    pieces = dim_film_df.select("film_key", F.explode(F.split("actors", ",")).alias("piece"))
    return pieces.select("film_key", F.trim("piece").alias("actor")).where(F.col("actor") != "")


def fact_by_actor(fact: DataFrame, dim_film_df: DataFrame) -> DataFrame:
    """Each fact once per cast member named in its film row; measures repeat per actor."""
    return fact.join(film_actor_names(dim_film_df), "film_key").select(
        "fact_key", "place_key", "store_key", "film_key", "date_key", "actor",
        "rental_count", "amount")


def title_actor_names(film_rows_df: DataFrame) -> DataFrame:
    """(category, title, actor): the per-actor split of each film row, by natural key."""
    pieces = film_rows_df.select("category", "title", F.explode(F.split("actors", ",")).alias("piece"))
    return pieces.select("category", "title", F.trim("piece").alias("actor")).where(F.col("actor") != "")


def actor_names(dim_film_df: DataFrame) -> DataFrame:
    """Distinct actor names of the per-actor view with the film rows naming each."""
    return film_actor_names(dim_film_df).groupBy("actor").agg(
        F.countDistinct("film_key").alias("film_rows"), F.count(F.lit(1)).alias("mentions"))
