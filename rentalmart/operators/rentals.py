"""Jobs over the rental table: charges, availability of copies, open rentals and anomalies.

Every job counts a rental once even when the export delivered its row twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.functions.charge import charge, days_out
from rentalmart.operators import mart as M
from rentalmart.sources.tables import Sources


def rental_charge(src: Sources) -> DataFrame:
    """(rental_id, open, days, amount) under the daily-rate rule, for every rental."""
    r = src.rental_distinct
    is_open = F.col("return_date").isNull()
    return r.select("rental_id", is_open.alias("open"),
                    F.when(is_open, F.lit(None)).otherwise(days_out()).cast("int").alias("days"),
                    charge().alias("amount"))


def open_rentals(src: Sources) -> DataFrame:
    """Distinct rentals with no return date."""
    return src.rental_distinct.where(F.col("return_date").isNull())


def copy_availability(src: Sources) -> DataFrame:
    """Every copy with its count of open rentals; available when there are none."""
    out = open_rentals(src).groupBy("inventory_id").agg(F.count(F.lit(1)).alias("open_rentals"))
    copies = src.inventory.select("inventory_id", "film_id", "store_id")
    n = F.coalesce(F.col("open_rentals"), F.lit(0)).cast("long")
    return copies.join(out, "inventory_id", "left").select(
        "inventory_id", "film_id", "store_id", n.alias("open_rentals"), (n == 0).alias("available"))


def store_availability(src: Sources) -> DataFrame:
    """Copies per store: on the shelf (available) and out."""
    free = F.col("available").cast("long")
    return copy_availability(src).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("copies"), F.sum(free).alias("available")
    ).select("store_id", "copies", "available", (F.col("copies") - F.col("available")).alias("out"))


def film_availability(src: Sources) -> DataFrame:
    """Copies and free copies per film and store, with the film's title."""
    per = copy_availability(src).groupBy("film_id", "store_id").agg(
        F.count(F.lit(1)).alias("copies"), F.sum(F.col("available").cast("long")).alias("available"))
    return per.join(src.film.select("film_id", "title"), "film_id", "left").select(
        "film_id", "store_id", "title", "copies", "available")


def copies_open_twice(src: Sources) -> DataFrame:
    """Copies that more than one open rental names at once, with those rental ids."""
    return (open_rentals(src).groupBy("inventory_id")
            .agg(F.count(F.lit(1)).alias("open_rentals"),
                 F.sort_array(F.collect_list("rental_id")).alias("rental_ids"))
            .where(F.col("open_rentals") >= 2))


def open_rentals_by_customer(src: Sources) -> DataFrame:
    """Customers with rentals out: how many, and the earliest start among them."""
    return open_rentals(src).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_rentals"), F.min("rental_date").alias("oldest"))


def customer_totals(src: Sources) -> DataFrame:
    """Per customer: rentals, charged amount, first and last rental start."""
    r = src.rental_distinct.where(F.col("rental_date").isNotNull())
    return r.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum(charge()).cast("long").alias("amount"),
        F.min("rental_date").alias("first_rental"), F.max("rental_date").alias("last_rental"))


def rental_time_anomalies(src: Sources) -> DataFrame:
    """Rentals with no start, or returned before they were rented."""
    problem = (F.when(F.col("rental_date").isNull(), F.lit("no_date"))
               .when(F.col("return_date") < F.col("rental_date"), F.lit("returned_before_rented")))
    return (src.rental_distinct.select("rental_id", problem.alias("problem"), "rental_date", "return_date")
            .where(F.col("problem").isNotNull()))


def dropped_rentals(src: Sources) -> DataFrame:
    """Rentals that yield no fact row, each with the first link that fails.

    Reasons, tested in order: no_date, no_copy, no_film, no_customer, no_place,
    no_category, no_film_row (no film row for any of the film's categories,
    because no film of that title and category has a cast).
    """
    films = src.film.select("film_id", F.lit(True).alias("film_ok"))
    copies = src.inventory.select("inventory_id", "film_id").join(films, "film_id", "left")
    cats = M.film_categories(src)
    with_rows = cats.join(M.film_rows(src).select("category", "title"), ["category", "title"], "left_semi")
    film_flags = (cats.select("film_id").distinct().withColumn("has_category", F.lit(True))
                  .join(with_rows.select("film_id").distinct().withColumn("has_row", F.lit(True)),
                        "film_id", "left"))
    placed = M.customer_places(src).select("customer_id", F.lit(True).alias("place_ok"))
    patrons = src.patron.select("customer_id", F.lit(True).alias("customer_ok")).join(placed, "customer_id", "left")
    r = (src.rental_distinct.select("rental_id", "rental_date", "inventory_id", "customer_id")
         .join(copies.withColumn("copy_ok", F.lit(True)), "inventory_id", "left")
         .join(patrons, "customer_id", "left")
         .join(film_flags, "film_id", "left"))
    reason = (F.when(F.col("rental_date").isNull(), "no_date")
              .when(F.col("copy_ok").isNull(), "no_copy")
              .when(F.col("film_ok").isNull(), "no_film")
              .when(F.col("customer_ok").isNull(), "no_customer")
              .when(F.col("place_ok").isNull(), "no_place")
              .when(F.col("has_category").isNull(), "no_category")
              .when(F.col("has_row").isNull(), "no_film_row"))
    return r.select("rental_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def late_returns_by_store(src: Sources, as_of: Column) -> DataFrame:
    """Open rentals that are out for longer than usual in their copy's store, per store and film.

    ``usual_days`` is the smallest number of whole days within which at least
    half of the store's returned rentals came back. It is found on the number
    of rentals of each length, so that a large store needs no sort of its rentals.
    """
    rentals = (src.rental_distinct.where(F.col("rental_date").isNotNull())
               .join(src.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id"))
    by_days = Window.partitionBy("store_id").orderBy("days")
    usual = (rentals.where(F.col("return_date") >= F.col("rental_date"))
             .groupBy("store_id", days_out().alias("days")).count()
             .withColumns({"_so_far": F.sum("count").over(by_days),
                           "_all": F.sum("count").over(Window.partitionBy("store_id"))})
             .where(2 * F.col("_so_far") >= F.col("_all")).groupBy("store_id").agg(F.min("days").alias("usual_days")))
    late = (rentals.where(F.col("return_date").isNull()).join(usual, "store_id")
            .where(days_out("rental_date", as_of) > F.col("usual_days"))
            .groupBy("store_id", "film_id", "usual_days")
            .agg(F.count(F.lit(1)).alias("late_rentals"), F.min("rental_date").alias("oldest")))
    return late.join(src.film.select("film_id", "title"), "film_id", "left").select(
        "store_id", "film_id", "title", "usual_days", "late_rentals", "oldest")


def stock_use(src: Sources, as_of: Column) -> DataFrame:
    """Hours that each store's copies spent with customers, per month, and their share of all its stock's hours.

    An open rental lasts until ``as_of``; later time doesn't count. Rentals are
    divided between months first, and those of a copy that begin at the same
    moment become one row, so that a copy with very many rentals has no more
    rows to sort than its months have moments.
    """
    end = F.least(F.coalesce("return_date", as_of), as_of)
    month = F.explode(F.sequence(F.trunc("begin", "MM"), F.trunc("end", "MM"), F.expr("interval 1 month")))
    begins, ends = F.col("month").cast("timestamp_ntz"), F.add_months("month", 1).cast("timestamp_ntz")
    parts = (src.rental_distinct.select("inventory_id", F.col("rental_date").alias("begin"), end.alias("end"))
             .where(F.col("begin") < F.col("end")).withColumn("month", month)
             .groupBy("inventory_id", "month", F.greatest("begin", begins).alias("begin"))
             .agg(F.max(F.least("end", ends)).alias("end")))
    earlier = (Window.partitionBy("inventory_id", "month").orderBy("begin")
               .rowsBetween(Window.unboundedPreceding, -1))
    new_from = F.greatest("begin", F.max("end").over(earlier))
    used = (parts.withColumn("used", F.greatest(F.timestamp_diff("MICROSECOND", new_from, F.col("end")), F.lit(0)))
            .groupBy("inventory_id", "month").agg(F.sum("used").alias("used")))
    copies = src.inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    by_store = (used.join(src.inventory.select("inventory_id", "store_id"), "inventory_id")
                .groupBy("store_id", "month").agg(F.sum("used").alias("used")).where("used > 0"))
    return by_store.join(copies, "store_id").select(
        "store_id", F.year("month").alias("year"), F.month("month").alias("month"),
        (F.col("used") / 3.6e9).alias("hours_out"),
        (F.col("used") / (F.col("copies") * F.timestamp_diff("MICROSECOND", begins, ends))).alias("share_out"))


def approx_renters_store_month(src: Sources, size: int = 14) -> DataFrame:
    """Estimated distinct renters (HyperLogLog sketch of 2**size registers) and exact rentals per copy's store and month."""
    r = (src.rental_distinct.where(F.col("rental_date").isNotNull())
         .join(src.inventory.select("inventory_id", "store_id"), "inventory_id"))
    return r.groupBy("store_id", F.year("rental_date").cast("int").alias("year"),
                     F.month("rental_date").cast("int").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", size)).cast("double").alias("renters"),
        F.count(F.lit(1)).alias("rentals"))


def approx_rental_hours_quantiles(src: Sources, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours out per category, with the exact count.

    Over returned rentals with a start and a return not before it; a rental
    counts in every category of its copy's film. The rank error is at most
    1/accuracy of the category's count.
    """
    hours = (F.timestamp_diff("MICROSECOND", F.col("rental_date"), F.col("return_date"))
             .cast("double") / F.lit(3.6e9))
    r = (src.rental_distinct
         .where(F.col("rental_date").isNotNull() & F.col("return_date").isNotNull()
                & (F.col("return_date") >= F.col("rental_date")))
         .select("inventory_id", hours.alias("hours")))
    cats = src.film_category.select("film_id", "category_id").join(
        src.category.select("category_id", F.col("name").alias("category")), "category_id")
    rows = (r.join(src.inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(cats, "film_id"))
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def return_curve(src: Sources, as_of: Column) -> DataFrame:
    """Share of rentals still out after each number of days, per category: (category, days, at_risk, returned, still_out).

    Rentals that are out at ``as_of`` count up to then: they are at risk for the days they have lasted. A row for each
    number of complete days after which some rental came back; rentals that begin after ``as_of`` or after their own
    return are left out.
    """
    names = (src.film_category.select("film_id", "category_id").join(src.category.select("category_id", "name"), "category_id")
             .select("film_id", F.col("name").alias("category")).distinct())
    back = F.coalesce(F.col("return_date") <= as_of, F.lit(False))
    lasted = (src.rental_distinct
              .where((F.col("rental_date") <= as_of) & F.coalesce(F.col("rental_date") <= F.col("return_date"), F.lit(True)))
              .select("inventory_id", back.alias("back"),
                      days_out(F.col("rental_date"), F.when(back, F.col("return_date")).otherwise(as_of)).alias("days")))
    # Counted per film first, so that joining the categories repeats counts and not rentals.
    per_film = (lasted.join(src.inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id", "days").agg(F.count(F.lit(1)).alias("ended"), F.count_if("back").alias("returned")))
    per_day = per_film.join(names, "film_id").groupBy("category", "days").agg(
        F.sum("ended").alias("ended"), F.sum("returned").alias("returned"))
    longer = Window.partitionBy("category").orderBy(F.desc("days"))
    shorter = Window.partitionBy("category").orderBy("days")
    return (per_day.withColumn("at_risk", F.sum("ended").over(longer)).where("returned > 0")
            .withColumn("still_out", F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter))
            .select("category", "days", "at_risk", "returned", "still_out"))


WEEKS_BACK = 52


def rental_forecast(src: Sources, as_of: Column, days: int = 28) -> DataFrame:
    """Rentals to expect per store on each of the ``days`` days from the date ``as_of`` on: (store_id, day, expected).

    A store's mean on the same day of the week over the ``WEEKS_BACK`` weeks before. Rentals from ``as_of`` on, and those
    without a start or an existing copy, don't count.
    """
    copies = src.inventory.select("inventory_id", "store_id")
    weekday = F.dayofweek("day").alias("weekday")
    past = (src.rental_distinct.select("inventory_id", F.to_date("rental_date").alias("day"))
            .where((F.col("day") < as_of) & (F.col("day") >= F.date_sub(as_of, 7 * WEEKS_BACK)))
            .groupBy("inventory_id", weekday).count().join(copies, "inventory_id")
            .groupBy("store_id", "weekday").agg((F.sum("count") / WEEKS_BACK).alias("mean")))
    ahead = copies.select("store_id").distinct().select(
        "store_id", F.explode(F.sequence(as_of, F.date_add(as_of, days - 1))).alias("day"))
    return ahead.select("*", weekday).join(past, ["store_id", "weekday"], "left").select(
        "store_id", "day", F.coalesce("mean", F.lit(0.0)).alias("expected"))
