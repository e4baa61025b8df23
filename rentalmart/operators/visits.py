"""What customers do over time: visits to a store, and the order in which they turn to film categories.

One customer, the house account, holds a large share of all rentals. Visits are
therefore followed in blocks of a day, with a summary across blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.operators.demand import HOUSE_ACCOUNT
from rentalmart.operators.sequencing import running_sum
from rentalmart.session import tasks_for
from rentalmart.sources.tables import Sources

RENTALS_PER_TASK = 100_000


def customer_visits(src: Sources, gap: str) -> DataFrame:
    """One row per visit of a customer to a store: started, ended, rentals and the amount paid for them.

    A rental belongs to the visit of the one before if it starts at most ``gap``, such as ``6 hours``, later. Rentals
    without a start or an existing copy are left out.
    """
    who = ["customer_id", "store_id"]
    tasks = tasks_for(src.spark, src.rental.count())
    paid = (src.payment.where("rental_id IS NOT NULL").select("payment_id", "rental_id", "amount")
            .repartition(tasks, "rental_id").dropDuplicates(["rental_id", "payment_id"])
            .groupBy("rental_id").agg(F.sum("amount").alias("paid")))
    # Rentals that start at the same moment are one row from here on.
    moments = (src.rental.select("rental_id", "customer_id", "inventory_id", "rental_date")
               .repartition(tasks, "rental_id").dropDuplicates(["rental_id"]).where("rental_date IS NOT NULL")
               .join(paid, "rental_id", "left").join(src.inventory.select("inventory_id", "store_id"), "inventory_id")
               .withColumn("block", F.to_date("rental_date")).repartition(tasks, *who, "block")
               .groupBy(*who, "block", "rental_date").agg(F.count(F.lit(1)).alias("rentals"), F.sum("paid").alias("paid")))
    in_day = Window.partitionBy(*who, "block").orderBy("rental_date")
    days = moments.groupBy(*who, "block").agg(F.max("rental_date").alias("last"))
    days = days.select(*who, "block", F.lag("last").over(Window.partitionBy(*who).orderBy("block")).alias("day_before"))
    before = F.coalesce(F.lag("rental_date").over(in_day), "day_before")
    begins = F.coalesce(F.col("rental_date") > before + F.expr(f"INTERVAL {gap}"), F.lit(True)).cast("int")
    marked = moments.join(days.repartition(tasks, *who, "block"), [*who, "block"]).withColumn("begins", begins)
    # A visit may last for very many days, so those are summed up first.
    of_day = (running_sum(marked, who, "block", "rental_date", "begins", "visit").groupBy(*who, "block", "visit")
              .agg(F.min("rental_date").alias("started"), F.max("rental_date").alias("ended"), F.sum("rentals").alias("rentals"),
                   F.sum("paid").alias("paid")))
    return (of_day.repartition(tasks, *who, "visit").groupBy(*who, "visit")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("rentals").alias("rentals"),
                 F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(20,2)").alias("paid"))
            .drop("visit"))


def category_paths(src: Sources, least_share: float) -> DataFrame:
    """Paths of two or three categories with the number and share of the customers who follow them.

    A customer follows a path when different rentals of theirs have its categories in this order, whatever lies
    between. Rentals go by start, then id. The house account is left out.

    To follow A, B, C it takes a rental of B after the first one of A and before the last one of C, so the first and
    last rental of each category, and the first one after another category, are all that is compared.
    """
    names = (src.film_category.select("film_id", "category_id").join(src.category.select("category_id", "name"), "category_id")
             .select("film_id", "name").distinct())
    # All that follows is worked out customer by customer, so the rentals are dealt out once. A repeated one changes nothing.
    tasks = tasks_for(src.spark, src.rental.count(), RENTALS_PER_TASK)
    rented = (src.rental.where((F.col("customer_id") != HOUSE_ACCOUNT) & F.col("rental_date").isNotNull())
              .select("customer_id", "inventory_id", F.struct("rental_date", "rental_id").alias("at"))
              .join(src.inventory.select("inventory_id", "film_id"), "inventory_id").join(names, "film_id")
              .select("customer_id", "name", "at").repartition(tasks, "customer_id"))
    ends = rented.groupBy("customer_id", "name").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    pairs = (rented.join(ends.select("customer_id", F.col("name").alias("a"), "first"), "customer_id").where("at > first")
             .groupBy("customer_id", "a", F.col("name").alias("b")).agg(F.min("at").alias("at")))
    triples = pairs.join(ends.select("customer_id", F.col("name").alias("c"), "last"), "customer_id").where("last > at")
    followed = pairs.select(F.array("a", "b").alias("path")).unionAll(triples.select(F.array("a", "b", "c").alias("path")))
    everyone = ends.agg(F.count_distinct("customer_id").alias("everyone"))
    return (followed.groupBy("path").agg(F.count(F.lit(1)).alias("customers")).join(F.broadcast(everyone))
            .select("path", "customers", (F.col("customers") / F.col("everyone")).alias("share"))
            .where(F.col("share") >= least_share))
