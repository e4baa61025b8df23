"""Removing the personal data of customers who have long stayed away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.operators.demand import HOUSE_ACCOUNT
from rentalmart.sources.tables import Sources

CLEARED_PATRON = {"first_name": "", "last_name": "", "email": None}
CLEARED_ADDRESS = {"address": "", "phone": "", "address2": None, "postal_code": None}


def forgotten_customers(src: Sources, keep_from: Column) -> DataFrame:
    """Patrons with nothing open and nothing dated ``keep_from`` or later: (customer_id, last_seen, address_id, address_cleared).

    Dates are those of the registration, rentals, returns and payments. The house account stays. An address is cleared
    unless a patron who stays has it too.
    """
    dates = (src.patron.select("customer_id", F.col("create_date").cast("timestamp_ntz").alias("at"), F.lit(False).alias("open"))
             .unionAll(src.rental.select("customer_id", F.greatest("rental_date", "return_date"), F.col("return_date").isNull()))
             .unionAll(src.payment.select("customer_id", "payment_date", F.lit(False))))
    last = dates.groupBy("customer_id").agg(F.max("at").alias("last_seen"), F.bool_or("open").alias("open"))
    judged = src.patron.select("customer_id", "address_id").join(last, "customer_id").withColumn(
        "forgotten", (F.col("customer_id") != HOUSE_ACCOUNT) & ~F.col("open") & (F.col("last_seen") < keep_from))
    shared = judged.groupBy("address_id").agg(F.bool_and("forgotten").alias("unshared"))
    cleared = src.address.select("address_id").join(shared.where("unshared"), "address_id")
    return judged.where("forgotten").join(cleared, "address_id", "left").select(
        "customer_id", "last_seen", "address_id", F.col("unshared").isNotNull().alias("address_cleared"))


def clear(rows: DataFrame, keys: DataFrame, values: dict[str, str | None]) -> DataFrame:
    """``rows`` with ``values`` in those whose key, the one column of ``keys``, is listed there."""
    marked = rows.join(keys.distinct().withColumn("_clear", F.lit(True)), keys.columns, "left")
    return marked.select(*[F.when(F.col("_clear"), F.lit(values[name])).otherwise(F.col(name)).alias(name)
                           if name in values else F.col(name) for name in rows.columns])
