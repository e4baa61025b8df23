"""Compare the payments taken at the desks with the rentals they are for.

A payment or rental that was delivered twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.charge import charge
from rentalmart.operators.mart import fact_values
from rentalmart.operators.reports import summarize
from rentalmart.sources.tables import Sources

MONEY = "decimal(20,2)"


def _payments(src: Sources) -> DataFrame:
    return src.payment.dropDuplicates(["payment_id"])


def payment_anomalies(src: Sources) -> DataFrame:
    """Rentals without exactly one payment that fits the checkout, and payments without a rental.

    Gives the first problem that holds: no_rental, unpaid, paid_twice,
    other_customer, other_staff, other_time.
    """
    paid = _payments(src).groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"),
        *[F.min(c).alias(f"_{c}") for c in ("customer_id", "staff_id", "payment_date")])
    rentals = src.rental_distinct.select("rental_id", "customer_id", "staff_id", "rental_date", F.lit(True).alias("_rental"))
    same_time = F.coalesce(F.col("_payment_date") == F.col("rental_date"), F.lit(False))
    problem = (F.when(F.col("_rental").isNull(), "no_rental")
               .when(F.col("payments").isNull(), "unpaid")
               .when(F.col("payments") > 1, "paid_twice")
               .when(F.col("_customer_id") != F.col("customer_id"), "other_customer")
               .when(F.col("_staff_id") != F.col("staff_id"), "other_staff")
               .when(~same_time, "other_time"))
    return (rentals.join(paid, "rental_id", "full").withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("rental_id", "problem", F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                    F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid")))


def revenue_vs_payments(src: Sources) -> DataFrame:
    """Per month: charges in the mart, charges over all rentals, and the payments recorded.

    A rental counts once for each of its categories in ``mart_amount`` and once in ``charged``.
    """
    def month_of(date: str) -> list[Column]:
        return [F.year(date).alias("year"), F.month(date).alias("month")]

    in_mart = summarize(fact_values(src), ["year", "month"]).select("year", "month", F.col("amount").alias("mart_amount"))
    charged = (src.rental_distinct.where(F.col("rental_date").isNotNull()).groupBy(*month_of("rental_date"))
               .agg(F.sum(charge()).alias("charged")))
    paid = (_payments(src).where(F.col("payment_date").isNotNull()).groupBy(*month_of("payment_date"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid")))
    months = in_mart.unionByName(charged, True).unionByName(paid, True)
    types = {"mart_amount": "long", "charged": "long", "payments": "long", "paid": MONEY}
    return months.groupBy("year", "month").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in types.items()])
