"""Patrons who were probably registered twice with typing errors.

Two texts that are one typing error apart become equal when the right character
is taken out of each, or of one. Every e-mail is therefore listed under itself
and under all texts with one character less; only patrons listed together are
compared. Where very many are, those are told apart by their last names too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.session import tasks_for

VALUES = ["first_name", "last_name", "email"]
LONG_LIST = 500


def _one_less(text: Column) -> Column:
    """Hashes of a text and of all texts with one character less."""
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
                          lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))
    return F.array_distinct(F.transform(F.concat(F.array(text), shorter), lambda x: F.xxhash64(x)))


def one_error_apart(one: Column, other: Column) -> Column:
    """True if a character is missing, extra or wrong, or two neighbours are swapped; also for equal texts."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.char_length(one) - 1, F.lit(1))),
        lambda i: F.concat(F.substring(one, F.lit(1), i - 1), F.substring(one, i + 1, F.lit(1)), F.substring(one, i, F.lit(1)),
                           F.substring(one, i + 2, F.char_length(one))) == other)
    return (F.levenshtein(one, other) <= 1) | ((F.char_length(one) == F.char_length(other)) & swapped)


def misspelt_customers(patron: DataFrame) -> DataFrame:
    """Pairs of patrons whose names and e-mails are each at most one typing error apart: (customer_id, other_id, errors).

    ``errors`` is the number of the three values that differ. Values are compared in lower case without blanks at
    their ends. A null never fits. Patrons that a sign-up would take for the same person are left out.
    """
    def clean(name: str) -> Column:
        return F.lower(F.trim(F.col(name)))

    def identity(prefix: str = "") -> Column:
        return F.struct(f"{prefix}store_id", F.upper(f"{prefix}first_name").alias("first"),
                        F.upper(f"{prefix}last_name").alias("last"), F.lower(f"{prefix}email").alias("email"))

    known = patron.select("customer_id", "store_id", *VALUES).dropna(subset=VALUES)
    rows = known.agg(F.sum(F.char_length(clean("email")) + 1)).first()[0] or 0
    listed = known.withColumn("key", F.explode(_one_less(clean("email"))))
    long = listed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LONG_LIST).select("key", F.lit(True).alias("long"))
    names = F.when(F.col("long"), _one_less(clean("last_name"))).otherwise(F.array(F.lit(0).cast("long")))
    # The lists are shuffled once, for both sides of the join; at most one key in LONG_LIST rows is long.
    listed = (listed.join(F.broadcast(long), "key", "left").withColumn("name_key", F.explode(names)).drop("long")
              .repartition(tasks_for(patron.sparkSession, rows), "key", "name_key"))
    other = listed.select("key", "name_key", *[F.col(x).alias(f"other_{x}") for x in known.columns])
    alike = F.lit(True)
    for value in reversed(VALUES):
        alike = alike & one_error_apart(clean(value), clean(f"other_{value}"))
    errors = sum((clean(x) != clean(f"other_{x}")).cast("int") for x in VALUES)
    return (listed.join(other, ["key", "name_key"]).where(F.col("customer_id") < F.col("other_customer_id"))
            .where((identity() != identity("other_")) & alike)
            .select("customer_id", F.col("other_customer_id").alias("other_id"), errors.alias("errors")).distinct())
