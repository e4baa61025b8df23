"""The mart's charge rule: a fixed daily rate per complete 24-hour period."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAILY_RATE = 500


def days_out(rental_date: Column | str = "rental_date", return_date: Column | str = "return_date") -> Column:
    """Complete 24-hour periods from rental to return, truncated toward zero.

    47 hours give 1, 48 hours give 2, a return 60 hours before the rental gives
    -2. Null when either time is null. Calendar-day differences (``datediff``)
    would count a midnight crossing as a day and are not used.
    """
    start = F.col(rental_date) if isinstance(rental_date, str) else rental_date
    end = F.col(return_date) if isinstance(return_date, str) else return_date
    return F.date_part(F.lit("day"), end - start).cast("int")


def charge(rental_date: Column | str = "rental_date", return_date: Column | str = "return_date",
           rate: int = DAILY_RATE) -> Column:
    """Charged amount: ``rate`` for an open rental, else ``rate * max(1, days)``.

    A returned rental without a start time has no amount.
    """
    start = F.col(rental_date) if isinstance(rental_date, str) else rental_date
    end = F.col(return_date) if isinstance(return_date, str) else return_date
    return (F.when(end.isNull(), F.lit(rate))
            .when(start.isNull(), F.lit(None))
            .otherwise(F.lit(rate) * F.greatest(F.lit(1), days_out(start, end)))
            .cast("int"))
