"""Desk-log jobs over a folder of source exports: (spark, folder) -> DataFrame.

The jobs that change tables write their rows under a fresh run folder in the
shared storage named by ``spark.checkpoint.dir`` and return the outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.operators import customers as C
from rentalmart.operators import demand as D
from rentalmart.operators import privacy as PR
from rentalmart.operators import requests as RQ
from rentalmart.operators.reports import summarize
from rentalmart.plans.publish import MartStore
from rentalmart.session import new_run_dir
from rentalmart.sources.tables import Sources


def _src(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write failing requests to a quarantine table, the others beside it, and return the failing ones' reasons."""
    run = new_run_dir(spark, "validate_requests")
    valid, failed = RQ.validate_requests(_src(spark, folder).desk_request)
    valid.write.parquet(f"{run}/requests")
    failed.write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine").select("request_id", "reason")


def register_returns(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    run = new_run_dir(spark, "register_returns")
    result = RQ.register_returns(src.desk_request, src)
    result.rentals.write.parquet(f"{run}/rental_updates")
    return result.outcomes


def register_returns_rows(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return RQ.register_returns(src.desk_request, src).rentals


def register_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    run = new_run_dir(spark, "register_checkouts")
    result = RQ.register_checkouts(src.desk_request, src)
    result.rentals.write.parquet(f"{run}/rental_appends")
    result.payments.write.parquet(f"{run}/payment_appends")
    return result.outcomes


def register_checkouts_rows(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return RQ.checkout_rows(RQ.register_checkouts(src.desk_request, src))


def _apply(spark: SparkSession, folder: str) -> tuple[RQ.RequestResult, str]:
    src = _src(spark, folder)
    run = new_run_dir(spark, "apply_requests")
    return RQ.apply_requests(src.desk_request, src, f"{run}/work"), run


def apply_requests(spark: SparkSession, folder: str) -> DataFrame:
    result, run = _apply(spark, folder)
    result.outcomes.write.parquet(f"{run}/outcomes")
    result.rentals.write.parquet(f"{run}/rental_changes")
    result.payments.write.parquet(f"{run}/payment_appends")
    return spark.read.parquet(f"{run}/outcomes")


def unmet_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Checkouts of the desk log refused because the copy was out, per store and film."""
    return find_unmet_demand(_src(spark, folder), new_run_dir(spark, "unmet_demand"))[0]


def find_unmet_demand(src: Sources, run: str) -> tuple[DataFrame, DataFrame]:
    """The unmet demand of the desk log of ``src``, and the rental rows the log changes; both written to the new folder ``run``."""
    log = src.desk_request
    result = RQ.apply_requests(log, src, f"{run}/work")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{run}/{name}")
        return src.spark.read.parquet(f"{run}/{name}")

    outcomes = written(result.outcomes, "outcomes")
    return written(D.unmet_demand(log, src, outcomes), "demand"), written(result.rentals, "rental_changes")


def move_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Move spare copies to the stores that had to refuse customers the film; one row per moved copy.

    Writes the inventory table with the moved copies in their new stores.
    """
    return reassign_copies(_src(spark, folder), new_run_dir(spark, "move_copies"))


def reassign_copies(src: Sources, run: str) -> DataFrame:
    """Write the moves and the new inventory table of ``src`` to the new folder ``run`` (see :func:`move_copies`)."""
    demand, changed = find_unmet_demand(src, run)
    rentals = src.rental_distinct.join(changed, "rental_id", "left_anti").unionByName(changed)
    D.move_copies(src, rentals, demand).write.parquet(f"{run}/moves")
    moves = src.spark.read.parquet(f"{run}/moves")
    (src.inventory.join(moves.select("inventory_id", "to_store_id"), "inventory_id", "left")
     .withColumn("store_id", F.coalesce("to_store_id", "store_id")).select(src.inventory.columns)
     .write.parquet(f"{run}/inventory.parquet"))
    return moves


def apply_requests_rows(spark: SparkSession, folder: str) -> DataFrame:
    result, _ = _apply(spark, folder)
    return result.rentals


def register_customers(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    run = new_run_dir(spark, "register_customers")
    result = C.register_customers(src.desk_request, src, f"{run}/judged")
    result.patrons.write.parquet(f"{run}/patron_appends")
    result.addresses.write.parquet(f"{run}/address_appends")
    return result.outcomes


def register_customers_rows(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return C.signup_rows(C.register_customers(src.desk_request, src))


def resolve_addresses(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    run = new_run_dir(spark, "resolve_addresses")
    outcomes, rows = C.resolve_addresses(src.desk_request, src)
    rows.write.parquet(f"{run}/address_appends")
    return outcomes


def register_customers_reuse(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    run = new_run_dir(spark, "register_customers_reuse")
    outcomes, patrons, addresses = C.register_customers_reuse(src.desk_request, src)
    patrons.write.parquet(f"{run}/patron_appends")
    addresses.write.parquet(f"{run}/address_appends")
    return outcomes


def request_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of outcomes per kind and status over the whole desk log."""
    src = _src(spark, folder)
    run = new_run_dir(spark, "request_outcome_summary")
    signups = C.register_customers(src.desk_request, src, f"{run}/judged").outcomes
    mixed = RQ.apply_requests(src.desk_request, src, f"{run}/work").outcomes
    return RQ.outcome_summary(signups, mixed, src.desk_request)


def merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge patrons registered more than once; one row per patron removed.

    Writes the patron table without them, and the rental and payment tables
    with their rows passed to the patron who stays.
    """
    return merge_patrons(_src(spark, folder), new_run_dir(spark, "merge_customers"))


def merge_patrons(src: Sources, run: str) -> DataFrame:
    """Write the merged tables of ``src`` to the new folder ``run`` (see :func:`merge_customers`)."""
    C.repeated_customers(src).write.parquet(f"{run}/removed")
    removed = src.spark.read.parquet(f"{run}/removed")
    src.patron.join(removed, "customer_id", "left_anti").write.parquet(f"{run}/patron.parquet")
    found = removed
    for name, rows in {"rental": src.rental_distinct, "payment": src.payment.dropDuplicates(["payment_id"])}.items():
        C.pass_to_kept(rows, removed).write.parquet(f"{run}/{name}.parquet")
        counts = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias(f"{name}s"))
        found = found.join(counts, "customer_id", "left")
    return found.fillna(0, ["rentals", "payments"])


def close_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the desk log to the tables, publish their mart and report rentals and amount by category and month."""
    return close_day(_src(spark, folder), new_run_dir(spark, "close_of_day"))


def close_day(src: Sources, run: str) -> DataFrame:
    """Apply the whole desk log of ``src`` and publish the mart of the tables it leaves.

    Sign-ups, checkouts and returns take effect in request order; requests that
    aren't valid go to ``quarantine``. Outcomes, the new patron, address, rental
    and payment tables and the mart are written to the new folder ``run``, so a
    run that fails leaves earlier tables and marts as they are.
    """
    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{run}/{name}")
        return src.spark.read.parquet(f"{run}/{name}")

    valid, failed = RQ.validate_requests(src.desk_request)
    written(failed, "quarantine")
    log = written(valid, "requests")

    signed = C.register_customers(log, src, f"{run}/judged")
    joined = written(signed.created.select(F.col("new_customer_id").alias("customer_id"),
                                           F.col("request_id").alias("joined_by")), "joined")
    applied = RQ.apply_requests(log, src, f"{run}/work", joined)
    written(signed.outcomes.withColumn("kind", F.lit("signup"))
            .unionByName(applied.outcomes, allowMissingColumns=True), "outcomes")

    changed = written(applied.rentals, "rental_changes")
    unchanged = src.rental_distinct.join(changed, "rental_id", "left_anti")
    payments = src.payment.dropDuplicates(["payment_id"])
    last = payments.agg(F.max("payment_id")).first()[0] or 0
    written(payments.unionByName(applied.payments.withColumn("payment_id", F.col("payment_id") + last)),
            "payment.parquet")
    after = src.replace(patron=written(src.patron.unionByName(signed.patrons), "patron.parquet"),
                        address=written(src.address.unionByName(signed.addresses), "address.parquet"),
                        rental=written(unchanged.unionByName(changed), "rental.parquet"))
    store = MartStore(src.spark, f"{run}/mart")
    return summarize(store.read(store.refresh(after)), ["category", "year", "month"])


def forget_customers(spark: SparkSession, folder: str, keep_from: str = "2025-12-01 00:00:00") -> DataFrame:
    """Remove the personal data of customers who were last seen before ``keep_from``; one row per forgotten patron."""
    return forget_patrons(_src(spark, folder), new_run_dir(spark, "forget_customers"), keep_from)


def forget_patrons(src: Sources, run: str, keep_from: str) -> DataFrame:
    """Write the patron and address tables of ``src`` without the data of forgotten customers, and publish their mart.

    All go to the new folder ``run``, whose mart has this one version, so none there shows a removed address.
    """
    PR.forgotten_customers(src, F.lit(keep_from).cast("timestamp_ntz")).write.parquet(f"{run}/forgotten")
    forgotten = src.spark.read.parquet(f"{run}/forgotten")
    PR.clear(src.patron, forgotten.select("customer_id"), PR.CLEARED_PATRON).write.parquet(f"{run}/patron.parquet")
    PR.clear(src.address, forgotten.where("address_cleared").select("address_id"),
             PR.CLEARED_ADDRESS).write.parquet(f"{run}/address.parquet")
    after = src.replace(**{name: src.spark.read.parquet(f"{run}/{name}.parquet") for name in ("patron", "address")})
    MartStore(src.spark, f"{run}/mart").refresh(after)
    return forgotten.select("customer_id", "last_seen", "address_cleared")
