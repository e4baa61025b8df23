"""Desk-request logs: validation, returns, checkouts and mixed logs of both.

Each job takes a log of requests and the current tables and returns one
outcome per request plus the rows to write, with results equal to handling
the requests one at a time in ``request_id`` order. A request id delivered
twice is one request.

Statuses:

* checkout: ``unavailable`` while the copy has an open rental (existing or
  made earlier in the log), else ``invalid_reference`` when the copy or the
  customer does not exist, else ``rented``: a new open rental under the
  request's ``rental_id`` and a payment of its amount.
* return: ``not_found`` when no rental has the id (yet), ``already_returned``
  when it is closed, else ``returned``: the rental's return date and last
  update become the request time. No charge is made.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.keys import rank_by_id
from rentalmart.operators.sequencing import chain_members, join_known, last_before, next_after
from rentalmart.sources.schemas import SOURCE_SCHEMAS
from rentalmart.sources.tables import Sources

KINDS = ("checkout", "return", "signup")
REQUIRED = {
    "checkout": ["customer_id", "inventory_id", "staff_id", "amount", "rental_id"],
    "return": ["rental_id"],
    "signup": ["store_id", "first_name", "last_name", "address", "city", "district", "phone"],
}
NEVER = 9223372036854775807  # request id meaning "not in this log"
RENTAL_COLUMNS = SOURCE_SCHEMAS["rental"].fieldNames()


@dataclass(frozen=True)
class RequestResult:
    """Outcome per request and the rows the log writes."""

    outcomes: DataFrame
    rentals: DataFrame | None = None   # new and changed rental rows
    payments: DataFrame | None = None  # new payment rows


def requests_of(log: DataFrame, *kinds: str) -> DataFrame:
    """Requests of the given kinds (exact text), each request_id once."""
    return log.where(F.col("kind").isin(*kinds)).dropDuplicates(["request_id"])


# ------------------------------------------------------------------ validation

def validate_requests(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a desk log into (valid requests, failures with their first reason).

    ``bad_kind`` when the kind is not exactly checkout, return or signup;
    ``missing_argument`` when a required argument of the kind is null.
    Each request_id appears once on one side.
    """
    once = log.dropDuplicates(["request_id"])
    missing = None
    for kind, cols in REQUIRED.items():
        lacks = F.lit(False)
        for c in cols:
            lacks = lacks | F.col(c).isNull()
        cond = (F.col("kind") == kind) & lacks
        missing = cond if missing is None else missing | cond
    reason = (F.when(~F.col("kind").isin(*KINDS) | F.col("kind").isNull(), "bad_kind")
              .when(missing, "missing_argument"))
    tagged = once.withColumn("reason", reason)
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


# ------------------------------------------------------------------ returns only

def register_returns(log: DataFrame, src: Sources) -> RequestResult:
    """Close open rentals for the return requests of ``log``, against the rental table only.

    The first return of an open rental returns it; any other return of an
    existing rental is ``already_returned``; unknown ids are ``not_found``.
    """
    rt = requests_of(log, "return").select("request_id", "requested_at", "rental_id")
    first = rt.groupBy("rental_id").agg(F.min("request_id").alias("first_return"))
    rentals = src.rental_distinct
    state = rentals.select("rental_id", F.col("return_date").isNull().alias("open"))
    judged = rt.join(state, "rental_id", "left").join(first, "rental_id", "left")
    status = (F.when(F.col("open").isNull(), "not_found")
              .when(F.col("open") & (F.col("request_id") == F.col("first_return")), "returned")
              .otherwise("already_returned"))
    outcomes = judged.select("request_id", "rental_id", status.alias("status"))
    closing = (rt.join(first.withColumnRenamed("first_return", "request_id"), ["rental_id", "request_id"])
               .select("rental_id", F.col("requested_at").alias("closed_at")))
    changed = (rentals.where(F.col("return_date").isNull()).join(closing, "rental_id")
               .withColumn("return_date", F.col("closed_at"))
               .withColumn("last_update", F.col("closed_at"))
               .select(*RENTAL_COLUMNS))
    return RequestResult(outcomes, changed)


# ------------------------------------------------------------------ checkouts only

def _validity(co: DataFrame, src: Sources, joined: DataFrame | None = None) -> DataFrame:
    copies = src.inventory.select("inventory_id", F.lit(True).alias("copy_ok"))
    patrons = src.patron.select("customer_id", F.lit(-1).cast("long").alias("joined_by"))
    if joined is not None:
        patrons = patrons.unionByName(joined)
    is_patron = F.coalesce(F.col("joined_by") < F.col("request_id"), F.lit(False))
    return (co.join(copies, "inventory_id", "left").join(patrons, "customer_id", "left")
            .withColumn("valid", F.col("copy_ok").isNotNull() & is_patron)
            .drop("copy_ok", "joined_by"))


def _payments(rented: DataFrame, src: Sources, start: int | None = None) -> DataFrame:
    """One payment per rented checkout, ids continuing after ``start`` in request order."""
    base = F.lit(start or 0).cast("long")
    ranked = rank_by_id(rented, "request_id", "_n")
    return ranked.select((base + F.col("_n")).alias("payment_id"), "customer_id", "staff_id",
                         "rental_id", "amount", F.col("requested_at").alias("payment_date"))


def register_checkouts(log: DataFrame, src: Sources) -> RequestResult:
    """Rent each free copy to its first valid requester; later requests find it out.

    Returns in the log are not seen here, so a copy that is out stays out.
    """
    co = _validity(requests_of(log, "checkout").select(
        "request_id", "requested_at", "customer_id", "inventory_id", "staff_id", "amount",
        "rental_id"), src)
    busy = (src.rental.where(F.col("return_date").isNull())
            .select("inventory_id").distinct().withColumn("busy", F.lit(True)))
    first = co.where("valid").groupBy("inventory_id").agg(F.min("request_id").alias("winner"))
    judged = co.join(busy.join(first, "inventory_id", "full_outer"), "inventory_id", "left")
    status = (F.when(F.col("busy").isNotNull(), "unavailable")
              .when(F.col("request_id") > F.col("winner"), "unavailable")
              .when(~F.col("valid"), "invalid_reference")
              .otherwise("rented"))
    judged = judged.withColumn("status", status)
    outcomes = judged.select("request_id", "status",
                             F.when(F.col("status") == "rented", F.col("rental_id")).alias("rental_id"))
    rented = judged.where(F.col("status") == "rented")
    new_rentals = rented.select(
        "rental_id", F.col("requested_at").alias("rental_date"), "inventory_id", "customer_id",
        "staff_id", F.lit(None).cast("timestamp_ntz").alias("return_date"),
        F.col("requested_at").alias("last_update"))
    return RequestResult(outcomes, new_rentals, _payments(rented, src))


def checkout_rows(result: RequestResult) -> DataFrame:
    """New rental rows joined with their payments, one row per rented request."""
    pay = result.payments.select("rental_id", "payment_id", "amount", "payment_date")
    return result.rentals.join(pay, "rental_id").select(
        "rental_id", "rental_date", "inventory_id", "customer_id", "staff_id", "return_date",
        "last_update", "payment_id", "amount", "payment_date")


# ------------------------------------------------------------------ mixed logs

def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` in shared storage and read it back.

    Later steps then start from these files instead of recomputing the
    lineage, and a lost executor only costs the step it was running.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def apply_requests(log: DataFrame, src: Sources, work_dir: str, joined: DataFrame | None = None) -> RequestResult:
    """Apply checkouts and returns of ``log`` in request order against all rentals.

    A copy is free once every rental open on it at the start has been returned
    and no rental made in the log is out. From then on the rented checkouts of
    a copy form a chain: the first valid checkout after the copy became free,
    then the first valid checkout after that rental's return, and so on. The
    chain is followed with :func:`chain_members`; the other checkouts are
    ``unavailable`` when they fall while the copy is out and
    ``invalid_reference`` otherwise.

    ``work_dir`` is a fresh folder in shared storage; each step is written
    there once and read back by the next. ``joined`` names patrons who signed
    up in the log (``customer_id``, and ``joined_by``, the request that created
    them); only later requests can rent to them.
    """
    spark = log.sparkSession
    reqs = requests_of(log, "checkout", "return")
    rt = _stage(reqs.where(F.col("kind") == "return")
                .select("request_id", "requested_at", "rental_id"), f"{work_dir}/returns")
    first_return = rt.groupBy("rental_id").agg(F.min("request_id").alias("first_return"))

    # Rentals present at the start. Only open ones can change, and only those
    # named by a return need their state looked up.
    rentals = src.rental_distinct
    open_start = _stage(
        rentals.where(F.col("return_date").isNull()).join(first_return, "rental_id", "left"),
        f"{work_dir}/open_at_start")
    returned_state = _stage(
        rentals.select("rental_id", F.col("return_date").isNull().alias("open"))
        .join(rt.select("rental_id").distinct(), "rental_id", "left_semi")
        .join(first_return, "rental_id", "left"), f"{work_dir}/returned_rentals")

    # A copy becomes free after the last first-return of its open rentals;
    # never, when one of them is not returned in the log.
    free_from = (open_start.groupBy("inventory_id")
                 .agg(F.max(F.coalesce("first_return", F.lit(NEVER))).alias("free_from")))
    co = _stage(
        _validity(reqs.where(F.col("kind") == "checkout").select(
            "request_id", "requested_at", "customer_id", "inventory_id", "staff_id", "amount",
            "rental_id"), src, joined)
        .join(free_from, "inventory_id", "left")
        .withColumn("free_from", F.coalesce("free_from", F.lit(-1))), f"{work_dir}/checkouts")
    live = co.where(F.col("request_id") > F.col("free_from"))
    valid = live.where("valid").select("inventory_id", "request_id", "rental_id")

    # closed_by: the first return of the checkout's rental after the checkout.
    closes = (valid.select(F.col("request_id").alias("node"), "rental_id")
              .join(rt.select("rental_id", F.col("request_id").alias("q")), "rental_id")
              .where(F.col("q") > F.col("node"))
              .groupBy("node").agg(F.min("q").alias("closed_by")))
    nodes = _stage(valid.select("inventory_id", F.col("request_id").alias("node"))
                   .join(closes, "node", "left"), f"{work_dir}/nodes")
    points = nodes.select(F.col("inventory_id").alias("g"), F.col("node").alias("x"))
    probes = nodes.where(F.col("closed_by").isNotNull()).select(
        F.col("inventory_id").alias("g"), F.col("closed_by").alias("at"), F.col("node").alias("pid"))
    succ = next_after(points, probes)
    edges = nodes.join(succ, nodes.node == succ.pid, "left").select("node", F.col("found").alias("to"))
    heads = nodes.groupBy("inventory_id").agg(F.min("node").alias("node"))
    rented_nodes = _stage(chain_members(spark, edges, heads, work_dir).join(nodes, "node"),
                          f"{work_dir}/rented")

    # Checkouts after the copy became free that were not rented: out or invalid.
    others = live.join(rented_nodes.select(F.col("node").alias("request_id")), "request_id", "left_anti")
    prev = last_before(
        rented_nodes.select(F.col("inventory_id").alias("g"), F.col("node").alias("x")),
        others.select(F.col("inventory_id").alias("g"), F.col("request_id").alias("at"),
                      F.col("request_id").alias("pid")))
    cover = (join_known(prev, rented_nodes.select(F.col("node").alias("found"), "closed_by"), "found")
             .select(F.col("pid").alias("request_id"),
                     (F.col("found").isNotNull()
                      & (F.col("closed_by").isNull() | (F.col("closed_by") > F.col("pid")))).alias("covered")))
    rented_flag = rented_nodes.select(F.col("node").alias("request_id"), "closed_by",
                                      F.lit(True).alias("rented"))
    co_status = (co.join(rented_flag, "request_id", "left")
                 .join(cover, "request_id", "left")
                 .withColumn("status",
                             F.when(F.col("request_id") < F.col("free_from"), "unavailable")
                             .when(F.col("rented").isNotNull(), "rented")
                             .when(F.col("covered"), "unavailable")
                             .otherwise("invalid_reference")))
    co_status = _stage(co_status, f"{work_dir}/checkout_outcomes")

    # Returns: of rentals present at the start, of rentals made in the log, or unknown.
    made = (co_status.where(F.col("status") == "rented")
            .select("rental_id", F.col("request_id").alias("made_by"), "closed_by"))
    rt_status = (rt.join(returned_state, "rental_id", "left")
                 .join(made, "rental_id", "left")
                 .withColumn("status",
                             F.when(F.col("open").isNotNull(),
                                    F.when(F.col("open") & (F.col("request_id") == F.col("first_return")),
                                           "returned").otherwise("already_returned"))
                             .when(F.col("made_by").isNull(), "not_found")
                             .when(F.col("request_id") < F.col("made_by"), "not_found")
                             .when(F.col("request_id") == F.col("closed_by"), "returned")
                             .otherwise("already_returned")))

    outcomes = (co_status.select("request_id", F.lit("checkout").alias("kind"), "rental_id", "status")
                .unionByName(rt_status.select("request_id", F.lit("return").alias("kind"),
                                              "rental_id", "status")))

    # Rows: new rentals (closed when returned later in the log) and closed old ones.
    times = rt.select(F.col("request_id").alias("closed_by"), F.col("requested_at").alias("closed_at"))
    rented = co_status.where(F.col("status") == "rented")
    new_rows = (join_known(rented, times, "closed_by")
                .select("rental_id", F.col("requested_at").alias("rental_date"), "inventory_id",
                        "customer_id", "staff_id", F.col("closed_at").alias("return_date"),
                        F.coalesce("closed_at", "requested_at").alias("last_update")))
    closed_old = (open_start.join(times.withColumnRenamed("closed_by", "first_return"), "first_return")
                  .withColumn("return_date", F.col("closed_at"))
                  .withColumn("last_update", F.col("closed_at"))
                  .select(*RENTAL_COLUMNS))
    return RequestResult(outcomes, new_rows.unionByName(closed_old), _payments(rented, src))


def outcome_summary(signups: DataFrame, rentals: DataFrame, log: DataFrame) -> DataFrame:
    """(kind, status, requests) over a whole desk log.

    ``signups`` and ``rentals`` are the outcomes of the sign-up and the mixed
    checkout/return jobs; requests of any other kind are ``rejected``.
    """
    rejected = (log.where(~F.col("kind").isin(*KINDS)).dropDuplicates(["request_id"])
                .select("request_id", "kind", F.lit("rejected").alias("status")))
    every = (signups.select("request_id", F.lit("signup").alias("kind"), "status")
             .unionByName(rentals.select("request_id", "kind", "status"))
             .unionByName(rejected))
    return every.groupBy("kind", "status").agg(F.countDistinct("request_id").alias("requests"))
