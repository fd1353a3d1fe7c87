"""Rent, return and pay requests applied in order, as batch operators.

A batch of requests is decided as if each request ran alone, in order, seeing
every earlier one. Nothing loops over requests on the driver: each rule is a
join or an aggregate over the whole batch.

Order is a ``seq`` column: a dense position in (ts, request_id) for batches
(``ordinal``), or the request_id itself for the arrival-ordered stream.

Rent admission meets two limits at once (one open rental per copy, at most
``max_open`` per customer), and a request refused for one limit must not use
up the other. ``admit_rentals`` therefore decides many requests in rounds: each
round accepts every request whose outcome no undecided earlier request can
change and refuses every request that is already certain to fail. Requests that
wait for each other in a long chain would take a round each. So what is left of
a batch, or its earliest part if rounds decide few, is decided one by one in a
single task of limited size. Every step decides the earliest undecided request,
so the steps end with none undecided.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.operators.ordering import events_before, ordinal
from rentflow.operators.rentals import open_rentals
from rentflow.schema import (
    ALREADY_RENTED,
    ALREADY_RETURNED,
    AMOUNT_OUT_OF_RANGE,
    CREATED,
    FK_VIOLATION,
    INVALID_KIND,
    INVALID_REQUEST,
    INVENTORY_NOT_FOUND,
    LIMIT_EXCEEDED,
    MAX_OPEN_RENTALS,
    RENTAL_NOT_FOUND,
    RETURNED,
    WRONG_CUSTOMER,
)
from rentflow.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

#: How many requests one task decides one by one.
ONE_TASK = 200_000

KINDS = ("rent", "return", "pay")
REQUIRED_FIELDS = {
    "rent": ("customer_id", "inventory_id", "staff_id"),
    "return": ("rental_id",),
    "pay": ("customer_id", "staff_id", "amount"),
}


def requests_of_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Requests whose kind is exactly ``kind`` (case and spaces matter), one per request_id."""
    return requests.filter(F.col("kind") == F.lit(kind)).dropDuplicates(["request_id"])


def with_batch_seq(requests: DataFrame) -> DataFrame:
    """Add seq = position in (ts, request_id) order."""
    return ordinal(requests, ["ts", "request_id"], "seq")


def _exists(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag, F.lit(True))


# --------------------------------------------------------------------------
# Returns


def apply_returns(returns: DataFrame, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide return requests (with ``seq``) against current rentals.

    Returns (outcomes, returned). outcomes: request_id, seq, status, rental_id,
    return_date. returned: one row per RETURNED request with the rental's
    image before (``old``) and its request seq and ts.
    """
    cur = current.select(
        "rental_id", F.struct(*current.columns).alias("old"), F.lit(True).alias("_found")
    )
    req = returns.select("request_id", "seq", "ts", "rental_id").join(cur, "rental_id", "left")
    is_open = F.col("_found") & F.col("old.return_date").isNull()
    first = (
        req.filter(is_open)
        .groupBy("rental_id")
        .agg(F.min("seq").alias("_first_seq"), F.min_by("ts", "seq").alias("_first_ts"))
    )
    j = req.join(first, "rental_id", "left")
    status = (
        F.when(F.col("rental_id").isNull(), F.lit(INVALID_REQUEST))
        .when(F.col("_found").isNull(), F.lit(RENTAL_NOT_FOUND))
        .when(is_open & (F.col("seq") == F.col("_first_seq")), F.lit(RETURNED))
        .otherwise(F.lit(ALREADY_RETURNED))
    )
    ret_date = (
        F.when(F.col("status") == RETURNED, F.col("ts"))
        .when(F.col("status") == ALREADY_RETURNED, F.coalesce("old.return_date", "_first_ts"))
    )
    decided = j.withColumn("status", status).withColumn("return_date", ret_date)
    outcomes = decided.select("request_id", "seq", "status", "rental_id", "return_date")
    returned = decided.filter(F.col("status") == RETURNED).select(
        "request_id", "seq", "ts", "rental_id", "old"
    )
    return outcomes, returned


def returned_images(returned: DataFrame) -> DataFrame:
    """New images of returned rentals: return_date and last_update set to the request ts."""
    return returned.select(
        "old.rental_id", "old.rental_date", "old.inventory_id", "old.customer_id",
        F.col("ts").alias("return_date"), "old.staff_id", F.col("ts").alias("last_update"),
    )


def stamp_last_update(current: DataFrame, returned: DataFrame) -> DataFrame:
    """Current rentals after a batch of returns: returned rows get the request ts."""
    stamps = returned.select("rental_id", F.col("ts").alias("_ts"))
    j = current.join(stamps, "rental_id", "left")
    return j.select(
        *[
            F.coalesce("_ts", c).alias(c) if c in ("return_date", "last_update") else F.col(c)
            for c in current.columns
        ]
    )


# --------------------------------------------------------------------------
# Payments


def rounded_amount(amount: F.Column) -> F.Column:
    """The amount's shortest decimal form rounded to cents, half away from zero.

    NULL when the value cannot be written as a decimal (NaN, infinities, huge).
    """
    exact = amount.cast("string").try_cast("decimal(38,18)")
    return F.round(exact, 2)


def apply_payments(
    pays: DataFrame,
    rentals: DataFrame,
    renter: DataFrame,
    staff: DataFrame,
    start_id: F.Column | int,
) -> DataFrame:
    """Decide payment requests (with ``seq``).

    ``rentals`` holds (rental_id, customer_id, created_seq): a rental only
    exists for requests after created_seq (NULL for rentals that existed
    before the batch). Returns request_id, seq, status, payment_id, amount and
    the new payment rows' fields for CREATED requests.
    """
    rent = rentals.select(
        "rental_id", F.col("customer_id").alias("_rc"), F.col("created_seq").alias("_cs")
    )
    j = (
        pays.join(rent, "rental_id", "left")
        .join(_exists(renter, "customer_id", "_cust"), "customer_id", "left")
        .join(_exists(staff, "staff_id", "_staff"), "staff_id", "left")
        .withColumn("_amt", rounded_amount(F.col("amount")))
    )
    found = F.col("_rc").isNotNull() & (F.col("_cs").isNull() | (F.col("_cs") < F.col("seq")))
    status = (
        F.when(
            F.col("customer_id").isNull() | F.col("staff_id").isNull() | F.col("amount").isNull(),
            F.lit(INVALID_REQUEST),
        )
        .when(F.col("rental_id").isNotNull() & ~found, F.lit(RENTAL_NOT_FOUND))
        .when(F.col("rental_id").isNotNull() & (F.col("_rc") != F.col("customer_id")),
              F.lit(WRONG_CUSTOMER))
        .when(F.col("_amt").isNull() | (F.abs(F.col("_amt")) >= 1000), F.lit(AMOUNT_OUT_OF_RANGE))
        .when(F.col("_cust").isNull() | F.col("_staff").isNull(), F.lit(FK_VIOLATION))
        .otherwise(F.lit(CREATED))
    )
    ensure_checkpoint_dir(pays.sparkSession)
    decided = j.withColumn("status", status).withColumn(
        "amount_out", F.when(F.col("status") == CREATED, F.col("_amt").cast("decimal(5,2)"))
    ).checkpoint()
    created = ordinal(decided.filter(F.col("status") == CREATED).select("request_id", "seq"),
                      ["seq"], "payment_id", start_id)
    return decided.join(created.select("request_id", "payment_id"), "request_id", "left").select(
        "request_id", "seq", "ts", "status", "payment_id",
        F.col("amount_out").alias("amount"), "customer_id", "staff_id", "rental_id",
    )


def new_payment_rows(decided: DataFrame) -> DataFrame:
    """Payment rows of CREATED requests, paid at the request ts."""
    return decided.filter(F.col("status") == CREATED).select(
        "payment_id", "customer_id", "staff_id", "rental_id", "amount",
        F.col("ts").alias("payment_date"),
    )


# --------------------------------------------------------------------------
# Rentals


def _copy_free_after(opened: DataFrame, returned: DataFrame | None) -> DataFrame:
    """Per copy with open rentals: _snap_held, and free_after = the seq after which it is free.

    A copy is free once every open rental on it has been returned in the batch;
    free_after is NULL when that does not happen. ``opened`` holds the open
    rentals from before the batch.
    """
    opened = opened.select("rental_id", "inventory_id")
    if returned is None:
        return opened.groupBy("inventory_id").agg(
            F.lit(True).alias("_snap_held"), F.lit(None).cast("long").alias("free_after")
        )
    ret = returned.select("rental_id", F.col("seq").alias("_rs"))
    return (
        opened.join(ret, "rental_id", "left")
        .groupBy("inventory_id")
        .agg(
            F.lit(True).alias("_snap_held"),
            F.when(F.count("_rs") == F.count(F.lit(1)), F.max("_rs")).alias("free_after"),
        )
    )


def _base_open(rents: DataFrame, opened: DataFrame, returned: DataFrame | None) -> DataFrame:
    """Per rent request: open rentals its customer holds from before the batch, at its seq."""
    counts = opened.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_snap"))
    base = rents.select("request_id", "customer_id", "seq").join(counts, "customer_id", "left")
    base = base.withColumn("_snap", F.coalesce("_snap", F.lit(0)))
    if returned is None:
        return base.select("request_id", F.col("_snap").alias("base_open"))
    closes = returned.select(
        F.col("old.customer_id").alias("customer_id"), "seq", F.lit(-1).alias("w")
    )
    delta = events_before(base, closes, "customer_id", "request_id", "_d")
    return base.join(delta, "request_id").select(
        "request_id", (F.col("_snap") + F.col("_d")).alias("base_open")
    )


def _accepted_before(
    rows: DataFrame, accepted: DataFrame, bounded: bool, out: str = "_acc"
) -> DataFrame:
    """rows with ``out`` = the customer's accepted requests with a smaller seq.

    Without returns in the batch a customer gains at most ``max_open``
    rentals, so its accepted seqs form an array of at most that many values
    and a join brings them to each request. With returns the count has no
    such bound and comes from the chunked prefix count instead.
    """
    if bounded:
        seqs = accepted.groupBy("customer_id").agg(F.collect_list("seq").alias("_accs"))
        earlier = F.size(F.filter(F.col("_accs"), lambda x: x < F.col("seq")))
        return (
            rows.join(seqs, "customer_id", "left")
            .withColumn(out, F.coalesce(earlier, F.lit(0)).cast("long"))
            .drop("_accs")
        )
    gained = events_before(
        rows, accepted.select("customer_id", "seq", F.lit(1).alias("w")),
        "customer_id", "request_id", out,
    )
    return rows.join(gained, "request_id")


def _certain(pending: DataFrame, max_open: int) -> DataFrame:
    """Those of ``pending`` that are accepted whatever becomes of earlier undecided requests."""
    first_on_copy = pending.groupBy("inventory_id").agg(F.min("seq").alias("_first"))
    by_customer = Window.partitionBy("customer_id").orderBy("seq")
    return (
        pending.withColumn("_rank", F.row_number().over(by_customer))
        .filter(F.col("_rank") <= max_open)
        .join(first_on_copy, "inventory_id")
        .filter(
            (F.col("seq") == F.col("_first"))
            & (F.col("base_open") + F.col("_acc") + F.col("_rank") - 1 < max_open)
        )
        .select("request_id", "seq", "customer_id", "inventory_id")
    )


def _in_order(pending: DataFrame, max_open: int) -> DataFrame:
    """Those of ``pending`` that are accepted, decided one by one by seq in a single task."""

    def decide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken: set[int] = set()
        gained: Counter[int] = Counter()
        for frame in frames:
            accepted = []
            for customer, copy, held in zip(
                frame["customer_id"].tolist(), frame["inventory_id"].tolist(),
                (frame["base_open"] + frame["_acc"]).tolist(), strict=True,
            ):
                free = copy not in taken and held + gained[customer] < max_open
                accepted.append(free)
                if free:
                    taken.add(copy)
                    gained[customer] += 1
            yield frame.loc[accepted, ["request_id", "seq", "customer_id", "inventory_id"]]

    return pending.coalesce(1).sortWithinPartitions("seq").mapInPandas(
        decide, "request_id long, seq long, customer_id long, inventory_id long")


def admit_rentals(
    rents: DataFrame,
    current: DataFrame,
    inventory: DataFrame,
    renter: DataFrame,
    staff: DataFrame,
    start_id: F.Column | int,
    returned: DataFrame | None = None,
    max_open: int = MAX_OPEN_RENTALS,
    one_task: int = ONE_TASK,
) -> DataFrame:
    """Decide rent requests (with ``seq``) against current rentals.

    ``returned`` (optional) lists returns decided in the same ordered batch;
    each frees its copy and a slot of its customer for later requests.
    Returns request_id, seq, ts, status, rental_id, the request's ids and
    open_rentals, the number its customer holds at that moment. Created rentals get ids start_id + 1, 2, ... in seq order.
    """
    spark = rents.sparkSession
    ensure_checkpoint_dir(spark)
    # Open rentals are a small part of the history; they are reduced once and
    # feed both the per-copy and the per-customer counts.
    opened = open_rentals(current).select("rental_id", "inventory_id", "customer_id").checkpoint()
    req = (
        rents.select("request_id", "seq", "ts", "customer_id", "inventory_id", "staff_id")
        .join(_exists(inventory, "inventory_id", "_inv"), "inventory_id", "left")
        .join(_exists(renter, "customer_id", "_cust"), "customer_id", "left")
        .join(_exists(staff, "staff_id", "_staff"), "staff_id", "left")
        .join(_copy_free_after(opened, returned), "inventory_id", "left")
    )
    # _taken: the copy holds a rental from before the batch that is still
    # open at this request (free_after is the seq of the return that frees it).
    req = req.withColumn(
        "_taken",
        F.coalesce(F.col("_snap_held"), F.lit(False))
        & (F.col("free_after").isNull() | (F.col("seq") <= F.col("free_after"))),
    )
    req = req.join(_base_open(req, opened, returned), "request_id").checkpoint()

    valid = (
        F.col("customer_id").isNotNull() & F.col("inventory_id").isNotNull()
        & F.col("staff_id").isNotNull() & F.col("_inv").isNotNull()
        & F.col("_cust").isNotNull() & F.col("_staff").isNotNull()
    )
    pending = req.filter(valid & ~F.col("_taken") & (F.col("base_open") < max_open)).select(
        "request_id", "seq", "customer_id", "inventory_id", "base_open",
        F.lit(0).cast("long").alias("_acc"),
    )
    accepted = pending.limit(0).select("request_id", "seq", "customer_id", "inventory_id")
    bounded = returned is None

    # _acc carries, for each pending request, how many earlier requests of its
    # customer are accepted. A round accepts at most max_open requests per
    # customer (only the first max_open pending ones are candidates), so the
    # update after each round is a join against a short per-customer array.
    before = None
    while True:
        pending = pending.checkpoint()
        left = pending.count()
        log.info("%d rent requests undecided", left)
        if left == 0:
            break
        if left <= one_task:
            accepted = accepted.unionByName(_in_order(pending, max_open).checkpoint())
            break
        if before is not None and 10 * left > 9 * before:
            first = pending.orderBy("seq").limit(one_task).checkpoint()
            newly = _in_order(first, max_open).checkpoint()
            pending = pending.join(first.select("request_id"), "request_id", "left_anti")
            before = None
        else:
            newly = _certain(pending, max_open).checkpoint()
            pending = pending.join(newly.select("request_id"), "request_id", "left_anti")
            before = left
        accepted = accepted.unionByName(newly)
        gained = newly.groupBy("customer_id").agg(F.collect_list("seq").alias("_new"))
        earlier = F.coalesce(F.size(F.filter(F.col("_new"), lambda x: x < F.col("seq"))), F.lit(0))
        pending = (
            pending.join(newly.select("inventory_id"), "inventory_id", "left_anti")
            .join(gained, "customer_id", "left")
            .withColumn("_acc", (F.col("_acc") + earlier).cast("long"))
            .drop("_new")
            .filter(F.col("base_open") + F.col("_acc") < max_open)
        )

    ids = ordinal(accepted.select("request_id", "seq"), ["seq"], "new_rental_id", start_id)
    acc_by_copy = accepted.select("inventory_id", F.col("seq").alias("_copy_seq"))
    j = (
        _accepted_before(req, accepted, bounded)
        .join(acc_by_copy, "inventory_id", "left")
        .join(ids.select("request_id", "new_rental_id"), "request_id", "left")
    )
    status = (
        F.when(
            F.col("customer_id").isNull() | F.col("inventory_id").isNull()
            | F.col("staff_id").isNull(),
            F.lit(INVALID_REQUEST),
        )
        .when(F.col("_inv").isNull(), F.lit(INVENTORY_NOT_FOUND))
        .when(F.col("new_rental_id").isNotNull(), F.lit(CREATED))
        .when(F.col("_taken") | (F.col("_copy_seq") < F.col("seq")), F.lit(ALREADY_RENTED))
        .when(F.col("base_open") + F.col("_acc") >= max_open, F.lit(LIMIT_EXCEEDED))
        .otherwise(F.lit(FK_VIOLATION))
    )
    return j.select(
        "request_id", "seq", "ts", status.alias("status"),
        F.col("new_rental_id").alias("rental_id"), "customer_id", "inventory_id", "staff_id",
        (F.col("base_open") + F.col("_acc")).alias("open_rentals"),
    )


def new_rental_rows(decided: DataFrame) -> DataFrame:
    """Rental rows of CREATED requests: open, starting and stamped at the request ts."""
    return decided.filter(F.col("status") == CREATED).select(
        "rental_id", F.col("ts").alias("rental_date"), "inventory_id", "customer_id",
        F.lit(None).cast("timestamp").alias("return_date"), "staff_id",
        F.col("ts").alias("last_update"),
    )


# --------------------------------------------------------------------------
# Answers

# The services' HTTP statuses; every other outcome is answered with 500.
HTTP_STATUS = {
    CREATED: 200, RETURNED: 200, ALREADY_RETURNED: 200, WRONG_CUSTOMER: 403, INVENTORY_NOT_FOUND: 404,
    RENTAL_NOT_FOUND: 404, INVALID_KIND: 404, ALREADY_RENTED: 409, INVALID_REQUEST: 422,
}
# The services' messages by kind and outcome, with the columns that fill them in.
MESSAGES = {
    ("rent", CREATED): ("Renta creada exitosamente",),
    ("rent", INVENTORY_NOT_FOUND): ("El inventory_id no existe en el catálogo.",),
    ("rent", ALREADY_RENTED): ("Conflicto: La película ya está rentada.",),
    ("rent", LIMIT_EXCEEDED): (
        "ALERTA DE NEGOCIO: El cliente %d ya tiene %d rentas activas. Límite superado.", "customer_id", "open_rentals"),
    ("return", RETURNED): ("Devolución registrada exitosamente.",),
    ("return", ALREADY_RETURNED): ("Operación exitosa: La película ya había sido devuelta anteriormente.",),
    ("return", RENTAL_NOT_FOUND): ("No se encontró la renta con ID %d.", "rental_id"),
    ("pay", CREATED): ("Pago registrado exitosamente",),
    ("pay", RENTAL_NOT_FOUND): ("La renta %d no existe.", "rental_id"),
    ("pay", WRONG_CUSTOMER): ("Prohibido: Esta renta pertenece a otro cliente. No puedes pagarla.",),
}


def answers(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """What the services answer to each request: HTTP status and message.

    ``outcomes`` has request_id, kind, status and open_rentals; the ids in a
    message are those that the request named.
    """
    named = requests.dropDuplicates(["request_id"]).select("request_id", "rental_id", "customer_id")
    http = F.coalesce(*[F.when(F.col("status") == status, code) for status, code in HTTP_STATUS.items()], F.lit(500))
    message = F.coalesce(*[
        F.when((F.col("kind") == kind) & (F.col("status") == status), F.format_string(text, *columns) if columns else F.lit(text))
        for (kind, status), (text, *columns) in MESSAGES.items()
    ])
    return outcomes.select("request_id", "kind", "status", "open_rentals").join(named, "request_id").select(
        "request_id", "kind", "status", http.alias("http_status"), message.alias("message"))


# --------------------------------------------------------------------------
# Single-rule operators


def check_open_rental_cap(
    rows: DataFrame, current: DataFrame, max_open: int = MAX_OPEN_RENTALS
) -> DataFrame:
    """Apply the open-rental cap to new open rentals in (ts, request_id) order, alone.

    active_count is the customer's open rentals at the row: those from before
    the batch plus earlier allowed rows. Only the first ``max_open`` rows of a
    customer can be allowed, so the per-customer ranking is a top-k
    (WindowGroupLimit) and never sorts a hot customer's whole history.
    """
    snap = open_rentals(current).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_snap"))
    base = rows.select("request_id", "ts", "customer_id").join(snap, "customer_id", "left")
    base = base.withColumn("_snap", F.coalesce("_snap", F.lit(0)))
    by_customer = Window.partitionBy("customer_id").orderBy("ts", "request_id")
    top = (
        base.withColumn("_k", F.row_number().over(by_customer))
        .filter(F.col("_k") <= max_open)
        .select("request_id", "_k")
    )
    free = F.greatest(F.lit(max_open) - F.col("_snap"), F.lit(0))
    earlier_allowed = F.when(F.col("_k").isNull(), free).otherwise(F.least(F.col("_k") - 1, free))
    active = (F.col("_snap") + earlier_allowed).cast("long")
    return base.join(top, "request_id", "left").select(
        "request_id", "customer_id", active.alias("active_count"),
        (active < max_open).alias("allowed"),
    )


def insert_if_absent(rents: DataFrame, current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Conditional insert: each free copy goes to its first request; the rest are skipped.

    The first request per copy is a partial min-by aggregate, so a hot copy
    requested from everywhere never gathers its requests in one place.
    """
    valid = rents.filter(
        F.col("customer_id").isNotNull() & F.col("inventory_id").isNotNull()
        & F.col("staff_id").isNotNull()
    )
    free = inventory.select("inventory_id").join(
        open_rentals(current).select("inventory_id"), "inventory_id", "left_anti"
    )
    order = F.struct("ts", "request_id")
    first = (
        valid.join(free, "inventory_id", "left_semi")
        .groupBy("inventory_id")
        .agg(F.min_by(F.struct("request_id", "customer_id", "staff_id", "ts"), order).alias("_f"))
    )
    return first.select(
        "_f.request_id", "inventory_id", "_f.customer_id", "_f.staff_id",
        F.col("_f.ts").alias("rental_date"),
    )


def validate_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the raw feed into (valid, set_aside, reasons).

    set_aside holds every set-aside raw row with its reason; reasons counts
    them per request_id and reason. A request_id seen again is REPEAT (its
    first row is kept); kept rows with another kind are BAD_KIND; kept rows
    lacking a field their kind needs are MISSING_FIELD.
    """
    kept = requests.dropDuplicates(["request_id"])
    counts = requests.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    repeats = counts.filter(F.col("_n") > 1).select(
        "request_id", F.lit("REPEAT").alias("reason"), (F.col("_n") - 1).alias("n")
    )
    missing = F.lit(False)
    for kind, fields in REQUIRED_FIELDS.items():
        lacks = F.lit(False)
        for f in fields:
            lacks = lacks | F.col(f).isNull()
        missing = missing | ((F.col("kind") == kind) & lacks)
    reason = (
        F.when(~F.col("kind").isin(*KINDS) | F.col("kind").isNull(), F.lit("BAD_KIND"))
        .when(missing, F.lit("MISSING_FIELD"))
    )
    judged = kept.withColumn("reason", reason)
    valid = judged.filter(F.col("reason").isNull()).drop("reason")
    bad = judged.filter(F.col("reason").isNotNull())
    repeat_rows = (
        requests.join(counts.filter(F.col("_n") > 1).select("request_id"), "request_id", "left_semi")
        .withColumn("_rn", F.row_number().over(Window.partitionBy("request_id").orderBy("ts")))
        .filter(F.col("_rn") > 1)
        .drop("_rn")
        .withColumn("reason", F.lit("REPEAT"))
    )
    set_aside = bad.unionByName(repeat_rows)
    reasons = bad.select("request_id", "reason", F.lit(1).cast("long").alias("n")).unionByName(
        repeats.select("request_id", "reason", F.col("n").cast("long"))
    )
    return valid, set_aside, reasons


# Reference SQL over the raw tables for the rules that need no rounds.
_CUR = """cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC)
                 AS _rn FROM rental) WHERE _rn = 1)"""

APPLY_RETURN_REQUESTS_SQL = f"""
WITH {_CUR},
req AS (SELECT DISTINCT * FROM rental_request WHERE kind = 'return'),
j AS (SELECT q.request_id, q.ts, q.rental_id, c.rental_id IS NOT NULL AS found, c.return_date AS cur_ret
      FROM req q LEFT JOIN cur c ON c.rental_id = q.rental_id),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY rental_id ORDER BY ts, request_id) AS k
      FROM j WHERE found AND cur_ret IS NULL),
firsts AS (SELECT rental_id, ts AS first_ts, request_id AS first_id FROM f WHERE k = 1),
s AS (
  SELECT j.*, fi.first_ts,
         CASE WHEN j.rental_id IS NULL THEN 'INVALID_REQUEST'
              WHEN NOT j.found THEN 'RENTAL_NOT_FOUND'
              WHEN j.cur_ret IS NULL AND fi.first_id = j.request_id THEN 'RETURNED'
              ELSE 'ALREADY_RETURNED' END AS status
  FROM j LEFT JOIN firsts fi ON fi.rental_id = j.rental_id
)
SELECT request_id, status, rental_id,
       CASE WHEN status = 'RETURNED' THEN ts
            WHEN status = 'ALREADY_RETURNED' THEN COALESCE(cur_ret, first_ts) END AS return_date
FROM s
"""

STAMP_LAST_UPDATE_SQL = f"""
WITH {_CUR},
req AS (SELECT DISTINCT * FROM rental_request WHERE kind = 'return' AND rental_id IS NOT NULL),
f AS (SELECT q.rental_id, q.ts, ROW_NUMBER() OVER (PARTITION BY q.rental_id ORDER BY q.ts, q.request_id) AS k
      FROM req q JOIN cur c ON c.rental_id = q.rental_id WHERE c.return_date IS NULL)
SELECT c.rental_id, COALESCE(f.ts, c.return_date) AS return_date, COALESCE(f.ts, c.last_update) AS last_update
FROM cur c LEFT JOIN (SELECT * FROM f WHERE k = 1) f ON f.rental_id = c.rental_id
"""

APPLY_PAYMENT_REQUESTS_SQL = f"""
WITH {_CUR},
req AS (SELECT DISTINCT * FROM rental_request WHERE kind = 'pay'),
j AS (
  SELECT q.*, c.customer_id AS rc, c.rental_id IS NOT NULL AS found,
         ROUND(TRY_CAST(CAST(q.amount AS VARCHAR) AS DECIMAL(38,18)), 2) AS amt,
         q.customer_id IN (SELECT customer_id FROM renter) AS cust_ok,
         q.staff_id IN (SELECT staff_id FROM staff) AS staff_ok
  FROM req q LEFT JOIN cur c ON c.rental_id = q.rental_id
),
s AS (
  SELECT *, CASE WHEN customer_id IS NULL OR staff_id IS NULL OR amount IS NULL THEN 'INVALID_REQUEST'
                 WHEN rental_id IS NOT NULL AND NOT found THEN 'RENTAL_NOT_FOUND'
                 WHEN rental_id IS NOT NULL AND rc <> customer_id THEN 'WRONG_CUSTOMER'
                 WHEN amt IS NULL OR abs(amt) >= 1000 THEN 'AMOUNT_OUT_OF_RANGE'
                 WHEN NOT cust_ok OR NOT staff_ok THEN 'FK_VIOLATION'
                 ELSE 'CREATED' END AS status
  FROM j
)
SELECT request_id, status,
       CASE WHEN status = 'CREATED' THEN (SELECT MAX(payment_id) FROM payment)
            + ROW_NUMBER() OVER (PARTITION BY status = 'CREATED' ORDER BY ts, request_id) END AS payment_id,
       CASE WHEN status = 'CREATED' THEN CAST(amt AS DECIMAL(5,2)) END AS amount
FROM s
"""

CHECK_OPEN_RENTAL_CAP_SQL = f"""
WITH {_CUR},
snap AS (SELECT customer_id, COUNT(*) AS n FROM cur WHERE return_date IS NULL GROUP BY customer_id),
rows_ AS (SELECT DISTINCT request_id, ts, customer_id FROM rental_request
          WHERE kind = 'rent' AND customer_id IS NOT NULL),
k AS (SELECT r.request_id, r.customer_id, COALESCE(s.n, 0) AS snap,
             ROW_NUMBER() OVER (PARTITION BY r.customer_id ORDER BY r.ts, r.request_id) AS k
      FROM rows_ r LEFT JOIN snap s ON s.customer_id = r.customer_id)
SELECT request_id, customer_id, snap + LEAST(k - 1, GREATEST(3 - snap, 0)) AS active_count,
       snap + LEAST(k - 1, GREATEST(3 - snap, 0)) < 3 AS allowed
FROM k
"""

INSERT_RENTAL_IF_ABSENT_SQL = f"""
WITH {_CUR},
busy AS (SELECT DISTINCT inventory_id FROM cur WHERE return_date IS NULL),
req AS (SELECT DISTINCT * FROM rental_request
        WHERE kind = 'rent' AND customer_id IS NOT NULL AND inventory_id IS NOT NULL AND staff_id IS NOT NULL),
c AS (SELECT q.*, ROW_NUMBER() OVER (PARTITION BY q.inventory_id ORDER BY q.ts, q.request_id) AS rn
      FROM req q
      WHERE q.inventory_id IN (SELECT inventory_id FROM inventory)
        AND q.inventory_id NOT IN (SELECT inventory_id FROM busy))
SELECT request_id, inventory_id, customer_id, staff_id, ts AS rental_date FROM c WHERE rn = 1
"""

VALIDATE_RENTAL_REQUESTS_SQL = """
WITH counts AS (SELECT request_id, COUNT(*) AS n FROM rental_request GROUP BY request_id),
kept AS (SELECT DISTINCT * FROM rental_request),
judged AS (
  SELECT request_id,
         CASE WHEN kind IS NULL OR kind NOT IN ('rent', 'return', 'pay') THEN 'BAD_KIND'
              WHEN (kind = 'rent' AND (customer_id IS NULL OR inventory_id IS NULL OR staff_id IS NULL))
                OR (kind = 'return' AND rental_id IS NULL)
                OR (kind = 'pay' AND (customer_id IS NULL OR staff_id IS NULL OR amount IS NULL))
              THEN 'MISSING_FIELD' END AS reason
  FROM kept
)
SELECT request_id, reason, 1 AS n FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT request_id, 'REPEAT', n - 1 FROM counts WHERE n > 1
"""
