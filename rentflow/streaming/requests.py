"""The request stream: rent, return and pay requests applied as they arrive.

Requests are decided in request_id (arrival) order, each seeing every earlier
one: within a micro-batch, returns are decided first (they only depend on
rentals), then rents with the batch's returns freeing copies and slots at
their positions, then payments, which also see rentals created earlier in the
batch. A return of a rental created earlier in the same batch splits the
batch there (see ``apply_request_batch``). A request_id delivered again is applied once. Late requests (earlier
ts than already applied ones) are applied on arrival.

State is append-only and batch-addressed (see ``state``): changed rental
images, new payments, audit rows and outcomes each go to
``<root>/<name>/batch=<id>``. Rentals are kept by rental, and open ones by copy
and by customer as well, each in buckets of its key (see ``keyed``): a batch
reads the buckets of the rentals, copies and customers it names, not the history.

``tables_after`` gives the whole rental and payment tables as the stream left them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentflow.functions.expressions import JSON_OPTIONS
from rentflow.operators.changes import AUDIT_SCHEMA
from rentflow.operators.ordering import ordinal
from rentflow.operators.rentals import current_rentals, unique_payments
from rentflow.operators.requests import (
    admit_rentals,
    apply_payments,
    apply_returns,
    new_payment_rows,
    new_rental_rows,
    returned_images,
)
from rentflow.schema import CREATED, INVALID_KIND, RENTAL_COLUMNS, SCHEMAS
from rentflow.streaming.keyed import BUCKETS, FULL_EVERY, KeyedImages
from rentflow.streaming.state import latest_batch, read_batch, read_before, write_batch

ID_SCHEMA = T.StructType(
    [
        T.StructField("rental_id", T.LongType(), True),
        T.StructField("payment_id", T.LongType(), True),
        T.StructField("log_id", T.LongType(), True),
    ]
)

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("rental_id", T.LongType(), True),
        T.StructField("payment_id", T.LongType(), True),
        T.StructField("open_rentals", T.LongType(), True),
    ]
)


class RequestState:
    """Starting tables plus everything earlier batches appended."""

    def __init__(
        self, spark: SparkSession, root: str, base: dict[str, DataFrame], buckets: int = BUCKETS,
        full_every: int = FULL_EVERY,
    ):
        self.spark = spark
        self.root = root
        self.base = base
        self.by_rental, self.by_copy, self.by_customer = self.images = [
            KeyedImages(spark, root, key, key != "rental_id", buckets, full_every)
            for key in ("rental_id", "inventory_id", "customer_id")
        ]

    def begin(self, batch_id: int) -> None:
        """Bring the rentals into buckets before the first batch; their log is read and reduced once."""
        if self.by_rental.started(batch_id):
            current = current_rentals(self.base["rental"])  # read only if the first attempt ended here
            self.by_rental.begin(current, batch_id)
        else:
            self.by_rental.load(self.base["rental"], batch_id)
            current = self.by_rental.stored(batch_id)
        for images in (self.by_copy, self.by_customer):
            images.begin(current, batch_id)

    def touched(self, req: DataFrame, batch_id: int) -> DataFrame:
        """Current images of the rentals a batch can see or change.

        Those are the rentals its returns and payments name, and the open ones
        on a copy it asks to rent or of a customer who asks.
        """
        rents = req.filter(F.col("kind") == "rent")
        found = self.by_rental.find(req.filter(F.col("kind").isin("return", "pay")), batch_id)
        found = found.unionByName(self.by_copy.find(rents, batch_id)).unionByName(self.by_customer.find(rents, batch_id))
        return found.dropDuplicates(["rental_id"])

    def applied(self, req: DataFrame, batch_id: int) -> DataFrame:
        """The request ids of ``req`` that earlier batches have applied.

        Outcomes are stored as requests arrive, so the range of ids skips nearly all of them.
        """
        low, high = req.agg(F.min("request_id"), F.max("request_id")).first()
        earlier = read_before(self.spark, self.root, "outcome", OUTCOME_SCHEMA, batch_id)
        return earlier.filter(F.col("request_id").between(low, high)).join(req, "request_id", "left_semi").select("request_id")

    def high_water(self, batch_id: int) -> tuple[int, int, int]:
        """Largest rental, payment and audit ids before this batch.

        Each batch records its own; only the first batch scans the starting
        tables, so later batches never rescan the growing state for a maximum.
        """
        last = latest_batch(self.spark, self.root, "ids", batch_id)
        if last is not None:
            row = read_before(self.spark, self.root, "ids", ID_SCHEMA, last + 1, after=last - 1).first()
            return int(row[0]), int(row[1]), int(row[2])
        rental = self.base["rental"].agg(F.max("rental_id")).first()[0]
        payment = self.base["payment"].agg(F.max("payment_id")).first()[0]
        return int(rental or 0), int(payment or 0), 0


def tables_after(state: RequestState) -> dict[str, DataFrame]:
    """The whole rental and payment tables after every batch.

    One row per rental and per payment. Rentals that no request changed keep all their values.
    """
    last = latest_batch(state.spark, state.root, "outcome")
    payments = unique_payments(state.base["payment"])
    if last is None:
        return {"rental": current_rentals(state.base["rental"]), "payment": payments}
    new = read_before(state.spark, state.root, "payment", SCHEMAS["payment"])
    return {"rental": state.by_rental.latest(last + 1), "payment": payments.unionByName(new)}


def _next_ids(top: int, new: DataFrame, col: str) -> int:
    value = new.agg(F.max(col)).first()[0]
    return max(top, int(value or 0))


def with_changes(current: DataFrame, changed: DataFrame) -> DataFrame:
    """``current`` with the changed rentals in place of their earlier images."""
    return current.join(changed.select("rental_id"), "rental_id", "left_anti").unionByName(changed)


def changed_images(created: DataFrame, returned: DataFrame) -> DataFrame:
    """The last image of every rental that was created or returned; one may be both."""
    back = returned_images(returned)
    return with_changes(new_rental_rows(created), back)


class _Segment:
    """Decisions for a run of requests, all against the same starting rentals."""

    def __init__(self, rents: DataFrame, returns: DataFrame, returned: DataFrame, pays: DataFrame):
        self.rents, self.returns, self.returned, self.pays = rents, returns, returned, pays

    def before(self, cut: int) -> _Segment:
        keep = F.col("seq") < cut
        return _Segment(
            self.rents.filter(keep), self.returns.filter(keep),
            self.returned.filter(keep), self.pays.filter(keep),
        )


def _decide(
    req: DataFrame, current: DataFrame, base: dict[str, DataFrame], top_rental: int, top_payment: int
) -> _Segment:
    inv, renter, staff = base["inventory"], base["renter"], base["staff"]
    ret_outcomes, returned = apply_returns(req.filter(F.col("kind") == "return"), current)
    returned = returned.checkpoint()
    rent_outcomes = admit_rentals(
        req.filter(F.col("kind") == "rent"), current, inv, renter, staff,
        F.lit(top_rental).cast("long"), returned=returned,
    ).checkpoint()
    created = rent_outcomes.filter(F.col("status") == CREATED)
    lookup = current.select("rental_id", "customer_id", F.lit(None).cast("long").alias("created_seq"))
    lookup = lookup.unionByName(
        created.select("rental_id", "customer_id", F.col("seq").alias("created_seq"))
    )
    pay_outcomes = apply_payments(
        req.filter(F.col("kind") == "pay"), lookup, renter, staff, F.lit(top_payment).cast("long")
    ).checkpoint()
    return _Segment(rent_outcomes, ret_outcomes.checkpoint(), returned, pay_outcomes)


def _first_return_of_new_rental(req: DataFrame, seg: _Segment) -> int | None:
    """Seq of the first return naming a rental created earlier in the same run."""
    created = seg.rents.filter(F.col("status") == CREATED).select(
        "rental_id", F.col("seq").alias("_created")
    )
    hit = (
        req.filter(F.col("kind") == "return")
        .join(created, "rental_id")
        .filter(F.col("seq") > F.col("_created"))
        .agg(F.min("seq"))
        .first()[0]
    )
    return None if hit is None else int(hit)


def apply_request_batch(
    state: RequestState, batch: DataFrame, batch_id: int, user_name: str | None = None
) -> None:
    """Decide one micro-batch of requests and write its state folders.

    Decisions for a request depend only on earlier ones, so when a return
    names a rental created earlier in the same batch, everything before that
    return is final, and the rest is decided again against the rentals as
    they stand there. Batches without such returns are decided in one pass.
    """
    spark = state.spark
    state.begin(batch_id)
    fresh = batch.dropDuplicates(["request_id"]).checkpoint()
    req = (
        fresh.join(state.applied(fresh, batch_id), "request_id", "left_anti")
        .withColumn("seq", F.col("request_id"))
        .checkpoint()
    )
    top_rental, top_payment, top_log = state.high_water(batch_id)
    current = state.touched(req, batch_id).checkpoint()

    segments: list[_Segment] = []
    remaining = req
    while True:
        seg = _decide(remaining, current, state.base, top_rental, top_payment)
        cut = _first_return_of_new_rental(remaining, seg)
        if cut is None:
            segments.append(seg)
            break
        done = seg.before(cut)
        segments.append(done)
        current = with_changes(current, changed_images(done.rents, done.returned)).checkpoint()
        top_rental = _next_ids(top_rental, done.rents, "rental_id")
        top_payment = _next_ids(top_payment, done.pays, "payment_id")
        remaining = remaining.filter(F.col("seq") >= cut).checkpoint()

    def union(frames: list[DataFrame]) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b), frames)

    rent_outcomes = union([g.rents for g in segments])
    ret_outcomes = union([g.returns for g in segments])
    returned = union([g.returned for g in segments])
    pay_outcomes = union([g.pays for g in segments])
    created = rent_outcomes.filter(F.col("status") == CREATED)

    none = F.lit(None).cast("long")
    unknown = req.filter(~F.col("kind").isin("rent", "return", "pay") | F.col("kind").isNull()).select(
        "request_id", F.lit(INVALID_KIND).alias("status"))
    outcome = union(
        [
            decided.select("request_id", "status", *[
                (F.col(c) if c in own else none).alias(c) for c in ("rental_id", "payment_id", "open_rentals")])
            for decided, own in (
                (rent_outcomes, ("rental_id", "open_rentals")), (ret_outcomes, ("rental_id",)),
                (pay_outcomes, ("payment_id",)), (unknown, ()))
        ]
    ).join(req.select("request_id", "kind"), "request_id").select(*OUTCOME_SCHEMA.names)

    changed = changed_images(rent_outcomes, returned).checkpoint()
    for images in state.images:
        images.add(changed, batch_id)
    write_batch(new_payment_rows(pay_outcomes), state.root, "payment", batch_id)
    audit = _audit_rows(created, returned, top_log, user_name)
    audit_path = write_batch(audit, state.root, "audit", batch_id)
    tops = (
        _next_ids(top_rental, rent_outcomes, "rental_id"),
        _next_ids(top_payment, pay_outcomes, "payment_id"),
        _next_ids(top_log, read_batch(spark, audit_path, AUDIT_SCHEMA), "log_id"),
    )
    ids = spark.range(1).select(*[F.lit(top).cast("long").alias(c) for top, c in zip(tops, ID_SCHEMA.names, strict=True)])
    write_batch(ids, state.root, "ids", batch_id)
    write_batch(outcome, state.root, "outcome", batch_id)


def _audit_rows(
    created: DataFrame, returned: DataFrame, start: int, user_name: str | None
) -> DataFrame:
    """INSERT rows for created rentals, UPDATE rows for returns, numbered in request order."""
    image = T.StructType([SCHEMAS["rental"][c] for c in RENTAL_COLUMNS])
    new_created = F.struct(
        F.col("rental_id"), F.col("ts").alias("rental_date"), "inventory_id", "customer_id",
        F.lit(None).cast("timestamp").alias("return_date"), "staff_id",
        F.col("ts").alias("last_update"),
    )
    inserts = created.select(
        "seq", "ts", F.lit("INSERT").alias("operation"),
        F.lit(None).cast(image).alias("old"), new_created.alias("new"),
    )
    new_returned = F.struct(
        "old.rental_id", "old.rental_date", "old.inventory_id", "old.customer_id",
        F.col("ts").alias("return_date"), "old.staff_id", F.col("ts").alias("last_update"),
    )
    updates = returned.select(
        "seq", "ts", F.lit("UPDATE").alias("operation"), "old", new_returned.alias("new")
    )
    user = F.session_user() if user_name is None else F.lit(user_name)
    rows = inserts.unionByName(updates).select(
        "seq",
        F.col("ts").cast("timestamp_ntz").alias("event_ts"),
        F.lit("rental").alias("table_name"),
        "operation",
        F.when(F.col("old").isNotNull(), F.to_json("old", JSON_OPTIONS)).alias("old_data"),
        F.to_json("new", JSON_OPTIONS).alias("new_data"),
        user.alias("user_name"),
    )
    return ordinal(rows, ["seq"], "log_id", start).select(
        *[f.name for f in AUDIT_SCHEMA.fields]
    )


def start_request_stream(
    requests: DataFrame,
    state: RequestState,
    checkpoint: str,
    available_now: bool = True,
    user_name: str | None = None,
):
    """Start the stream; returns the StreamingQuery."""
    writer = (
        requests.writeStream.foreachBatch(
            lambda df, bid: apply_request_batch(state, df, int(bid), user_name)
        )
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start()
