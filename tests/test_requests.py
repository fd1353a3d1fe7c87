"""Request jobs against the one-at-a-time model: batches, the stream, restarts, replays."""

from __future__ import annotations

import bisect
import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentflow.operators import changes, reports
from rentflow.operators.rentals import current_rentals
from rentflow.operators.requests import ONE_TASK, admit_rentals, answers, requests_of_kind, with_batch_seq
from rentflow.plans import catalog, streams
from rentflow.plans import requests as request_jobs
from rentflow.schema import RENTAL_COLUMNS, SCHEMAS
from rentflow.sources.tables import load_tables, scan_table
from rentflow.streaming.keyed import KeyedImages, possible
from rentflow.streaming.requests import OUTCOME_SCHEMA, RequestState, start_request_stream, tables_after
from rentflow.streaming.state import deliver_in_order, read_before
from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tests.request_model import Model, load_model, run_rent_batch_model, run_stream_model


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rent_batch_matches_model(spark, scale):
    model, reqs = load_model(data_dir(scale))
    want = run_rent_batch_model(model, reqs)
    got = {
        r.request_id: (r.status, r.rental_id)
        for r in request_jobs.apply_rental_requests(spark, data_dir(scale)).collect()
    }
    assert got == want


def test_assigned_keys_follow_the_laws(spark):
    folder = data_dir("sf0.01")
    keys = request_jobs.assign_rental_keys(spark, folder).collect()
    top = spark.read.parquet(f"{folder}/rental.parquet").agg(F.max("rental_id")).first()[0]
    req = {r.request_id: (r.ts, r.request_id) for r in
           spark.read.parquet(f"{folder}/rental_request.parquet").collect()}
    ordered = sorted(keys, key=lambda r: req[r.request_id])
    ids = [r.rental_id for r in ordered]
    assert ids and min(ids) > top
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_matches_model(spark, scale):
    model, reqs = load_model(data_dir(scale))
    want = run_stream_model(model, reqs)
    got = {
        r.request_id: (r.kind, r.status, r.rental_id, r.payment_id)
        for r in streams.stream_rental_requests(spark, data_dir(scale)).collect()
    }
    assert got == want


def _write_chunks(spark, folder, out, bounds):
    reqs = spark.read.schema(SCHEMAS["rental_request"]).parquet(f"{folder}/rental_request.parquet")
    for i, (lo, hi) in enumerate(bounds):
        chunk = reqs.filter((F.col("request_id") >= lo) & (F.col("request_id") < hi))
        chunk.coalesce(1).write.parquet(f"{out}/part{i}")


def test_stream_survives_restart_and_replayed_delivery(spark, tmp_path):
    folder = data_dir("sf0.001")
    feed_dir = str(tmp_path / "feed")
    root = str(tmp_path / "state")
    base = load_tables(spark, folder, ["rental", "payment", "inventory", "renter", "staff"])
    state = RequestState(spark, root, base)
    schema = SCHEMAS["rental_request"]

    def run():
        feed = (
            spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(feed_dir)
        )
        start_request_stream(feed, state, f"{root}/_checkpoint").awaitTermination()

    _write_chunks(spark, folder, feed_dir, [(0, 150), (150, 300)])
    run()
    # A second delivery of the first chunk arrives with the last one.
    _write_chunks(spark, folder, feed_dir + "/later", [(300, 10**9), (0, 150)])
    run()
    model, reqs = load_model(folder)
    want = run_stream_model(model, reqs)
    outcomes = read_before(spark, root, "outcome", OUTCOME_SCHEMA).collect()
    got = {r.request_id: (r.kind, r.status, r.rental_id, r.payment_id) for r in outcomes}
    assert len(outcomes) == len(got)
    assert got == want


def test_stream_audit_replays_to_final_rentals(spark):
    folder = data_dir("sf0.01")
    state = streams.run_request_stream(spark, folder)
    base = current_rentals(spark.read.schema(SCHEMAS["rental"]).parquet(f"{folder}/rental.parquet"))
    audit = read_before(spark, state.root, "audit", changes.AUDIT_SCHEMA)
    replayed = changes.replay_audit(base, audit, "rental_id", "rental")
    final = tables_after(state)["rental"]
    assert sorted(replayed.collect()) == sorted(final.select(*RENTAL_COLUMNS).collect())
    ids = [r.log_id for r in audit.collect()]
    assert len(ids) == len(set(ids))
    assert audit.filter(F.col("operation") == "INSERT").filter(F.col("old_data").isNotNull()).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_rentals_hold_every_request_and_reports_read_them(spark, scale):
    folder = data_dir(scale)
    after = streams.rentals_after_requests(spark, folder)
    model, reqs = load_model(folder)
    before = {r.rental_id: tuple(r) for r in current_rentals(scan_table(spark, folder, "rental")).collect()}
    want = run_stream_model(model, reqs)
    sent = {r[0]: r for r in reqs}
    rows = dict(before)
    for request_id, (kind, status, rental_id, _) in sorted(want.items()):
        _, ts, _, customer, copy, staff, *_ = sent[request_id]
        ts = ts.replace(tzinfo=None)
        if kind == "rent" and status == "CREATED":
            rows[rental_id] = (rental_id, ts, copy, customer, None, staff, ts)
        elif status == "RETURNED":
            rows[rental_id] = (*rows[rental_id][:4], ts, rows[rental_id][5], ts)
    got = after.select(*RENTAL_COLUMNS).collect()
    assert len(got) == len(rows) > len(before)
    assert {r.rental_id: tuple(r) for r in got} == rows

    published = after.inputFiles()[0].removeprefix("file:").split("/rental.parquet")[0]
    con = duck(folder)
    con.sql(f"CREATE OR REPLACE VIEW rental AS SELECT * FROM read_parquet('{published}/rental.parquet/*.parquet')")
    assert assert_same(catalog.available_inventory(spark, [published, folder]), con, reports.AVAILABLE_INVENTORY_SQL)


def test_answers(spark):
    # Made-up outcomes
    outcomes = spark.createDataFrame(
        [(1, "rent", "LIMIT_EXCEEDED", 3), (2, "return", "RENTAL_NOT_FOUND", None), (3, "pay", "RENTAL_NOT_FOUND", None),
         (4, "Rent", "INVALID_KIND", None), (5, "pay", "FK_VIOLATION", None), (6, "return", "ALREADY_RETURNED", None)],
        "request_id long, kind string, status string, open_rentals long")
    sent = spark.createDataFrame([(k, 1234567, 7654321) for k in (1, 1, 2, 3, 4, 5, 6)], "request_id long, customer_id long, rental_id long")
    assert {tuple(r)[0]: tuple(r)[3:] for r in answers(outcomes, sent).collect()} == {
        1: (500, "ALERTA DE NEGOCIO: El cliente 1234567 ya tiene 3 rentas activas. Límite superado."),
        2: (404, "No se encontró la renta con ID 7654321."), 3: (404, "La renta 7654321 no existe."), 4: (404, None), 5: (500, None),
        6: (200, "Operación exitosa: La película ya había sido devuelta anteriormente.")}


def test_refused_customers_learn_how_many_rentals_they_hold(spark):
    folder = data_dir("sf0.01")
    model, reqs = load_model(folder)
    want = {}
    for request in sorted(reqs, key=lambda r: r[0]):
        held = model.cust_open.get(request[3], 0)
        if run_stream_model(model, [request])[request[0]][1] == "LIMIT_EXCEEDED":
            want[request[0]] = f"ALERTA DE NEGOCIO: El cliente {request[3]} ya tiene {held} rentas activas. Límite superado."
    found = streams.answer_rental_requests(spark, folder).collect()
    assert want and {r.request_id: r.message for r in found if r.status == "LIMIT_EXCEEDED"} == want
    assert len(found) == len(reqs)


@pytest.mark.parametrize("files", [1, 4])
def test_outcomes_do_not_depend_on_the_number_of_files(spark, files):
    folder = data_dir("odd")
    model, reqs = load_model(folder)
    want = run_stream_model(model, reqs)
    got = streams.rental_request_batches(spark, folder, files).collect()
    assert {r.request_id: (r.kind, r.status) for r in got} == {k: v[:2] for k, v in want.items()}
    order = [r[0] for r in duck(folder).sql("SELECT request_id FROM rental_request ORDER BY 1").fetchall()]
    short, longer = divmod(len(order), files)
    ends = [short * (k + 1) + min(k + 1, longer) for k in range(files)]
    first = {request_id: place for place, request_id in reversed(list(enumerate(order)))}
    assert {r.request_id: r.batch_no for r in got} == {i: bisect.bisect_right(ends, place) + 1 for i, place in first.items()}


def test_a_file_is_written_from_its_own_rows_alone(spark, tmp_path):
    # Made-up rows: number 5 comes twice, and there is one row too many for equal files.
    rows = spark.createDataFrame([(k,) for k in (9, 5, 1, 7, 5, 3, 11)], "request_id long")
    feed = f"{tmp_path}/feed"
    deliver_in_order(rows, ["request_id"], 3, feed)
    for number, want in enumerate([[1, 3, 5], [5, 7], [9, 11]]):
        for folder in (f"{feed}_dealt/_file={number}", f"{feed}/part={number:06d}"):
            assert sorted(r.request_id for r in spark.read.parquet(folder).collect()) == want
    deliver_in_order(rows.limit(0), ["request_id"], 2, f"{tmp_path}/none")
    assert spark.read.schema(rows.schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/none").count() == 0


def test_no_key_is_missed_and_few_others_are_possible(spark):
    # Made-up keys, some of them negative or missing.
    rows = spark.range(-20_000, 20_000).withColumn("key", F.when(F.col("id") % 100 != 7, F.col("id")))
    keys = rows.filter("key % 10 = 0").select("key")
    told = possible(rows, "key", keys)
    assert told.columns == ["id", "key", "possible"] and told.count() == rows.count()
    assert told.filter("possible").join(keys, "key").count() == keys.count() == 4000
    assert told.filter("possible").count() < 4100


def test_a_stream_reads_the_rental_log_once_to_start(spark, tmp_path):
    # Made-up rentals, each with an open image and, for odd ones, a later one that is returned.
    t0, t1 = dt.datetime(2022, 8, 1), dt.datetime(2022, 8, 2)
    rows = [(k, t0, k % 7, k, None, 1, t0) for k in range(60)] + [(k, t0, k % 7, k, t1, 1, t1) for k in range(1, 60, 2)]
    seen = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    log = spark.createDataFrame(rows, SCHEMAS["rental"])
    state = RequestState(spark, str(tmp_path), {"rental": log.mapInPandas(count, SCHEMAS["rental"])})
    state.begin(0)
    assert seen.value == len(rows)
    stored = [sorted(r.rental_id for r in images.current(images.stored(0)).collect()) for images in state.images]
    assert stored == [list(range(60)), list(range(0, 60, 2)), list(range(0, 60, 2))]


def test_a_batch_reads_only_the_buckets_it_names(spark, tmp_path):
    # Made-up rentals. All files of the buckets that the keys don't name are spoilt.
    t0 = dt.datetime(2022, 8, 1)
    rentals = spark.createDataFrame([(k, t0, k % 7, k, None, 1, t0) for k in range(200)], SCHEMAS["rental"])
    images = KeyedImages(spark, str(tmp_path), "customer_id", only_open=True, buckets=8, full_every=2)
    images.begin(rentals, 0)
    images.add(rentals.filter("rental_id < 50").withColumn("return_date", F.lit(t0)), 0)
    images.begin(rentals, 1)
    # returned at a time before its last image
    images.add(rentals.filter("rental_id = 60").withColumn("last_update", F.lit(t0 - dt.timedelta(days=2)))
               .withColumn("return_date", F.lit(t0)), 1)
    images.begin(rentals, 2)  # the state is written whole
    keys = spark.createDataFrame([(3,), (60,), (61,), (None,)], "customer_id long")
    named = {r[0] for r in keys.filter("customer_id IS NOT NULL").select(images.bucket()).collect()}
    assert len(named) < 8
    for path in tmp_path.rglob("bucket=*/*.parquet"):
        if int(path.parent.name.removeprefix("bucket=")) not in named:
            path.write_bytes(b"no table")
            path.with_name(f".{path.name}.crc").write_bytes(b"")
    for batch in (1, 2, 3):
        found = {r.rental_id for r in images.find(keys, batch).collect()}
        assert found == ({60, 61} if batch == 1 else {61})


# ----------------------------------------------------------------------------
# Random small batches: made-up copies, renters and requests for the test.

def _admit(spark, rentals, requests, copies, renters, one_task=ONE_TASK):
    t0 = dt.datetime(2022, 8, 1)
    rental_rows = [
        (i + 1, t0 - dt.timedelta(days=5), inv, cust, None, 1, t0 - dt.timedelta(days=5))
        for i, (inv, cust) in enumerate(rentals)
    ]
    rental = spark.createDataFrame(rental_rows, SCHEMAS["rental"])
    req_rows = [
        (100 + i, t0 + dt.timedelta(minutes=m), "rent", cust, inv, 1, None, None)
        for i, (m, cust, inv) in enumerate(requests)
    ]
    req = spark.createDataFrame(req_rows, SCHEMAS["rental_request"])
    inventory = spark.createDataFrame([(c, 1, 1, t0) for c in copies], SCHEMAS["inventory"])
    renter = spark.createDataFrame(
        [(c, 1, "A", "B", None, 1, True, t0.date(), 1, t0) for c in renters], SCHEMAS["renter"]
    )
    staff = spark.createDataFrame(
        [(1, "S", "T", 1, None, 1, True, "st", None, None, t0)], SCHEMAS["staff"]
    )
    rents = with_batch_seq(requests_of_kind(req, "rent"))
    out = admit_rentals(rents, current_rentals(rental), inventory, renter, staff, len(rental_rows), one_task=one_task)
    got = {r.request_id: (r.status, r.rental_id) for r in out.collect()}
    model = Model(
        [(i + 1, inv, cust, None) for i, (inv, cust) in enumerate(rentals)],
        len(rental_rows), 0, set(copies), set(renters), {1},
    )
    order = sorted(
        [(t0 + dt.timedelta(minutes=m), 100 + i, cust, inv) for i, (m, cust, inv) in enumerate(requests)]
    )
    want = {rid: model.rent(ts, cust, inv, 1) for ts, rid, cust, inv in order}
    return got, want


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rentals=st.lists(st.tuples(st.integers(1, 6), st.integers(1, 4)), max_size=6),
    requests=st.lists(
        st.tuples(st.integers(0, 20), st.integers(1, 5), st.integers(1, 7)), min_size=1, max_size=25
    ),
    one_task=st.sampled_from([0, 2, ONE_TASK]),
)
def test_random_batches_match_model(spark, rentals, requests, one_task):
    got, want = _admit(spark, rentals, requests, list(range(1, 7)), [1, 2, 3, 4], one_task)
    assert got == want


def test_cap_scenario(spark):
    # Customer 1 with nothing open rents copies 1, 2, 3, 4: three pass, the fourth is refused.
    got, want = _admit(spark, [], [(0, 1, 1), (1, 1, 2), (2, 1, 3), (3, 1, 4)], [1, 2, 3, 4], [1])
    assert [got[100 + i][0] for i in range(4)] == ["CREATED"] * 3 + ["LIMIT_EXCEEDED"]
    assert got == want


@pytest.mark.parametrize("one_task", [300, ONE_TASK])
def test_long_chain_is_decided_in_few_steps(spark, one_task, caplog):
    # Every request waits for the one before it: customers k and k + 1 both want copy k.
    requests = [(k, 1 + (k + 1) // 2, 1 + k // 2) for k in range(1000)]
    with caplog.at_level("INFO", "rentflow.operators.requests"):
        got, want = _admit(spark, [], requests, list(range(1, 502)), list(range(1, 503)), one_task)
    assert got == want
    assert len(caplog.records) <= 10


def test_hot_copy_scenario(spark):
    # Customers 1..100 request the free copy 1: one is created, 99 find it rented.
    reqs = [(i, c, 1) for i, c in enumerate(range(1, 101))]
    got, want = _admit(spark, [], reqs, [1], list(range(1, 101)))
    statuses = sorted(s for s, _ in got.values())
    assert statuses.count("CREATED") == 1 and statuses.count("ALREADY_RENTED") == 99
    assert got == want


def test_refusal_does_not_use_up_the_other_limit(spark):
    # A (customer 1) has one free slot, B (customer 2) three. A asks for x, A for y, B for y.
    got, _ = _admit(spark, [(9, 1), (8, 1)], [(0, 1, 1), (1, 1, 2), (2, 2, 2)], [1, 2, 8, 9], [1, 2])
    assert [got[100][0], got[101][0], got[102][0]] == ["CREATED", "LIMIT_EXCEEDED", "CREATED"]
    # B asks for x, A for x, A for y.
    got, _ = _admit(spark, [(9, 1), (8, 1)], [(0, 2, 1), (1, 1, 1), (2, 1, 2)], [1, 2, 8, 9], [1, 2])
    assert [got[100][0], got[101][0], got[102][0]] == ["CREATED", "ALREADY_RENTED", "CREATED"]


def test_customer_at_cap_asking_for_loaned_copy(spark):
    got, _ = _admit(spark, [(1, 1), (2, 1), (3, 1)], [(0, 1, 1)], [1, 2, 3], [1])
    assert got[100][0] == "ALREADY_RENTED"


def test_tables_are_not_written(spark):
    folder = data_dir("sf0.001")
    before = sorted(os.listdir(folder))
    request_jobs.apply_rental_requests(spark, folder).count()
    assert sorted(os.listdir(folder)) == before


def test_stream_sees_rentals_created_earlier_in_the_batch(spark, tmp_path):
    # Made-up tables and requests: rentals created in the batch are returned,
    # paid for and re-rented later in the same batch.
    t0 = dt.datetime(2022, 8, 1)
    rental = spark.createDataFrame(
        [(10, t0 - dt.timedelta(days=2), 3, 1, None, 1, t0 - dt.timedelta(days=2))], SCHEMAS["rental"]
    )
    payment = spark.createDataFrame([], SCHEMAS["payment"])
    inventory = spark.createDataFrame([(c, 1, 1, t0) for c in (1, 2, 3)], SCHEMAS["inventory"])
    renter = spark.createDataFrame(
        [(c, 1, "A", "B", None, 1, True, t0.date(), 1, t0) for c in (1, 2)], SCHEMAS["renter"]
    )
    staff = spark.createDataFrame([(1, "S", "T", 1, None, 1, True, "st", None, None, t0)], SCHEMAS["staff"])

    def m(k):
        return t0 + dt.timedelta(minutes=k)

    reqs = [
        (1, m(1), "rent", 1, 1, 1, None, None),
        (2, m(2), "rent", 2, 1, 1, None, None),
        (3, m(3), "return", None, None, None, 11, None),
        (4, m(4), "rent", 2, 1, 1, None, None),
        (5, m(5), "pay", 1, None, 1, 11, 4.99),
        (6, m(6), "pay", 1, None, 1, 12, 1.0),
        (7, m(7), "return", None, None, None, 11, None),
        (8, m(8), "return", None, None, None, 12, None),
        (9, m(9), "rent", 1, 1, 1, None, None),
        (10, m(10), "rent", 1, 2, 1, None, None),
    ]
    feed = str(tmp_path / "feed")
    spark.createDataFrame(reqs, SCHEMAS["rental_request"]).coalesce(1).write.parquet(feed)
    root = str(tmp_path / "state")
    base = {"rental": rental, "payment": payment, "inventory": inventory, "renter": renter,
            "staff": staff}
    state = RequestState(spark, root, base)
    stream = spark.readStream.schema(SCHEMAS["rental_request"]).parquet(feed)
    start_request_stream(stream, state, f"{root}/_checkpoint").awaitTermination()
    got = {r.request_id: (r.kind, r.status, r.rental_id, r.payment_id)
           for r in read_before(spark, root, "outcome", OUTCOME_SCHEMA).collect()}
    model = Model([(10, 3, 1, None)], 10, 0, {1, 2, 3}, {1, 2}, {1})
    assert got == run_stream_model(model, reqs)
    assert got[3][1] == "RETURNED" and got[4][1] == "CREATED" and got[6][1] == "WRONG_CUSTOMER"


def test_unchanged_rentals_are_told_apart_before_any_shuffle(spark, tmp_path):
    # Made-up rentals; of 300, a batch changes three and adds one.
    t0, t1 = dt.datetime(2022, 8, 1), dt.datetime(2022, 8, 2)
    rows = {k: (k, t0, k % 7, k, None, 1, t0) for k in range(300)}
    changed = {k: (k, t0, k % 7, k, t1, 1, t1) for k in (3, 150, 299, 300)}
    images = KeyedImages(spark, str(tmp_path), "rental_id", buckets=8)
    images.load(spark.createDataFrame(list(rows.values()), SCHEMAS["rental"]), 0)
    assert images.latest(0).count() == 300
    images.add(spark.createDataFrame(list(changed.values()), SCHEMAS["rental"]), 0)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the keys were too many to be sent whole
    try:
        keys = spark.createDataFrame([(3,), (3,), (7,), (None,), (999,)], "rental_id long")
        for found, expected in ((images.find(keys, 1), {3: changed[3], 7: rows[7]}), (images.latest(1), rows | changed)):
            assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
            got = [(r.rental_id, r.return_date is None) for r in found.collect()]
            assert sorted(got) == sorted((k, row[4] is None) for k, row in expected.items())
    finally:
        spark.conf.set(threshold, before)
