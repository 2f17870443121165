"""Streaming jobs against one-at-a-time and batch answers, across micro-batches and a restart."""

import uuid

from pyspark.sql import functions as F

from pinledger import schemas
from pinledger.operators.numbering import seed_from_parcels
from pinledger.operators.requests import load_requests
from pinledger.operators.versions import net_version_deltas
from pinledger.plans.dashboard import quality_dashboard
from pinledger.session import shared_dir
from pinledger.sources.tables import Registry
from pinledger.streaming.assign import served_outcomes, start_assignment_stream
from pinledger.streaming.intake import read_intake, start_request_intake
from pinledger.streaming.quality import QualityStore, start_quality_stream
from tests import sequential
from tests.helpers import rows_of, same_rows
from tests.registry_builder import T0, VERSIONS, request, write_registry


def run_dir(spark):
    return f"{shared_dir(spark)}/stream-test-{uuid.uuid4().hex[:10]}"


def land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def by_arrival(spark, requests, n_files):
    """Split requests into ``n_files`` frames by arrival order (small test data only)."""
    rows = sorted(requests.collect(), key=lambda r: (r["received_at"], r["request_id"]))
    size = max(1, -(-len(rows) // n_files))
    return [spark.createDataFrame(rows[i:i + size], schemas.REQUESTS) for i in range(0, len(rows), size)]


def expected_stream(reg: Registry, floor=0):
    model = sequential.Registry(reg.parcels.collect(), reg.versions.collect(), reg.parcel_adds.collect(),
                                reg.parcel_deletes.collect(), reg.pin_log.collect())
    seed = seed_from_parcels(reg.parcels, floor)
    return sequential.serve(model, reg.requests.collect(), seed)


def run_stream(spark, reg, chunks, floor, restart_after):
    run = run_dir(spark)
    for i, chunk in enumerate(chunks):
        land(chunk, f"{run}/landing", f"part-{i:03d}")
        if i + 1 in restart_after or i + 1 == len(chunks):
            q = start_assignment_stream(spark, reg, f"{run}/landing/*", f"{run}/ledger", f"{run}/ckpt",
                                        max_files_per_trigger=1, floor=floor)
            q.awaitTermination()
    got = served_outcomes(spark, f"{run}/ledger").collect()
    return {r["request_id"]: (r["named_version"], r["outcome"], r["n_parcels"], r["first_pin"], r["last_pin"])
            for r in got}


def test_stream_equals_one_at_a_time_on_hand_cases(spark):
    versions = VERSIONS + [("editor_c", "editor_a", "editor.c", T0, None)]
    logged = [(113, "editor_b", "X", "Y", "park", 99, T0)]
    reqs = [
        request(1, "1 ELM AVE", "M1", user="editor.a"),
        request(2, "1 ELM AVE", "M1", user="editor.c"),    # inherits editor_a's new PINs: nothing left
        request(3, "", "M2", user="editor.b"),             # gets 113, already logged: rejected
        request(4, "", "M2", user="editor.b"),             # served again with fresh numbers
        request(5, "1 ELM AVE", "M1", user="editor.a"),    # repeat of an assigned request
        request(6, "1 ELM AVE", "M1", user="no.one"),
    ]
    folder = write_registry(spark, requests=reqs, versions=versions, pin_log=logged)
    reg = Registry(spark, folder)
    want = expected_stream(reg)
    assert want[2][1] == "no_match" and want[3][1] == "audit_conflict" and want[4][1] == "assigned"
    all_in_one = run_stream(spark, reg, [reg.requests], floor=0, restart_after=())
    assert all_in_one == want
    redelivered = reg.requests.where(F.col("request_id") == 1)
    split = run_stream(spark, reg, by_arrival(spark, reg.requests, 3) + [redelivered], floor=0, restart_after=(2,))
    assert split == want


def test_stream_equals_one_at_a_time_on_sample(spark, small_dir):
    reg = Registry(spark, small_dir)
    want = expected_stream(reg, floor=1_999_000_000)
    got = run_stream(spark, reg, by_arrival(spark, reg.requests, 3), floor=1_999_000_000, restart_after=(2,))
    assert got == want


def test_intake_stream_equals_batch_intake(spark, odd_dir):
    reg = Registry(spark, odd_dir)
    run = run_dir(spark)
    chunks = by_arrival(spark, reg.requests, 3)
    for i, chunk in enumerate(chunks):
        land(chunk, f"{run}/landing", f"part-{i:03d}")
        if i in (1, 2):
            start_request_intake(spark, f"{run}/landing/*", reg.versions, f"{run}/intake", f"{run}/ckpt",
                                 max_files_per_trigger=1).awaitTermination()
    # A rerun over the same files adds nothing.
    start_request_intake(spark, f"{run}/landing/*", reg.versions, f"{run}/intake", f"{run}/ckpt").awaitTermination()
    got = read_intake(spark, f"{run}/intake")
    want = load_requests(reg.requests, reg.versions)
    assert same_rows(rows_of(got.select(*want.columns)), rows_of(want))


def test_quality_stream_equals_batch_dashboard_in_any_arrival_order(spark, odd_dir):
    reg = Registry(spark, odd_dir)
    run = run_dir(spark)
    # Newest states first, so older rows arrive late and must change nothing.
    adds = reg.parcel_adds.withColumn("_f", F.when(F.col("state_id") % 2 == 0, 0).otherwise(1))
    dels = reg.parcel_deletes.withColumn("_f", F.when(F.col("state_id") % 3 == 0, 0).otherwise(1))
    for f in (0, 1):
        land(adds.where(F.col("_f") == f).drop("_f"), f"{run}/adds", f"part-{f}")
        land(dels.where(F.col("_f") == f).drop("_f"), f"{run}/dels", f"part-{f}")
        start_quality_stream(spark, reg.parcels, reg.versions, f"{run}/adds/*", f"{run}/dels/*", f"{run}/store",
                             f"{run}/ckpt", max_files_per_trigger=1).awaitTermination()
    got = QualityStore(spark, f"{run}/store").reports()
    want = quality_dashboard(spark, reg.parcels, reg.versions, net_version_deltas(reg.parcel_adds, reg.parcel_deletes))
    assert same_rows(rows_of(got.select(*want.columns)), rows_of(want))
