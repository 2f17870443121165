"""Hand-sized assignment cases: each checks one matching, numbering or rejection rule."""

import pytest
from pyspark.sql import functions as F

from pinledger import jobs, schemas
from pinledger.operators.numbering import CeilingExceeded, seed_from_parcels
from pinledger.plans.assign import plan_batch
from pinledger.operators.versions import cross_version_conflicts, net_version_deltas
from pinledger.plans.commit import ALLOCATIONS, Ledger, run_batch, stored_outcomes
from pinledger.session import new_run_dir
from pinledger.sources.tables import Registry
from tests.helpers import rows_of
from tests.registry_builder import T0, request, write_registry

ELM = ("1 ELM AVE", "M1")


def serve(spark, requests, floor=0, seed_batches=(), pin_log=(), dry_run=False):
    folder = write_registry(spark, requests=requests, pin_log=pin_log)
    reg = Registry(spark, folder)
    ledger = Ledger(spark, new_run_dir(spark, "ledger"))
    for commit_no, (batch_id, seed) in enumerate(seed_batches, 1):
        # A stored range ending at ``seed`` makes the next batch continue above it.
        stored = spark.createDataFrame(
            [(seed - 1, seed, seed, 1, 1, True)], ALLOCATIONS)
        ledger.write("allocations", stored, commit_no, batch_id)
    batch = run_batch(spark, reg, ledger, reg.requests, 10, floor=floor, dry_run=dry_run)
    return reg, ledger, batch


def outcomes(batch):
    return {r["request_id"]: (r["outcome"], r["n_parcels"], r["first_pin"], r["last_pin"])
            for r in batch.plan.outcomes().collect()}


def new_pins(ledger):
    adds = ledger.read("parcel_adds", schemas.PARCEL_ADDS)
    return {(r["named_version"], r["objectid"]): r["pin"] for r in adds.collect()}


def test_seed_is_largest_pin_of_any_status(spark):
    folder = write_registry(spark)
    assert seed_from_parcels(Registry(spark, folder).parcels, floor=0) == 110


def test_assign_numbers_active_pinless_parcels_and_logs_them(spark):
    _, ledger, batch = serve(spark, [request(1, *ELM, ptype=" Park ")])
    assert outcomes(batch) == {1: ("assigned", 2, 111, 112)}
    assert new_pins(ledger) == {("editor_a", 1): 111, ("editor_a", 2): 112}
    log = ledger.read("pin_log", schemas.PIN_LOG).collect()
    assert sorted((r["pin_assigned"], r["parcel_objectid"], r["parcel_type"]) for r in log) == [
        (111, 1, "park"), (112, 2, "park")]
    assert len({r["request_date"] for r in log}) == 1


def test_repeat_finds_nothing_and_uses_no_number(spark):
    reg, ledger, batch = serve(spark, [request(1, *ELM), request(2, *ELM)])
    assert outcomes(batch)[2] == ("no_match", 0, None, None)
    later = run_batch(spark, reg, ledger, spark.createDataFrame([], reg.requests.schema), 11, floor=0)
    assert later.plan.seed == 112


@pytest.mark.parametrize("key", [("1 elm ave", "M1"), (" ", "M2"), ("", "M1")])
def test_matching_is_exact(spark, key):
    _, _, batch = serve(spark, [request(1, *key)])
    assert outcomes(batch)[1][0] == "no_match"


def test_blank_field_also_finds_null_and_log_keeps_parcel_values(spark):
    _, ledger, batch = serve(spark, [request(1, "", "M2")])
    assert outcomes(batch) == {1: ("assigned", 2, 111, 112)}
    log = {r["parcel_objectid"]: r["addr_std"] for r in ledger.read("pin_log", schemas.PIN_LOG).collect()}
    assert log == {6: None, 7: ""}


def test_collision_rejects_whole_request(spark):
    _, ledger, batch = serve(spark, [request(1, *ELM)], seed_batches=[(0, 103)])
    assert outcomes(batch) == {1: ("collision", 2, 104, 105)}
    assert [(r["pin"], r["n_holders"]) for r in batch.plan.collisions.collect()] == [(105, 2)]
    assert new_pins(ledger) == {}
    assert ledger.allocations().agg(F.max("last_pin")).first()[0] == 105


def test_inactive_holder_does_not_collide(spark):
    _, _, batch = serve(spark, [request(1, *ELM)], seed_batches=[(0, 109)])
    assert outcomes(batch) == {1: ("assigned", 2, 110, 111)}


def test_already_logged_pin_is_an_audit_conflict(spark):
    logged = [(111, "editor_b", "X", "Y", "park", 99, T0)]
    _, ledger, batch = serve(spark, [request(1, *ELM)], pin_log=logged)
    assert outcomes(batch)[1][0] == "audit_conflict"
    assert new_pins(ledger) == {}


def test_repeat_of_rejected_request_is_deferred(spark):
    logged = [(111, "editor_b", "X", "Y", "park", 99, T0)]
    _, _, batch = serve(spark, [request(1, *ELM), request(2, *ELM)], pin_log=logged)
    assert outcomes(batch)[2] == ("deferred", 0, None, None)


def test_ceiling_fails_and_writes_nothing(spark):
    folder = write_registry(spark, requests=[request(1, *ELM)])
    reg = Registry(spark, folder)
    ledger = Ledger(spark, new_run_dir(spark, "ledger"))
    with pytest.raises(CeilingExceeded):
        plan_batch(ledger.registry_state(reg, 0), reg.requests, seed=2_147_483_646)
    assert ledger.allocations().count() == 0


def test_dry_run_keeps_nothing_but_uses_numbers(spark):
    reg, ledger, batch = serve(spark, [request(1, *ELM)], dry_run=True)
    assert outcomes(batch) == {1: ("assigned", 2, 111, 112)}
    assert new_pins(ledger) == {}
    assert stored_outcomes(ledger).count() == 0
    later = run_batch(spark, reg, ledger, reg.requests, 11, floor=0)
    assert outcomes(later) == {1: ("assigned", 2, 113, 114)}


def test_two_editors_number_the_same_parcels_in_their_versions(spark):
    _, ledger, batch = serve(spark, [request(1, *ELM, user="editor.a"), request(2, *ELM, user="editor.b")])
    assert outcomes(batch) == {1: ("assigned", 2, 111, 112), 2: ("assigned", 2, 113, 114)}
    adds = ledger.read("parcel_adds", schemas.PARCEL_ADDS).drop("batch_id")
    dels = ledger.read("parcel_deletes", schemas.PARCEL_DELETES).drop("batch_id")
    conflicts = cross_version_conflicts(net_version_deltas(adds, dels)).collect()
    assert sorted((r["kind"], r["conflict_key"], r["n_versions"]) for r in conflicts) == [
        ("parcel_to_many_pins", 1, 2), ("parcel_to_many_pins", 2, 2)]


def test_unknown_version(spark):
    _, _, batch = serve(spark, [request(1, *ELM, user="Editor.A")])
    assert outcomes(batch)[1][0] == "unknown_version"


def test_replay_rewrites_same_outputs_and_takes_no_new_numbers(spark):
    reg, ledger, first = serve(spark, [request(1, *ELM), request(2, "", "M2")])
    again = run_batch(spark, reg, ledger, reg.requests, 10, floor=0)
    assert again.replayed and outcomes(again) == outcomes(first)
    assert ledger.allocations().count() == 1
    assert ledger.read("pin_log", schemas.PIN_LOG).count() == 4


def test_log_key_guard_refuses_a_pin_logged_meanwhile(spark):
    from pinledger.plans.commit import LogKeyViolation, prepare_batch, store_batch
    folder = write_registry(spark, requests=[request(1, *ELM)])
    reg = Registry(spark, folder)
    ledger = Ledger(spark, new_run_dir(spark, "ledger"))
    batch = prepare_batch(reg, ledger, reg.requests, 0, floor=0)
    assert outcomes(batch)[1][0] == "assigned"
    # Another writer logs 111 after the batch was decided (a made-up row for the test).
    batch.state.pin_log = batch.state.pin_log.unionByName(
        spark.createDataFrame([(111, "editor_b", "X", "Y", "park", 99, T0)], schemas.PIN_LOG))
    with pytest.raises(LogKeyViolation):
        store_batch(spark, ledger, batch)
    assert ledger.allocations().count() == 0


def test_batch_stopped_after_its_number_range_replays_to_the_same_result(spark):
    from pinledger.plans.commit import prepare_batch
    reqs = [request(1, *ELM), request(2, "", "M2"), request(3, *ELM)]
    folder = write_registry(spark, requests=reqs)
    reg = Registry(spark, folder)
    clean = Ledger(spark, new_run_dir(spark, "ledger"))
    run_batch(spark, reg, clean, reg.requests, 5, floor=0)

    stopped = Ledger(spark, new_run_dir(spark, "ledger"))
    batch = prepare_batch(reg, stopped, reg.requests, 5, floor=0)
    # The stop: only the number range and the outcomes were written.
    plan = batch.plan
    stopped.write("allocations", spark.createDataFrame(
        [(plan.seed, plan.seed + 1, plan.last_pin, plan.n_numbers, batch.state_id, False)], ALLOCATIONS), 1, 5)
    stopped.write("outcomes", plan.outcomes(), 1, 5)
    replay = run_batch(spark, reg, stopped, reg.requests, 5, floor=0)
    assert replay.replayed

    def stored(ledger):
        return (sorted(rows_of(ledger.read("pin_log", schemas.PIN_LOG).drop("batch_id"))),
                sorted(rows_of(ledger.read("parcel_adds", schemas.PARCEL_ADDS).drop("batch_id"))),
                sorted(rows_of(stored_outcomes(ledger))),
                sorted(rows_of(ledger.allocations())))
    assert stored(stopped) == stored(clean)


def test_a_late_batch_with_a_smaller_id_takes_fresh_numbers(spark):
    reg, ledger, _ = serve(spark, [request(1, *ELM)])
    late = run_batch(spark, reg, ledger, spark.createDataFrame([request(2, "", "M2")], schemas.REQUESTS), 3, floor=0)
    assert outcomes(late) == {2: ("assigned", 2, 113, 114)}
    pins = [r["pin_assigned"] for r in ledger.read("pin_log", schemas.PIN_LOG).collect()]
    assert sorted(pins) == [111, 112, 113, 114]


def test_a_real_run_after_a_dry_run_of_the_same_batch_takes_fresh_numbers(spark):
    reg, ledger, _ = serve(spark, [request(1, *ELM)], dry_run=True)
    real = run_batch(spark, reg, ledger, reg.requests, 10, floor=0)
    assert not real.replayed and outcomes(real) == {1: ("assigned", 2, 113, 114)}
    again = run_batch(spark, reg, ledger, reg.requests, 10, floor=0)
    assert again.replayed and outcomes(again) == outcomes(real)


def test_jobs_that_share_a_ledger_continue_its_numbering(spark):
    folder, ledger = write_registry(spark, requests=[request(1, *ELM)]), new_run_dir(spark, "ledger")
    first = jobs.commit_assignment_batch(spark, folder, 1, ledger).collect()
    assert {r["output"]: r["n_rows"] for r in first} == {"outcomes": 1, "parcel_adds": 2, "parcel_deletes": 2, "pin_log": 2}
    top = first[0]["last_pin"]
    dry = jobs.assign_pins_dry_run(spark, write_registry(spark, requests=[request(2, "", "M2")]), 2, ledger).first()
    assert (dry["first_pin"], dry["last_pin"]) == (top + 1, top + 2)
    real = jobs.assign_pins(spark, write_registry(spark, requests=[request(2, "", "M2")]), 2, ledger).first()
    assert (real["first_pin"], real["last_pin"]) == (top + 3, top + 4)
