"""Replaying an archive of requests in quarterly runs, against a plain loop over runs and requests."""

import datetime
from collections import defaultdict

import pytest

from pinledger import jobs
from pinledger.plans.assign import RegistryState, changed_images, plan_batch
from pinledger.plans.commit import Ledger
from pinledger.session import new_run_dir
from pinledger.sources.tables import Registry
from tests import sequential
from tests.registry_builder import HAND_PARCELS, T0, VERSIONS, parcel, request, write_registry

DAY = 24 * 60


def _runs_one_after_another(reg, seed):
    model = sequential.Registry(reg.parcels.collect(), reg.versions.collect(), reg.parcel_adds.collect(),
                                reg.parcel_deletes.collect(), reg.pin_log.collect())
    quarters = defaultdict(dict)
    for r in reg.requests.collect():
        at = r.received_at
        quarters[datetime.date(at.year, (at.month - 1) // 3 * 3 + 1, 1)][r.request_id] = r
    out, waiting = {}, {}
    for quarter in sorted(quarters):
        views, taken, todo = {}, {}, waiting | quarters[quarter]
        waiting, edits = {}, []
        for r in sorted(todo.values(), key=lambda r: (r.requested_at, r.request_id)):
            version = r.username.replace(".", "_")
            key = (version, r.addr_std or "", r.mapreg or "")
            if version not in model.parent:
                verdict = ("unknown_version", 0, None, None)
            elif key in taken:
                verdict = ("deferred" if taken[key] in ("collision", "audit_conflict") else "no_match", 0, None, None)
            else:
                view = views.setdefault(version, model.view(version))
                found = sorted(o for o, p in view.items() if p["status"] in (1, 3) and p["pin"] is None
                               and (p["addr_std"] or "", p["mapreg"] or "") == key[1:])
                numbers = range(seed + 1, seed + 1 + len(found))
                seed += len(found)
                held = {p["pin"] for p in view.values() if p["status"] in (1, 3)}
                taken[key] = ("no_match" if not found else "collision" if held & set(numbers)
                              else "audit_conflict" if model.log & set(numbers) else "assigned")
                verdict = (taken[key], len(found), *((numbers[0], numbers[-1]) if found else (None, None)))
                if taken[key] == "assigned":
                    edits += [(version, o, dict(view[o], pin=n)) for o, n in zip(found, numbers)]
            out[r.request_id] = (quarter, version, *verdict)
            if verdict[0] == "deferred":
                waiting[r.request_id] = r
        for version, objectid, image in edits:
            model.changes.setdefault(version, {})[objectid] = image
            model.log.add(image["pin"])
    return out


@pytest.fixture(scope="module")
def archive(spark):
    parcels = [*HAND_PARCELS, *(parcel(20 + i, None, f"{i} NEW RD", "M9", 1) for i in range(4)), parcel(30, 113, "HELD", "M8", 1)]
    late = 100 * DAY
    requests = [request(1, "1 ELM AVE", "M1"), request(2, "1 ELM AVE", "M1"), request(3, "", "M2", user="editor.b"),
                request(4, "0 NEW RD", "M9", user="no.body"), request(5, "1 NEW RD", "M9", received_minutes=late),
                request(6, "1 ELM AVE", "M1", minutes=late), request(6, "1 ELM AVE", "M1", minutes=late),
                request(7, "2 NEW RD", "M9", minutes=late), request(8, None, None, minutes=late),
                request(9, "1 ELM AVE", "M1", minutes=3 * late), request(10, "3 NEW RD", "M9", user="editor.b", minutes=3 * late)]
    logged = [(118, "editor_b", "X", "Y", "park", 99, T0)]
    return write_registry(spark, parcels=parcels, requests=requests, versions=VERSIONS, pin_log=logged)


def _outcomes(rows):
    return {r.request_id: tuple(r)[1:] for r in rows}


def test_runs_equal_a_plain_loop_and_survive_a_stop(spark, archive, monkeypatch):
    want = _runs_one_after_another(Registry(spark, archive), 113)
    assert {"assigned", "collision", "audit_conflict", "no_match", "unknown_version"} >= {v[2] for v in want.values()}
    assert len({v[0] for v in want.values()}) == 3
    ledger = new_run_dir(spark, "archive")
    write, stopped = Ledger.write, []

    def stop_once(self, name, df, commit_no, batch_id):
        if name == "pin_log" and commit_no == 2 and not stopped:
            stopped.append(name)
            raise RuntimeError("stopped by the test")
        write(self, name, df, commit_no, batch_id)

    monkeypatch.setattr(Ledger, "write", stop_once)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        jobs.replay_request_archive(spark, archive, ledger, floor=0)
    first = Ledger(spark, ledger).allocations().where("commit_no = 1").collect()
    assert _outcomes(jobs.replay_request_archive(spark, archive, ledger, floor=0).collect()) == want
    allocations = Ledger(spark, ledger).allocations().orderBy("commit_no").collect()
    assert allocations[:1] == first and len(allocations) == 3
    assert all(b.seed == a.seed + a.n_numbers for a, b in zip(allocations, allocations[1:]))
    monkeypatch.setattr("pinledger.plans.archive.store_batch", None)  # finished runs are not repeated
    assert _outcomes(jobs.replay_request_archive(spark, archive, ledger, floor=0).collect()) == want


def test_a_run_carries_whole_images_only_of_parcels_that_can_take_a_pin(spark):
    def described(*values):
        return (*parcel(*values)[:8], f"text of {values[0]}", *parcel(*values)[9:])

    parcels = [described(1, None, "A", "M", 1), described(2, 50, "B", "M", 1)]
    adds = [("editor_a", *described(3, None, "A", "M", 1), 1, T0), ("editor_a", *described(4, 60, "C", "M", 1), 2, T0)]
    reg = Registry(spark, write_registry(spark, parcels=parcels, requests=[request(1, "A", "M")], adds=adds))
    state = RegistryState(reg.parcels, reg.versions, reg.parcel_adds, reg.parcel_deletes, reg.pin_log)
    plan = plan_batch(state, reg.requests, seed=100)
    assert {(r.objectid, r.pin, r.legal_desc) for r in state.effective().collect()} == {(3, None, "text of 3"), (4, 60, None)}
    assert {(r.objectid, r.pin, r.legal_desc) for r in changed_images(plan, state).collect()} \
        == {(1, 101, "text of 1"), (3, 102, "text of 3")}
