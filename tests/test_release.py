"""Releasing all versions' edits, against posting one version and one parcel after another."""

from collections import defaultdict

import pytest

from pinledger import jobs
from pinledger.operators.versions import net_version_deltas
from pinledger.plans.publish import apply_posts
from pinledger.plans.release import release_registry
from pinledger.schemas import PARCEL_COLUMNS
from pinledger.session import new_run_dir
from pinledger.sources.tables import Registry
from tests import sequential
from tests.helpers import norm, rows_of
from tests.registry_builder import HAND_PARCELS, T0, VERSIONS, write_registry


def _row(image):
    return None if image is None else tuple(norm(image[c]) for c in PARCEL_COLUMNS)


def _posted_in_order(reg):
    """Each changed parcel's final row in the root, and the edits that stay pending."""
    model = sequential.Registry(reg.parcels.collect(), reg.versions.collect(), reg.parcel_adds.collect(),
                                reg.parcel_deletes.collect(), [])
    pending = {v: {o: _row(i) for o, i in edits.items()} for v, edits in model.changes.items()}
    before = {o: _row(r) for o, r in model.base.items()}
    root = dict(before)

    def seen(version, objectid):
        for name in model.chain(version):
            if objectid in pending.get(name, {}):
                return pending[name][objectid]
        return root.get(objectid)

    below = [v for v in model.parent if model.parent[v] is not None]
    for version in sorted(below, key=lambda v: (-len(model.chain(v)), v)):
        parent = model.parent[version]
        for objectid, mine in list(pending.get(version, {}).items()):
            old, theirs = before.get(objectid), seen(parent, objectid)
            if mine not in (old, theirs):
                if theirs != old:
                    continue
                (root if model.parent[parent] is None else pending.setdefault(parent, {}))[objectid] = mine
            del pending[version][objectid]
    pending = {(v, o): row for v in below for o, row in pending.get(v, {}).items()}
    return before, {o: row for o, row in root.items() if row != before.get(o)}, pending


def _edits(*edits):
    """(version, objectid, pin) as added and deleted rows; a PIN of ``...`` deletes the parcel."""
    adds, deletes = [], []
    for state, (version, objectid, pin) in enumerate(edits):
        row = next((p for p in HAND_PARCELS if p[0] == objectid), HAND_PARCELS[0])
        deletes.append((version, objectid, state, T0))
        if pin is not ...:
            adds.append((version, objectid, pin, *row[2:], state, T0))
    return {"adds": adds, "deletes": deletes}


@pytest.mark.parametrize("source", ["small", "odd", "made", "no edits"])
def test_release_equals_posting_one_after_another(spark, small_dir, odd_dir, source):
    tables = {"small": small_dir, "odd": odd_dir}.get(source)
    if tables is None:
        versions = VERSIONS + [("helper", "editor_a", "x", T0, None), ("aide", "helper", "x", T0, None)]
        edits = [("helper", 8, 600), ("aide", 8, 601),                        # a conflict below an edit that goes up
                 ("editor_a", 9, 700), ("editor_b", 9, 701), ("QAQC", 9, 100),  # the parent's edit changes nothing
                 ("editor_a", 10, 800), ("editor_b", 10, 800),                 # siblings agree
                 ("editor_b", 1, ...), ("editor_a", 1, 1), ("QAQC", 1, 2),     # all differ
                 ("aide", 50, 5), ("editor_b", 50, 6), ("helper", 11, ...),    # a new parcel, made twice; a removed one
                 ("aide", 10, 105), ("DEFAULT", 2, 9), ("nobody", 2, 9)]
        tables = write_registry(spark, versions=versions, **_edits(*(edits if source == "made" else [])))
    reg = Registry(spark, tables)
    before, changed, pending = _posted_in_order(reg)
    net = net_version_deltas(reg.parcel_adds, reg.parcel_deletes)
    run = new_run_dir(spark, "release")
    got = {r[0]: r[1:] for r in rows_of(release_registry(spark, reg.parcels, reg.versions, net, run))}
    assert got.keys() == changed.keys()
    for objectid, (change, old_pin, *values) in got.items():
        old, new = before.get(objectid), changed[objectid]
        assert change == ("added" if old is None else "removed" if new is None else "changed")
        assert old_pin == (old and old[1]) and tuple(values) == (new or (None,) * 11)[1:]
    conflicts = {(r.named_version, r.objectid) for r in spark.read.parquet(f"{run}/conflicts").collect()}
    assert conflicts == pending.keys()
    after, left = apply_posts(reg.parcels, reg.versions, net, run)
    root = {o: row for o, row in (before | changed).items() if row is not None}
    assert {r[0]: r for r in rows_of(after)} == root
    listed = {v.named_version for v in reg.versions.collect()} - {"DEFAULT"}
    assert {(r.named_version, r.objectid): _row(r) if r.change == "upsert" else None
            for r in left.collect() if r.named_version in listed} == pending


@pytest.mark.parametrize("source", ["small", "odd", "made"])
def test_clashes_are_the_duplicates_that_a_release_brings(spark, small_dir, odd_dir, source):
    tables = {"small": small_dir, "odd": odd_dir}.get(source) or write_registry(spark, **_edits(
        ("editor_a", 1, 105), ("editor_b", 2, 105), ("QAQC", 1, 7), ("editor_a", 5, 8), ("editor_b", 6, 8), ("editor_a", 9, None),
        ("editor_b", 8, 100), ("QAQC", 11, 8)))
    reg = Registry(spark, tables)
    before, changed, _ = _posted_in_order(reg)
    hold = lambda row: row[1] if row and row[4] in (1, 3) else None
    holders = defaultdict(set)
    for objectid, row in (before | changed).items():
        holders[hold(row)].add(objectid)
    net = [r for r in net_version_deltas(reg.parcel_adds, reg.parcel_deletes).collect() if r.status in (1, 3)]
    listed = {v.named_version for v in reg.versions.collect()} - {"DEFAULT"}
    want = {}
    for pin, some in holders.items():
        new = {o for o in some if hold(before.get(o)) != pin}
        if pin is not None and len(some) > 1 and new:
            want |= {o: (pin, o in new, sorted({r.named_version for r in net if (r.objectid, r.pin) == (o, pin)} & listed)) for o in some}
    got = jobs.release_pin_clashes(spark, tables).collect()
    assert {r.objectid: (r.pin, r.is_new, r.named_versions) for r in got} == want and len(got) == len(want)
    assert want or source != "made"


def test_release_job_returns_what_it_stored(spark, small_dir):
    assert jobs.registry_release(spark, small_dir).columns == ["objectid", "change", "old_pin", *PARCEL_COLUMNS[1:]]
