"""Version views, change records, reconcile and post."""

import pytest
from pyspark.sql import functions as F

from pinledger.operators import versions as ver
from pinledger.plans.dashboard import quality_dashboard
from pinledger.plans.publish import PostRefused, apply_posts, post_version, weekly_reconcile_and_post
from pinledger.schemas import PARCEL_COLUMNS
from pinledger.session import new_run_dir
from pinledger.sources.tables import Registry
from tests.helpers import rows_of, same_rows
from tests.registry_builder import HAND_PARCELS, T0, VERSIONS, write_registry


def test_changes_replayed_on_parent_reproduce_each_view(spark, odd_dir):
    reg = Registry(spark, odd_dir)
    net = ver.net_version_deltas(reg.parcel_adds, reg.parcel_deletes)
    changes = ver.version_changes(spark, reg.parcels, reg.versions, net)
    some = [r["named_version"] for r in ver.busiest_versions(reg.parcel_adds).limit(3).collect()]
    for v in some + ["QAQC"]:
        parent = reg.versions.where(F.col("named_version") == v).first()["parent_version"]
        parent_view = ver.version_view(spark, reg.parcels, reg.versions, net, parent)
        mine = changes.where(F.col("named_version") == v)
        deleted = mine.where(F.col("change") == "delete").select("objectid")
        rebuilt = (parent_view.join(deleted, "objectid", "left_anti")
                   .unionByName(mine.where(F.col("change") == "add").select(*PARCEL_COLUMNS)))
        view = ver.version_view(spark, reg.parcels, reg.versions, net, v)
        assert same_rows(rows_of(rebuilt), rows_of(view))


def edit(version, objectid, state, pin, addr="1 ELM AVE"):
    row = next(p for p in HAND_PARCELS if p[0] == objectid)
    image = (version, objectid, pin, addr) + row[3:] + (state, T0)
    return image, (version, objectid, state, T0)


def registry_with_edits(spark, edits):
    adds = [e[0] for e in edits]
    deletes = [e[1] for e in edits]
    return Registry(spark, write_registry(spark, adds=adds, deletes=deletes))


def test_post_refuses_while_conflicts_remain(spark):
    # editor_a and QAQC change parcel 8 differently: a conflict.
    reg = registry_with_edits(spark, [edit("QAQC", 8, 1, 500), edit("editor_a", 8, 2, 600)])
    net = ver.net_version_deltas(reg.parcel_adds, reg.parcel_deletes)
    with pytest.raises(PostRefused):
        post_version(spark, reg.parcels, reg.versions, net, "editor_a", new_run_dir(spark, "post"))


def test_post_moves_changes_to_parent(spark):
    reg = registry_with_edits(spark, [edit("editor_a", 8, 1, 600), edit("editor_b", 9, 2, 700)])
    net = ver.net_version_deltas(reg.parcel_adds, reg.parcel_deletes)
    run = new_run_dir(spark, "post")
    posted = post_version(spark, reg.parcels, reg.versions, net, "editor_a", run)
    pins = {r["objectid"]: r["pin"] for r in posted.collect()}
    assert pins[8] == 600 and pins[9] == 100
    changes = ver.version_changes(spark, *after(reg, net, run)).where("change = 'add'").collect()
    assert sorted((r["named_version"], r["objectid"], r["pin"]) for r in changes) == [("QAQC", 8, 600), ("editor_b", 9, 700)]


def after(reg, net, run):
    parcels, net = apply_posts(reg.parcels, reg.versions, net, run)
    return parcels, reg.versions, net


def test_reconcile_takes_the_side_that_changed(spark):
    reg = registry_with_edits(spark, [edit("editor_a", 8, 1, 600), edit("editor_b", 9, 2, 700),
                                      edit("editor_a", 10, 3, 800), edit("editor_b", 10, 4, 900)])
    net = ver.net_version_deltas(reg.parcel_adds, reg.parcel_deletes)
    for prefer, pin in (("parent", 800), ("child", 900)):
        merge = ver.reconcile_versions(spark, reg.parcels, reg.versions, net, "editor_a", "editor_b", prefer)
        merged = {r["objectid"]: (r["pin"], r["conflict"]) for r in ver.merged_rows(reg.parcels, merge).collect()}
        assert len(merged) == len(HAND_PARCELS)
        assert merged[8] == (600, False) and merged[9] == (700, False) and merged[10] == (pin, True)


def test_weekly_posts_up_the_tree_and_holds_back_disagreements(spark):
    versions = VERSIONS + [(name, parent, "x", T0, None) for name, parent in
                           [("editor_c", "QAQC"), ("editor_d", "QAQC"), ("helper", "editor_a"), ("other", "DEFAULT")]]
    edits = [edit("helper", 1, 1, 800), edit("editor_a", 8, 2, 600), edit("editor_b", 9, 3, 700),
             edit("editor_c", 9, 4, 701), edit("editor_c", 10, 5, 702), edit("editor_d", 9, 6, 700), edit("other", 2, 7, 1)]
    reg = Registry(spark, write_registry(spark, versions=versions, adds=[e[0] for e in edits], deletes=[e[1] for e in edits]))
    net = ver.net_version_deltas(reg.parcel_adds, reg.parcel_deletes)
    run = new_run_dir(spark, "weekly")
    summary = weekly_reconcile_and_post(spark, reg.parcels, reg.versions, net, run).collect()
    assert {r["named_version"]: (r["posted"], r["n_conflicts"]) for r in summary} == {
        "QAQC": (True, 0), "editor_a": (True, 0), "editor_b": (True, 0), "editor_c": (False, 1), "editor_d": (True, 0),
        "helper": (True, 0), "other": (False, 0)}
    root, _ = apply_posts(reg.parcels, reg.versions, net, f"{run}/levels/1")
    pins = {r["objectid"]: r["pin"] for r in root.collect()}
    assert [pins[i] for i in (1, 2, 8, 9, 10)] == [800, None, 600, 700, 105]


def test_a_long_chain_of_versions_has_lineage_and_views(spark):
    chain = [("DEFAULT", None, "x", T0, None)] + [(f"v{i}", f"v{i - 1}" if i > 1 else "DEFAULT", "x", T0, None)
                                                  for i in range(1, 301)]
    image, deleted = edit("v1", 8, 1, 600)
    reg = Registry(spark, write_registry(spark, versions=chain, adds=[image], deletes=[deleted]))
    depths = {r["named_version"]: r["depth"] for r in ver.version_lineage(spark, reg.versions).collect()}
    assert depths == {"DEFAULT": 0} | {f"v{i}": i for i in range(1, 301)}
    net = ver.net_version_deltas(reg.parcel_adds, reg.parcel_deletes)
    view = ver.version_view(spark, reg.parcels, reg.versions, net, "v300")
    assert view.where("objectid = 8").first()["pin"] == 600


def test_versions_in_a_circle_are_refused(spark):
    circle = spark.createDataFrame([("a", "b"), ("b", "a"), ("r", None)], "named_version string, parent_version string")
    with pytest.raises(ValueError, match="own ancestors"):
        ver.version_lineage(spark, circle)


def test_lineage_paths(spark, small_dir):
    reg = Registry(spark, small_dir)
    rows = {r["named_version"]: (r["depth"], r["path"], r["root"])
            for r in ver.version_lineage(spark, reg.versions).collect()}
    assert rows["DEFAULT"] == (0, "DEFAULT", "DEFAULT")
    assert rows["QAQC"] == (1, "DEFAULT/QAQC", "DEFAULT")


def test_dashboard_repeats_inherited_counts_after_every_join(spark):
    """A join above the repetition would sort a row per version and group."""
    reg = Registry(spark, write_registry(spark))
    net = ver.net_version_deltas(reg.parcel_adds, reg.parcel_deletes)
    plan = quality_dashboard(spark, reg.parcels, reg.versions, net)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    repeated = [i for i, line in enumerate(plan) if "Generate explode(" in line]
    assert repeated
    for i in repeated:
        depth = plan[i].index("Generate")
        for line in reversed(plan[:i]):
            start = len(line) - len(line.lstrip(" :+-"))
            if start < depth:
                depth = start
                assert not line.lstrip(" :+-").startswith(("Join", "Sort"))
