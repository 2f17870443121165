"""Properties of the building blocks: numbering, skew-safe joins, text rules, suggestions, estimates."""

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pinledger import schemas
from pinledger.config import WHITESPACE
from pinledger.functions.text import fold_address, normalize_parcel_type, python_fold_address
from pinledger.operators import lookup, numbering, repair, reports
from pinledger.operators.requests import prepared_requests
from pinledger.operators.skew import salted_join
from pinledger.operators.suggest import address_variant_suggestions
from pinledger.plans.publish import LoadRejected, current_parcels, load_parcels
from pinledger.session import new_run_dir
from pinledger.sources.tables import Registry
from tests.helpers import rows_of, same_rows
from tests.registry_builder import write_registry


def test_numbering_does_not_depend_on_partitioning(spark, small_dir):
    parcels = Registry(spark, small_dir).parcels
    want = {r["objectid"]: r["new_pin"] for r in numbering.allocate_pins(parcels, 1000).collect()}
    for parts in (1, 3, 17):
        shuffled = parcels.repartition(parts, F.rand(parts))
        got = {r["objectid"]: r["new_pin"] for r in numbering.allocate_pins(shuffled, 1000).collect()}
        assert got == want
    ranked = sorted(want)
    assert [want[o] for o in ranked] == list(range(1001, 1001 + len(ranked)))


def test_number_rows_spans_ranges_with_ties_in_the_first_key(spark):
    rows = [(i // 50, i) for i in range(1000)]  # many rows share the first key
    df = spark.createDataFrame(rows, "k long, id long").repartition(7)
    got = numbering.number_rows(df, ["k", "id"], partitions=5).collect()
    assert sorted((r["k"], r["id"], r["seq"]) for r in got) == [(k, i, i + 1) for k, i in rows]


def test_ceiling_is_enforced(spark, small_dir):
    parcels = Registry(spark, small_dir).parcels
    with pytest.raises(numbering.CeilingExceeded):
        numbering.allocate_pins(parcels, 2_147_483_640)


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    big = spark.createDataFrame([("hot" if i % 3 else f"k{i % 11}", i) for i in range(3000)], "key string, id long")
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k0", "c"), ("zz", "d")], "key string, tag string")
    plain = big.join(small, "key")
    salted = salted_join(big, small, ["key"], "id", rows_per_task=100)
    assert same_rows(rows_of(salted.select(*plain.columns)), rows_of(plain))
    left_plain = big.join(small, "key", "left")
    left_salted = salted_join(big, small, ["key"], "id", how="left", rows_per_task=100)
    assert same_rows(rows_of(left_salted.select(*left_plain.columns)), rows_of(left_plain))


def test_salted_left_join_spreads_rows_without_a_key(spark):
    big = spark.createDataFrame([(None if i % 2 else "k", i) for i in range(2000)], "key string, id long")
    small = spark.createDataFrame([("k", "a"), (None, "b")], "key string, tag string")
    joined = salted_join(big, small.hint("shuffle_hash"), ["key"], "id", how="left")
    assert joined.where("key IS NULL").where("tag IS NOT NULL").isEmpty()
    assert joined.count() == 2000
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would merge partitions this small
    try:
        placed = joined.select("key", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r["task"] for r in placed if r["key"] is None}) > 1


def test_splitting_hot_addresses_changes_no_lookup_or_override(spark, small_dir):
    reg = Registry(spark, small_dir)
    for job in (lookup.lookup_any_of, repair.override_pins_by_address):
        whole, split = job(reg.parcels, reg.pin_overrides), job(reg.parcels, reg.pin_overrides, rows_per_task=5)
        assert same_rows(rows_of(split), rows_of(whole))


def test_reissue_leaves_no_shared_active_pin(spark, small_dir):
    parcels = Registry(spark, small_dir).parcels
    seed = numbering.seed_from_parcels(parcels)
    reissued = numbering.reissue_duplicate_pins(parcels, seed)
    fixed = numbering.apply_pins(parcels, reissued.select("objectid", "new_pin"))
    assert reports.duplicate_pins(fixed).count() == 0
    assert fixed.count() == parcels.count()


PIECES = st.sampled_from(list("aAbB éÉ.\t1") + list(WHITESPACE) + ["STREET", "AVENUE", "Ⅻ", " ST", "ﬁ"])
TEXT = st.lists(PIECES, max_size=8).map("".join)


@settings(max_examples=25, deadline=None)
@given(values=st.lists(TEXT, min_size=1, max_size=8))
def test_folding_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(fold_address("s")).collect()]
    assert got == [python_fold_address(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(values=st.lists(TEXT, min_size=1, max_size=8))
def test_parcel_type_normalizing_matches_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(normalize_parcel_type("s")).collect()]
    assert got == [v.lower().strip() for v in values]


def brute_force_suggestions(reg: Registry):
    parcels = [r.asDict() for r in reg.parcels.collect()]
    pool = [p for p in parcels if p["status"] in (1, 3) and p["pin"] is None]
    out = set()
    for r in {r["request_id"]: r for r in reg.requests.collect()}.values():
        ka, km = r["addr_std"] or "", r["mapreg"] or ""
        if ka == "" or any((p["addr_std"] or "") == ka and (p["mapreg"] or "") == km for p in pool):
            continue
        folded = python_fold_address(ka)
        groups = {}
        for p in pool:
            if p["addr_std"] is not None and python_fold_address(p["addr_std"]) == folded \
                    and (p["mapreg"] or "") == km:
                groups[(p["addr_std"], p["mapreg"])] = groups.get((p["addr_std"], p["mapreg"]), 0) + 1
        out |= {(r["request_id"], a, m, n) for (a, m), n in groups.items()}
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_suggestions_match_brute_force(spark, small_dir, odd_dir, which):
    reg = Registry(spark, small_dir if which == "small" else odd_dir)
    got = address_variant_suggestions(prepared_requests(reg.requests, reg.versions), reg.parcels)
    assert set(rows_of(got)) == brute_force_suggestions(reg)


def test_approx_distinct_within_two_percent(spark, data_root):
    parcels = Registry(spark, str(data_root / "sf0.01")).parcels
    exact = parcels.where(F.col("status").isin(1, 3)).select("pin").distinct().where(F.col("pin").isNotNull()).count()
    approx = reports.approx_distinct_active_pins(parcels).first()[0]
    assert abs(approx - exact) <= 0.02 * exact


def test_load_rejects_repeated_or_missing_ids_and_writes_nothing(spark, small_dir):
    from pinledger.sources.storage import path_exists
    parcels = Registry(spark, small_dir).parcels
    for bad in (parcels.unionByName(parcels.limit(1)),
                parcels.unionByName(parcels.limit(1).withColumn("objectid", F.lit(None).cast("bigint")))):
        src = new_run_dir(spark, "raw")
        bad.write.parquet(src)
        target = new_run_dir(spark, "loaded")
        with pytest.raises(LoadRejected):
            load_parcels(spark, src, target)
        assert not path_exists(spark, target)


def test_load_keeps_every_value(spark, odd_dir):
    src = f"{odd_dir}/parcels.parquet"
    loaded = load_parcels(spark, src, new_run_dir(spark, "loaded"))
    original = spark.read.schema(schemas.PARCELS).parquet(src)
    assert same_rows(rows_of(loaded), rows_of(original))


def test_nfkc_folding_example():
    # Made-up address with a no-break space, full-width digits and a long suffix.
    raw = "１２  Maple   Avenue "
    assert python_fold_address(raw) == "12 MAPLE AVE"
    assert unicodedata.normalize("NFKC", "Ⅻ") == "XII"


def test_assignment_is_the_same_when_hot_keys_are_salted(spark, odd_dir):
    from pinledger.plans.assign import RegistryState, plan_batch
    reg = Registry(spark, odd_dir)

    def outcomes(rows_per_task):
        state = RegistryState(reg.parcels, reg.versions, reg.parcel_adds, reg.parcel_deletes, reg.pin_log)
        plan = plan_batch(state, reg.requests, rows_per_task=rows_per_task)
        return set(rows_of(plan.outcomes())), set(rows_of(plan.numbered.select("request_id", "objectid", "new_pin")))

    # A threshold of a few rows salts every repeated key, blank ones included.
    assert outcomes(3) == outcomes(2_000_000)


def test_missing_pins_shows_blank_and_null_addresses_as_two_groups(spark):
    parcels = Registry(spark, write_registry(spark)).parcels
    assert rows_of(reports.missing_pins(parcels)) == [
        ("1 ELM AVE", "M1", 2), ("", "M2", 1), ("1 ELM AVENUE", "M1", 1), ("", "M2", 1)]


def test_a_new_load_becomes_the_current_snapshot(spark, small_dir):
    target, first = new_run_dir(spark, "loaded"), write_registry(spark)
    assert load_parcels(spark, f"{first}/parcels.parquet", target).count() == 11
    again = load_parcels(spark, f"{small_dir}/parcels.parquet", target)
    assert again.count() == current_parcels(spark, target).count() > 11
