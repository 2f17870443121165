"""Address spellings: suggestions for mistyped ones against comparing all pairs, and standard spellings."""

import re
import unicodedata

import pytest

from pinledger import jobs
from pinledger.config import WHITESPACE
from pinledger.functions.text import python_fold_address as fold
from pinledger.operators.repair import apply_standard_keys
from pinledger.sources.tables import Registry
from tests.registry_builder import parcel, request, write_registry


def one_error(a, b):
    """One character added, left out or replaced, or two neighbours swapped."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) == len(a) + 1:
        return any(b[:k] + b[k + 1:] == a for k in range(len(b)))
    wrong = [k for k in range(len(a)) if a[k] != b[k]] if len(a) == len(b) else []
    return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1
                               and [a[k] for k in wrong] == [b[k] for k in reversed(wrong)])


def test_error_model():
    assert one_error("AB", "BA") and one_error("XAB", "XBA") and one_error("", "A") and one_error("AAB", "AB") and one_error("AB", "AC")
    assert not one_error("AB", "AB") and not one_error("ABC", "CBA") and not one_error("AB", "CD") and not one_error("A", "ABC")


@pytest.mark.parametrize("source", ["small", "odd", "made"])
def test_suggestions_equal_comparing_all_pairs(spark, small_dir, odd_dir, source):
    tables = {"small": small_dir, "odd": odd_dir}.get(source)
    if tables is None:
        spellings = ["12 ELM ST", "21 ELM ST", "12 EML ST", "12 ELMM ST", "12 LM ST", "12  elm street", "12 ELM AVE", "", " ", "X",
                     None, "12 ÉLM ST", "12 ÉLM ST", "１２ ELM ST", "12 🌳LM ST", "12 ELM S", "2 ELM ST", "12 ELMST", "AA", "A"]
        parcels = [parcel(i, None, a, m, 1 + i % 2) for i, (a, m) in enumerate((a, m) for a in spellings[::2] for m in ("M", "", None))]
        requests = [request(i, a, m) for i, (a, m) in enumerate((a, m) for a in spellings for m in ("M", None, "N"))]
        tables = write_registry(spark, parcels=parcels, requests=requests)
    reg = Registry(spark, tables)
    parcels = reg.parcels.select("addr_std", "mapreg", "pin", "status").collect()
    free = {}
    for p in parcels:
        if p.status in (1, 3) and p.pin is None:
            free[p.addr_std, p.mapreg] = free.get((p.addr_std, p.mapreg), 0) + 1
    exact = {(a or "", m or "") for a, m in free}
    spelled = {(fold(p.addr_std), p.mapreg or "") for p in parcels if p.addr_std is not None}
    folded = [(fold(a), a, m, n) for (a, m), n in free.items() if a is not None]
    want = set()
    for r in set(reg.requests.select("request_id", "addr_std", "mapreg").collect()):
        key = (fold(r.addr_std), r.mapreg or "")
        if r.addr_std and (r.addr_std, key[1]) not in exact and key not in spelled:
            want |= {(r.request_id, a, m, n) for f, a, m, n in folded if (m or "") == key[1] and one_error(key[0], f)}
    got = [tuple(r) for r in jobs.address_typo_suggestions(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == want and (want or source != "made")


@pytest.mark.parametrize("source", ["small", "odd", "made"])
def test_standard_keys_change_every_spelling_that_differs(spark, small_dir, odd_dir, source):
    tables = {"small": small_dir, "odd": odd_dir}.get(source)
    if tables is None:
        keys = [("1 ELM STREET", "000a123456"), ("1 ELM ST", "000A123456"), (" ", " 000A 123456"), ("", ""), (None, None), ("STREET", "000A12345"),
                ("A  B", "０００A123456"), ("a\tb\n", "x"), ("É COURT", "000É123456"), ("STREETS", None), ("1 MAIN ROAD ", "000A123456\n")]
        tables = write_registry(spark, parcels=[parcel(i, None, a, m, 2) for i, (a, m) in enumerate(keys)])
    want = {}
    for r in (parcels := Registry(spark, tables).parcels).collect():
        code = "".join(c for c in unicodedata.normalize("NFKC", r.mapreg or "").upper() if c not in WHITESPACE)
        new = (fold(r.addr_std), code if re.fullmatch("[0-9]{3}[A-Z][0-9]{6}", code) else r.mapreg)
        if new != (r.addr_std, r.mapreg):
            want[r.objectid] = (r.addr_std, r.mapreg, *new)
    changed = jobs.standardize_parcel_keys(spark, tables)
    assert {r[0]: tuple(r)[1:] for r in changed.collect()} == want and want
    after = {r.objectid: (r.addr_std, r.mapreg) for r in apply_standard_keys(parcels, changed).collect()}
    assert after == {r.objectid: want.get(r.objectid, (0, 0, r.addr_std, r.mapreg))[2:] for r in parcels.collect()}
