"""Every job with reference SQL returns exactly the rows (and columns, and order where fixed) it states."""

import pytest

from pinledger import jobs
from pinledger.sql import reference_names, reference_sql
from tests.helpers import duck, rows_of, same_rows, sql_rows

# Jobs whose result order is part of their definition.
ORDERED = {"duplicate_pins", "missing_pins_raw", "missing_pins_null_address", "latest_pins",
           "latest_active_pins", "unassigned_worklist", "allocate_pins"}


@pytest.mark.parametrize("name", reference_names())
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference(spark, small_dir, odd_dir, name, which):
    tables = small_dir if which == "small" else odd_dir
    df = getattr(jobs, name)(spark, tables)
    got = rows_of(df)
    cols, want = sql_rows(duck(tables), reference_sql(name))
    assert df.columns == cols
    assert same_rows(got, want)
    if name in ORDERED:
        assert got == want


def test_duplicate_records_ordered_by_count(spark, small_dir):
    counts = [r["count"] for r in jobs.duplicate_records(spark, small_dir).collect()]
    assert counts == sorted(counts, reverse=True)
