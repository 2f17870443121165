"""Builds small registries on disk from rows written in the tests; every row here is made up for the tests."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import SparkSession

from pinledger import schemas
from pinledger.session import shared_dir

UTC = datetime.timezone.utc
T0 = datetime.datetime(2025, 1, 6, 9, 0, tzinfo=UTC)


def parcel(objectid, pin, addr, mapreg, status, value=100.0):
    return (objectid, pin, addr, mapreg, status, value, 1000.0, "R1", "LOT", ["a"], ("someone", T0))


# The hand-sized registry: keys, blanks and PINs chosen to exercise each matching rule.
HAND_PARCELS = [
    parcel(1, None, "1 ELM AVE", "M1", 1),
    parcel(2, None, "1 ELM AVE", "M1", 3),
    parcel(3, None, "1 ELM AVE", "M1", 2),
    parcel(4, None, "1 ELM AVE", "M1", None),
    parcel(5, None, "1 ELM AVENUE", "M1", 1),
    parcel(6, None, None, "M2", 1),
    parcel(7, None, "", "M2", 1),
    parcel(8, 100, "2 OAK ST", "M3", 1),
    parcel(9, 100, "2 OAK ST", "M3", 3),
    parcel(10, 105, "3 ASH ST", "M4", 1),
    parcel(11, 110, "4 FIR ST", "M5", 2),
]

VERSIONS = [
    ("DEFAULT", None, "gis.admin", T0, None),
    ("QAQC", "DEFAULT", "qa.review", T0, None),
    ("editor_a", "QAQC", "editor.a", T0, None),
    ("editor_b", "QAQC", "editor.b", T0, None),
]


def request(request_id, addr, mapreg, user="editor.a", ptype="park", minutes=None, received_minutes=None):
    at = T0 + datetime.timedelta(minutes=request_id if minutes is None else minutes)
    got = at + datetime.timedelta(minutes=0 if received_minutes is None else received_minutes)
    return (request_id, at, got, user, addr, mapreg, ptype, None, None)


def write_registry(spark: SparkSession, parcels=HAND_PARCELS, requests=(), versions=VERSIONS, adds=(), deletes=(),
                   pin_log=(), overrides=(), ranges=()) -> str:
    """Write the tables as Parquet under a fresh folder and return it."""
    folder = f"{shared_dir(spark)}/registry-{uuid.uuid4().hex[:10]}"
    tables = {"parcels": parcels, "requests": requests, "versions": versions, "parcel_adds": adds,
              "parcel_deletes": deletes, "pin_log": pin_log, "pin_overrides": overrides, "pin_ranges": ranges}
    for name, rows in tables.items():
        spark.createDataFrame(list(rows), schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder
