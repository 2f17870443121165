"""Declared schemas of the registry tables: files are read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

LAST_EDIT = T.StructType([
    T.StructField("editor", T.StringType()),
    T.StructField("edited_at", T.TimestampType()),
])

PARCEL_FIELDS = [
    T.StructField("objectid", T.LongType()),
    T.StructField("pin", T.LongType()),
    T.StructField("addr_std", T.StringType()),
    T.StructField("mapreg", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("assessed_value", T.DoubleType()),
    T.StructField("land_area_sqft", T.DoubleType()),
    T.StructField("zoning", T.StringType()),
    T.StructField("legal_desc", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("last_edit", LAST_EDIT),
]
PARCELS = T.StructType(PARCEL_FIELDS)
PARCEL_COLUMNS = [f.name for f in PARCEL_FIELDS]

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("username", T.StringType()),
    T.StructField("addr_std", T.StringType()),
    T.StructField("mapreg", T.StringType()),
    T.StructField("parcel_type", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("note", T.StringType()),
])
REQUEST_COLUMNS = [f.name for f in REQUESTS.fields]

PIN_LOG = T.StructType([
    T.StructField("pin_assigned", T.LongType()),
    T.StructField("requester_named_version", T.StringType()),
    T.StructField("addr_std", T.StringType()),
    T.StructField("mapreg", T.StringType()),
    T.StructField("parcel_type", T.StringType()),
    T.StructField("parcel_objectid", T.LongType()),
    T.StructField("request_date", T.TimestampType()),
])

PIN_RANGES = T.StructType([
    T.StructField("range_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("first_pin", T.LongType()),
    T.StructField("last_pin", T.LongType()),
    T.StructField("dry_run", T.BooleanType()),
    T.StructField("stored_at", T.TimestampType()),
])

VERSIONS = T.StructType([
    T.StructField("named_version", T.StringType()),
    T.StructField("parent_version", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("description", T.StringType()),
])

PARCEL_ADDS = T.StructType(
    [T.StructField("named_version", T.StringType())]
    + PARCEL_FIELDS
    + [T.StructField("state_id", T.LongType()), T.StructField("edited_at", T.TimestampType())]
)

PARCEL_DELETES = T.StructType([
    T.StructField("named_version", T.StringType()),
    T.StructField("objectid", T.LongType()),
    T.StructField("state_id", T.LongType()),
    T.StructField("edited_at", T.TimestampType()),
])

PIN_OVERRIDES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("addr_std", T.StringType()),
    T.StructField("mapreg", T.StringType()),
    T.StructField("pin", T.LongType()),
    T.StructField("entered_by", T.StringType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

TABLES = {
    "parcels": PARCELS,
    "requests": REQUESTS,
    "pin_log": PIN_LOG,
    "pin_ranges": PIN_RANGES,
    "versions": VERSIONS,
    "parcel_adds": PARCEL_ADDS,
    "parcel_deletes": PARCEL_DELETES,
    "pin_overrides": PIN_OVERRIDES,
}
