"""Request intake: one row per request, with its version, key and parcel type derived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinledger.functions.text import blank_null, is_known_type, normalize_parcel_type, version_from_username
from pinledger.schemas import REQUEST_COLUMNS


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; redelivered rows are exact copies, so any one is kept."""
    return requests.dropDuplicates(["request_id"])


def with_version(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``named_version`` (dots become underscores) and ``known_version``.

    ``versions`` is reduced to its names before the left join; Spark's adaptive
    planner broadcasts it when its measured size is under the broadcast threshold.
    """
    names = versions.select("named_version").distinct().withColumn("known_version", F.lit(True))
    return (requests.withColumn("named_version", version_from_username("username"))
            .join(names, "named_version", "left")
            .withColumn("known_version", F.coalesce("known_version", F.lit(False))))


def load_requests(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """The intake table: each request once, with version and parcel type derived and flagged."""
    rows = with_version(distinct_requests(requests), versions)
    return rows.select(*REQUEST_COLUMNS, "named_version", "known_version",
                       normalize_parcel_type("parcel_type").alias("parcel_type_norm"),
                       is_known_type("parcel_type").alias("known_type"))


def prepared_requests(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Intake rows plus the blanked request key (NULL read as '') used for matching."""
    return (load_requests(requests, versions)
            .withColumn("key_addr", blank_null("addr_std"))
            .withColumn("key_mapreg", blank_null("mapreg")))


def first_request_per_key(prepared: DataFrame) -> DataFrame:
    """Per (named_version, blanked key): the earliest request and how many share the key.

    A grouped min over (requested_at, request_id) aggregates map-side, so a hot key
    (both fields blank) never lands whole in one task, unlike a window over it.
    """
    return (prepared.groupBy("named_version", "key_addr", "key_mapreg")
            .agg(F.min(F.struct("requested_at", "request_id")).alias("first"),
                 F.count(F.lit(1)).alias("n_requests"))
            .select("named_version", F.col("key_addr").alias("addr_std"), F.col("key_mapreg").alias("mapreg"),
                    F.col("first.request_id").alias("request_id"), F.col("first.requested_at").alias("requested_at"),
                    "n_requests"))


def unknown_version_requests(prepared: DataFrame) -> DataFrame:
    """Requests whose derived version name is not a listed version."""
    return prepared.where(~F.col("known_version")).select("request_id", "username", "named_version")


def normalized_parcel_types(requests: DataFrame) -> DataFrame:
    return distinct_requests(requests).select(
        "request_id", "parcel_type", normalize_parcel_type("parcel_type").alias("parcel_type_norm"))


def validated_parcel_types(requests: DataFrame) -> DataFrame:
    return distinct_requests(requests).select(
        "request_id", "parcel_type", is_known_type("parcel_type").alias("is_known_type"))


def versions_from_usernames(requests: DataFrame) -> DataFrame:
    return distinct_requests(requests).select(
        "request_id", "username", version_from_username("username").alias("named_version"))
