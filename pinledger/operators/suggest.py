"""Near-miss suggestions for requests whose exact key finds no parcel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinledger.functions.predicates import is_active
from pinledger.functions.text import blank_null, fold_address


def address_variant_suggestions(prepared: DataFrame, parcels: DataFrame) -> DataFrame:
    """Parcel keys whose address differs from an unmatched request's only in spelling.

    ``prepared`` holds distinct requests with blanked keys (key_addr, key_mapreg).
    Folding runs once per distinct address on each side, not once per row.
    """
    groups = (parcels.where(is_active() & F.col("pin").isNull())
              .groupBy("addr_std", "mapreg").agg(F.count(F.lit(1)).alias("n_parcels"))
              .withColumn("key_addr", blank_null("addr_std"))
              .withColumn("key_mapreg", blank_null("mapreg")))
    unmatched = (prepared.where(F.col("key_addr") != "")
                 .select("request_id", "key_addr", "key_mapreg")
                 .join(groups.select("key_addr", "key_mapreg"), ["key_addr", "key_mapreg"], "left_anti"))
    req_folds = (unmatched.select("key_addr").distinct()
                 .withColumn("folded", fold_address("key_addr")))
    req = unmatched.join(req_folds, "key_addr")
    parcel_folds = (groups.where(F.col("addr_std").isNotNull()).select("addr_std").distinct()
                    .withColumn("folded", fold_address("addr_std")))
    cand = groups.join(parcel_folds, "addr_std").select(
        "folded", F.col("key_mapreg"), "addr_std", "mapreg", "n_parcels")
    # Groups are distinct raw keys, so each (request, group) pair occurs once.
    return (req.join(cand, ["folded", "key_mapreg"])
            .select("request_id", "addr_std", "mapreg", F.col("n_parcels").cast("bigint").alias("n_parcels")))


def _typing_keys(text: str, requested: bool) -> Column:
    """Keys of which two texts share one exactly if a single typing error, or none, lies between them.

    The requested text with a character left out, or with two neighbours swapped, may be
    the other text; the other text with a character left out may be the requested one; or
    both without the character at the same place (``at``) are equal.
    """
    def key(at: Column | int, spelling: Column) -> Column:
        return F.struct((at if isinstance(at, Column) else F.lit(at)).alias("at"), spelling.alias("spelling"))

    whole = F.col(text)
    places = F.when(F.length(whole) > 0, F.sequence(F.lit(1), F.length(whole))).otherwise(F.array().cast("array<int>"))
    before = lambda at: F.substring(whole, F.lit(1), at - 1)
    character = lambda at: F.substring(whole, at, F.lit(1))
    rest = lambda at: F.substring(whole, at, F.length(whole))
    left_out = lambda at: F.concat(before(at), rest(at + 1))
    swapped = lambda at: F.concat(before(at), character(at + 1), character(at), rest(at + 2))
    is_requested, is_other = (0, -1) if requested else (-1, 0)
    keys = [F.array(key(is_requested, whole)), F.transform(places, lambda at: key(is_other, left_out(at))),
            F.transform(places, lambda at: key(at, left_out(at)))]
    if requested:
        keys.append(F.transform(places, lambda at: key(is_other, swapped(at))))
    return F.array_distinct(F.concat(*keys))


def address_typo_suggestions(prepared: DataFrame, parcels: DataFrame) -> DataFrame:
    """Parcel keys whose folded address is one typing error away from an unmatched request's.

    A typing error is one character added, left out or replaced, or two neighbours swapped.
    Requests whose folded address exists under their map registry code, on a parcel of any
    status, are not mistyped. Distinct spellings are joined, not requests or parcels, on keys
    that hold almost the whole spelling; so no key is frequent, not even a blank one.
    """
    keyed = parcels.select("addr_std", "mapreg", blank_null("mapreg").alias("key_mapreg"),
                           (is_active() & F.col("pin").isNull()).alias("free"))
    groups = keyed.where(F.col("addr_std").isNotNull()).groupBy("addr_std", "mapreg", "key_mapreg") \
        .agg(F.count_if("free").alias("n_parcels"))
    folds = groups.select("addr_std").distinct().withColumn("folded", fold_address("addr_std"))
    groups = groups.join(folds, "addr_std")
    requests = prepared.where(F.col("key_addr") != "").select("request_id", "key_addr", "key_mapreg")
    folds = requests.select("key_addr").distinct().withColumn("wanted", fold_address("key_addr"))
    spelled = groups.select(F.col("folded").alias("wanted"), "key_mapreg").distinct()
    requests = requests.join(folds, "key_addr").join(spelled, ["wanted", "key_mapreg"], "left_anti")
    free = groups.where("n_parcels > 0")
    wanted = requests.select("wanted", "key_mapreg").distinct()
    offered = free.select("folded", "key_mapreg").distinct().join(wanted.select("key_mapreg").distinct(), "key_mapreg", "left_semi")
    pairs = (wanted.withColumn("key", F.explode(_typing_keys("wanted", True)))
             .join(offered.withColumn("key", F.explode(_typing_keys("folded", False))), ["key_mapreg", "key"])
             .where("wanted != folded").select("wanted", "folded", "key_mapreg").distinct())
    return (pairs.join(requests, ["wanted", "key_mapreg"]).join(free, ["folded", "key_mapreg"])
            .select("request_id", "addr_std", "mapreg", "n_parcels"))
