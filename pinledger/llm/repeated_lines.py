"""Delete passages of whole lines that already occurred earlier in the corpus.

Every line is hashed. In each stretch of lines with ``PASSAGE`` words, the short run
of lines with the least hash becomes a fingerprint (winnowing), so any two equal
passages of that length share one. The places of equal fingerprints are joined, and
only around those with company is a match extended, line by line backwards and
forwards, until it has ``PASSAGE`` words. Every such match but the first of its kind
is deleted. Each deleted line thus still stands at an earlier place, and passages
below ``PASSAGE`` words are left alone.

A place isn't extended against each other place in turn, as pairs grow with the square
of a passage's copies: each extension meets the first place that has the same lines.

Everything is DataFrame work on hashes; texts move once, when the lines go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

PASSAGE = 50  # words
GRAM = 25  # words of a fingerprinted run; at most half a passage, so that every passage holds one

WORD = r"[^\x20\x09-\x0D]+"
DOC = ["doc_id", "text_hash"]  # names one text; rows that repeat both are one document
PARTS = 64  # tasks that may share the places of one frequent passage


def word_count(line: Column) -> Column:
    """Number of words; only lines with more than single spaces between them need the pattern."""
    odd = F.startswith(line, F.lit(" ")) | F.endswith(line, F.lit(" ")) | (line == "")
    for space in ("  ", "\t", "\r", "\x0b", "\x0c"):
        odd = odd | F.contains(line, F.lit(space))
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    return F.when(odd, F.regexp_count(line, F.lit(WORD))).otherwise(spaces + 1).cast("long")


def line_hashes(docs: DataFrame) -> DataFrame:
    """Each text's lines that have words: position, hash, words, and words before the line."""
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")))
             .select(*DOC, F.col("pos").alias("line"), F.xxhash64("col").alias("hash"),
                     word_count(F.col("col")).alias("words"))
             .where("words > 0").repartition(*DOC).distinct())
    before = Window.partitionBy(*DOC).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    return lines.withColumn("begin", F.coalesce(F.sum("words").over(before), F.lit(0))) \
        .withColumn("end", F.col("begin") + F.col("words")).drop("words")


def fingerprints(lines: DataFrame, passage: int = PASSAGE, gram: int = GRAM) -> DataFrame:
    """The distinct window minima of each text: hash of the run of lines, and the words before and up to its end.

    A range frame over running word counts holds the fewest lines from one on that have so many words.
    """
    doc = Window.partitionBy(*DOC).orderBy("begin")
    run, ahead = doc.rangeBetween(0, gram - 1), doc.rangeBetween(0, passage - 1)
    one = F.struct(F.xxhash64(F.collect_list("hash").over(run)).alias("fingerprint"), F.col("begin").alias("at"),
                   F.max("end").over(run).alias("until"))
    least = F.array_min(F.filter("runs", lambda r: (r["until"] - r["at"] >= gram) & (r["until"] <= F.col("stop"))))
    return lines.withColumn("run", one) \
        .withColumn("runs", F.collect_list("run").over(ahead)).withColumn("stop", F.max("end").over(ahead)) \
        .where(F.col("stop") - F.col("begin") >= passage) \
        .select(*DOC, least.alias("least")).select(*DOC, "least.*").distinct()


def with_first_place(rows: DataFrame, keys: list[str], place: Column) -> DataFrame:
    """The rows whose keys stand at several places, with the first of these as ``origin``.

    Rows of one key are spread over ``PARTS`` tasks, so that a frequent one holds up none.
    """
    rows = rows.withColumn("place", place).withColumn("part", F.pmod(F.xxhash64("place"), F.lit(PARTS)))
    parts = rows.groupBy(*keys, "part").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    firsts = parts.groupBy(*keys) \
        .agg(F.min("low").alias("origin"), F.max("high").alias("last"), F.collect_list("part").alias("parts")) \
        .where("origin != last").select(*keys, "origin", F.explode("parts").alias("part"))
    return rows.join(firsts, [*keys, "part"]).drop("part")


def extended(lines: DataFrame, shared: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Extensions of the shared fingerprints (at, until) to at least ``passage`` words: their lines and the hash of these.

    From every line before a fingerprint the match goes forwards, and from every line after it backwards.
    """
    near = lines.join(shared.select(*DOC).distinct(), DOC, "left_semi") \
        .join(shared.select(*DOC, F.col("at").alias("begin"), "until"), [*DOC, "begin"], "left")
    doc = Window.partitionBy(*DOC)

    def match(frame: WindowSpec) -> Column:
        begin, end = F.min("begin").over(frame), F.max("end").over(frame)
        holds = (end - begin >= passage) & (F.min("until").over(frame) <= end)
        return F.when(holds, F.struct(F.xxhash64(F.collect_list("hash").over(frame)).alias("content"),
                                      (end - begin).alias("length"), F.min("line").over(frame).alias("first"),
                                      F.max("line").over(frame).alias("last")))

    forwards = match(doc.orderBy("begin").rangeBetween(0, passage - 1))
    backwards = match(doc.orderBy("end").rangeBetween(-(passage - 1), 0))
    return near.select(*DOC, forwards.alias("forwards"), backwards.alias("backwards")) \
        .select(*DOC, F.explode(F.array("forwards", "backwards")).alias("match")).where("match IS NOT NULL") \
        .select(*DOC, "match.*")


def repeated_passages(docs: DataFrame, passage: int = PASSAGE, gram: int = GRAM) -> DataFrame:
    """Lines to delete: one row per text that has any, with the sorted array ``deleted`` of line positions."""
    lines = line_hashes(docs.where("doc_id IS NOT NULL"))
    shared = with_first_place(fingerprints(lines, passage, gram), ["fingerprint"], F.struct(*DOC, "at"))
    matches = with_first_place(extended(lines, shared, passage), ["content", "length"], F.struct(*DOC, "first"))
    return matches.where("place != origin").select(*DOC, F.explode(F.sequence("first", "last")).alias("line")) \
        .groupBy(*DOC).agg(F.sort_array(F.collect_set("line")).alias("deleted"))


def drop_repeated_lines(docs: DataFrame, passage: int = PASSAGE, gram: int = GRAM) -> DataFrame:
    """``docs`` with later repeats of passages deleted, and the number of lines deleted as ``deleted_lines``.

    Needs doc_id and text; other columns stay as they are. Among equal passages the one
    with the smallest doc_id, then the first in its text, stays. All rows stay: a text
    whose every line is a repeat becomes empty, a NULL text stays NULL. Rows without a
    doc_id are neither changed nor compared with.
    """
    deleted = repeated_passages(docs.select("doc_id", "text"), passage, gram) \
        .toDF("_repeat_doc_id", "_repeat_text_hash", "_repeat_lines")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_repeat_lines")
    joined = docs.join(deleted, F.col("doc_id").eqNullSafe(F.col("_repeat_doc_id"))
                       & (F.xxhash64("text") == F.col("_repeat_text_hash")), "left")
    text = F.when(F.col("_repeat_lines").isNull(), F.col("text")) \
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return joined.withColumn("text", text) \
        .withColumn("deleted_lines", F.coalesce(F.array_size("_repeat_lines"), F.lit(0)).cast("long")) \
        .drop("_repeat_doc_id", "_repeat_text_hash", "_repeat_lines")
