"""Render conversations for chat training and read them back by the same grammar.

A turn is ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``, followed
by a line feed. Both marks count wherever they stand, as they do for a tokenizer.
Each turn is first rendered as it is and parsed again; only where
the parser does not give back the same role and text are control strings escaped:
every ``<|`` gets a backslash between its two characters (and ``<\\|`` one more),
which the parser takes off again. So ordinary text is never changed, and any text
survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, STOP = "<|im_start|>", "<|im_end|>"
END = f"{STOP}\n"
LEARNED = "assistant"  # the role whose texts the loss mask covers


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    r"""A role ends at a line feed, so one inside it is written ``\n``, and a backslash ``\s``."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\")))


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse(rendered: Column) -> Column:
    """The turns of rendered text: role and text. Each start mark begins a turn, which the next end mark ends."""
    turns = F.split(rendered, r"<\|im_start\|>")
    turns = F.slice(turns, 2, F.size(turns))  # nothing precedes the first mark

    def read(turn: Column) -> Column:
        said = F.substring_index(turn, STOP, 1)
        head = F.instr(said, "\n")
        return F.struct(unescape_role(F.substr(said, F.lit(1), head - 1)).alias("role"),
                        unescape(F.substr(said, head + 1)).alias("text"))

    return F.transform(turns, read)


def render_turns(rows: DataFrame) -> DataFrame:
    """Each row's turn as text that parses back to the row's role and text, escaped only where needed."""
    known = rows.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    plain = render(F.col("role"), F.col("text"))
    back = parse(plain)
    same = (F.size(back) == 1) & (F.get(back, 0)["role"] == F.col("role")) & (F.get(back, 0)["text"] == F.col("text"))
    escaped = render(escape_role(F.col("role")), escape(F.col("text")))
    return known.withColumn("rendered", F.when(same, plain).otherwise(escaped))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conv_id: the ``formatted`` text and ``loss_spans``, the places of the assistant's texts in it.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. Turns go by
    number, those without one first; equal numbers by role and text; repeated rows are
    repeated turns. NULL roles and texts are empty. Spans are code points from 0 with
    their lengths. One conversation is one text, so it is put together in one task.
    """
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    turns = render_turns(rows).withColumn("at", F.coalesce(F.sum(F.length("rendered")).over(before), F.lit(0)))
    head = F.instr("rendered", "\n")
    span = F.struct((F.col("at") + head).alias("start"),
                    (F.length("rendered") - head - len(END)).cast("long").alias("length"))
    turn = F.struct("at", "rendered", F.when(F.col("role") == LEARNED, span).alias("span"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.array_join("turns.rendered", "").alias("formatted"),
                          F.array_compact("turns.span").alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted text says when parsed again: counts and digests of the turns and of the learned text."""
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
                            learned.alias("learned")) \
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars"))
