"""Formats conversations as training windows of whole turns within a token budget.

A conversation's turns get running token totals, and each window takes the turns that start
in one stretch of that total.  Every window opens with the system turn and repeats a little
history before its new turns.  Only new assistant texts count for the loss, so each is
learned once.  Everything runs as built-in SQL functions.

A turn reads ``<|turn|>role<|text|>text<|end|>``.  Roles and texts may hold such marks, or those
of other chat formats, themselves: a backslash then breaks the mark, and reading back removes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.stored import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What must not occur in a text as it is: this template's marks and the sentence and
#: instruction marks of other widespread ones.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>)"
#: Words, numbers and single signs stand in for tokens.
_TOKEN = r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]"
#: Turns that are summed in one group before the groups are summed.
_GROUP = 64


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _with_totals(turns: DataFrame) -> DataFrame:
    """Adds the number of turns and of tokens before each turn of its conversation.

    One conversation may hold a large part of all rows, so groups of turns are summed apart.
    """
    inside = (Window.partitionBy("key", "stretch").orderBy("turn", "role", "text")
              .rowsBetween(Window.unboundedPreceding, -1))
    groups = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = (turns.groupBy("key", "stretch").agg(F.count("*").alias("n"), F.sum("tokens").alias("t"))
            .select("key", "stretch", F.coalesce(F.sum("n").over(groups), F.lit(0)).alias("n0"),
                    F.coalesce(F.sum("t").over(groups), F.lit(0)).alias("t0")))
    return (turns.withColumn("n1", F.count(F.lit(1)).over(inside))
            .withColumn("t1", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(sums, ["key", "stretch"])
            .select("key", "conv_id", "role", "text", "tokens", (F.col("n0") + F.col("n1")).alias("place"),
                    (F.col("t0") + F.col("t1")).alias("before")))


def chat_windows(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """(conv_id, window, repeated, segments) for all rows (conv_id, turn, role, text).

    ``segments`` is an array of (text, loss); joined, the texts are the formatted window.
    ``repeated`` turns at its start were in an earlier window.  Turns are never cut: a window
    exceeds ``budget`` only if a turn takes over half of what system turn and history leave.
    Turns follow ``turn``, then role and text; null roles and texts are empty; rows without a
    conv_id form one conversation; repeated rows are turns of their own; other columns are
    ignored.
    """
    turns = conversations.select(
        "conv_id", F.coalesce(F.col("conv_id").cast("string"), F.lit("none")).alias("key"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / _GROUP), F.lit(-(1 << 60))).alias("stretch")) \
        .withColumn("tokens", F.regexp_count("text", F.lit(_TOKEN)) + 3)
    placed = stored(_with_totals(turns), "turns")
    opens = (F.col("place") == 0) & (F.col("role") == "system")
    system = placed.where(opens).select("key", F.struct("place", F.lit(True).alias("again"), "role", "text").alias("opening"),
                                        F.col("tokens").alias("kept"))
    kept = F.coalesce("kept", F.lit(0))
    step = F.greatest(F.lit(1), F.floor((budget - history - kept) / 2))
    spread = (placed.join(system, "key", "left")
              .withColumn("before", F.greatest(F.lit(0), F.col("before") - kept))
              .withColumn("window", F.floor(F.col("before") / step)).withColumn("reach", F.least(F.lit(history), step)))
    starts = spread.groupBy("key", "window").agg(F.min("before").alias("start"), F.any_value("opening").alias("opening"))
    new = spread.select("key", "conv_id", "window", F.struct("place", F.lit(False).alias("again"), "role", "text").alias("part"))
    # A turn can lie within reach of the next window only, for history is no longer than a step.
    earlier = (spread.where(~opens).withColumn("window", F.col("window") + 1).drop("opening").join(starts, ["key", "window"])
               .where(F.col("start") - F.col("before") <= F.col("reach"))
               .select("key", "conv_id", "window", F.struct("place", F.lit(True).alias("again"), "role", "text").alias("part")))
    parts = new.union(earlier).groupBy("key", "window").agg(
        F.any_value("conv_id").alias("conv_id"), F.sort_array(F.collect_list("part")).alias("parts"))
    full = parts.join(starts.where("window > 0 and opening is not null").select("key", "window", "opening"),
                      ["key", "window"], "left") \
        .withColumn("parts", F.when(F.col("opening").isNull(), F.col("parts"))
                    .otherwise(F.concat(F.array("opening"), F.col("parts"))))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return full.select(
        "conv_id", "key", "window", F.size(F.filter("parts", lambda p: p.again)).alias("repeated"),
        F.flatten(F.transform("parts", lambda p: F.array(
            segment(F.concat(F.lit(TURN), escaped(p.role), F.lit(TEXT)), F.lit(False)),
            segment(escaped(p.text), (p.role == "assistant") & ~p.again),
            segment(F.lit(END), F.lit(False))))).alias("segments"))


def read_back(windows: DataFrame) -> DataFrame:
    """One row per conversation, taken from its formatted windows.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of every turn),
    loss_chars and loss_sha256 (all text under the loss mask, unescaped) and formatted_chars.
    """
    text = F.array_join(F.transform("segments", lambda s: s.text), "")
    turns = F.split(text, r"<\|turn\|>")
    new = F.slice(turns, F.col("repeated") + 2, F.greatest(F.size(turns) - 1 - F.col("repeated"), F.lit(0)))
    plain = F.transform(new, lambda t: F.concat(
        unescaped(F.substring_index(t, TEXT, 1)), F.lit("\n"),
        unescaped(F.regexp_replace(F.regexp_replace(t, r"(?s)^.*?<\|text\|>", ""), r"<\|end\|>$", "")), F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescaped(s.text))
    each = windows.select("key", "conv_id", F.struct(
        "window", F.array_join(plain, "").alias("turns"), F.array_join(learned, "").alias("loss")).alias("w"),
        F.size(new).alias("n"), F.length(text).alias("chars"))
    whole = each.groupBy("key").agg(F.any_value("conv_id").alias("conv_id"), F.sum("n").alias("n_turns"),
                                    F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list("w")).alias("w"))
    joined = lambda field: F.array_join(F.transform("w", lambda w: w[field]), "")
    return whole.select("conv_id", "n_turns", F.sha2(joined("turns"), 256).alias("turns_sha256"),
                        F.length(joined("loss")).cast("long").alias("loss_chars"),
                        F.sha2(joined("loss"), 256).alias("loss_sha256"), "formatted_chars")
