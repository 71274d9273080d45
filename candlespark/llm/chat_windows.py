"""Conversations as training texts of a bounded length, with a loss mask.

A conversation is cut between turns into windows by the running sum of its
turns' tokens. Each window starts with the conversation's system turn and the
turns just before it, so that no answer loses its context; these repeated
turns are masked, so that every assistant text is learned exactly once.

A turn is written as ``[INST]role[/INST]text</s>``. Control strings inside roles
and texts get a backslash after their bracket (one more if they have some), so a
text can neither end its turn nor speak for another role, and is restored
exactly by :func:`read_turns`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

#: Turns whose numbers agree after division by this are summed first, so that a
#: very long conversation is not summed up in one task.
BLOCK = 256


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)(/?s>|/?INST\])", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)(/?s>|/?INST\])", r"$1$2$3")


def word_tokens(text: Column) -> Column:
    """Words, a long one for every eight letters, and single signs: a measure close to what subword tokenizers give."""
    return F.regexp_count(text, F.lit(r"\w{1,8}|[^\w\s]"))


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """Windows of conversations: conv_id, window, text, n_repeated, loss_spans.

    ``turns`` has conv_id, turn, role and text; other columns are not read. A
    NULL role or text counts as empty, a NULL turn comes first, and rows that
    share a turn number (repeated rows too) all stay, ordered by role and text.
    ``tokens`` measures a turn's text; each turn costs four more for its marks.

    The first ``n_repeated`` turns of a window are the system turn and history
    (the turns before the window, up to ``history`` tokens). ``loss_spans``
    gives (start, length) of the assistant texts to be learned, in characters,
    from 1. New turns fill half of what system turn and history leave of
    ``budget``, up to one turn more, so a window exceeds the budget only where a
    single turn is longer than that half; such a turn is kept whole.
    """
    text = F.coalesce("text", F.lit(""))
    turns = turns.select(
        "conv_id", F.coalesce("turn", F.lit(-(2**62))).cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"), ((word_tokens(text) if tokens is None else tokens) + 4).cast("long").alias("tokens"),
    ).withColumn("block", F.floor(F.col("turn") / BLOCK))
    in_block = W.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(W.unboundedPreceding, 0)
    before = W.partitionBy("conv_id").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    first_system = F.min(F.when(F.col("role") == "system", F.struct("turn", "text", "tokens")))
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("sum"), first_system.alias("system"))
    blocks = blocks.select(
        F.col("conv_id").alias("of_conv"), F.col("block").alias("of_block"), F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"),
        F.min("system").over(W.partitionBy("conv_id")).alias("system"),
    )
    room = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0))) / 2))
    placed = (
        turns.withColumn("end", F.sum("tokens").over(in_block))
        .join(blocks, F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("block") == F.col("of_block")))
        .drop("of_conv", "of_block")
        .withColumn("end", F.col("end") + F.col("offset"))
        .withColumn("start", F.col("end") - F.col("tokens"))
        .withColumn("window", F.floor((F.col("end") - 1) / room))
    )
    starts = placed.groupBy("conv_id", "window").agg(F.min("start").alias("window_start"), F.first("system").alias("system"))
    starts = starts.select(F.col("conv_id").alias("of_conv"), F.col("window").alias("of_window"), "window_start", "system")
    # History starts at most ``history`` tokens before its window: in the same stretch of that length or the one before.
    stretch = lambda at: F.floor(F.col(at) / max(history, 1))
    reached = starts.withColumn("of_stretch", F.explode(F.array(stretch("window_start") - 1, stretch("window_start"))))
    is_system = (F.col("role") == "system") & (F.col("turn") == F.col("system.turn")) & (F.col("text") == F.col("system.text"))
    turn = lambda kind: F.struct(F.lit(kind).alias("kind"), "start", "role", "text").alias("part")
    new = placed.select("conv_id", "window", turn(2))
    tail = (
        placed.where(~F.coalesce(is_system, F.lit(False)))
        .drop("system")
        .join(reached, F.col("conv_id").eqNullSafe(F.col("of_conv")) & (stretch("start") == F.col("of_stretch")))
        .where((F.col("start") < F.col("window_start")) & (F.col("window_start") - F.col("start") <= history))
        .select("conv_id", F.col("of_window").alias("window"), turn(1))
    )
    # The system turn itself is new in the window that holds it.
    held = placed.where(is_system).select(F.col("conv_id").alias("in_conv"), F.col("window").alias("in_window")).distinct()
    system = (
        starts.where("system IS NOT NULL")
        .join(held, F.col("of_conv").eqNullSafe(F.col("in_conv")) & (F.col("of_window") == F.col("in_window")), "left_anti")
        .select(
            F.col("of_conv").alias("conv_id"), F.col("of_window").alias("window"),
            F.struct(F.lit(0).alias("kind"), F.lit(0).cast("long").alias("start"), F.lit("system").alias("role"), "system.text").alias("part"),
        )
    )
    windows = new.unionByName(tail).unionByName(system).groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    head = lambda p: F.concat(F.lit("[INST]"), escaped(p["role"]), F.lit("[/INST]"))
    pieces = F.transform(
        "parts",
        lambda p: F.struct(
            head(p).alias("head"), F.concat(escaped(p["text"]), F.lit("</s>")).alias("body"), ((p["kind"] == 2) & (p["role"] == "assistant")).alias("learn")
        ),
    )
    span = lambda at, p: F.struct((at + F.length(p["head"])).alias("start"), (F.length(p["body"]) - 4).alias("length"))
    none = F.array().cast("array<struct<start:int,length:int>>")
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(1).alias("at"), none.alias("spans")),
        lambda s, p: F.struct(
            (s["at"] + F.length(p["head"]) + F.length(p["body"])).alias("at"),
            F.concat(s["spans"], F.when(p["learn"], F.array(span(s["at"], p))).otherwise(none)).alias("spans"),
        ),
        lambda s: s["spans"],
    )
    return windows.withColumn("pieces", pieces).select(
        "conv_id",
        "window",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.size(F.filter("parts", lambda p: p["kind"] < 2)).alias("n_repeated"),
        spans.alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a window's text: an array of (role, text), as they were before escaping."""
    part = lambda t, i: unescaped(F.regexp_extract(t, r"(?s)^\[INST\](.*?)\[/INST\](.*)$", i))
    ended = F.split(text, "</s>")
    return F.transform(F.slice(ended, 1, F.size(ended) - 1), lambda t: F.struct(part(t, 1).alias("role"), part(t, 2).alias("text")))


def read_loss(text: Column, spans: Column) -> Column:
    """The texts under the loss mask, in order, as they were before escaping."""
    return F.transform(spans, lambda s: unescaped(F.substr(text, s["start"], s["length"])))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold: a check that no turn is lost, doubled or altered.

    conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per
    turn), loss_chars, loss_sha256 (of all text to be learned), formatted_chars.
    """
    new = F.transform(
        F.slice(read_turns(F.col("text")), F.col("n_repeated") + 1, F.size(read_turns(F.col("text")))),
        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")),
    )
    read = windows.select(
        "conv_id", "window", F.length("text").alias("chars"), F.size(new).alias("n"), F.array_join(new, "").alias("turns"),
        F.array_join(read_loss(F.col("text"), F.col("loss_spans")), "").alias("loss"),
    )
    joined = lambda part: F.array_join(F.transform("windows", lambda w: w[part]), "")
    whole = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window", "turns", "loss"))).alias("windows"),
        F.sum("n").cast("long").alias("n_turns"), F.sum("chars").cast("long").alias("formatted_chars"),
    )
    return whole.select(
        "conv_id", "n_turns", F.sha2(joined("turns"), 256).alias("turns_sha256"), F.length(joined("loss")).cast("long").alias("loss_chars"),
        F.sha2(joined("loss"), 256).alias("loss_sha256"), "formatted_chars",
    )
