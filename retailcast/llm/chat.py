"""Format conversations as training windows of bounded length.

Running sums of turn lengths place every turn in a window, so that a window
holds whole turns.  Each window starts with the conversation's system turn
and the last turns before it; these are context and carry no loss.  Every
assistant turn is a target exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>\n"
TURN_COST = 4  # tokens for the marks around a turn
SECTION = 1024  # turns; a longer conversation is cut there first, so no task needs all of it


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|`` and so on, so that no text holds a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on its mark's line, so its line breaks are written out."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), _escape_role(turn["role"]), F.lit("\n"))


def chat_windows(turns: DataFrame, window_tokens: int = 1024, history_tokens: int = 128) -> DataFrame:
    """One row per window: ``text`` and the ranges of it that carry loss.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    New turns start within ``window_tokens`` of each other, and turns that
    start within ``history_tokens`` before a window are repeated in it.  A
    longer turn is kept whole.  Null texts and roles are empty; rows with a
    null conv_id form one conversation; null turns come first, and rows of
    the same turn are ordered by role and text.

    ``context`` counts the turns at the start that carry no loss, and
    ``loss`` lists (start, length) in code points.  (section, window) orders
    the windows of a conversation.
    """
    rows = turns.select(
        "conv_id",
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("null")).alias("conv"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("section", F.coalesce(F.floor(F.col("turn") / SECTION), F.lit(-(1 << 60))))
    cost = (F.regexp_count("text", F.lit(r"\S+")) + TURN_COST).cast("long")
    section = Window.partitionBy("conv", "section")
    order = section.orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("cost", cost).withColumns({
        "start": F.sum("cost").over(order) - F.col("cost"),
        "total": F.sum("cost").over(section),
    }).withColumn("window", F.floor(F.col("start") / window_tokens))
    placed = placed.withColumn("next_start", F.max(F.col("start") + F.col("cost")).over(Window.partitionBy("conv", "section", "window")))
    again = (F.col("next_start") < F.col("total")) & (F.col("next_start") - F.col("start") <= history_tokens)
    uses = F.array_compact(F.array(
        F.struct(F.col("window").alias("window"), F.lit(False).alias("repeated")),
        F.when(again, F.struct(F.floor(F.col("next_start") / window_tokens).alias("window"), F.lit(True).alias("repeated"))),
    ))
    used = placed.withColumn("use", F.explode(uses)).select("conv_id", "conv", "section", "start", "turn", "role", "text", "use.*")
    windows = used.groupBy("conv", "section", "window").agg(
        F.first("conv_id").alias("conv_id"), F.sort_array(F.collect_list(F.struct("start", "turn", "role", "text", "repeated"))).alias("turns"))

    systems = rows.where("role = 'system'").groupBy("conv").agg(F.min(F.struct("section", "turn", "role", "text")).alias("system"))
    first = F.col("turns")[0]
    earlier = F.struct(F.col("system.section"), F.col("system.turn")) < F.struct(F.col("section"), first["turn"])
    missing = F.col("system").isNotNull() & earlier
    joined = windows.join(systems, "conv", "left")
    head = F.when(missing, F.array(F.struct(
        F.lit(-1).cast("long").alias("start"), F.col("system.turn").alias("turn"), F.col("system.role").alias("role"),
        F.col("system.text").alias("text"), F.lit(True).alias("repeated"))))
    joined = joined.withColumn("turns", F.when(missing, F.concat(head, "turns")).otherwise(F.col("turns")))

    parts = F.transform("turns", lambda t: F.struct(
        _head(t).alias("head"), escape(t["text"]).alias("body"), ((t["role"] == "assistant") & ~t["repeated"]).alias("target")))
    ranges = F.aggregate(
        "parts",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(CLOSE)).alias("at"),
            F.when(p["target"], F.concat(done["loss"], F.array(F.struct(
                (done["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))))
            .otherwise(done["loss"]).alias("loss")),
    )
    return joined.withColumn("parts", parts).select(
        "conv_id", "section", "window",
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("context"),
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "").alias("text"),
        ranges["loss"].alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Conversations read back from formatted windows.

    Returns per conversation its turns as one string (role, line break,
    text, line break), their number, and the texts under the loss ranges
    joined without a separator.
    """
    parts = F.split("text", r"<\|end\|>\n")
    blocks = F.slice(parts, F.col("context") + 1, F.size(parts) - 1 - F.col("context"))

    def turn(block: Column) -> Column:
        body = F.substr(block, F.lit(len(OPEN) + 1))
        line = F.instr(body, F.lit("\n"))
        return F.concat(_unescape_role(F.substr(body, F.lit(1), line - 1)), F.lit("\n"), unescape(F.substr(body, line + 1)), F.lit("\n"))

    read = windows.select(
        "conv_id", "section", "window",
        F.length("text").cast("long").alias("chars"),
        F.transform(blocks, turn).alias("turns"),
        F.array_join(F.transform("loss", lambda r: unescape(F.substr(F.col("text"), r["start"] + 1, r["length"]))), "").alias("loss"),
    )
    in_order = F.sort_array(F.collect_list(F.struct("section", "window", "turns", "loss")))
    return read.groupBy("conv_id").agg(in_order.alias("windows"), F.sum("chars").alias("formatted_chars")).select(
        "conv_id",
        F.aggregate("windows", F.lit(0).cast("long"), lambda n, w: n + F.size(w["turns"])).alias("n_turns"),
        F.array_join(F.transform("windows", lambda w: F.array_join(w["turns"], "")), "").alias("turns"),
        F.array_join(F.transform("windows", lambda w: w["loss"]), "").alias("loss"),
        "formatted_chars",
    )
