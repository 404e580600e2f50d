"""Preference data from pairs of conversations, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def render(role: Column, text: Column) -> Column:
    """One turn as chat text: the role on its own line, then the message."""
    return F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(CLOSE))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Split paired conversations into their common prompt and two completions.

    Both tables hold turns (conv_id, turn, role, text); conversations with the same
    conv_id form a pair. The longest common prefix of turns is rendered once as the
    prompt; what follows is rendered for each side. The result has one row per rendered
    turn: conv_id, part (``prompt``, ``chosen`` or ``rejected``), position, role, rendered
    and trained. Only assistant turns of a completion are trained on; every other
    turn is masked. Reading a part's rows by position gives its text, and no
    conversation is ever gathered into one row, however long it is.

    Turns are ordered by ``turn``, with exact copies and rows that repeat a turn counted
    once (the smallest role and text). Null roles or texts count as empty. Turns without a
    conv_id or number are left out. A conversation that stands on one side only has no common
    prompt, and two equal conversations are all prompt.
    """
    sides = [side.where("conv_id is not null and turn is not null").select(
        "conv_id", "turn", F.lit(name).alias("side"), F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
        for name, side in (("chosen", chosen), ("rejected", rejected))]
    said = lambda side: F.min(F.when(F.col("side") == side, F.col("said"))).alias(side)
    turns = sides[0].union(sides[1]).groupBy("conv_id", "turn").agg(said("chosen"), said("rejected"))
    parts = turns.groupBy("conv_id").agg(F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("parts_at"))
    common = F.col("parts_at").isNull() | (F.col("turn") < F.col("parts_at"))
    one = lambda part, column: F.struct(F.lit(part).alias("part"), F.col(column).alias("said"))
    rows = turns.join(parts, "conv_id").withColumn("shown", F.when(common, F.array(one("prompt", "chosen"))).otherwise(
        F.array(one("chosen", "chosen"), one("rejected", "rejected"))))
    rows = rows.select("conv_id", "turn", F.explode("shown").alias("shown")).where("shown.said is not null")
    role, part = F.col("shown.said.role"), F.col("shown.part")
    return rows.select("conv_id", part.alias("part"), F.col("turn").alias("position"), role.alias("role"),
                       render(role, F.col("shown.said.text")).alias("rendered"), ((part != "prompt") & (role == "assistant")).alias("trained"))
