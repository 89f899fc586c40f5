"""Preference examples from pairs of a chosen and a rejected conversation.

The longest run of turns that both conversations begin with becomes the
prompt, rendered once.  What follows becomes two completions, each with a mask
of the parts to learn from: what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def heading(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.lit("\n"))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        heading(t["role"]), t["text"], F.lit(TURN_END))), "")


def learned_spans(turns: Column) -> Column:
    """(start, end) character offsets of assistant text and its closing mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(heading(turn["role"]))
        end = begin + F.length(turn["text"]) + F.lit(len(TURN_END))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def conversation_turns(turns: DataFrame, id_col: str) -> DataFrame:
    """(id, turns): each conversation's turns in order.

    Null roles and texts read as empty; equal turn numbers go by role and text.
    A conversation is one training example, so its turns fit one task.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def preference_examples(chosen: DataFrame, rejected: DataFrame, id_col: str = "pair_id") -> DataFrame:
    """(id, shared_turns, prompt, and for both sides completion and spans).

    Both tables have (id, turn, role, text).  A pair needs both sides; pairs of
    equal conversations are left out, since they prefer nothing.  A side that
    ends with the prompt has an empty completion.  Null ids pair with nothing.
    """
    sides = (conversation_turns(chosen, id_col).withColumnRenamed("turns", "chosen")
             .join(conversation_turns(rejected, id_col).withColumnRenamed("turns", "rejected"), "id"))
    both = F.least(F.size("chosen"), F.size("rejected"))

    def turn(side: str, i: Column) -> Column:
        one = F.get(F.col(side), i)
        return F.struct(one["role"].alias("role"), one["text"].alias("text"))

    differs = F.filter(F.sequence(F.lit(0), both), lambda i: (i == both) | (turn("chosen", i) != turn("rejected", i)))
    split = sides.withColumn("shared_turns", F.element_at(differs, 1))
    split = split.where((F.col("shared_turns") < F.size("chosen")) | (F.col("shared_turns") < F.size("rejected")))
    rest = {side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1)))
            for side in ("chosen", "rejected")}
    return split.select(
        "id", "shared_turns", rendered(F.slice("chosen", F.lit(1), F.col("shared_turns"))).alias("prompt"),
        *[c for side, turns in rest.items()
          for c in (rendered(turns).alias(f"{side}_completion"), learned_spans(turns).alias(f"{side}_spans"))])
