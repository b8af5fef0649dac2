"""Conversations as one row each, with their turns in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows ``conv_id, turn, role, text``.

    ``turns`` is an array of ``role, text`` by turn, a null turn first; equal turn
    numbers are ordered by role, then text.  Null roles and texts become empty, and
    repeated rows stay repeated.  A conversation is one row, so it must fit one task.
    """
    parts = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = F.sort_array(F.collect_list(parts))
    return conversations.groupBy("conv_id").agg(
        F.transform(in_order, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
