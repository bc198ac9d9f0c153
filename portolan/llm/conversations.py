"""Conversations as streams of turns.

The turns of a conversation are put in order by Spark's sort and then pass a
task one after the other, so a task holds one conversation at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def turns_in_order(turns: DataFrame, conversations: DataFrame | None, **values: Column) -> DataFrame:
    """conv_id, ``said`` and ``values`` of all turns, those of a conversation together and by turn, nulls first.

    Turns with the same number follow in the order of their values. ``conversations``
    may name conversations (conv_id) without turns; each gets one row more, first of
    all, that is not ``said``.
    """
    values = {"turn": F.col("turn"), **values}
    rows = turns.select("conv_id", F.lit(True).alias("said"), *[value.alias(name) for name, value in values.items()])
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("said")).distinct(), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "said", *values)
