"""Connected components of a link table, by distributed union-find.

Each round hangs every node on the smallest node it can see, first over the
links to larger nodes and then over those to smaller ones. Trees flatten to
stars within a logarithmic number of rounds. A round is two joins and two
aggregates; no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.shared import checkpointed


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Rows (node, root) for every linked node but the smallest of its component.

    Self-links, repeated links and links with a null end are ignored; an empty
    link table gives an empty result.
    """
    a, b = F.col(left), F.col(right)
    links = links.filter(a.isNotNull() & b.isNotNull() & (a != b))
    links = checkpointed(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = _state(links)
    while before[0]:
        seen = links.select("node", "root").union(links.select("root", "node"))
        lowest = seen.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        hung = (links.join(lowest.withColumnRenamed("node", "root"), "root")
                .select("node", F.col("low").alias("root")).distinct())
        lowest = hung.groupBy("node").agg(F.min("root").alias("low"))
        moved = hung.join(lowest, "node").filter("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = checkpointed(moved.union(lowest).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    return links
