"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farescope.llm.tables import stored, unbroadcast


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every id that occurs in ``links`` (one, other).

    Returns id and component, an id of that component that all its members share.
    In every round each group joins the smallest group it is linked to. Only groups
    that are smaller than all their neighbours remain, half of them at most, so even
    long chains take few rounds. Links may repeat, and an id may be linked to itself.
    """
    links = stored(links.select("one", "other").distinct(), "links")
    both = links.unionByName(links.select(F.col("other").alias("one"), F.col("one").alias("other")))
    groups = stored(both.select(F.col("one").alias("id"), F.col("one").alias("component")).distinct(), "components")
    links = links.where("one != other")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("other").alias("one"), F.col("one").alias("other")))
        moves = both.groupBy("one").agg(F.min("other").alias("to")).where("to < one")
        for _ in range(3):  # a group may join one that moves itself; follow it for eight steps
            moves = stored(moves, "component-moves")
            onward = moves.select(F.col("one").alias("to"), F.col("to").alias("beyond"))
            moves = moves.join(unbroadcast(onward), "to", "left").select("one", F.coalesce("beyond", "to").alias("to"))
        moves = stored(moves, "component-moves")
        groups = stored(_moved(groups, "component", moves), "components")
        links = stored(_moved(_moved(links, "one", moves), "other", moves).where("one != other").distinct(), "links")
    return groups


def _moved(table: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """``table`` with the values of ``column`` replaced as ``moves`` (one, to) say."""
    ways = moves.select(F.col("one").alias(column), F.col("to").alias("moved_to"))
    return table.join(unbroadcast(ways), column, "left").withColumn(column, F.coalesce("moved_to", column)).drop("moved_to")
