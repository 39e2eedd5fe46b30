"""Connected components of a link table, by alternating star contractions.

Each round links every neighbour of a node to the smallest one, first towards larger nodes and then
towards smaller ones, until the links form stars around the smallest node of each component. The
number of links never grows, and the number of rounds grows with the logarithm of the component
size. Every round is written to the checkpoint folder, so a lost executor repeats one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.sources.sinks import cut_lineage


def _star(links: DataFrame, towards_smaller: bool) -> DataFrame:
    """One contraction of ``(a, b)`` links with ``a > b``."""
    if towards_smaller:
        sides = links
    else:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centres = sides.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("centre")
    )
    kept = sides if towards_smaller else sides.filter("b > a")
    moved = kept.join(centres, "a").select(F.col("b").alias("a"), F.col("centre").alias("b"))
    if towards_smaller:
        moved = moved.unionByName(centres.select("a", F.col("centre").alias("b")))
    return moved.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``(node, component)``.

    ``links`` has columns ``a`` and ``b``; their order, repeats and self-links don't matter, and
    links with a null end are ignored. Nodes without links have no row.
    """
    current = cut_lineage(
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = None
    while True:
        mark = current.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if mark == state:
            break
        state = mark
        current = cut_lineage(_star(_star(current, False), True))
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
