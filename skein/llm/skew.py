"""Joins and running sums that stay balanced when one key holds a large part of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.sources.sinks import cut_lineage

SUPPORT = 0.001
SUM_CHUNK = 1 << 16


def lookup(rows: DataFrame, values: DataFrame, keys: Sequence[str], support: float = SUPPORT) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has at most one row for each key.

    Keys that hold more than ``support`` of the rows are joined where the rows are read: there are
    at most ``1 / support`` of them, so their values are broadcast whatever the size of the tables.
    Both inputs are read more than once and should be stored tables.
    """
    keys = list(keys)
    frequent = rows.groupBy(*keys).count().filter(F.col("count") > rows.count() * support).drop("count")
    hot = F.broadcast(cut_lineage(values.join(F.broadcast(frequent), keys)))
    rest = rows.join(hot.select(*keys), keys, "left_anti").join(values, keys)
    return rows.join(hot, keys).unionByName(rest)


def sums_before(df: DataFrame, group: str, position: str, columns: Sequence[str]) -> DataFrame:
    """Append ``<column>_before``: the sum over the group's rows at smaller positions.

    Positions are distinct whole numbers within a group. A group is summed in chunks of positions,
    whose totals, at most one for 65,536 positions, are summed and broadcast.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(position) / SUM_CHUNK))
    earlier = (Window.unboundedPreceding, -1)
    totals = chunked.groupBy(group, "_chunk").agg(*[F.sum(c).alias(c) for c in columns])
    in_order = Window.partitionBy(group).orderBy("_chunk").rowsBetween(*earlier)
    offsets = totals.select(group, "_chunk", *[F.sum(c).over(in_order).alias(f"_{c}") for c in columns])
    # Only groups that go on past their first chunk have offsets.
    offsets = offsets.filter(F.col(f"_{columns[0]}").isNotNull())
    in_chunk = Window.partitionBy(group, "_chunk").orderBy(position).rowsBetween(*earlier)
    zero = F.lit(0).cast("long")
    return (
        chunked.select("*", *[F.coalesce(F.sum(c).over(in_chunk), zero).alias(f"{c}_before") for c in columns])
        .join(F.broadcast(offsets), [group, "_chunk"], "left")
        .withColumns({f"{c}_before": F.col(f"{c}_before") + F.coalesce(f"_{c}", zero) for c in columns})
        .drop("_chunk", *[f"_{c}" for c in columns])
    )
