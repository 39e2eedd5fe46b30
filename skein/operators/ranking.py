"""Row numbers within groups that stay balanced when one group holds most of the rows.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sends each group to one task. Here
the rows are range-partitioned on ``(g, k)`` instead, so a hot group is cut into many
partitions. Each row's position is its partition's offset (from per-partition counts, at most
one row per partition) plus its index inside the sorted partition. The group's first position
is found per ``(partition, group)``, which is small, and joined back on that pair, so no step
gathers a whole group in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.sources.sinks import cut_lineage

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def row_number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Append ``name``: 1-based position of each row within ``group`` by ``order``.

    ``order`` must make rows unique within a group (add a tie-breaking key), which makes the
    numbering deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in [*group, *order]]
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    # Pin the partition assignment and indexes before they are used twice.
    ordered = cut_lineage(ordered).withColumn(
        "_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _PART_SHIFT)
    )
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_off")
    placed = ordered.join(F.broadcast(offsets), "_part").withColumn("_global", F.col("_off") + F.col("_local"))
    firsts = placed.groupBy("_part", *group).agg(F.min("_global").alias("_pmin"))
    starts = firsts.groupBy(*group).agg(F.min("_pmin").alias("_start"))
    firsts = firsts.join(starts, list(group)).select("_part", *group, "_start")
    return (
        placed.join(firsts, ["_part", *group])
        .withColumn(name, F.col("_global") - F.col("_start") + 1)
        .drop("_part", "_mono", "_local", "_off", "_global", "_start")
    )
