"""Mixing sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of ``block_rows`` documents. A source with weight ``w`` must have
its ``k``-th block (from 0) placed no earlier than slot ``floor(k / w)`` and before slot
``ceil((k + 1) / w)``. Taking, slot by slot, the released block with the earliest deadline meets
all deadlines when the weights sum to one, so in every prefix of the mix each source is less
than one block away from its target share, until a source runs out of documents.

Release times and deadlines are exact whole-number quotients of the weights, so nothing adds up
however long the mix gets, and every source has a weight of its own however many there are. The
driver plans one entry per block; documents find their block from their rank within their source.

Every document is placed exactly once; once a source has run out, the others go on in their own
slots. A null source is a source like any other. Ranks follow a hash of the whole row, so documents
of a source come in a random yet repeatable order, and rows that repeat each other take adjacent
ranks. A table without rows gives an empty mix.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.sources.lines import read_table

BLOCK_ROWS = 16
SMOOTHING = 0.7
ROWS_PER_BUCKET = 50_000
LEAST_BUCKETS = 256
WEIGHT_UNITS = 1 << 53


def fair_order(weights: list[float], blocks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Earliest-deadline-first order of all blocks: the source and the block number of each place.

    Source ``i`` has weight ``weights[i]``, relative to the others, and ``blocks[i]`` blocks.
    """
    whole = sum(weights)
    units = [max(1, round(w / whole * WEIGHT_UNITS)) if whole else 1 for w in weights]
    total = sum(units)
    waiting = [(0, source, 0) for source, n in enumerate(blocks) if n]
    ready: list[tuple[int, int, int]] = []
    sources = np.empty(sum(blocks), dtype=np.int32)
    numbers = np.empty(len(sources), dtype=np.int64)
    slot = 0
    for place in range(len(sources)):
        if not ready:  # sources that have run out leave slots empty
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // units[source]), source, block))
        _, source, block = heapq.heappop(ready)
        sources[place], numbers[place] = source, block
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, ((block + 1) * total // units[source], source, block + 1))
        slot += 1
    return sources, numbers


def smoothed_weights(rows: dict[str | None, int], smoothing: float = SMOOTHING) -> dict[str | None, float]:
    """Target weight ``rows ** smoothing`` of every source.

    Smoothing below one gives small sources more than their natural share.
    """
    return {source: float(n) ** smoothing for source, n in rows.items()}


def mixed(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    source_col: str = "source",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``docs`` with column ``mix_position``: its place in the mix, unique but not gapless.

    ``weights`` gives the target weight of each source; each source it does not name has the
    smallest weight given. Without it, :func:`smoothed_weights` sets the targets. The same rows and
    columns get the same places again. An existing column ``mix_position`` is replaced.
    """
    spark = docs.sparkSession
    counted = docs.groupBy(F.col(source_col).alias("source")).count().collect()
    rows = {r["source"]: r["count"] for r in sorted(counted, key=lambda r: (r["source"] is None, r["source"]))}
    if weights is None:
        weights = smoothed_weights(rows)
    least = min(weights.values(), default=1.0)
    sources, numbers = fair_order(
        [weights.get(source, least) for source in rows], [-(-n // block_rows) for n in rows.values()]
    )
    order = spark.createDataFrame(
        pa.table({"source_no": sources, "block": numbers, "slot": np.arange(len(sources))})
    )
    numbered = spark.createDataFrame(
        pa.table({"source": pa.array(list(rows)), "source_no": np.arange(len(rows), dtype=np.int32)})
    )

    buckets = max(LEAST_BUCKETS, -(-sum(rows.values()) // ROWS_PER_BUCKET))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "mix_position"]
    row_hash = F.xxhash64(*columns)
    keyed = docs.select(
        F.struct(*columns).alias("row"),
        F.col(source_col).alias("source"),
        row_hash.alias("row_hash"),
        F.pmod(row_hash, F.lit(buckets)).alias("bucket"),
    )
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        keyed.groupBy("source", "bucket")
        .agg(F.count("*").alias("part_rows"))
        .withColumn("rows_before", F.coalesce(F.sum("part_rows").over(before), F.lit(0)))
    )
    # A source's slots rise with its blocks, so sorted they stand in the order of the blocks.
    first, last = F.col("rows_before"), F.col("rows_before") + F.col("part_rows") - 1
    slots = (
        parts.join(numbered, parts["source"].eqNullSafe(numbered["source"]))
        .select(
            parts["source"].alias("part_source"),
            F.col("bucket").alias("part_bucket"),
            "rows_before",
            "source_no",
            F.explode(F.sequence(F.floor(first / block_rows), F.floor(last / block_rows))).alias("block"),
        )
        .join(order, ["source_no", "block"])
        .groupBy("part_source", "part_bucket", "rows_before")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    )
    inside = Window.partitionBy("source", "bucket").orderBy("row_hash")
    rank = F.col("rows_before") + F.col("part_rank")
    nth = F.floor(rank / block_rows) - F.floor(first / block_rows)
    return (
        keyed.withColumn("part_rank", F.row_number().over(inside) - 1)
        .join(slots, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("bucket") == F.col("part_bucket")))
        .select(
            "row.*",
            (F.get("slots", nth.cast("int")) * block_rows + rank % block_rows).alias("mix_position"),
        )
    )


def in_mixed_order(
    docs: DataFrame, weights: dict[str | None, float] | None = None, keep_position: bool = False
) -> DataFrame:
    """``docs`` sorted by their place in the mix, so that files written from it follow the mix.

    Readers may take files in another order; ``keep_position`` keeps the column ``mix_position``.
    """
    placed = mixed(docs, weights)
    ordered = placed.repartitionByRange("mix_position").sortWithinPartitions("mix_position")
    return ordered if keep_position else ordered.drop("mix_position")


def run_mix(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document of ``documents`` in a mix with smoothed source weights."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "n_chars")
    return mixed(docs).select("doc_id", "source", "mix_position")
