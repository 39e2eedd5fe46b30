"""Prefix trie of branched conversations, from fingerprints that can be composed.

A branched conversation opens with the first turns of another one, its head, and goes on with its own
turns. Serving or training on such conversations computes shared openings once if they are known, so the
trie says which openings are shared, by how many conversations, and how much text that saves.

The texts of branches are never put together. A sequence of turns has a fingerprint, a polynomial in the
hashes of its turns, and the fingerprint of two sequences in a row follows from those of the parts and
their lengths. One pass of running sums over the original conversations therefore gives the fingerprint of
every opening of every branch. Equal fingerprints of equal depth make one node. Each node then checks that
all its members have the same parent and refer to the same last turn, and turns that share a reference are
compared as texts, so a clash of fingerprints is noticed; the trie is then built again with other hashes.

Sums over subtrees need no walk through the trie. A node is named by its smallest conversation, and the
nodes named by one conversation are its deepest ones. So every other member of a node has all nodes that
it names below that node, and adds their sum as a whole.

Defined results for odd input: rows without a conversation id are left out; turns are ordered by turn
number, null first, and then by a hash of their content; a null role or text counts as empty; branches of
a missing conversation have no head; a conversation without turns ends at the root.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.skew import lookup, sums_before
from skein.operators.ranking import row_number_within
from skein.sources.sinks import cut_lineage

PRIME = (1 << 31) - 1
LANES = 4
IDS_PER_CHUNK = 4096
_KEY = ["depth", "print_a", "print_b"]


def _power(base: int, exponent: Column) -> Column:
    """``base`` to the given power (below 2^31), modulo ``PRIME``."""
    result = F.lit(1).cast("long")
    for bit in range(31):
        factor = F.when(exponent.bitwiseAND(1 << bit) != 0, pow(base, 1 << bit, PRIME)).otherwise(1)
        result = result * factor % PRIME
    return result


def _bases(seed: int) -> list[int]:
    return [random.Random(seed * LANES + lane).randrange(1 << 20, PRIME) for lane in range(LANES)]


def _packed(lanes: list[Column], names: tuple[str, str]) -> list[Column]:
    """Four values below 2^31 as two longs."""
    a, b, c, d = lanes
    return [(a * (PRIME + 1) + b).alias(names[0]), (c * (PRIME + 1) + d).alias(names[1])]


def numbered_turns(turns: DataFrame, seed: int, hash_bits: int = 64) -> DataFrame:
    """Turns as ``(conv_id, place, turn_a, turn_b, chars)`` with ``place`` from 1, without their texts.

    ``turn_a`` and ``turn_b`` are the reference of a turn: equal for equal roles and texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    unused = 64 - hash_bits
    refs = [F.shiftrightunsigned(F.xxhash64(F.lit(2 * seed + i), role, text), unused) for i in (0, 1)]
    keyed = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", refs[0].alias("turn_a"), refs[1].alias("turn_b"), F.length(text).cast("long").alias("chars")
    )
    order = [F.col("turn").asc_nulls_first(), "turn_a", "turn_b"]
    return row_number_within(keyed, ["conv_id"], order, "place").drop("turn")


def references_hold(turns: DataFrame, seed: int, hash_bits: int = 64) -> bool:
    """Whether turns with the same reference are always equal as texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    unused = 64 - hash_bits
    refs = [F.shiftrightunsigned(F.xxhash64(F.lit(2 * seed + i), role, text), unused) for i in (0, 1)]
    whole = F.struct(role, text)
    clashes = turns.groupBy(*refs).agg(F.min(whole).alias("low"), F.max(whole).alias("high")).filter("low <> high")
    return clashes.isEmpty()


def _memberships(turns: DataFrame, heads: DataFrame, seed: int) -> DataFrame:
    """One row per branch and opening: fingerprints of the opening and of its parent, and its last turn."""
    bases = _bases(seed)
    terms = {}
    for lane, base in enumerate(bases):
        value = F.pmod(F.xxhash64(F.lit(lane), "turn_a", "turn_b"), F.lit(PRIME))
        terms[f"t{lane}"] = value * _power(base, F.col("place")) % PRIME
    hashed = cut_lineage(sums_before(turns.withColumns(terms), "conv_id", "place", list(terms)))
    lanes = range(LANES)
    before = [F.col(f"t{i}_before") % PRIME for i in lanes]
    through = [(F.col(f"t{i}_before") + F.col(f"t{i}")) % PRIME for i in lanes]
    lengths = hashed.groupBy("conv_id").agg(F.max("place").alias("length"))
    ends = cut_lineage(hashed.select("conv_id", "place", *[s.alias(f"s{i}") for i, s in enumerate(through)]))

    plans = heads.join(lengths, "conv_id", "left").join(
        lengths.select(F.col("conv_id").alias("head_id"), F.col("length").alias("head_length")), "head_id", "left"
    )
    plans = cut_lineage(
        plans.select(
            "conv_id",
            "head_id",
            F.least("head_turns", F.coalesce("head_length", F.lit(0))).cast("long").alias("taken"),
            F.col("head_turns").cast("long").alias("skipped"),
            F.greatest(F.coalesce("length", F.lit(0)) - F.col("head_turns"), F.lit(0)).alias("own"),
        )
    )
    zero = F.lit(0).cast("long")
    root = plans.select(
        "conv_id",
        zero.alias("depth"),
        *[zero.alias(c) for c in ("print_a", "print_b", "parent_a", "parent_b", "turn_a", "turn_b", "chars")],
        (F.col("taken") + F.col("own") == 0).alias("is_end"),
    )

    last = ["turn_a", "turn_b", "chars"]
    openings = hashed.select(
        F.col("conv_id").alias("head_id"),
        F.col("place").alias("depth"),
        *_packed(through, ("print_a", "print_b")),
        *_packed(before, ("parent_a", "parent_b")),
        *last,
    )
    wanted = plans.filter("taken > 0").select(
        "conv_id", "head_id", F.explode(F.sequence(F.lit(1).cast("long"), "taken")).alias("depth"), "taken", "own"
    )
    in_head = lookup(cut_lineage(wanted), cut_lineage(openings), ["head_id", "depth"]).select(
        "conv_id", *_KEY, "parent_a", "parent_b", *last, ((F.col("depth") == F.col("taken")) & (F.col("own") == 0)).alias("is_end")
    )

    # What stands before the own turns: the head's sums, and the sums of the own turns that it replaces.
    def sums_at(ids: str, place: str, name: str) -> DataFrame:
        return ends.select(F.col("conv_id").alias(ids), F.col("place").alias(place), *[F.col(f"s{i}").alias(f"{name}{i}") for i in lanes])

    starts = (
        plans.filter("own > 0")
        .join(sums_at("head_id", "taken", "head"), ["head_id", "taken"], "left")
        .join(sums_at("conv_id", "skipped", "gone"), ["conv_id", "skipped"], "left")
        .select("conv_id", "taken", "skipped", "own", *[F.coalesce(f"{n}{i}", zero).alias(f"{n}{i}") for n in ("head", "gone") for i in lanes])
        .withColumns(
            {f"shift{i}": _power(pow(base, -1, PRIME), F.col("skipped") - F.col("taken")) for i, base in enumerate(bases)}
        )
    )

    def composed(sums: list[Column]) -> list[Column]:
        return [
            (F.col(f"head{i}") + F.pmod(s - F.col(f"gone{i}"), F.lit(PRIME)) * F.col(f"shift{i}")) % PRIME
            for i, s in enumerate(sums)
        ]

    own = lookup(hashed, cut_lineage(starts), ["conv_id"]).filter("place > skipped").select(
        "conv_id",
        (F.col("taken") + F.col("place") - F.col("skipped")).alias("depth"),
        *_packed(composed(through), ("print_a", "print_b")),
        *_packed(composed(before), ("parent_a", "parent_b")),
        *last,
        (F.col("place") - F.col("skipped") == F.col("own")).alias("is_end"),
    )
    return root.unionByName(in_head).unionByName(own)


def _ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, ascending and joined by commas: ``(conv_id, depth, ends_sha256)``.

    Ids are joined in chunks of at most 4,096. One task then hashes the chunks of a node one after the other,
    as the digest of a long string allows no other way, and holds a single chunk at a time.
    """
    chunks = ends.groupBy("conv_id", "depth", F.expr(f"member div {IDS_PER_CHUNK}").alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("member")).cast("array<string>"), ",").alias("ids")
    )
    in_order = chunks.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "chunk")

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(batch["conv_id"], batch["depth"], batch["ids"]):
                if node == (conv_id, depth):
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (conv_id, depth), hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    return in_order.select("conv_id", "depth", "ids").mapInPandas(digests, "conv_id long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, heads: DataFrame, hash_bits: int = 64) -> DataFrame:
    """One row per distinct opening of the branched conversations.

    ``turns`` has ``(conv_id, turn, role, text)`` and ``heads`` one row ``(conv_id, head_id, head_turns)`` per
    branch: it opens with the first ``head_turns`` turns of ``head_id``, or as many as there are, in place of
    as many turns of its own. Columns: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` of the whole subtree (code points of shared
    turns that need not be repeated), ``ends_sha256``. ``hash_bits`` is for testing clashes.
    """
    for seed in count():
        # Later attempts use whole hashes: only a clash leads there.
        bits = hash_bits if seed == 0 else 64
        numbered = cut_lineage(numbered_turns(turns, seed, bits))
        members = cut_lineage(_memberships(numbered, heads, seed))
        same = ["parent_a", "parent_b", "turn_a", "turn_b"]
        nodes = cut_lineage(
            members.groupBy(*_KEY).agg(
                F.min("conv_id").alias("node_id"),
                F.count("*").alias("n_convs"),
                F.first("chars").alias("chars"),
                *[F.min(c).alias(c) for c in same],
                *[F.max(c).alias(f"other_{c}") for c in same],
            )
        )
        clash = F.lit(False)
        for column in same:
            clash = clash | (F.col(column) != F.col(f"other_{column}"))
        if nodes.filter(clash).isEmpty() and references_hold(turns, seed, bits):
            break

    names = cut_lineage(nodes.select(*_KEY, "node_id"))
    parents = names.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("print_a").alias("parent_a"),
        F.col("print_b").alias("parent_b"),
        F.col("node_id").alias("parent_conv_id"),
    )
    own = ["node_id", "depth", "n_convs", "chars"]
    below = lookup(nodes.filter("depth > 0"), cut_lineage(parents), ["depth", "parent_a", "parent_b"])
    linked = cut_lineage(
        below.select(*own, "parent_conv_id").unionByName(
            nodes.filter("depth = 0").select(*own, F.lit(None).cast("long").alias("parent_conv_id"))
        )
    )
    children = linked.groupBy(F.col("parent_conv_id").alias("node_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    weighed = linked.join(children, ["node_id", "depth"], "left").select(
        *own[:3],
        "parent_conv_id",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    weighed = cut_lineage(sums_before(cut_lineage(weighed), "node_id", "depth", ["leaves", "saved"]))
    named = cut_lineage(
        weighed.groupBy(F.col("node_id").alias("conv_id")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    )

    placed = cut_lineage(lookup(members.select("conv_id", *_KEY, "is_end"), names, _KEY).select("conv_id", "node_id", "depth", "is_end"))
    others = (
        lookup(placed.filter("conv_id <> node_id"), named, ["conv_id"])
        .groupBy("node_id", "depth")
        .agg(F.sum("leaves").alias("other_leaves"), F.sum("saved").alias("other_saved"))
    )
    digests = _ends_digests(placed.filter("is_end").select(F.col("node_id").alias("conv_id"), "depth", F.col("conv_id").alias("member")))
    totals = named.withColumnsRenamed({"conv_id": "node_id", "leaves": "all_leaves", "saved": "all_saved"})
    nothing = F.lit(0).cast("long")
    return (
        lookup(weighed, totals, ["node_id"])
        .join(others, ["node_id", "depth"], "left")
        .withColumnRenamed("node_id", "conv_id")
        .join(digests, ["conv_id", "depth"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            (F.col("all_leaves") - F.col("leaves_before") + F.coalesce("other_leaves", nothing)).alias("n_leaves"),
            (F.col("all_saved") - F.col("saved_before") + F.coalesce("other_saved", nothing)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
