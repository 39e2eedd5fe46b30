"""Exact integer folds.

``F.product`` multiplies in double precision and loses exactness past 2^53, so products and
least common multiples are folded in ``decimal(38,0)``. The folds run over lists that are
bounded by the shape of one record (colours of one game, numbers around one cell, starts of one
network), never over an unbounded group. A result that does not fit its type, or that takes in a value
which is not known, is null and never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(38,0)"

# Euclid on two longs needs at most 92 remainder steps (consecutive Fibonacci numbers).
_EUCLID_STEPS = 93


def product_of(values: Column) -> Column:
    """Exact product of an array column, as decimal(38,0); 1 for an empty array, null if it does not fit."""
    return F.aggregate(
        values,
        F.lit(1).cast(DEC),
        lambda acc, x: F.try_multiply(acc, x.cast(DEC)).cast(DEC),
    )


def exact_product(col: Column) -> Column:
    """Aggregate: exact product of the values of a (small) group; null if one of them is."""
    return F.when(F.count(col) == F.count("*"), product_of(F.collect_list(col)))


def exact_sum(col: Column, to: str = DEC) -> Column:
    """Aggregate: exact sum of whole numbers as type ``to``; null if one of them is or it does not fit."""
    return F.when(F.count(col) == F.count("*"), F.try_sum(col.cast(DEC))).try_cast(to)


def gcd_long(a: Column, b: Column) -> Column:
    """Greatest common divisor of two non-negative longs."""
    start = F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))
    res = F.aggregate(
        F.sequence(F.lit(1), F.lit(_EUCLID_STEPS)),
        start,
        lambda s, _: F.when(s["b"] == 0, s).otherwise(
            F.struct(s["b"].alias("a"), (s["a"] % s["b"]).alias("b"))
        ),
    )
    return res["a"]


def inverse_mod(a: Column, m: Column) -> Column:
    """The x below ``m`` with ``a * x = 1`` modulo ``m``, for longs without a common divisor; 0 if ``m`` is 1."""

    def step(s, _):
        q = F.call_function("div", s["r"], s["next_r"])
        return F.when(s["next_r"] == 0, s).otherwise(
            F.struct(
                s["next_r"].alias("r"),
                (s["r"] - q * s["next_r"]).alias("next_r"),
                s["next_x"].alias("x"),
                (s["x"] - q * s["next_x"]).alias("next_x"),
            )
        )

    start = F.struct(
        m.cast("bigint").alias("r"),
        (a % m).cast("bigint").alias("next_r"),
        F.lit(0).cast("bigint").alias("x"),
        F.lit(1).cast("bigint").alias("next_x"),
    )
    return F.pmod(F.aggregate(F.sequence(F.lit(1), F.lit(_EUCLID_STEPS)), start, step)["x"], m)


def lcm_of(values: Column) -> Column:
    """Exact least common multiple of an array of positive longs, as decimal(38,0).

    lcm(acc, x) = acc * (x div gcd(acc mod x, x)): the large running value is only reduced
    modulo x and multiplied, never divided. Null past 38 digits.
    """

    def step(acc, x):
        g = gcd_long(x, (acc % x).cast("bigint"))
        return F.try_multiply(acc, F.call_function("div", x.cast("bigint"), g).cast(DEC)).cast(DEC)

    return F.aggregate(values, F.lit(1).cast(DEC), step)
