"""Joint arrivals whose cycles share divisors, and extrapolation of long lines."""

import math
from pyspark.sql import functions as F

from skein.functions.exact import inverse_mod


def _rings(sizes, goals):
    """A network whose start ``i`` walks into a ring of ``sizes[i]`` nodes with one goal at ``goals[i]``."""
    lines = ["L"]
    for ring, (size, goal) in enumerate(zip(sizes, goals)):
        name = [f"{chr(66 + ring)}{chr(97 + i)}{'Z' if i == goal else 'X'}" for i in range(size)]
        lines.append(f"{ring}0A = ({name[0]}, {name[0]})")
        lines += [f"{name[i]} = ({name[(i + 1) % size]}, {name[0]})" for i in range(size)]
    return lines


def _first_joint(sizes, goals):
    for step in range(1, math.lcm(*sizes) + 1):
        if all((step - 1) % size == goal for size, goal in zip(sizes, goals)):
            return step
    return None


def test_inverse_modulo(spark):
    pairs = [(a, m) for m in (1, 2, 9, 97, 2**31 - 1) for a in (1, 2, 5, 96, 10**9) if math.gcd(a, m) == 1]
    df = spark.createDataFrame(pairs, "a long, m long")
    got = {(r.a, r.m): r.x for r in df.select("*", inverse_mod(F.col("a"), F.col("m")).alias("x")).collect()}
    assert got == {(a, m): pow(a, -1, m) if m > 1 else 0 for a, m in pairs}
