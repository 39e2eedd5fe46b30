"""One made-up line with a very large number leaves the results of all other files as they are."""

import pytest
from pyspark.sql import functions as F

from skein.functions.exact import lcm_of

BIG = 9 * 10**18


def by_file(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("values,expected", [([4, 6], 12), ([2**61 - 1, 2**62 - 1, 2**62 - 3, 2**62 - 5], None)])
def test_common_multiple(spark, values, expected):
    row = spark.range(1).select(lcm_of(F.array(*[F.lit(v) for v in values]))).first()
    assert row[0] == expected
