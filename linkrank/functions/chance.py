"""Deterministic pseudorandom values that are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MANTISSA_BITS = 53


def uniform_draw(*seeds: Column | str) -> Column:
    """Hash the seed columns to a deterministic uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 64 - MANTISSA_BITS) / float(
        2**MANTISSA_BITS
    )
