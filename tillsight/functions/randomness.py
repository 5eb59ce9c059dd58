"""Deterministic pseudorandom values derived from a row's key.

``rand()`` depends on partitioning and row order, so a retried task may produce different values.
A seeded hash of the key is reproducible across clusters and task attempts. ``salt`` keeps draws
independent when they share a seed and a key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RANDOM_BITS = 60
_MANTISSA_BITS = 53


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform random integer in ``[0, 2 ** RANDOM_BITS)``."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols), 64 - RANDOM_BITS
    )


def random_below(bound: int, seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform random integer in ``[0, bound)``."""
    return random_bits(seed, salt, *key_cols) % bound


def random_fraction(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform random double in ``[0, 1)``."""
    mantissa = F.shiftright(
        random_bits(seed, salt, *key_cols), RANDOM_BITS - _MANTISSA_BITS
    )
    return mantissa / float(2**_MANTISSA_BITS)
