"""Deterministic sampling based on a hash of the row key.

Results are stable across repartitioning, task retries and restarts, so a train/test split never
has to be persisted.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TRAIN_SHARE = 0.5
_RANDOM_BITS = 53


def random_key(keys: Sequence[str], seed: int | Column = 0) -> Column:
    """Return a uniformly distributed 64-bit hash of the key columns, independent across seeds."""
    return F.xxhash64(F.lit(seed).cast("long"), *keys)


def in_train(
    keys: Sequence[str],
    split: int | Column = 0,
    train_share: float = DEFAULT_TRAIN_SHARE,
) -> Column:
    """Return whether a row is in the training set of the unstratified split numbered ``split``."""
    if not 0 < train_share < 1:
        raise ValueError("the training share must lie between 0 and 1")
    random_bits = F.shiftrightunsigned(random_key(keys, split), 64 - _RANDOM_BITS)
    return random_bits < int(train_share * 2**_RANDOM_BITS)
