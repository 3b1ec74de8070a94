"""Expressions on scores and probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PROBABILITY = 1e-300


def clamp(score: str) -> Column:
    """The score cut to [0, 1], with NaN and null as 0."""
    return F.expr(f"least(1D, greatest(0D, nanvl({score}, 0D)))")


def probability(log_odds: str) -> Column:
    """The probability that log odds stand for; 0 if they are null or it all but underflows."""
    value = f"1D / (1D + exp(-{log_odds}))"
    return F.expr(f"CASE WHEN {value} >= {MIN_PROBABILITY} THEN {value} ELSE 0D END")


def is_finite(number: Column) -> Column:
    """False for null, NaN and the infinities."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def all_finite(numbers: str) -> Column:
    """Whether a non-empty array has only finite entries. Unlike ``forall`` this is compiled."""
    # NaN is the largest of all numbers, and looking for an absent value among nulls gives null.
    without_nulls = F.expr(f"array_contains({numbers}, float('NaN')) IS NOT NULL")
    return (
        without_nulls
        & is_finite(F.array_min(numbers))
        & is_finite(F.array_max(numbers))
    )
