"""Arithmetic on forecast probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    log1p,
    negative,
    rint,
    when,
)

from surgeline.functions.numbers import as_column

# Probabilities are clipped to at least this distance from 0 and 1 before taking a logarithm.
CLIP_EPSILON = 1e-6


def clip(prob: Column | str) -> Column:
    """Clip a probability to [CLIP_EPSILON, 1 - CLIP_EPSILON], preserving nulls."""
    return when(
        isnotnull(prob), least(greatest(prob, lit(CLIP_EPSILON)), lit(1 - CLIP_EPSILON))
    )


def logit(prob: Column | str) -> Column:
    """Return the log odds of the clipped probability."""
    clipped = clip(prob)
    return ln(clipped / (1 - clipped))


def sigmoid(log_odds: Column | str) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(negative(log_odds)))


def shift_probability(prob: Column | str, bias: Column | float) -> Column:
    """Shift a probability by adding ``bias`` to its log odds."""
    return sigmoid(logit(prob) + bias)


def log_loss(prob: Column | str, label: Column | str) -> Column:
    """Compute the negative log likelihood of a 0/1 label from the clipped probability."""
    return logistic_loss(logit(prob), label)


def logistic_loss(log_odds: Column, label: Column | str) -> Column:
    """Compute the negative log likelihood of a 0/1 label from log odds."""
    return log1p(exp(log_odds * (1 - 2 * as_column(label))))


def floor_percent(prob: Column | str) -> Column:
    """Return the largest integer k such that ``prob >= k / 100`` in double precision.

    ``floor(prob * 100)`` is not equivalent: 0.29 * 100 evaluates to just below 29.
    """
    prob = as_column(prob)
    nearest = rint(prob * 100)
    return nearest.cast("int") - (prob < nearest / 100).cast("int")
