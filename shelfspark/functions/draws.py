"""Deterministic random draws derived from a seed and the row key.

Spark's built-in ``rand`` depends on how rows are partitioned. These draws hash the key instead, so
values are reproducible across task retries, cluster sizes and resumed runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_FRACTION_BITS = 52


class RandomDraws:
    """Per-row random draws keyed by ``keys``. Each ``stream`` name gives an independent draw."""

    def __init__(self, seed: int, *keys: Column | str):
        self._seed = seed
        self._keys = keys

    def fraction(self, stream: str) -> Column:
        """Draw uniformly from the open interval (0, 1)."""
        stream_seed = F.xxhash64(F.lit(f"{self._seed}/{stream}"))
        bits = F.shiftrightunsigned(
            F.xxhash64(stream_seed, *self._keys), 64 - _FRACTION_BITS
        )
        return (bits.cast("double") + 0.5) * 2.0**-_FRACTION_BITS

    def uniform(self, stream: str, low: Column | float, high: Column | float) -> Column:
        return self.fraction(stream) * (high - low) + low

    def integer(self, stream: str, low: Column | int, high: Column | int) -> Column:
        """Draw an integer uniformly from ``low`` to ``high``, inclusive."""
        range_size = F.lit(high).cast("long") - low + 1
        return F.floor(self.fraction(stream) * range_size) + low

    def normal(self, stream: str, mean: float, stddev: Column | float) -> Column:
        """Draw from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(self.fraction(f"{stream}/radius")))
        angle = self.fraction(f"{stream}/angle") * math.tau
        return radius * F.cos(angle) * stddev + mean


def poisson_cdf_length(max_mean: float) -> int:
    """Return a CDF table length beyond which the Poisson tail is below double precision."""
    return math.ceil(max_mean + 9 * math.sqrt(max_mean) + 12)


def poisson_cdf_table(mean: Column, length: int) -> Column:
    """Return the cumulative Poisson probabilities for 0 to ``length - 1``.

    Counting the entries below a uniform draw gives a Poisson draw. Probabilities are computed in
    log space, because ``exp(-mean)`` alone underflows for large means.
    """
    log_factorials = F.expr(
        f"array({', '.join(f'{math.lgamma(k + 1)}D' for k in range(length))})"
    )
    pmf = F.transform(
        log_factorials, lambda log_f, k: F.exp(k * F.log(mean) - mean - log_f)
    )
    cdf = F.aggregate(
        pmf,
        F.array(F.lit(0.0)).cast("array<double>"),
        lambda acc, p: F.array_append(acc, F.element_at(acc, -1) + p),
    )
    return F.slice(cdf, 2, length)
