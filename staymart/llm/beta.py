"""Empirical beta priors for rates measured on groups of very different size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of a prior's weight, in observations; the upper one also serves where groups do not
# differ more than chance explains.
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 1000.0


def fitted_prior(hits: Column, trials: Column) -> Column:
    """Aggregate over groups: the beta prior (``rate``, ``weight``) that their rates suggest.

    The weight follows from the intraclass correlation that the moments of the groups' rates
    give: the more groups differ, the less a group borrows from the others.
    """
    total, every = F.sum(hits), F.sum(trials)
    rate = total / every
    spread = F.sum(hits * hits / trials) - total * total / every
    chance = rate * (1 - rate)
    groups = F.count(F.lit(1))
    room = every - F.sum(trials * trials) / every - (groups - 1)
    correlation = (spread - chance * (groups - 1)) / F.nullif(chance * room, F.lit(0.0))
    weight = F.when(correlation > 0, 1 / correlation - 1).otherwise(F.lit(MOST_WEIGHT))
    return F.struct(F.coalesce(rate, F.lit(0.0)).alias("rate"),
                    F.greatest(F.lit(LEAST_WEIGHT), F.least(F.lit(MOST_WEIGHT), weight))
                    .alias("weight"))


def posterior_rate(hits: Column, trials: Column, rate: Column, weight: Column) -> Column:
    """Mean of the posterior after ``hits`` in ``trials`` under the prior."""
    return (hits + rate * weight) / (trials + weight)


def lower_bound(hits: Column, trials: Column, rate: Column, weight: Column,
                deviations: float) -> Column:
    """The posterior mean less so many posterior standard deviations."""
    mean = posterior_rate(hits, trials, rate, weight)
    return mean - deviations * F.sqrt(mean * (1 - mean) / (trials + weight + 1))
