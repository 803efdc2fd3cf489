"""Statistical helper expressions (pure Spark Columns)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Where ``erfc`` passes from the power series to the continued fraction, and the terms of each.
_ERFC_SPLIT, _ERFC_TERMS = 2.0, 60


def erfc(x: Column) -> Column:
    """Complementary error function, to about 12 digits.

    Near zero it is 1 - erf, from the series
    ``erf(z) = 2 z exp(-z^2) / sqrt(pi) * (1 + 2 z^2/3 * (1 + 2 z^2/5 * (1 + ...)))``;
    farther out it is Laplace's continued fraction
    ``exp(-z^2) / sqrt(pi) / (z + (1/2) / (z + (2/2) / (z + (3/2) / ...)))``.
    """
    z = F.abs(x)
    near, far = F.least(z, F.lit(_ERFC_SPLIT)), F.greatest(z, F.lit(_ERFC_SPLIT))
    inward = F.sequence(F.lit(_ERFC_TERMS), F.lit(1), F.lit(-1))
    series = F.aggregate(inward, F.lit(1.0), lambda rest, k: 1.0 + rest * 2.0 * near * near / (2 * k + 1))
    fraction = F.aggregate(inward, far, lambda rest, k: far + k / 2.0 / rest)
    root_pi = math.sqrt(math.pi)
    upper = F.when(z < _ERFC_SPLIT, 1.0 - 2.0 / root_pi * near * F.exp(-near * near) * series).otherwise(
        F.exp(-far * far) / root_pi / fraction)
    return F.when(x >= 0, upper).otherwise(2.0 - upper)


def chi2_survival(stat: Column, dof: int) -> Column:
    """Upper-tail probability of a chi-square statistic with integer ``dof`` >= 1.

    Closed finite series: for even dof a Poisson sum, for odd dof an erfc term
    plus a finite sum.  ``dof`` is known when the plan is built.
    """
    x = stat
    if dof <= 0:
        return F.lit(None).cast("double")
    if dof % 2 == 0:
        term = F.lit(1.0)
        total = F.lit(1.0)
        for i in range(1, dof // 2):
            term = term * (x / 2) / F.lit(float(i))
            total = total + term
        return F.exp(-x / 2) * total
    base = erfc(F.sqrt(x / 2))
    if dof == 1:
        return base
    term = F.lit(1.0)
    total = F.lit(1.0)
    for i in range(2, (dof - 1) // 2 + 1):
        term = term * x / F.lit(float(2 * i - 1))
        total = total + term
    return base + F.sqrt(F.lit(2.0 / math.pi) * x) * F.exp(-x / 2) * total
