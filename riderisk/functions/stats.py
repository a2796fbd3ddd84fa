"""Statistical tail probabilities as column expressions.

The two-sided Student t tail is computed without a special-function library:
with ``theta = atan(t / sqrt(dof))`` the t density becomes proportional to
``cos(theta)^(dof - 1)`` on (-pi/2, pi/2), so

    P(|T| >= |t|) = I(theta0, pi/2) / I(0, pi/2),  I(a, b) = integral of cos^(dof-1)

Both integrals are evaluated with composite Simpson's rule inside one
``aggregate(sequence(...))`` expression; the result is a single JVM-side
column that works for fractional degrees of freedom (Welch's test).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SIMPSON_STEPS = 4000


def _simpson(lo: Column, hi: Column, power: Column, steps: int = SIMPSON_STEPS) -> Column:
    h = (hi - lo) / F.lit(float(steps))

    def term(acc, i):
        weight = (F.when((i == 0) | (i == steps), F.lit(1.0))
                  .when(i % 2 == 1, F.lit(4.0)).otherwise(F.lit(2.0)))
        angle = lo + i.cast("double") * h
        value = F.when(F.cos(angle) <= 0, F.lit(0.0)).otherwise(F.pow(F.cos(angle), power))
        return acc + weight * value

    total = F.aggregate(F.sequence(F.lit(0), F.lit(steps)), F.lit(0.0), term)
    return total * h / F.lit(3.0)


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom.

    NULL when either input is NULL or ``dof <= 0``; 0 for an infinite ``t``.
    """
    theta0 = F.atan(F.abs(t) / F.sqrt(dof))
    power = dof - F.lit(1.0)
    # cos(theta)^(dof-1) is below exp(-70) past 12 / sqrt(dof); integrating
    # only up to there keeps the steps fine enough for large dof.
    top = F.least(F.lit(math.pi / 2), F.lit(12.0) / F.sqrt(dof))
    ratio = _simpson(theta0, F.greatest(top, theta0), power) / _simpson(F.lit(0.0), top, power)
    return (F.when(t.isNull() | dof.isNull() | (dof <= 0), F.lit(None).cast("double"))
            .when(F.isnan(t), F.lit(None).cast("double"))
            .otherwise(F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))))


# Stirling's series is exact to about 1e-12 from this number on; smaller ones are moved up.
_SHIFT = 10


def _sum_of(term, x: Column) -> Column:
    total = term(x)
    for k in range(1, _SHIFT):
        total = total + term(x + F.lit(float(k)))
    return total


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for positive numbers."""
    y = x + F.lit(float(_SHIFT))
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, 3)) + 1 / (1260 * F.pow(y, 5)) - 1 / (1680 * F.pow(y, 7))
    return (y - 0.5) * F.ln(y) - y + F.lit(0.5 * math.log(2 * math.pi)) + series - _sum_of(F.ln, x)


def digamma(x: Column) -> Column:
    """First derivative of ``log_gamma``."""
    y = x + F.lit(float(_SHIFT))
    series = 1 / (12 * F.pow(y, 2)) - 1 / (120 * F.pow(y, 4)) + 1 / (252 * F.pow(y, 6)) - 1 / (240 * F.pow(y, 8))
    return F.ln(y) - 1 / (2 * y) - series - _sum_of(lambda v: 1 / v, x)


def trigamma(x: Column) -> Column:
    """Second derivative of ``log_gamma``."""
    y = x + F.lit(float(_SHIFT))
    series = 1 / (6 * F.pow(y, 3)) - 1 / (30 * F.pow(y, 5)) + 1 / (42 * F.pow(y, 7)) - 1 / (30 * F.pow(y, 9))
    return 1 / y + 1 / (2 * F.pow(y, 2)) + series + _sum_of(lambda v: 1 / (v * v), x)
