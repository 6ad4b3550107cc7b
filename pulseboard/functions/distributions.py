"""Tail probabilities of the t and normal distributions.

Spark has no incomplete beta or erf, but it ships Apache Commons Math; these call its static methods by
reflection. Use them on aggregated rows (one per test), not per event.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *args).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return _reflect("org.apache.commons.math3.special.Beta", "regularizedBeta", x, a, b)


def erfc(x: Column) -> Column:
    return _reflect("org.apache.commons.math3.special.Erf", "erfc", x)


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom: I(dof/(dof+t^2); dof/2, 1/2)."""
    td = t.cast("double")
    d = dof.cast("double")
    return F.when(td.isNotNull() & d.isNotNull(), regularized_beta(d / (d + td * td), d / F.lit(2.0), F.lit(0.5)))


def normal_two_sided_p(z: Column) -> Column:
    """min(1, 2 * (1 - Phi(z))) = min(1, erfc(z / sqrt 2))."""
    return F.when(z.isNotNull(), F.least(F.lit(1.0), erfc(z.cast("double") / F.lit(math.sqrt(2.0)))))
