"""Small numeric helpers for statistics that Spark SQL lacks.

``chi2_sf`` is the upper tail of the chi-square distribution, used on the
single result row of an association test (the statistics themselves are
computed in Spark). It evaluates the regularized upper incomplete gamma
function Q(k/2, x/2) by its power series below the mean and by a continued
fraction above it (both standard; see Press et al., Numerical Recipes, 6.2).
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_MAX_ITER = 10_000


def _lower_series(a: float, x: float) -> float:
    """Regularized lower incomplete gamma P(a, x) by its series."""
    term = 1.0 / a
    total = term
    n = a
    for _ in range(_MAX_ITER):
        n += 1.0
        term *= x / n
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _upper_fraction(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x) by Lentz's continued fraction."""
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(x: float | None, df: float | None) -> float | None:
    """P(X > x) for X chi-square with ``df`` degrees of freedom; None if undefined."""
    if x is None or df is None or df <= 0 or math.isnan(x):
        return None
    if x <= 0:
        return 1.0
    a, h = df / 2.0, x / 2.0
    if h < a + 1.0:
        return max(0.0, 1.0 - _lower_series(a, h))
    return _upper_fraction(a, h)


@pandas_udf(DoubleType())
def chi2_upper_tail(x: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorized ``chi2_sf`` for the one-row result of an association test."""
    return pd.Series(
        [chi2_sf(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b)) for a, b in zip(x, df)],
        dtype="float64",
    )


# Python workers receive this module's code with the UDF, so they need no
# installed copy of the package.
register_pickle_by_value(sys.modules[__name__])
