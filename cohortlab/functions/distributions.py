"""Distribution tails for turning aggregated test statistics into p-values.

These run on the handful of result rows a test produces (one per test and
group), never on event rows. ``normal_quantile`` is the exception: Q-Q
plots need it per row, so it is written as a native column expression.
"""

from __future__ import annotations

import math
import sys
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The tails run inside Python workers; ship this module's code with each UDF
# so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gauss-Legendre nodes and weights for one panel of an integral.
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(20)


def chi2_sf(x: float, dof: float) -> float:
    """Upper tail of the chi-square distribution with whole degrees of freedom.

    The tail is a finite sum of Poisson-like terms; for odd degrees it begins
    with a normal tail and the terms lie at half steps.
    """
    if x <= 0:
        return 1.0
    half, odd = x / 2.0, int(dof) % 2
    steps = (k + odd / 2.0 for k in range(int(dof) // 2))
    terms = [math.exp(s * math.log(half) - half - math.lgamma(s + 1.0)) for s in steps]
    return min(1.0, math.fsum([math.erfc(math.sqrt(half)) if odd else 0.0, *terms]))


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F(d1, d2) distribution, for d1 of 1 or more.

    With F = (d2 / d1) tan(t)^2, the angle t has a density proportional to
    sin(t)^(d1 - 1) cos(t)^(d2 - 1). The tail is the share of its integral
    above the angle of ``f``, so no normalising constant is needed.
    """
    if f <= 0:
        return 1.0
    width = 0.5 / math.sqrt(d1 + d2)
    peak = math.atan(math.sqrt((d1 - 1.0) / max(d2 - 1.0, 1e-9)))

    def log_density(t: np.ndarray) -> np.ndarray:
        return (d1 - 1.0) * np.log(np.sin(t)) + (d2 - 1.0) * np.log(np.cos(t))

    top = float(log_density(np.array([max(peak, 1e-12)]))[0]) if d2 > 1 else 0.0

    def mass(low: float, high: float) -> float:
        edges = np.linspace(low, high, max(2, math.ceil((high - low) / width) + 1))
        half = np.diff(edges)[:, None] / 2.0
        t = edges[:-1, None] + half * (1.0 + _NODES)
        return float((np.exp(log_density(t) - top) * _WEIGHTS * half).sum())

    end = math.pi / 2.0
    cut = math.atan(math.sqrt(f * d1 / d2))
    reach = 80.0 * width  # beyond it the density is below any double
    above = mass(cut, min(end, max(cut, peak) + reach))
    below = mass(max(0.0, min(cut, peak) - reach), cut)
    return above / (above + below)


def normal_two_sided(z: float) -> float:
    """P(|Z| >= z) for a standard normal Z and z >= 0."""
    return math.erfc(z / math.sqrt(2.0))


@lru_cache(maxsize=None)
def _period(m: int) -> tuple[int, list[int]]:
    """L and N(q) with 1 / ((1 - q)(1 - q)(1 - q^2)...(1 - q^m)) = N(q) / (1 - q^L)^(m + 1)."""
    length = math.lcm(*range(1, m + 1))
    top = [1]
    for part in (1, *range(1, m + 1)):
        longer = [0] * (len(top) + length - part)
        for start in range(0, length, part):
            for i, c in enumerate(top):
                longer[start + i] += c
        top = longer
    return length, top


def _partitions_up_to(total: int, m: int) -> int:
    """How many partitions into parts of at most m have a sum of at most ``total``."""
    length, top = _period(m)
    at = range(total % length, min(total, len(top) - 1) + 1, length)
    return sum(top[t] * math.comb((total - t) // length + m, m) for t in at)


def mann_whitney_exact_p(u: float, n1: int, n2: int) -> float:
    """Two-sided exact p of U without ties: 2 P(U <= min(u, n1 n2 - u)), capped at 1.

    Arrangements by U are the coefficients of the Gaussian binomial, a quotient
    of m factors each. Its numerator is expanded over subsets of the factors and
    the rest has a closed form, all in whole numbers, so the size of the larger
    cohort doesn't matter.
    """
    m, n = min(n1, n2), max(n1, n2)
    k = math.floor(min(u, n1 * n2 - u) + 1e-9)
    count = 0
    for size in range(m + 1):
        for chosen in combinations(range(n + 1, n + m + 1), size):
            if sum(chosen) <= k:
                count += (-1) ** size * _partitions_up_to(k - sum(chosen), m)
    return min(1.0, 2 * count / math.comb(m + n, m))


def mann_whitney_p(u: float, n1: int, n0: int, tie_sum: float, max_tie: int) -> tuple[float | None, str]:
    """(p, method) for U of the first cohort; exact without ties if one cohort has at most 8 rows.

    If all values are equal, the cohorts don't differ and p is 1.
    """
    if min(n1, n0) <= 8 and max_tie <= 1:
        return mann_whitney_exact_p(u, n1, n0), "exact"
    big_n = n1 + n0
    var = n1 * n0 / 12.0 * ((big_n + 1) - tie_sum / (big_n * (big_n - 1)))
    if var <= 0:
        return 1.0, "normal"
    z = (abs(u - n1 * n0 / 2.0) - 0.5) / math.sqrt(var)
    return min(1.0, normal_two_sided(z)), "normal"


def _finite(*vals) -> bool:
    return all(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in vals)


def chi2_sf_col(x: Column, dof: Column) -> Column:
    """Chi-square upper tail on aggregated rows (null in, null out)."""
    @F.pandas_udf("double")
    def tail(x: pd.Series, k: pd.Series) -> pd.Series:
        return pd.Series(
            [chi2_sf(float(a), float(b)) if _finite(a, b) else None for a, b in zip(x, k)], dtype="float64"
        )

    return tail(x.cast("double"), dof.cast("double"))


def f_sf_col(f: Column, d1: Column, d2: Column) -> Column:
    """F upper tail on aggregated rows (null in, null out)."""
    @F.pandas_udf("double")
    def tail(f: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(
            [f_sf(float(x), float(y), float(z)) if _finite(x, y, z) else None for x, y, z in zip(f, a, b)],
            dtype="float64",
        )

    return tail(f.cast("double"), d1.cast("double"), d2.cast("double"))


def mann_whitney_p_col(u: Column, n1: Column, n0: Column, tie_sum: Column, max_tie: Column) -> Column:
    """Struct (p_value, method) computed on aggregated test rows."""
    @F.pandas_udf("p_value double, method string")
    def mw(u: pd.Series, n1: pd.Series, n0: pd.Series, ts: pd.Series, mt: pd.Series) -> pd.DataFrame:
        ps, methods = [], []
        for a, b, c, d, e in zip(u, n1, n0, ts, mt):
            p, meth = mann_whitney_p(float(a), int(b), int(c), float(d), int(e))
            ps.append(p)
            methods.append(meth)
        return pd.DataFrame({"p_value": pd.Series(ps, dtype="float64"), "method": methods})

    return mw(u, n1, n0, tie_sum, max_tie)


# Coefficients of Wichura's algorithm AS 241 (PPND16) for the normal quantile.
_A = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125,
      45921.953931549871457, 67265.770927008700853, 33430.575583588128105, 2509.0809287301226727]
_B = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
      21213.794301586595867, 39307.89580009271061, 28729.085735721942674, 5226.495278852545925]
_C = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055, 3.64784832476320460504,
      1.27045825245236838258, 0.24178072517745061177, 0.0227238449892691845833, 7.7454501427834140764e-4]
_D = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
      0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4, 1.05075007164441684324e-9]
_E = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358, 0.29656057182850489123,
      0.026532189526576123093, 0.0012426609473880784386, 2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
      7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7, 2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of p in (0, 1) as a native expression.

    Pass a column reference: ``p`` appears several times in the result.
    """
    q = p - F.lit(0.5)
    central_r = F.lit(0.180625) - q * q
    central = q * _poly(_A, central_r) / _poly(_B, central_r)
    tail_p = F.when(q < 0, p).otherwise(F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    near = _poly(_C, r - F.lit(1.6)) / _poly(_D, r - F.lit(1.6))
    far = _poly(_E, r - F.lit(5.0)) / _poly(_F, r - F.lit(5.0))
    tail = F.when(r <= 5.0, near).otherwise(far)
    signed = F.when(q < 0, -tail).otherwise(tail)
    return F.when((p <= 0) | (p >= 1), F.lit(None).cast("double")).when(F.abs(q) <= 0.425, central).otherwise(signed)
