"""Normal distribution helpers with no SciPy dependency.

``norm_ppf`` is Wichura's algorithm AS 241 (PPND16, Applied Statistics 37,
1988) written as a native Spark expression, so quantile-quantile points stay in
whole-stage codegen. ``shapiro_wilk`` is Royston's algorithm AS R94 (Statistics
and Computing 5, 1995) on NumPy arrays, for use inside grouped pandas tasks.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# AS 241 coefficients, in the published order: central region (a over b),
# intermediate tail (c over d) and far tail (e over f).
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
      4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
      1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
      2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    """Horner evaluation of ``sum(coefs[i] * x**i)``."""
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1); NULL outside."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    r_tail = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    near = _poly(_C, r_tail - F.lit(1.6)) / _poly(_D, r_tail - F.lit(1.6))
    far = _poly(_E, r_tail - F.lit(5.0)) / _poly(_F, r_tail - F.lit(5.0))
    tail = F.when(r_tail <= 5.0, near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return (F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
             .when(F.abs(q) <= 0.425, central).otherwise(signed_tail))


def with_norm_ppf(df, p: str, out: str):
    """Add ``out`` = standard normal quantile of column ``p``, computing shared terms once.

    Same values as :func:`norm_ppf`; the intermediate terms are columns, so the
    input expression is not copied into every branch of the generated code.
    """
    pc = F.col(p)
    staged = df.withColumn("__q", pc - F.lit(0.5)).withColumn(
        "__rt", F.sqrt(-F.log(F.least(pc, F.lit(1.0) - pc))))
    q, rt = F.col("__q"), F.col("__rt")
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    near = _poly(_C, rt - F.lit(1.6)) / _poly(_D, rt - F.lit(1.6))
    far = _poly(_E, rt - F.lit(5.0)) / _poly(_F, rt - F.lit(5.0))
    tail = F.when(rt <= 5.0, near).otherwise(far)
    value = (F.when((pc <= 0) | (pc >= 1), F.lit(None).cast("double"))
              .when(F.abs(q) <= 0.425, central).otherwise(F.when(q < 0, -tail).otherwise(tail)))
    return staged.withColumn(out, value).drop("__q", "__rt")


def filliben_position(i: Column, n: Column) -> Column:
    """Filliben plotting position of rank ``i`` among ``n``: ``0.5^(1/n)`` last, its complement first."""
    last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    return (F.when(n == 1, F.lit(0.5))
             .when(i == n, last).when(i == 1, F.lit(1.0) - last)
             .otherwise((i - F.lit(0.3175)) / (n + F.lit(0.365))))


_STD = NormalDist()

# AS R94 polynomial coefficients (in powers of 1/sqrt(n) for the weights,
# of n or ln n for the p-value moments).
_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
_G = [-2.273, 0.459]
_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
_C6 = [-0.4803, -0.082676, 0.0030302]


def _np_poly(coefs: list[float], x: float) -> float:
    return sum(c * x ** i for i, c in enumerate(coefs))


def shapiro_wilk(values: np.ndarray) -> tuple[float, float]:
    """Shapiro-Wilk W and its p-value for 3 to 5,000 values (NaN when undefined)."""
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    if n < 3 or n > 5000:
        return float("nan"), float("nan")
    ss = float(np.sum((x - x.mean()) ** 2))
    if ss <= 0:
        return float("nan"), float("nan")
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
        w = min(1.0, float(np.dot(a, x)) ** 2 / ss)
        p = max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
        return w, p
    m = np.array([_STD.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = float(np.dot(m, m))
    u = 1.0 / math.sqrt(n)
    a = m / math.sqrt(mm)
    an = _np_poly(_C1, u) + m[-1] / math.sqrt(mm)
    if n > 5:
        an1 = _np_poly(_C2, u) + m[-2] / math.sqrt(mm)
        phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
        a = m / math.sqrt(phi)
        a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
    else:
        phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
        a = m / math.sqrt(phi)
        a[-1], a[0] = an, -an
    w = min(1.0, float(np.dot(a, x)) ** 2 / ss)
    if n <= 11:
        gamma = _np_poly(_G, n)
        if w >= 1.0 or math.log(1 - w) >= gamma:
            return w, 1.0 if w >= 1.0 else 0.0
        y = -math.log(gamma - math.log(1 - w))
        mu, sigma = _np_poly(_C3, n), math.exp(_np_poly(_C4, n))
    else:
        if w >= 1.0:
            return w, 1.0
        ln = math.log(n)
        y = math.log(1 - w)
        mu, sigma = _np_poly(_C5, ln), math.exp(_np_poly(_C6, ln))
    z = (y - mu) / sigma
    return w, 0.5 * math.erfc(z / math.sqrt(2))
