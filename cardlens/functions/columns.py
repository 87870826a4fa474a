"""Column expressions: safe arithmetic, finiteness tests, statistical tails.

Everything here builds Catalyst expressions, so it runs inside whole-stage
code generation and never calls back into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c: ColumnLike) -> Column:
    """True for null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def finite(c: ColumnLike) -> Column:
    """True when the value is a number other than NaN or plus/minus infinity."""
    c = _col(c).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: ColumnLike) -> Column:
    """The value as a double when finite, else null."""
    c = _col(c)
    return F.when(finite(c), c.cast("double"))


def positive(c: ColumnLike) -> Column:
    """True when the value is above 0; null and NaN count as not above 0.

    Spark orders NaN above every number, so a bare ``c > 0`` is true for NaN.
    """
    c = _col(c)
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def safe_ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """num / den; a zero denominator gives 0.0, a null or NaN operand gives null."""
    num, den = _col(num).cast("double"), _col(den).cast("double")
    return (
        F.when(missing(num) | missing(den), F.lit(None).cast("double"))
        .when(den == 0, F.lit(0.0))
        .otherwise(F.try_divide(num, den))
    )


def pearson(x: ColumnLike, y: ColumnLike) -> Column:
    """Pearson correlation aggregate over rows where both are non-null.

    Sample covariance over the product of sample deviations; null when
    either side is constant or fewer than two rows remain (ANSI-safe).
    """
    x, y = _col(x), _col(y)
    both = x.isNotNull() & y.isNotNull()
    xb, yb = F.when(both, x), F.when(both, y)
    r = F.try_divide(F.covar_samp(xb, yb), F.stddev_samp(xb) * F.stddev_samp(yb))
    return F.when(F.count(xb) >= 2, r)


def bround6(c: ColumnLike) -> Column:
    """Round half to even to six decimals."""
    return F.bround(_col(c), 6)


def erfc(x: ColumnLike) -> Column:
    """Complementary error function in double precision.

    Below 2.5 from the series erf(x) = 2 x exp(-x^2) / sqrt(pi) * (1 + 2x^2/3 + (2x^2)^2/(3*5) + ...), whose terms are
    all positive; above from the continued fraction x + (1/2)/(x + (2/2)/(x + (3/2)/(x + ...))).
    """
    x = _col(x)
    z = F.abs(x)
    bell = F.exp(-z * z) / F.lit(math.sqrt(math.pi))
    near = F.lit(1.0) - 2.0 * z * bell * _series(z, 1, F.lit(60), lambda v, i: 2.0 * v * v / (2 * i + 1))
    large = F.greatest(z, F.lit(2.5))
    fraction = F.aggregate(F.sequence(F.lit(80), F.lit(1)), large, lambda below, k: large + (k / 2.0) / below)
    ans = F.when(z < 2.5, near).otherwise(bell / fraction)
    return F.when(x >= 0, ans).otherwise(F.lit(2.0) - ans)


def normal_sf2(z: ColumnLike) -> Column:
    """Two-sided normal tail 2 * (1 - Phi(|z|))."""
    return erfc(F.abs(_col(z)) / F.lit(math.sqrt(2.0)))


def _series(x: Column, start: int, stop: Column, step) -> Column:
    """Sum of a running product series: t_i = t_(i-1) * step(x, i) over i = start..stop, t_(start-1) = 1.

    Returns 1 + sum of the terms, or 1 when stop < start.
    """
    idx = F.when(stop >= start, F.sequence(F.lit(start), stop)).otherwise(F.array().cast("array<int>"))
    init = F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s"))

    def merge(acc: Column, i: Column) -> Column:
        t = acc["t"] * step(x, i)
        return F.struct(t.alias("t"), (acc["s"] + t).alias("s"))

    return F.aggregate(idx, init, merge)["s"]


def chi2_sf(x: ColumnLike, dof: ColumnLike) -> Column:
    """Upper tail of the chi-square distribution for whole degrees of freedom.

    Finite series for integer degrees of freedom (Abramowitz and Stegun
    26.4.4 and 26.4.5), written as ``aggregate`` expressions so the size of
    the expression does not grow with the degrees of freedom.
    """
    x, dof = _col(x).cast("double"), _col(dof).cast("int")
    half = x / 2.0
    even = F.exp(-half) * _series(x, 1, F.floor(dof / 2).cast("int") - 1, lambda v, i: (v / 2.0) / i)
    odd_tail = F.sqrt(2.0 * x / math.pi) * F.exp(-half) * _series(
        x, 2, F.floor((dof - 1) / 2).cast("int"), lambda v, i: v / (2 * i - 1))
    odd = erfc(F.sqrt(half)) + F.when(dof > 1, odd_tail).otherwise(F.lit(0.0))
    return (F.when(dof == 0, F.lit(1.0)).when(dof < 0, F.lit(None).cast("double"))
            .when(dof % 2 == 0, even).otherwise(odd))


def ks_pvalue(lam: ColumnLike, terms: int = 100) -> Column:
    """Asymptotic Kolmogorov p-value 2 * sum_{j=1..terms} (-1)^(j-1) exp(-2 j^2 lam^2).

    Returns 1 for lam < 0.2 and clips the series to [0, 1].  The series is an
    ``aggregate`` over ``sequence(1, terms)``, one compact expression.
    """
    lam = _col(lam)

    def term(acc: Column, j: Column) -> Column:
        sign = F.when(j % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        return acc + sign * F.exp(F.lit(-2.0) * j * j * lam * lam)

    total = F.aggregate(F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0), term)
    clipped = F.least(F.greatest(F.lit(2.0) * total, F.lit(0.0)), F.lit(1.0))
    return F.when(lam.isNull(), F.lit(None).cast("double")).when(lam < 0.2, F.lit(1.0)).otherwise(clipped)


# Raw gender codes and words that map to each label (compared trimmed, lower case).
FEMALE_CODES = ["0", "f", "female"]
MALE_CODES = ["1", "m", "male"]


def gender_label(c: ColumnLike) -> Column:
    """'Female' or 'Male' from a raw code or word; anything else gives null."""
    text = F.lower(F.regexp_replace(_col(c).cast("string"), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return (
        F.when(text.isin(FEMALE_CODES), F.lit("Female"))
        .when(text.isin(MALE_CODES), F.lit("Male"))
    )


def labels_text(labels: ColumnLike) -> Column:
    """A label map as 'k1=v1,k2=v2', sorted by key; '' when empty or null."""
    entries = F.array_sort(F.map_entries(_col(labels)))
    pairs = F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit(""))))
    return F.coalesce(F.array_join(pairs, ","), F.lit(""))
