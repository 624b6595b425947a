"""Vector arithmetic over ``ARRAY<DOUBLE>`` columns with higher-order functions.

These replace per-row closures (dot products, projections, per-row correlation)
with native expressions, so no Python worker is involved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def dot(a: Column, b: Column) -> Column:
    """Sum of a[i] * b[i]; arrays must have equal length."""
    return _sum(F.zip_with(a, b, lambda x, y: x * y))


def project(features: Column, loadings: Column) -> Column:
    """``loadings`` is ARRAY<ARRAY<DOUBLE>> (one row per component); returns X . V."""
    return F.transform(loadings, lambda comp: dot(features, comp))


def all_finite(arr: Column) -> Column:
    return F.forall(arr, lambda v: ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _centred(arr: Column) -> Column:
    """``arr`` minus its mean, divided by the largest magnitude left."""
    centred = _with(_sum(arr) / F.size(arr).cast("double"), lambda mean: F.transform(arr, lambda v: v - mean))

    def scaled(own: Column) -> Column:
        largest = F.array_max(F.transform(own, F.abs))
        return _with(largest, lambda top: F.transform(own, lambda v: F.try_divide(v, top)))

    return _with(centred, scaled)


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation of two equal-length vectors within one row.

    NaN when either vector is constant or holds a non-finite value. Centred values are
    scaled by their largest magnitude first, so very small or large ones keep their
    squares in range.
    """

    def correlation(pair: Column) -> Column:
        da, db = pair["a"], pair["b"]
        return F.try_divide(dot(da, db), F.sqrt(dot(da, da) * dot(db, db)))

    r = _with(F.struct(_centred(a).alias("a"), _centred(b).alias("b")), correlation)
    constant = (F.array_min(a) == F.array_max(a)) | (F.array_min(b) == F.array_max(b))
    bad = ~all_finite(a) | ~all_finite(b) | constant
    return F.when(bad, F.lit(float("nan"))).otherwise(
        F.coalesce(r, F.lit(float("nan")))
    )
