"""Column expressions over latent vectors (``array<float>``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_dot(left: str | Column, right: str | Column) -> Column:
    """Dot product of two float vectors, summed and returned in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dot(left: str | Column, right: str | Column, rank: int | None = None) -> Column:
    """Dot product of two float vectors, summed in double and returned as float.

    Null when either vector is null; NaN when an element is NaN. Summing in
    double and rounding once keeps the result equal to the exact product's
    nearest float, whatever the evaluation order.

    With ``rank`` the common case (both vectors of that length) is an unrolled
    sum of element products, which whole-stage codegen compiles (about three
    times faster than the general form); other lengths take the general form,
    so the result is the same either way.
    """
    a = F.col(left) if isinstance(left, str) else left
    b = F.col(right) if isinstance(right, str) else right
    general = F.when(a.isNotNull() & b.isNotNull(), exact_dot(a, b).cast("float"))
    if not rank:
        return general
    unrolled = sum((a[k].cast("double") * b[k].cast("double") for k in range(1, rank)),
                   a[0].cast("double") * b[0].cast("double"))
    same = a.isNotNull() & b.isNotNull() & (F.size(a) == rank) & (F.size(b) == rank)
    return F.when(same, unrolled.cast("float")).otherwise(general)


def has_non_finite(vec: str | Column) -> Column:
    """At least one NaN or infinite element."""
    v = F.col(vec) if isinstance(vec, str) else vec
    return F.exists(v, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def has_negative(vec: str | Column) -> Column:
    """At least one element below zero (NaN is not below zero)."""
    v = F.col(vec) if isinstance(vec, str) else vec
    return F.exists(v, lambda x: ~F.isnan(x) & (x < F.lit(0.0)))
