"""Vector arithmetic on ``array<float>`` factor columns, evaluated as doubles.

The dot product adds the element products from the first to the last, in
double precision; the blocked scorer in ``operators.blocks`` adds in the same
order, so a score computed here and there is the same number.

When the vector length (the model rank) is known, the sums are written out
element by element, which keeps them inside whole-stage code generation
(about ten times faster than the higher-order-function form); a vector of any
other length then stops the job with an error instead of being truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def factor_rank(factors: DataFrame, column: str = "features") -> int | None:
    """Length of the first vector of a factor table (reads one row), or None when empty."""
    row = factors.select(F.size(column).alias("r")).limit(1).collect()
    return row[0]["r"] if row else None


def _checked(value: Column, rank: int, *arrays: Column) -> Column:
    same = None
    for a in arrays:
        cond = F.size(a) == F.lit(rank)
        same = cond if same is None else same & cond
    missing = None
    for a in arrays:
        cond = a.isNull()
        missing = cond if missing is None else missing | cond
    return (
        F.when(missing, F.lit(None).cast("double"))
        .when(same, value)
        .otherwise(F.raise_error(F.lit(f"factor vector length differs from rank {rank}")))
    )


def dot(a: Column, b: Column, rank: int | None = None) -> Column:
    """Dot product of two equally long arrays, each value taken as a double."""
    if rank:
        acc = a[0].cast("double") * b[0].cast("double")
        for i in range(1, rank):
            acc = acc + a[i].cast("double") * b[i].cast("double")
        return _checked(acc, rank, a, b)
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def norm(a: Column, rank: int | None = None) -> Column:
    """Euclidean length of an array, as a double."""
    if rank:
        acc = a[0].cast("double") * a[0].cast("double")
        for i in range(1, rank):
            acc = acc + a[i].cast("double") * a[i].cast("double")
        return _checked(F.sqrt(acc), rank, a)
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, v: acc + v.cast("double") * v.cast("double")))


def cosine(a: Column, b: Column, norm_a: Column | None = None, norm_b: Column | None = None, rank: int | None = None) -> Column:
    """Cosine of two vectors; null when either has length zero.

    Precomputed norms may be passed to avoid recomputing them per pair.
    """
    na = norm(a, rank) if norm_a is None else norm_a
    nb = norm(b, rank) if norm_b is None else norm_b
    return F.when((na == 0) | (nb == 0), F.lit(None).cast("double")).otherwise(dot(a, b, rank) / (na * nb))
