"""Vector validation and distance expressions for array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from passagelab.functions.scalars import rounded

DEFAULT_DIMENSION = 64


def is_finite_vector(vector: Column | str) -> Column:
    """Check whether the vector is non-empty and has no null, NaN or infinite elements."""
    # array_contains is false only if nothing matches and no element is null. Unlike higher-order
    # functions, these three functions support whole-stage codegen.
    has_no_missing = ~F.array_contains(vector, F.lit(float("nan")).cast("float"))
    is_bounded = (F.array_min(vector) > float("-inf")) & (
        F.array_max(vector) < float("inf")
    )
    return F.coalesce(has_no_missing & is_bounded, F.lit(False))


def is_zero_vector(vector: Column | str) -> Column:
    """Check whether every element of a finite vector is zero."""
    return (F.array_min(vector) == 0) & (F.array_max(vector) == 0)


def is_valid_vector(vector: Column | str, dimension: int | None = None) -> Column:
    """Check whether the vector is finite, non-zero and, if ``dimension`` is given, of that dimension."""
    is_valid = is_finite_vector(vector) & ~is_zero_vector(vector)
    return (
        is_valid
        if dimension is None
        else is_valid & (F.array_size(vector) == dimension)
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def cosine_distance(left: Column | str, right: Column | str) -> Column:
    """Return 1 minus the cosine similarity, rounded, or null if either vector is invalid or their dimensions differ."""
    is_comparable = (
        is_valid_vector(left) & is_valid_vector(right) & (F.size(left) == F.size(right))
    )
    return F.when(
        is_comparable,
        rounded(1 - dot(left, right) / F.sqrt(dot(left, left) * dot(right, right))),
    )
