"""Column expressions for vector operations.

Vectors are stored one per row in sparse format: ``indices`` holds the indices of the stored entries
in ascending order and ``weights`` holds their values. All other entries are zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column | str) -> Column:
    """Return the sum of a numeric array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda so_far, value: so_far + value)


def squared_norm(weights: Column | str) -> Column:
    """Return the squared L2 norm of a vector."""
    return F.aggregate(weights, F.lit(0.0), _add_square)


def l2_normalize(weights: Column | str) -> Column:
    """Scale the weights to unit L2 norm. Zero vectors are returned unchanged."""

    def divide_by_norm(sum_of_squares: Column) -> Column:
        norm = F.when(sum_of_squares > 0, F.sqrt(sum_of_squares)).otherwise(1.0)
        return F.transform(weights, lambda weight: weight / norm)

    return F.aggregate(weights, F.lit(0.0), _add_square, divide_by_norm)


def is_finite(values: Column | str) -> Column:
    """Return whether an array has no null, NaN or infinite elements, or null for a null array."""
    return F.forall(
        values, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )


def dense_indices(values: Column | str) -> Column:
    """Return the indices of a dense vector, from 0 to its size (exclusive)."""
    return F.transform(values, lambda _, index: index)


def nonzero_indices(values: Column | str) -> Column:
    """Return the indices of an array's nonzero elements."""
    nullable_indices = F.transform(
        values, lambda value, index: F.when(value != 0, index)
    )
    return F.array_compact(nullable_indices)


def gather_elements(values: Column | str, indices: Column | str) -> Column:
    """Return the array elements at the given zero-based indices."""
    return F.transform(indices, lambda index: F.get(values, index))


def to_dense(size: Column, indices: Column, weights: Column) -> Column:
    """Convert a sparse vector to a dense array of length ``size``."""

    def zeros_between(prev_index: Column, next_index: Column) -> Column:
        return F.array_repeat(
            F.lit(0.0), next_index - F.coalesce(prev_index, F.lit(-1)) - 1
        )

    def left_pad_entry(index: Column, offset: Column) -> Column:
        return F.array_append(
            zeros_between(F.get(indices, offset - 1), index), weights[offset]
        )

    trailing_zeros = zeros_between(F.try_element_at(indices, F.lit(-1)), size)
    return F.concat(F.flatten(F.transform(indices, left_pad_entry)), trailing_zeros)


def _add_square(so_far: Column, value: Column) -> Column:
    return so_far + value * value
