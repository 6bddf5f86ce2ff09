"""Column expression helpers for per-row array operations, using only built-in SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used repeatedly or inside nested lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def offsets(lengths: Column) -> Column:
    """Return the prefix sums of an integer array, starting with zero.

    Appending to an array copies it, so the sums are computed in blocks to limit the cost for long arrays.
    """

    def prefix_sums(numbers: Column, start: Column) -> Column:
        return aggregate(
            numbers,
            array(start),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def combine_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("long")
        block_offsets = prefix_sums(
            transform(blocks, lambda block: total(block).cast("long")), zero
        )
        block_prefix_sums = zip_with(
            blocks,
            F.slice(block_offsets, 1, size(blocks)),
            lambda block, start: F.slice(prefix_sums(block, start), 2, _BLOCK),
        )
        return array_prepend(flatten(block_prefix_sums), zero)

    def accumulate_in_blocks(numbers: Column) -> Column:
        start_indices = sequence(lit(1), greatest(size(numbers), lit(1)), lit(_BLOCK))
        return let(
            transform(start_indices, lambda start: F.slice(numbers, start, _BLOCK)),
            combine_blocks,
        )

    return let(lengths, accumulate_in_blocks)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))
