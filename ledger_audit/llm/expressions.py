"""Array expressions whose cost scales linearly with text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX_SUM_BLOCK_SIZE = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A named column is not sufficient: Spark may inline it into a lambda and recompute it for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 through ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a pattern, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending to an array copies it, so sums are computed within small blocks and then across blocks.
    """

    def prefix_sums(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0)),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def sum_within_blocks(values: Column) -> Column:
        block_indices = index_range(
            F.ceil(F.size(values) / _PREFIX_SUM_BLOCK_SIZE).cast("int")
        )
        return F.transform(
            block_indices,
            lambda i: prefix_sums(
                F.slice(values, i * _PREFIX_SUM_BLOCK_SIZE + 1, _PREFIX_SUM_BLOCK_SIZE)
            ),
        )

    def add_offset(block: Column, offset: Column) -> Column:
        return F.transform(
            F.slice(block, 2, _PREFIX_SUM_BLOCK_SIZE), lambda total: total + offset
        )

    def sum_across_blocks(blocks: Column) -> Column:
        offsets = prefix_sums(
            F.transform(blocks, lambda block: F.element_at(block, -1))
        )
        return F.flatten(
            F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), add_offset)
        )

    return bind(bind(numbers, sum_within_blocks), sum_across_blocks)
