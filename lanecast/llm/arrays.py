"""Array expressions for row-level operators, with cost linear in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_prepend,
    ceil,
    coalesce,
    element_at,
    explode,
    flatten,
    get,
    lit,
    sequence,
    transform,
    when,
    zip_with,
)

_SCAN_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so the optimiser cannot inline it into a downstream filter."""
    return explode(array(value))


def one_based_range(last: Column) -> Column:
    """Return the array 1, 2, ... `last`, or an empty array if `last` is below 1."""
    return when(last > 0, sequence(lit(1), last)).otherwise(array().cast("array<int>"))


def chunked(values: Column, size: int) -> Column:
    """Split an array into chunks of `size` elements. The last chunk may be shorter."""
    indices = one_based_range(ceil(F.size(values) / size).cast("int"))
    return transform(
        indices, lambda index: F.slice(values, (index - 1) * size + 1, size)
    )


def split_before(values: Column, start_flags: Column) -> Column:
    """Split an array into slices starting at the first element and where `start_flags` is true."""

    def build_slices(starts: Column) -> Column:
        def slice_from(start: Column, index: Column) -> Column:
            end = coalesce(get(starts, index + 1), F.size(values))
            return F.slice(values, start + 1, end - start)

        return transform(starts, slice_from)

    start_indices = transform(
        start_flags, lambda flag, index: when((index == 0) | flag, index)
    )
    return let(array_compact(start_indices), build_slices)


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def array_lag(values: Column, default: Column | int) -> Column:
    """Shift an array right by one element, filling the first position with `default`."""
    return F.slice(array_prepend(values, default), 1, F.size(values))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers.

    Appending to an array copies it, so the scan runs within chunks and then across their results.
    """

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial).cast("array<int>"),
            lambda acc, item: array_append(acc, combine(element_at(acc, -1), item)),
        )

    def scan_chunk(chunk: Column, initial: Column) -> Column:
        return F.slice(scan(chunk, initial), 2, _SCAN_CHUNK_SIZE)

    def scan_all(chunks: Column) -> Column:
        chunk_results = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), combine)
        )
        initial_values = F.slice(scan(chunk_results, lit(0)), 1, F.size(chunks))
        return flatten(zip_with(chunks, initial_values, scan_chunk))

    return let(let(values, lambda items: chunked(items, _SCAN_CHUNK_SIZE)), scan_all)
