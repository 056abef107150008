"""Array expressions whose cost stays close to linear, however long a document is."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    element_at,
    expr,
    flatten,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

_SEARCH_STEPS = f"array({', '.join(str(1 << bit) for bit in reversed(range(30)))})"
_CHUNK_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A column that a lambda refers to may be inlined there and computed again for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """0 to ``count - 1``; empty if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(values: Column, kind: str = "long") -> Column:
    return aggregate(values, lit(0).cast(kind), lambda so_far, value: so_far + value)


def count_at_most(ordered: Column, value: Column) -> Column:
    """How many elements of a sorted array are at most ``value``, by binary search.

    ``ordered`` must be cheap to refer to: a literal, a stored column or bound by ``let``.
    """

    def search(wanted: Column) -> Column:
        def advance(found: Column, step: Column) -> Column:
            return when(
                get(ordered, found + step - 1) <= wanted, found + step
            ).otherwise(found)

        needed = ceil(log2(size(ordered) + 2)).cast("int")
        return aggregate(F.slice(expr(_SEARCH_STEPS), -needed, needed), lit(0), advance)

    return let(value, search)


def exclusive_prefix_sums(values: Column) -> Column:
    """For each integer of an array, the sum of those before it.

    Appending to an array copies it, so the sums are taken within short chunks and across them.
    """

    def scan(items: Column, start: Column) -> Column:
        sums = aggregate(
            items,
            array(start),
            lambda so_far, item: concat(so_far, array(element_at(so_far, -1) + item)),
        )
        return F.slice(sums, 1, size(items))

    def chunked(items: Column) -> Column:
        count = ceil(size(items) / _CHUNK_SIZE).cast("int")
        return transform(
            indices(count), lambda i: F.slice(items, i * _CHUNK_SIZE + 1, _CHUNK_SIZE)
        )

    def across(chunks: Column) -> Column:
        bases = scan(transform(chunks, lambda chunk: total(chunk, "int")), lit(0))
        return flatten(zip_with(chunks, bases, scan))

    return let(let(values, chunked), across)
