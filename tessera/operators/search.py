"""Finding a value's place among sorted ones, as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def place_among(value: Column, borders: Sequence[Column]) -> Column:
    """How many of the sorted ``borders`` are not above ``value``.

    A binary search: the value is compared with the middle border, then with that of the half it is in.
    """
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < borders[middle], search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(borders))
