"""Aggregates written in Python that merge partial results.

An aggregate is four functions: an empty state, a value added to a state, two states merged into one, and the
result of a state.  Each task first folds its own rows, so one small state for each of its keys is shuffled,
however many rows a key has.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tessera.session import ship_package

#: Keys whose states a task holds at a time before it passes them on.
HELD_KEYS = 50_000
_ROWS = 10_000


@dataclass(frozen=True)
class Aggregate:
    """``merge`` must not care about order or grouping; ``returns`` is the result's type in SQL."""

    start: Callable[[], Any]
    update: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    returns: str

    def of(self, values: pa.Array) -> Any:
        state = self.start()
        for v in values.to_pylist():
            state = self.update(state, v)
        return self.finish(state)

    def register(self, spark: SparkSession, name: str) -> None:
        """Make the aggregate callable as ``name(column)`` in SQL.

        There it gets all values of a group at once: group by distinct or already reduced rows.
        """
        ship_package(spark)
        own = self

        def whole(values: pa.Array) -> object:
            return own.of(values)

        spark.udf.register(name, F.arrow_udf(whole, self.returns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Any]]:
    """Each row as its key and its last column."""
    for batch in batches:
        for *key, value in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            yield tuple(key), value


def aggregate_by(rows: DataFrame, keys: list[str], value: str, aggregate: Aggregate, name: str) -> DataFrame:
    """One row for each group of ``keys`` with the aggregate of ``value`` as column ``name``.

    Null keys are groups of their own, and null values reach ``update``.  States for one key arrive sorted side by side
    and are merged one at a time.
    """
    ship_package(rows.sparkSession)
    by = [rows.schema[k] for k in keys]
    partial = StructType(list(by)).add("_state", "binary")
    final = StructType(list(by)).add(name, DataType.fromDDL(aggregate.returns))
    partial_arrow, final_arrow = to_arrow_schema(partial), to_arrow_schema(final)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def folded() -> Iterator[tuple]:
            states: dict[tuple, Any] = {}
            for key, v in _rows(batches):
                if key not in states and len(states) == HELD_KEYS:
                    yield from ((*k, pickle.dumps(s)) for k, s in states.items())
                    states = {}
                states[key] = aggregate.update(states[key] if key in states else aggregate.start(), v)
            yield from ((*k, pickle.dumps(s)) for k, s in states.items())

        return _batches(folded(), partial_arrow)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged() -> Iterator[tuple]:
            last = state = None
            for key, packed in _rows(batches):
                own = pickle.loads(packed)
                if key == last:
                    state = aggregate.merge(state, own)
                    continue
                if last is not None:
                    yield *last, aggregate.finish(state)
                last, state = key, own
            if last is not None:
                yield *last, aggregate.finish(state)

        return _batches(merged(), final_arrow)

    return rows.select(*keys, value).mapInArrow(fold, partial).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, final)
