"""Helpers for running NumPy code on size-bounded Arrow batches of text inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.arrays import chunk_by_size, run_offsets
from riskloom.llm.corpus import sanitized_text

# Column arrays in schema field order.
Columns = Sequence[Any]

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 2**18


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, with this package's class definitions included."""

    def __init__(self, value: Any):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self.pickled,)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size, even to executors that don't have this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of non-null texts, each totaling about ``max_bytes``. Individual texts are never split."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        for rows in text_slices(batch["text"], max_bytes):
            yield batch[rows]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans batches. Groups must be bounded in size."""
    pending = []
    for batch in batches:
        last_group_start = run_offsets(*[batch[key].to_numpy() for key in keys])[-2]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a generator that yields column arrays instead of record batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused, and memory retained by Arrow's pool would be unavailable to NumPy in the next task.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def make_arrow_udf(func: Callable[..., pa.Array], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic so Spark doesn't re-evaluate it for a filter on its result."""
    return arrow_udf(func, schema).asNondeterministic()


def apply_text_udf(
    func: Callable[[pa.Array], Columns], schema: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to slices of a corpus's sanitized texts and return the result as a struct column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(func(texts[rows])), schema=arrow_schema)
            for rows in text_slices(texts, max_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return make_arrow_udf(process_texts, schema)(sanitized_text())
