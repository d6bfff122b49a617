"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscore.llm.arrays import batch_ranges

SLICE_BYTES = 2 << 20


def coalesce_text(column: str = "text") -> Column:
    """Return `column` with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, so that other columns cannot cause conflicts."""
    return docs.select(col("doc_id").cast("long"), coalesce_text().alias("text"))


def iter_slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row slices of `batches`, each with about `slice_bytes` of a string or list `column`."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_nested(values.type):
            sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy()
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        for start, stop in batch_ranges(sizes, slice_bytes):
            yield batch.slice(start, stop - start)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.Array | np.ndarray | list]],
    schema: str | StructType,
    by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func`, which must return the columns of `schema`, to each slice of `df`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in iter_slices(batches, by, slice_bytes):
            yield pa.record_batch(list(func(batch_slice)), schema=arrow_schema)
        # Python workers are reused across stages and would otherwise hold on to their peak memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(map_partition, schema)


class WorkerSingleton[T]:
    """An object built lazily once per Python worker and cached across its tasks in a job.

    `build` is broadcast together with its closure, so anything it captures must be bounded in size.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], T]) -> None:
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]
