"""Helpers for running NumPy and Arrow code over DataFrame partitions in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import themetide

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(themetide)

# Intermediate arrays use roughly 20x the memory of the input text.
CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size. This also caps the row count of a chunk of empty texts.
_ROW_BYTES = 256

# Spark's default batches hold 10,000 documents, with several copies across the JVM and Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"

Columns = dict[str, np.ndarray | pa.Array | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the non-empty Arrow batches of each partition.

    ``func`` must yield dictionaries of equal-length columns matching ``schema``. Sets a small Arrow batch byte limit
    on the session unless one is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused and would otherwise hold on to memory that the next stage needs.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[int, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but group by an integer ``key`` column. Each group must fit in memory."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(keys, group):
        batches = [
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(keys[0].as_py(), group)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    return df.groupBy(key).applyInArrow(process_group, spark_schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about ``chunk_bytes`` of ``text``. Rows are never split, so a chunk can exceed the target."""
    pending, pending_bytes = [], 0
    for batch in batches:
        ends = pending_bytes + np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while ends[-1] >= chunk_bytes:
            last = int(np.searchsorted(ends, chunk_bytes))
            yield pa.concat_batches([*pending, batch[start : last + 1]])
            pending = []
            ends = ends - ends[last]
            start = last + 1
        pending = [*pending, batch[start:]]
        pending_bytes = ends[-1]
    if pending_bytes:
        yield pa.concat_batches(pending)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``, which must have a ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def differs_from_previous(values: pa.Array) -> np.ndarray:
    """Return a mask that is true for the first value and each that differs from the previous, comparing full values."""
    return np.concatenate(
        [[True], pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)]
    )
