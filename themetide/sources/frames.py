"""Helpers for creating, broadcasting and joining small DataFrames."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# With short keys, this many rows take at most a few tens of megabytes.
BROADCAST_ROWS = 500_000

# Bloom filter size in 64-bit words. The false positive rate is about 0.5% at 1M keys and 20% at 10M keys.
_FILTER_WORDS = 500_000


def empty_frame(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in struct])
        .limit(0)
    )


def local_frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from rows on the driver."""
    struct = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct)


def lookup_frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a broadcast lookup table, such as the trading calendar, from rows on the driver."""
    return broadcast(local_frame(spark, rows, schema))


def broadcast_if_small(keys: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast materialized ``keys`` if the row count is within the limit, as Spark's size estimate is unreliable."""
    return (
        broadcast(keys)
        if keys.count() <= (BROADCAST_ROWS if max_rows is None else max_rows)
        else keys
    )


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter built from ``keys``, keeping all matching rows and possibly some false positives."""
    key_cols = [col(field.name).try_cast(field.dataType) for field in keys.schema]
    key_hash = xxhash64(*key_cols)
    one = lit(1).cast("bigint")
    word_index = pmod(shiftright(key_hash, 12), lit(_FILTER_WORDS))
    bit1, bit2 = (
        call_function("shiftleft", one, shiftright(key_hash, n).bitwiseAND(63))
        for n in (0, 6)
    )
    bitmask = bit1.bitwiseOR(bit2)
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_match = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_df), might_match, "left_semi")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with the materialized ``keys``, broadcasting small key sets to avoid a shuffle.

    For larger key sets, a fixed-size broadcast Bloom filter drops most non-matching rows before the shuffle.
    """
    if keys.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(keys), keys.columns, "left_semi")
    return _apply_bloom_filter(rows, keys).join(keys, keys.columns, "left_semi")
