"""Readers for a cache directory with one Parquet file per ticker and dataset, such as ``005930_ohlcv.parquet``.

Files use the vendor's Korean column names. The ticker appears only in the file name, percent-encoded where needed.
An empty ticker is encoded as a single ``%``, because Spark ignores files whose names start with an underscore.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    left,
    length,
    lit,
    pmod,
    replace,
    try_url_decode,
    when,
)

from themetide.errors import MissingInput
from themetide.operators.indicators import is_usable_flow
from themetide.sources import schemas
from themetide.sources.frames import empty_frame
from themetide.sources.versions import Folder

EMPTY_TICKER = "%"

# Upper bounds for inferring the epoch unit: days, milliseconds, microseconds, otherwise nanoseconds. Each bound falls
# in 2286 or later in its own unit and before May 1970 in the next, so trading dates are unambiguous.
_UNITS_PER_DAY = {10**6: 1, 10**13: 86_400 * 10**3, 10**16: 86_400 * 10**6}
_NANOS_PER_DAY = 86_400 * 10**9


def _epoch_to_date(epoch: Column) -> Column:
    """Convert an epoch value in any Parquet time unit to a date. Integer arithmetic avoids time zone conversion."""
    unit_cases = (
        when(F.abs(epoch) < bound, divisor) for bound, divisor in _UNITS_PER_DAY.items()
    )
    divisor = coalesce(*unit_cases, lit(_NANOS_PER_DAY))
    return date_from_unix_date(
        call_function("div", epoch - pmod(epoch, divisor), divisor).cast("int")
    )


def _parse_ticker(file_name: Column, suffix: str) -> Column:
    def percent_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    # Spark reports the file name as part of a URI, which adds a second layer of encoding.
    stem = percent_decode(left(file_name, length(file_name) - len(suffix)))
    return when(stem == EMPTY_TICKER, "").otherwise(percent_decode(stem))


def _scan(
    spark: SparkSession,
    cache_dir: str,
    dataset: str,
    columns: Sequence[str],
    date_col: str,
) -> DataFrame:
    if not Folder(spark, cache_dir).exists():
        return empty_frame(
            spark,
            ", ".join(
                ["ticker string", "trade_date date", *(f"{c} bigint" for c in columns)]
            ),
        )
    suffix = f"_{dataset}.parquet"
    source_cols = [schemas.VENDOR_HEADINGS[dataset][column] for column in columns]
    schema = ", ".join(
        f"`{source_col}` bigint" for source_col in (date_col, *source_cols)
    )
    raw_df = (
        spark.read.schema(schema)
        .option("pathGlobFilter", f"*{suffix}")
        .parquet(cache_dir)
    )
    return raw_df.select(
        _parse_ticker(col("_metadata.file_name"), suffix).alias("ticker"),
        _epoch_to_date(raw_df[date_col]).alias("trade_date"),
        *(
            raw_df[source_col].alias(column)
            for source_col, column in zip(source_cols, columns)
        ),
    )


def read_bar_files(
    spark: SparkSession,
    cache_dir: str,
    columns: Sequence[str] = ("close_price", "volume"),
    date_col: str = schemas.DATE_HEADING,
) -> DataFrame:
    """Read all price files into a long-format DataFrame. Raise ``MissingInput`` if there are no prices."""
    bars = _scan(spark, cache_dir, schemas.BARS_DATASET, columns, date_col)
    if bars.isEmpty():
        raise MissingInput(
            f"No prices in files named *_{schemas.BARS_DATASET}.parquet in {cache_dir}."
        )
    return bars


def read_flow_files(
    spark: SparkSession, cache_dir: str, date_col: str = schemas.DATE_HEADING
) -> DataFrame:
    """Read valid flows from all investor files, if there are any. Investor classes missing from a file are null."""
    return _scan(
        spark, cache_dir, schemas.FLOWS_DATASET, schemas.INVESTOR_CLASSES, date_col
    ).where(is_usable_flow())
