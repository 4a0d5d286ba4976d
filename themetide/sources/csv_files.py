"""CSV readers and writers for the cluster map and ticker names, which users open in spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from themetide.sources import schemas

BYTE_ORDER_MARK = "\ufeff"

# Use standard CSV quoting and preserve whitespace so that strings round-trip unchanged.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so limit their size.
_ROWS_PER_FILE = 1_000_000


def _write(df: DataFrame, path: str) -> None:
    df.write.options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def _read(spark: SparkSession, paths: str | list[str], schema: str) -> DataFrame:
    """Read CSV columns by position, so the first column's header can be arbitrary or blank."""
    df = (
        spark.read.schema(schema)
        .options(**_DIALECT, multiLine=True, mode="FAILFAST")
        .csv(paths)
    )
    return df.withColumn("ticker", coalesce("ticker", lit("")))


def write_cluster_map(members: DataFrame, path: str) -> None:
    _write(members.select("ticker", "cluster_id"), path)


def read_cluster_map(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return _read(spark, paths, schemas.THEME_MEMBERS)


def write_names(names: DataFrame, path: str) -> None:
    """Write ticker names with a byte order mark in each file so that spreadsheets decode Korean text correctly."""
    _write(
        names.select(col("ticker").alias(f"{BYTE_ORDER_MARK}ticker"), "issuer_name"),
        path,
    )


def read_names(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return _read(spark, paths, schemas.SECURITY_NAMES)
