"""Global row numbers and running totals that avoid shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from themetide.sources.scratch import materialize


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``amount``, including the current row, within each ``group_cols`` group.

    Rows are range-partitioned. Each partition computes a local running total and offsets it by the totals of the
    preceding partitions, so even a heavily skewed group is spread across tasks. ``order_by`` must have no ties.
    """
    range_key = ["_range", *group_cols]
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*range_key)
        .agg(F.sum(amount).alias("_total"))
        .select(
            *range_key,
            coalesce(F.sum("_total").over(offset_window), lit(0)).alias("_offset")
        )
    )
    cumulative_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_offset") + F.sum(amount).over(cumulative_window)
    return partitioned.join(offsets, range_key).select(
        *df.columns, running_total.alias(output_col)
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive bigint row numbers, starting at 1 within each ``group_cols`` group."""
    return with_running_total(df, output_col, lit(1), order_by, group_cols)
