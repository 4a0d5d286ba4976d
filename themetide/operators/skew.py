"""Salted joins for skewed keys.

Spark's adaptive skew join handling applies only if both sides come directly from a shuffle. It also measures
compressed size, which underestimates partitions with many similar rows. These helpers salt every key instead. Lookup
rows are replicated only for the salts that occur, so low-frequency keys incur no unnecessary replication.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

_SALT = "_salt"


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_salts = 4 * df.sparkSession.sparkContext.defaultParallelism
    return df.withColumn(_SALT, pmod(xxhash64(salt_by), lit(max(n_salts, 1024))))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the join key with a hash of ``salt_by`` to spread it across tasks."""
    salted = _with_salt(df, salt_by)
    salted_lookup = salted.select(*on, _SALT).distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, _SALT], how).drop(_SALT)


def with_group_size(
    df: DataFrame, output_col: str, key: Sequence[str], salt_by: str = "ticker"
) -> DataFrame:
    """Add the row count of each ``key`` group as ``output_col``."""
    salted = _with_salt(df, salt_by)
    salted_key = [*key, _SALT]
    sizes = (
        salted.groupBy(*salted_key)
        .count()
        .select(
            *salted_key, F.sum("count").over(Window.partitionBy(*key)).alias(output_col)
        )
    )
    return salted.join(sizes, salted_key).select(*df.columns, output_col)
