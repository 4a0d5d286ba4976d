"""A versioned Parquet table with atomic writes."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trunc
from pyspark.sql.types import LongType, StructField, StructType

from themetide.functions.dates import Quarters, quarters_between, collect_quarters
from themetide.sources.frames import broadcast_if_small, empty_frame, filter_by_keys
from themetide.sources.scratch import materialize
from themetide.sources.versions import VersionedFolder

_PARTITION = "quarter"

# A directory named ``removed.ticker.trade_date`` holds tombstones keyed by those columns. They mask matching rows
# that were added to an earlier version of the table.
_TOMBSTONE_PREFIX = "removed."
_ADDED_TO = "_added_to"

# Every write adds part directories. Compact above this threshold so that long-running streams do not slow down.
MOST_PIECES = 100


def _parse_quarter(part: str) -> date:
    return date.fromisoformat(part.rpartition("=")[2])


def _filter_parts_by_quarter(parts: Iterable[str], quarters: Quarters) -> list[str]:
    return [
        part for part in parts if quarters is None or _parse_quarter(part) in quarters
    ]


def _tombstone_key(part: str) -> str:
    """Return the dot-separated key columns of a tombstone part, or an empty string for a data part."""
    return part.partition(f"/{_TOMBSTONE_PREFIX}")[2].partition("/")[0]


class Table:
    """A Parquet table, optionally partitioned by the quarter of the ``dated_by`` column.

    Partitioned tables use merge-on-read: updates write only new rows and tombstones for the rows they replace.
    Readers apply the tombstones until compaction merges them. Unpartitioned tables hold per-ticker or per-theme
    state and use copy-on-write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.schema = StructType([field for field in struct if field.name != _ADDED_TO])
        self.columns = self.schema.names
        self.dated_by = dated_by

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self.folder.current().number > 0

    def read(self, quarters: Quarters = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``quarters``. Later writes do not affect the result."""
        return self._scan(
            _filter_parts_by_quarter(self.folder.current().parts, quarters)
        )

    def read_between(self, start: date, end: date) -> DataFrame:
        """Read rows between ``start`` and ``end``, inclusive."""
        return self.read(quarters_between(start, end)).where(
            F.col(self.dated_by).between(start, end)
        )

    def overwrite(
        self,
        rows: DataFrame,
        pre_commit: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Overwrite the table and return the saved rows.

        ``pre_commit`` receives the staged rows before the commit. It can return replacement rows or raise to abort.
        """
        base_version = self.folder.current()
        new_parts = self._write(rows.select(*self.columns))
        staged_df = self._scan(new_parts)
        if (revised_df := pre_commit(staged_df)) is not staged_df:
            return self.overwrite(revised_df)
        self.folder.publish(base_version, new_parts)
        return staged_df

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows and return them as read back from storage."""
        return self._scan(self._add(rows))

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], quarters: Quarters = None
    ) -> None:
        """Rewrite the given quarters by applying ``transform``, which may output rows for any quarter."""
        base_version = self.folder.current()
        old_parts = _filter_parts_by_quarter(base_version.parts, quarters)
        new_parts = self._write(
            transform(self._scan(old_parts)).select(*self.columns), base_version.number
        )
        self.folder.publish(
            base_version,
            [
                *(part for part in base_version.parts if part not in old_parts),
                *new_parts,
            ],
        )

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete existing rows that match the materialized ``keys`` on all key columns, and insert ``rows``."""
        self._swap(self._matching(keys), keys.columns, rows)

    def upsert(self, rows: DataFrame, key_cols: list[str]) -> None:
        """Insert rows, replacing existing rows with the same key."""
        if self.exists():
            rows = materialize(rows)
            self.replace(rows.select(*key_cols).distinct(), rows)
        else:
            self.overwrite(rows)

    def merge(
        self,
        batch_df: DataFrame,
        key_cols: list[str],
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge a batch, using ``deduplicate`` to reduce incoming and matching existing rows to one row per key.

        Nothing is written to the table if no rows change.
        """
        if not self.exists():
            self.overwrite(deduplicate(batch_df))
            return
        source = materialize(deduplicate(batch_df))
        target = materialize(self._matching(source.select(*key_cols)))
        changes = materialize(
            deduplicate(target.unionByName(source))
            .select(*target.columns)
            .subtract(target)
        )
        if not changes.isEmpty():
            self._swap(target.join(changes, key_cols, "left_semi"), key_cols, changes)

    def compact(self, max_parts: int = 1) -> None:
        """Compact each partition, or the whole table if unpartitioned, that has more than ``max_parts`` parts."""
        part_counts = Counter(
            _parse_quarter(part) if self.dated_by else None
            for part in self.folder.current().parts
        )
        if fragmented_quarters := {
            quarter for quarter, n_parts in part_counts.items() if n_parts > max_parts
        }:
            self.rewrite(lambda df: df, fragmented_quarters if self.dated_by else None)

    def _matching(self, keys: DataFrame) -> DataFrame:
        return filter_by_keys(
            self.read(
                collect_quarters(keys, self.dated_by)
                if self.dated_by in keys.columns
                else None
            ),
            keys,
        )

    def _swap(
        self, rows_to_delete: DataFrame, key_cols: list[str], rows: DataFrame
    ) -> None:
        """Replace ``rows_to_delete`` with ``rows``. ``key_cols`` must distinguish deleted rows from retained rows."""
        if self.dated_by:
            self._add(
                rows,
                rows_to_delete.select(*sorted({*key_cols, self.dated_by})).distinct(),
            )
        else:
            keys = broadcast_if_small(rows_to_delete.select(*key_cols).distinct())
            self.rewrite(
                lambda df: df.join(keys, key_cols, "left_anti").unionByName(rows)
            )

    def _add(self, rows: DataFrame, tombstones: DataFrame | None = None) -> list[str]:
        base_version = self.folder.current()
        new_parts = self._write(rows.select(*self.columns), base_version.number)
        if tombstones is not None:
            new_parts += self._write(
                tombstones,
                base_version.number,
                f"/{_TOMBSTONE_PREFIX}{'.'.join(tombstones.columns)}",
            )
        if new_parts:
            self.folder.publish(base_version, [*base_version.parts, *new_parts])
            self.compact(MOST_PIECES)
        return new_parts

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        def read_parts(tombstone_key: str) -> DataFrame:
            schema = StructType([*self.schema, StructField(_ADDED_TO, LongType())])
            paths = [
                f"{self.folder.path}/{part}"
                for part in parts
                if _tombstone_key(part) == tombstone_key
            ]
            return (
                self.spark.read.schema(schema).parquet(*paths)
                if paths
                else empty_frame(self.spark, schema)
            )

        rows = read_parts("")
        for key in set(map(_tombstone_key, parts)) - {""}:
            tombstones = read_parts(key)
            is_older = coalesce(rows[_ADDED_TO], lit(0)) < tombstones[_ADDED_TO]
            rows = rows.join(
                tombstones,
                [is_older, *(rows[col] == tombstones[col] for col in key.split("."))],
                "anti",
            )
        return rows.drop(_ADDED_TO)

    def _write(
        self, rows: DataFrame, base_version_number: int | None = None, subdir: str = ""
    ) -> list[str]:
        part = self.folder.new_part() + subdir
        path = f"{self.folder.path}/{part}"
        if not self.dated_by:
            rows.write.parquet(path)
            return [part]
        if base_version_number:
            rows = rows.withColumn(_ADDED_TO, lit(base_version_number).cast("bigint"))
        # Rebalance to split large partitions across tasks and write small ones as a single file.
        rebalanced_df = rows.withColumn(
            _PARTITION, trunc(self.dated_by, "quarter")
        ).hint("rebalance", _PARTITION)
        rebalanced_df.write.partitionBy(_PARTITION).parquet(path)
        return [
            f"{part}/{name}"
            for name in self.folder.names_in(part)
            if name.startswith(f"{_PARTITION}=")
        ]
