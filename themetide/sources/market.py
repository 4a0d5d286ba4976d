"""Batch and streaming readers for the input tables."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from themetide.errors import MissingInput
from themetide.operators.deliveries import select_latest_deliveries
from themetide.sources import schemas
from themetide.sources.frames import empty_frame
from themetide.sources.versions import Folder


@dataclass(frozen=True)
class Market:
    """A read-only directory of input tables, each stored as a file or directory named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.folder).exists(f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if not self.has(name):
            raise MissingInput(f"There is no {name}.parquet in {self.folder}.")
        return self.spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def table_or_empty(self, name: str) -> DataFrame:
        return (
            self.table(name)
            if self.has(name)
            else empty_frame(self.spark, schemas.INPUT_TABLES[name])
        )

    def feed(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream."""
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.schema(schemas.INPUT_TABLES[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(self.folder))
        return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")

    def bars(self) -> DataFrame:
        """Return the latest price bar for each ticker and trade date."""
        return select_latest_deliveries(self.table("price_bars"))

    def flows(self) -> DataFrame:
        """Return the latest investor flow for each ticker and trade date."""
        return select_latest_deliveries(self.table("investor_flows"))

    def members(self) -> DataFrame:
        """Return the manually maintained ticker-to-theme mapping."""
        return self.table("theme_members")
