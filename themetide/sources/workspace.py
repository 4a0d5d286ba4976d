"""Shared storage for passing results between pipeline jobs."""

import json
from collections.abc import Callable
from dataclasses import asdict
from datetime import date
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from themetide.errors import MissingInput
from themetide.functions.dates import Quarters, in_quarters, collect_quarters
from themetide.operators.deliveries import (
    DAY_KEY,
    UNUSED_PRICE_COLUMNS,
    select_latest_deliveries,
    latest_deliveries,
)
from themetide.operators.model import SurgeModel
from themetide.settings import ModelSettings, SignalSettings
from themetide.sources import csv_files, schemas
from themetide.sources.frames import empty_frame, filter_by_keys
from themetide.sources.market import Market
from themetide.sources.scratch import scratch_folder
from themetide.sources.table import Table
from themetide.sources.versions import Folder, VersionedFolder


class DeliveryStore:
    """A table of bars or flows with one row per ticker and trade date, layered over optional read-only history."""

    def __init__(self, table: Table, history: DataFrame | None):
        self.table = table
        self._history = history

    def current(self, quarters: Quarters = None) -> DataFrame:
        """Return the latest delivery per ticker and date, without unused price columns, optionally for ``quarters``."""
        stored_df = self.table.read(quarters)
        if self._history is None:
            return stored_df.drop(*UNUSED_PRICE_COLUMNS)
        return select_latest_deliveries(
            self._history.where(in_quarters(quarters)).unionByName(stored_df)
        )

    def on(self, keys: DataFrame) -> DataFrame:
        """Return the latest deliveries matching a materialized DataFrame of ticker and trade date keys."""
        return filter_by_keys(self.current(collect_quarters(keys)), keys)

    def tickers(self) -> DataFrame:
        return self.current().select("ticker").distinct()

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert new, late and corrected deliveries, keeping the latest per key. Idempotent and order-independent."""
        self.table.merge(deliveries, DAY_KEY, latest_deliveries)


class Workspace:
    """Storage for market data, cluster map, names, signals, model and reports, each in a subdirectory of ``folder``.

    Bars and flows from ``history`` are treated as stored data but are never copied or modified.
    """

    def __init__(self, spark: SparkSession, folder: str, history: Market | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._history = history

    @classmethod
    def scratch(cls, spark: SparkSession, history: Market | None = None) -> "Workspace":
        """Create a workspace for a single run under the session's checkpoint directory."""
        return cls(spark, scratch_folder(spark), history)

    def table(self, name: str, schema: str, dated_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, dated_by)

    def result(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/{name}")

    def superseded_paths(self) -> list[str]:
        """List data directories used only by older versions, across all results."""
        names = Folder(self.spark, self.folder).names_in("")
        return [path for name in names for path in self.result(name).superseded_paths()]

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.folder}/_streams/{name}"

    def _store(self, name: str, schema: str) -> DeliveryStore:
        history = (
            self._history.table(name)
            if self._history and self._history.has(name)
            else None
        )
        return DeliveryStore(self.table(name, schema, "trade_date"), history)

    @cached_property
    def bars(self) -> DeliveryStore:
        return self._store("price_bars", schemas.PRICE_BARS)

    @cached_property
    def flows(self) -> DeliveryStore:
        return self._store("investor_flows", schemas.INVESTOR_FLOWS)

    @property
    def stores(self) -> dict[str, DeliveryStore]:
        """The bar and flow stores, keyed by vendor dataset name."""
        return {schemas.BARS_DATASET: self.bars, schemas.FLOWS_DATASET: self.flows}

    @cached_property
    def quarantine(self) -> Table:
        return self.table("quarantine", schemas.QUARANTINE)

    @cached_property
    def signals(self) -> Table:
        return self.table("signals", schemas.SIGNALS, "trade_date")

    @cached_property
    def extents(self) -> Table:
        return self.table(
            "extents",
            "ticker string, first_bar date, last_bar date, first_flow date, last_flow date",
        )

    def _saved(self, name: str, made_by: str) -> list[str]:
        result = self.result(name)
        if not result.current().number:
            raise MissingInput(
                f"Nothing is saved in {result.path}. Run the '{made_by}' job first."
            )
        return result.current_paths()

    def _write_settings(
        self, path: str, settings: SignalSettings | ModelSettings
    ) -> None:
        Folder(self.spark, path).add_text("settings.json", json.dumps(asdict(settings)))

    def _read_settings(self, path: str) -> dict:
        return json.loads(Folder(self.spark, path).read_text("settings.json"))

    def load_signals(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Load the saved signals. The date range is inclusive and applies only if both bounds are given."""
        self._saved("signals", made_by="signals")
        return (
            self.signals.read_between(start, end)
            if start and end
            else self.signals.read()
        )

    def save_signals(
        self,
        signals: DataFrame,
        settings: SignalSettings,
        pre_commit: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Replace all signals using ``Table.overwrite`` and mark them as up to date for ``settings``."""
        self.outdate_signals()
        saved_df = self.signals.overwrite(signals, pre_commit)
        self.result("signal_settings").replace_with(
            lambda path: self._write_settings(path, settings)
        )
        return saved_df

    def outdate_signals(self, keep_extents: bool = False) -> None:
        """Invalidate the signals so that the next refresh rebuilds them.

        Call this before modifying a store or the cluster map outside of a refresh.
        """
        self.result("signal_settings").clear()
        if not keep_extents:
            self.extents.folder.clear()

    def signal_settings(self) -> SignalSettings | None:
        """Return the settings of the saved signals, or None if the signals are missing or stale."""
        paths = self.result("signal_settings").current_paths()
        return SignalSettings(**self._read_settings(paths[0])) if paths else None

    def save_cluster_map(self, members: DataFrame) -> None:
        self.outdate_signals()
        self.result("cluster_map").replace_with(
            lambda path: csv_files.write_cluster_map(members, path)
        )

    def load_cluster_map(self) -> DataFrame:
        return csv_files.read_cluster_map(
            self.spark, self._saved("cluster_map", made_by="cluster")
        )

    def save_names(self, names: DataFrame) -> None:
        self.result("ticker_names").replace_with(
            lambda path: csv_files.write_names(names, path)
        )

    def load_names(self) -> DataFrame:
        """Load the saved names, or an empty DataFrame if there are none, as reports can fall back to tickers."""
        paths = self.result("ticker_names").current_paths()
        return (
            csv_files.read_names(self.spark, paths)
            if paths
            else empty_frame(self.spark, schemas.SECURITY_NAMES)
        )

    def save_model(self, model: SurgeModel) -> None:
        def write_model(path: str) -> None:
            model.stages.save(path)
            self._write_settings(path, model.settings)

        self.result("model").replace_with(write_model)

    def load_model(self) -> SurgeModel:
        (path,) = self._saved("model", made_by="train")
        return SurgeModel(
            PipelineModel.load(path), ModelSettings(**self._read_settings(path))
        )

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named report and return the saved rows."""
        return Table(self.spark, f"{self.folder}/{name}", df.schema).overwrite(df)

    def load_report(self, name: str) -> DataFrame:
        """Load any saved Parquet result by its subdirectory name."""
        paths = self.result(name).current_paths()
        if not paths:
            raise MissingInput(f"No rows are saved in {self.folder}/{name}.")
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            self.spark.read.parquet(paths[0]).schema,
        ).read()
