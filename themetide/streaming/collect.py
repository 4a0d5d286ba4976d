"""Streaming ingestion of vendor responses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from themetide.operators.deliveries import DAY_KEY
from themetide.operators.responses import (
    PAIR,
    RESPONSE_ORDER,
    best_responses,
    judge_responses,
    parse_responses,
)
from themetide.plans.collect import quarantine, stored_pairs
from themetide.session import run_concurrently
from themetide.settings import CollectSettings
from themetide.sources.frames import broadcast_if_small
from themetide.sources.schemas import DATASETS
from themetide.sources.scratch import materialize
from themetide.sources.table import Table
from themetide.sources.versions import Folder
from themetide.sources.workspace import DeliveryStore, Workspace
from themetide.streaming.feeds import on_each_batch

_RESPONSE_SCHEMA = (
    "response_id bigint, ticker string, dataset string, fetched_at timestamp_ntz"
)


def response_log(workspace: Workspace) -> Table:
    """Return the log of received responses, without payloads. A response is logged once per batch containing it."""
    return workspace.table("response_log", f"{_RESPONSE_SCHEMA}, reason string")


def _superseding_responses(
    validated_df: DataFrame, known_pairs: DataFrame
) -> DataFrame:
    """Return the earliest valid response per ticker and dataset, if none is ``in_use`` or it precedes that one.

    ``is_stored`` flags pairs that are already stored.
    """
    sort_key = struct(*RESPONSE_ORDER)
    in_use = F.min(when(col("response_id").isNotNull(), sort_key)).alias("in_use")
    existing_df = known_pairs.groupBy(*PAIR).agg(in_use, lit(True).alias("is_stored"))
    candidates = (
        best_responses(validated_df)
        .where(col("response_id").isNotNull())
        .join(existing_df, PAIR, "left")
    )
    return candidates.where(col("in_use").isNull() | (sort_key < col("in_use")))


def _store(
    store: DeliveryStore,
    selected_df: DataFrame,
    dataset: str,
    settings: CollectSettings,
) -> None:
    """Write the selected responses' rows, replacing those of superseded responses. Rows from other jobs are kept."""
    parsed_df = parse_responses(selected_df, dataset, settings)
    updates_df = selected_df.where((col("dataset") == dataset) & col("is_stored"))
    superseded = updates_df.select(
        "ticker", col("in_use.response_id").alias("superseded_id")
    )
    if superseded.isEmpty():
        store.table.append(parsed_df)
        return
    existing_df = store.current().join(broadcast_if_small(superseded), "ticker")
    retained_df = existing_df.where(
        ~col("delivery_id").eqNullSafe(col("superseded_id"))
    )
    store.table.replace(
        superseded.toDF("ticker", "delivery_id"),
        parsed_df.join(retained_df, DAY_KEY, "left_anti"),
    )


def collect_responses(
    workspace: Workspace, feed: DataFrame, settings: CollectSettings = CollectSettings()
) -> DataStreamWriter:
    """Ingest each ticker's bars and flows from its earliest valid response, and quarantine invalid responses.

    The stream tracks stored (ticker, dataset) pairs so that new tickers can be appended without scanning the stores.
    It records the store versions after each batch and rescans only if another job or an interrupted batch changed them.
    """
    known_pairs = workspace.table("collected_pairs", _RESPONSE_SCHEMA)
    version_markers = Folder(
        workspace.spark, workspace.stream_checkpoint("collect_notes")
    )

    def get_store_version() -> str:
        return "-".join(
            str(store.table.folder.current().number)
            for store in workspace.stores.values()
        )

    def process_batch(batch_df: DataFrame) -> None:
        if not version_markers.exists(get_store_version()):
            untracked_pairs = (
                stored_pairs(workspace)
                .select(*PAIR)
                .join(known_pairs.read(), PAIR, "left_anti")
            )
            known_pairs.rewrite(
                lambda df: df.unionByName(untracked_pairs, allowMissingColumns=True)
            )
        validated_df = materialize(judge_responses(batch_df, settings))
        selected_df = materialize(
            _superseding_responses(validated_df, known_pairs.read())
        )
        if not selected_df.isEmpty():
            workspace.outdate_signals()
            tasks = [
                partial(_store, store, selected_df, name, settings)
                for name, store in workspace.stores.items()
            ]
            run_concurrently(workspace.spark, tasks)
            # Record pairs after writing their data, so that retrying an interrupted batch selects the same responses.
            known_pairs.append(selected_df)
        if not version_markers.exists(get_store_version()):
            version_markers.add_text(get_store_version(), "")
        quarantine(workspace, validated_df)
        response_log(workspace).append(
            validated_df.select(*PAIR, *RESPONSE_ORDER, "reason").distinct()
        )

    return on_each_batch(workspace, "collect", feed, process_batch)


def collection_status(workspace: Workspace) -> DataFrame:
    """Return total and rejected response counts, the active response and its row count, per ticker and dataset."""
    response_counts = (
        response_log(workspace)
        .read()
        .where(col("dataset").isin(*DATASETS))
        .distinct()
        .groupBy(*PAIR)
        .agg(count("*").alias("n_responses"), count("reason").alias("n_rejected"))
    )
    return response_counts.join(stored_pairs(workspace), PAIR, "left").fillna(
        0, ["rows_stored"]
    )
