"""Shared helpers for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from themetide.sources.workspace import Workspace


def on_each_batch(
    workspace: Workspace,
    name: str,
    feed: DataFrame,
    process_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that resumes from the named checkpoint in the workspace."""
    writer = feed.writeStream.option(
        "checkpointLocation", workspace.stream_checkpoint(name)
    )
    return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))


def on_each_batch_of_both(
    workspace: Workspace,
    name: str,
    bar_feed: DataFrame,
    flow_feed: DataFrame,
    process_batch: Callable[[DataFrame, DataFrame], None],
) -> DataStreamWriter:
    """Union the bar and flow feeds into one stream so that the output tables have a single writer."""
    bars = bar_feed.withColumn("is_bar", lit(True))
    flows = flow_feed.withColumn("is_bar", lit(False))

    def split_and_process(df: DataFrame) -> None:
        process_batch(
            df.where("is_bar").select(*bar_feed.columns),
            df.where("not is_bar").select(*flow_feed.columns),
        )

    return on_each_batch(
        workspace,
        name,
        bars.unionByName(flows, allowMissingColumns=True),
        split_and_process,
    )


def process_available(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
