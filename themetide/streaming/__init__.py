"""Streaming jobs that incrementally update tables from the live feeds.

Corrections can arrive years after their trade date and must still be applied, so no watermark can safely evict state.
These jobs therefore keep state in workspace tables, which other jobs can also read, and apply each micro-batch
idempotently. Combined with Spark's checkpoint of processed files, this makes results independent of arrival order,
batch boundaries, replays and restarts.

Each job returns an unstarted stream writer: pass it to ``process_available``, or set a trigger and start it.
Streams that write to the same table, such as two that update price bars, need separate workspaces.
"""
