"""Sort-based exact deduplication of texts.

Spark samples range boundaries, range-partitions the normalised bytes and sorts each partition externally. Duplicates
are then adjacent and are found with one full-content comparison per row, so hash collisions cannot cause false matches.

The partition key is a text prefix, a checksum of the full text and the document id. This keeps the boundary sample
small regardless of text length, and spreads a very large duplicate group across partitions. Runs at a batch boundary
may continue in another batch, so these few are compared again and merged.
"""

from collections.abc import Callable
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    trim,
    unhex,
    when,
    xxhash64,
)

from themetide.llm.batches import Columns, differs_from_previous, map_batches
from themetide.llm.corpus import sanitise_text, require, select_texts
from themetide.sources.frames import broadcast_if_small
from themetide.sources.scratch import materialize_iteration

Normaliser = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]

_SPLITTER_BYTES = 24


def unchanged(text: Column) -> Column:
    return text


def case_and_spacing(text: Column) -> Column:
    """Lowercase the text, then collapse and trim whitespace."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def _normalise_to_bytes(text: Column, normalise: Normaliser) -> Column:
    return sanitise_text(normalise(sanitise_text(text))).cast("binary")


def _checksum(content: Column) -> Column:
    return xxhash64(content)


def _find_duplicate_runs(batch: pa.RecordBatch) -> Columns:
    is_run_start = differs_from_previous(batch["content"])
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    checksum = batch["checksum"].to_numpy()
    is_boundary_start = is_run_start & (
        (checksum == checksum[0]) | (checksum == checksum[-1])
    )
    return {
        "doc_id": batch["doc_id"],
        "checksum": checksum,
        "digest": batch["digest"],
        "run": batch["place"].take(run_starts[run_ids]),
        "keep_id": batch["doc_id"].take(run_starts[run_ids]),
        "group_size": np.diff(run_starts, append=len(batch))[run_ids],
        "kept": is_run_start,
        "edge_content": pc.if_else(is_boundary_start, batch["content"], None),
    }


def _groups(
    docs: DataFrame, normalise: Normaliser, keep: KeepStrategy, digests: bool = False
) -> DataFrame:
    require(keep in ("smallest", "largest"), "keep must be 'smallest' or 'largest'.")
    id_order = asc("doc_id") if keep == "smallest" else desc("doc_id")
    digest = when(lit(digests), unhex(sha2("content", 256))).alias("digest")
    sorted_docs = (
        select_texts(docs)
        .select("doc_id", _normalise_to_bytes(col("text"), normalise).alias("content"))
        .withColumns(
            {
                "lead": substring("content", 1, _SPLITTER_BYTES),
                "checksum": _checksum(col("content")),
            }
        )
        .repartitionByRange("lead", "checksum", id_order)
        .sortWithinPartitions("lead", "checksum", "content", id_order)
        .select(
            "doc_id",
            "checksum",
            digest,
            "content",
            monotonically_increasing_id().alias("place"),
        )
    )
    schema = (
        "doc_id bigint, checksum bigint, digest binary, run bigint, keep_id bigint, group_size bigint, kept boolean, "
        "edge_content binary"
    )
    runs = materialize_iteration(
        map_batches(
            sorted_docs, lambda batches: map(_find_duplicate_runs, batches), schema
        )
    )

    boundary_runs = runs.where(col("edge_content").isNotNull())
    merged_runs = boundary_runs.groupBy("edge_content").agg(
        F.min("run").alias("first_run"),
        min_by("keep_id", "run").alias("whole_keep_id"),
        F.sum("group_size").alias("whole_size"),
    )
    split_runs = boundary_runs.join(merged_runs, "edge_content").where(
        col("whole_size") > col("group_size")
    )
    split_runs = materialize_iteration(
        split_runs.select("run", "first_run", "whole_keep_id", "whole_size")
    )
    return runs.join(broadcast_if_small(split_runs), "run", "left").select(
        "doc_id",
        coalesce("whole_keep_id", "keep_id").alias("keep_id"),
        coalesce("whole_size", "group_size").alias("group_size"),
        (col("kept") & (coalesce("first_run", "run") == col("run"))).alias("kept"),
        "checksum",
        *([lower(F.hex("digest")).alias("text_sha256")] if digests else []),
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = unchanged,
    keep: KeepStrategy = "smallest",
    digests: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    If ``digests`` is set, adds ``text_sha256``, the hash of the normalised text, as a stable group id across job runs.

    Null and empty texts form one group. Identical rows all count towards the group size, and exactly one row per group
    is kept even if several have its ``keep_id``. Rows with the same id but different texts are handled independently.
    Rows with a null id are dropped.
    """
    return _groups(docs, normalise, keep, digests).drop("checksum")


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Keep one row per distinct text, as selected by :func:`find_exact_duplicates`, preserving all columns."""
    duplicates = _groups(docs, normalise, keep).where(~col("kept"))
    duplicates = materialize_iteration(
        duplicates.select("doc_id", "checksum", "keep_id").distinct()
    )
    checksum = _checksum(_normalise_to_bytes(col("text"), normalise)).alias("checksum")
    keyed_docs = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", checksum, struct("*").alias("row")
    )

    join_keys = ["doc_id", "checksum"]
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicates), join_keys, "left_anti"
    )
    deduped_docs = keyed_docs.join(
        broadcast_if_small(duplicates.where("doc_id = keep_id")), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    return unique_docs.union(deduped_docs).select("row.*")
