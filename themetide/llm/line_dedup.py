"""Deduplicate lines across documents, such as menus and licence notices, keeping them only in the first document.

Only a 128-bit hash of each line is shuffled. The hashes are range-partitioned and sorted together with document and
position, so a line found in every document is spread over many tasks, and its first occurrence is the first row of its
run. The result is one compressed bitmap per document, which can be stored or applied to the texts.
"""

import zlib
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, octet_length, replace, xxhash64

from themetide.llm.arrays import RaggedArray, concat_ranges
from themetide.llm.batches import (
    Columns,
    differs_from_previous,
    map_batches,
    map_text_chunks,
)
from themetide.llm.corpus import select_texts
from themetide.sources.scratch import materialize_iteration

_OCCURRENCE_SCHEMA = "doc_id bigint, text_hash bigint, position int, line binary"


def _select_hashed_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text_hash", xxhash64("text"))


def _hash_lines(min_chars: int, chunk: pa.RecordBatch) -> Columns:
    lines = pc.split_pattern(chunk["text"], "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), " \t\n\v\f\r"))
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    doc_indices = pc.list_parent_indices(lines).take(eligible_indices)
    return {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "text_hash": chunk["text_hash"].take(doc_indices),
        "position": concat_ranges(0, lines.value_lengths().to_numpy())[
            eligible_indices
        ],
        "line": list(
            map(
                xxhash.xxh3_128_digest,
                keys.take(eligible_indices).cast(pa.large_binary()).to_pylist(),
            )
        ),
    }


def _find_duplicate_lines(batch: pa.RecordBatch) -> Columns:
    """Return duplicates with a null ``line``, plus the unchanged first rows of runs that may cross a batch boundary."""
    is_run_start = differs_from_previous(batch["line"])
    run = np.cumsum(is_run_start) - 1
    doc_id = batch["doc_id"].to_numpy()
    is_duplicate = doc_id != doc_id[is_run_start][run]
    columns = {name: batch[name] for name in batch.schema.names} | {
        "line": pc.if_else(is_duplicate, None, batch["line"])
    }
    return {
        name: values.filter(is_duplicate | (run == 0) | (run == run[-1]))
        for name, values in columns.items()
    }


def _pack_bitmaps(batch: pa.RecordBatch) -> Columns:
    dropped = RaggedArray.from_arrow(batch["dropped"])
    bitmaps = []
    for row, n_lines in enumerate(batch["n_lines"].to_numpy()):
        keep_mask = np.ones(n_lines, dtype=bool)
        keep_mask[dropped[row]] = False
        bitmaps.append(zlib.compress(np.packbits(keep_mask), wbits=-9))
    passthrough = {name: batch[name] for name in ("doc_id", "text_hash", "n_lines")}
    return passthrough | {"n_dropped": dropped.sizes(), "keep_bitmap": bitmaps}


def unpack_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Return a mask of the lines to keep. A bitmap is raw DEFLATE over one bit per line, most significant bit first."""
    return np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap, wbits=-9), np.uint8), count=n_lines
    ).astype(bool)


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_bitmap`` for each document.

    Texts are split on line feeds, so a null or empty text is one empty line. Lines are compared after trimming ASCII
    whitespace and lowercasing A-Z, and those shorter than ``min_chars`` code points are always kept. Any other line is
    kept only in the document with the smallest id that contains it, including any repeats within that document.

    Duplicate rows share one bitmap. Rows with the same id but different texts get one each, distinguished by
    ``text_hash``, and are not deduplicated against each other. Rows with a null id are dropped.
    """
    texts = _select_hashed_texts(docs)
    sort_keys = ["line", "doc_id", "position"]
    # Materialise first, because range partitioning reads the rows a second time to sample its boundaries.
    occurrences = materialize_iteration(
        map_text_chunks(texts, partial(_hash_lines, min_chars), _OCCURRENCE_SCHEMA)
    )
    ordered = occurrences.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    candidates = materialize_iteration(
        map_batches(
            ordered,
            lambda batches: map(_find_duplicate_lines, batches),
            _OCCURRENCE_SCHEMA,
        )
    )

    boundary_rows = candidates.where(col("line").isNotNull())
    first_ids = boundary_rows.groupBy("line").agg(F.min("doc_id").alias("first_id"))
    boundary_duplicates = (
        boundary_rows.join(first_ids, "line")
        .where(col("doc_id") != col("first_id"))
        .drop("first_id")
    )
    dropped = (
        candidates.where(col("line").isNull())
        .unionByName(boundary_duplicates)
        .drop("line")
    )

    n_lines = octet_length("text") - octet_length(replace("text", lit("\n"))) + 1
    dropped_by_doc = (
        texts.select("doc_id", "text_hash", n_lines.cast("bigint").alias("n_lines"))
        .unionByName(dropped, allowMissingColumns=True)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_lines").alias("n_lines"), collect_set("position").alias("dropped")
        )
    )
    schema = "doc_id bigint, text_hash bigint, n_lines bigint, n_dropped bigint, keep_bitmap binary"
    return map_batches(
        dropped_by_doc, lambda batches: map(_pack_bitmaps, batches), schema
    )


def _filter_lines(chunk: pa.RecordBatch) -> Columns:
    has_dropped_lines = pc.greater(chunk["n_dropped"], 0)
    filtered_texts = [
        "\n".join(
            compress(
                row["text"].split("\n"),
                unpack_bitmap(row["keep_bitmap"], row["n_lines"]),
            )
        )
        for row in chunk.filter(has_dropped_lines).to_pylist()
    ]
    text = pc.replace_with_mask(
        chunk["text"], has_dropped_lines, pa.array(filtered_texts, chunk["text"].type)
    )
    return {name: chunk[name] for name in ("doc_id", "n_lines", "n_dropped")} | {
        "text": text
    }


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row.

    A bitmap applies only to the text it was built from. Rows without a matching bitmap are dropped.
    """
    joined = (
        _select_hashed_texts(docs)
        .join(bitmaps, ["doc_id", "text_hash"])
        .drop("text_hash")
    )
    return map_text_chunks(
        joined,
        _filter_lines,
        "doc_id bigint, n_lines bigint, n_dropped bigint, text string",
    )
