"""Near-duplicate detection: connected components of documents whose word shingle sets meet a Jaccard threshold.

1. Compute a SetSketch for each document. Documents with identical shingle sets are reduced to one representative.
2. Assign documents to buckets by LSH banding. A document that shares any bucket is indexed in the largest one, its
   *primary bucket*, and probes the larger primary buckets of the documents it collides with. This covers every
   candidate pair while shuffling each text about once, rather than once per band or per pair.
3. Each task holds one block of a primary bucket in memory (the build side) and streams the probe side. Pairs that share
   a band are ranked by the joint likelihood estimate and verified on their full sets. Only edges that merge two groups
   are emitted.
4. A skewed bucket, one that exceeds a single block, is first compared against a few sampled anchor documents. Documents
   connected this way need no pairwise comparison, so a very large cluster of near duplicates takes linear work.
5. In skewed buckets, the shingles unique to a document give an exact upper bound on its similarity. This prunes
   documents that only share a passage. The rest are still compared with every possible match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from themetide.llm.arrays import RaggedArray, opens_run, sort_with_indices
from themetide.llm.batches import Columns, iter_chunks, map_batches, map_text_chunks
from themetide.llm.corpus import require, select_texts, exclude_documents
from themetide.llm.linking import find_connected_components
from themetide.llm.set_sketch import JointEstimate, SetSketch
from themetide.llm.words import shingles, hash_whitespace_tokens
from themetide.sources.frames import broadcast_if_small, empty_frame, filter_by_keys
from themetide.sources.scratch import materialize_iteration

# A document takes one block slot per this many shingles, which bounds the size of a block in bytes.
_SHINGLES_PER_SLOT = 4096
_N_ANCHORS = 16


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for near-duplicate detection.

    ``threshold`` is the minimum Jaccard similarity of a match. ``block_size`` affects performance, never the result.

    The default sketch has a false negative rate of 1 in 400,000 at the default threshold, and 1 in 200 million at a
    similarity of 0.8. ``risk`` bounds the probability that the estimate prunes a true match before verification.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    sketch: SetSketch = SetSketch()
    risk: float = 1e-7
    block_size: int = 512

    def __post_init__(self):
        require(
            self.shingle_words >= 1 and self.block_size >= 1,
            "Shingles and blocks need a size of at least 1.",
        )
        require(
            0 < self.threshold <= 1 and 0 < self.risk < 1,
            "threshold and risk must lie between 0 and 1.",
        )
        require(
            self.sketch.miss_rate(self.threshold) <= 0.01,
            "Use more or shorter bands for so low a threshold.",
        )

    def sets(self, texts: pa.Array) -> RaggedArray:
        return shingles(hash_whitespace_tokens(texts), self.shingle_words).distinct()


def _sketch_texts(settings: NearDedupSettings, batch: pa.RecordBatch) -> Columns:
    shingle_sets = settings.sets(batch["text"])
    buckets = settings.sketch.bands(settings.sketch.registers(shingle_sets))
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": shingle_sets.sizes(),
        "set_digest": [
            xxhash.xxh3_128_digest(shingle_sets[i]) for i in range(len(shingle_sets))
        ],
        "buckets": pa.FixedSizeListArray.from_arrays(
            buckets.ravel(), settings.sketch.n_bands
        ),
    }


class _Document(NamedTuple):
    """A sketched document. ``group`` is its own id or the id of a document it is known to be connected to."""

    group: int
    shingles: np.ndarray
    registers: np.ndarray
    buckets: np.ndarray


class _Block:
    """In-memory index of one block's build-side documents and their group assignments."""

    def __init__(self, settings: NearDedupSettings):
        self._settings = settings
        self._least, self._out_of = Fraction(str(settings.threshold)).as_integer_ratio()
        self._sets: list[np.ndarray] = []
        self._groups = np.empty(0, np.int64)
        self._sizes = np.empty(0, np.int64)
        self._registers = np.empty((0, settings.sketch.n_registers), np.uint16)
        self._buckets = np.empty((0, settings.sketch.n_bands), np.int64)

    def house(self, document: _Document) -> None:
        self._sets.append(document.shingles.copy())
        self._groups = np.append(self._groups, document.group)
        self._sizes = np.append(self._sizes, len(document.shingles))
        self._registers = np.vstack([self._registers, document.registers])
        self._buckets = np.vstack([self._buckets, document.buckets])

    def _candidates(self, document: _Document) -> np.ndarray:
        """Return indices of possible matches in other groups that share a bucket, highest estimate first."""
        candidates = np.flatnonzero(
            (self._groups != document.group)
            & (self._buckets == document.buckets).any(axis=1)
        )
        if not len(candidates):
            return candidates
        estimate = JointEstimate(
            document.registers,
            len(document.shingles),
            self._registers[candidates],
            self._sizes[candidates],
        )
        may_match = estimate.may_reach(self._settings.threshold, self._settings.risk)
        return candidates[may_match][np.argsort(-estimate.similarity[may_match])]

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        n_common = int(
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        )
        return (
            n_common * self._out_of >= (len(left) + len(right) - n_common) * self._least
        )

    def link(self, document: _Document) -> set[int]:
        """Merge the document's group with all matching groups under the smallest id, and return the merged ids."""
        merged_groups = {document.group}
        for i in self._candidates(document):
            if self._groups[i] not in merged_groups and self._similar(
                document.shingles, self._sets[i]
            ):
                merged_groups.add(int(self._groups[i]))
        self._groups[np.isin(self._groups, list(merged_groups))] = min(merged_groups)
        return merged_groups


def _link_in_blocks(
    settings: NearDedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield edges between groups. Rows must be sorted by block replica (``meeting``), with build-side rows first."""
    current_key, block = None, None
    for batch in iter_chunks(batches):
        shingle_sets = settings.sets(batch["text"])
        registers = settings.sketch.registers(shingle_sets)
        buckets = settings.sketch.bands(registers)
        edges = {"group": [], "other_group": []}
        for i, row in enumerate(batch.drop_columns("text").to_pylist()):
            if row["meeting"] != current_key:
                current_key = row["meeting"]
                block = _Block(settings)
            document = _Document(
                row["group"], shingle_sets[i], registers[i], buckets[i]
            )
            min_group, *other_groups = sorted(block.link(document))
            edges["group"] += [min_group] * len(other_groups)
            edges["other_group"] += other_groups
            if row["resident"]:
                block.house(document._replace(group=min_group))
        yield edges


def _hash_partition_id(n_partitions: Column, salt: str) -> Column:
    """Distribute documents evenly across partitions using a salted hash of ``doc_id``."""
    return pmod(xxhash64("doc_id", lit(salt)), n_partitions)


def _meet(
    texts: DataFrame,
    build_side: DataFrame,
    probe_side: DataFrame,
    settings: NearDedupSettings,
) -> DataFrame:
    """Find edges within each ``block`` and between it and its probe rows. Heavily probed blocks are replicated."""
    columns = ["doc_id", "block", coalesce("group", "doc_id").alias("group")]
    assignments = build_side.select(*columns, lit(True).alias("resident")).union(
        probe_side.select(*columns, lit(False))
    )
    assignments = materialize_iteration(assignments)
    n_replicas = ceil(count_if(~col("resident")) / settings.block_size)
    hot_blocks = (
        assignments.groupBy("block")
        .agg(n_replicas.alias("n_copies"))
        .where("n_copies > 1")
    )
    all_replicas = sequence(lit(0), col("n_copies") - 1)
    one_replica = array(_hash_partition_id(col("n_copies"), "copy"))
    partitioned = (
        assignments.join(broadcast_if_small(hot_blocks), "block", "left")
        .fillna({"n_copies": 1})
        .withColumn(
            "copy", explode(when(col("resident"), all_replicas).otherwise(one_replica))
        )
        .select(
            "doc_id", "group", "resident", xxhash64("block", "copy").alias("meeting")
        )
        .join(texts, "doc_id")
        .repartition("meeting")
        .sortWithinPartitions("meeting", desc("resident"), "doc_id")
    )
    return map_batches(
        partitioned,
        partial(_link_in_blocks, settings),
        "group bigint, other_group bigint",
    )


def _plan_bucket_probes(sketches: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` and bucket (``home``) that the document must be compared against.

    ``seats`` is the document's slot count, ``load`` is the bucket's, and ``lives`` flags the document's primary bucket.
    """
    n_slots = ceil(col("n_shingles") / _SHINGLES_PER_SLOT).alias("seats")
    members = sketches.select("doc_id", n_slots, explode("buckets").alias("bucket"))
    loads = (
        members.groupBy("bucket")
        .agg(F.sum("seats").alias("load"), count("*").alias("n"))
        .where("n > 1")
    )
    collisions = materialize_iteration(
        members.join(
            broadcast_if_small(materialize_iteration(loads.drop("n"))), "bucket"
        )
    )

    largest_bucket = F.max(struct("load", col("bucket").alias("home"))).alias("own")
    primaries = materialize_iteration(
        collisions.groupBy("doc_id").agg(F.max("seats").alias("seats"), largest_bucket)
    )
    with_primary = collisions.select("doc_id", "bucket").join(primaries, "doc_id")
    mixed_buckets = materialize_iteration(
        with_primary.groupBy("bucket")
        .agg(collect_set("own").alias("homes"))
        .where(size("homes") > 1)
    )
    larger_primaries = F.filter("homes", lambda primary: primary > col("own"))
    probes = (
        with_primary.join(mixed_buckets, "bucket")
        .groupBy("doc_id", "seats")
        .agg(array_distinct(flatten(collect_set(larger_primaries))).alias("homes"))
        .select("doc_id", "seats", inline("homes"), lit(False).alias("lives"))
    )
    return materialize_iteration(
        primaries.select(
            "doc_id", "seats", "own.*", lit(True).alias("lives")
        ).unionByName(probes)
    )


def _group_by_anchors(
    texts: DataFrame, probes: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return ``doc_id`` and ``group`` for documents connected through anchors sampled from each skewed bucket."""
    probes = probes.withColumns({"block": col("home"), "group": col("doc_id")})
    is_anchor = col("lives") & (
        _hash_partition_id(ceil(col("load") / _N_ANCHORS), "anchor") == 0
    )
    return find_connected_components(
        _meet(texts, probes.where(is_anchor), probes.where(~is_anchor), settings)
    ).toDF("doc_id", "group")


def _count_shingle_documents(
    settings: NearDedupSettings, batch: pa.RecordBatch
) -> Columns:
    """Return each distinct shingle in the batch with its document frequency and one document that contains it.

    Each text's ``key`` is included as a sentinel shingle.
    """
    shingle_sets = settings.sets(batch["text"])
    hashes, order = sort_with_indices(
        np.append(shingle_sets.values, batch["key"].to_numpy().view(np.uint64))
    )
    starts = np.flatnonzero(opens_run(hashes))
    doc_indices = np.append(shingle_sets.owners(), np.arange(len(shingle_sets)))[
        order[starts]
    ]
    counts = {
        "shingle": hashes[starts].view(np.int64),
        "n_holders": np.diff(starts, append=len(hashes)),
    }
    return (
        counts
        | {name: batch[name].take(doc_indices) for name in ("doc_id", "key")}
        | {"size": shingle_sets.sizes()[doc_indices]}
    )


def _compute_overlap_bounds(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Count shingles per ``doc_id``: total (``size``), found in another text (``shared``) and unique (``private``)."""
    schema = "shingle bigint, n_holders bigint, doc_id bigint, key bigint, size bigint"
    doc_columns = ["doc_id", "key", "size"]
    keyed_texts = texts.withColumn("key", xxhash64("doc_id", "text"))
    return (
        map_text_chunks(
            keyed_texts, partial(_count_shingle_documents, settings), schema
        )
        .groupBy("shingle")
        .agg(
            F.sum("n_holders").alias("n_holders"),
            *(F.max(name).alias(name) for name in doc_columns)
        )
        .where("n_holders = 1")
        .groupBy(*doc_columns)
        .agg((count("*") - 1).alias("private"))
        .groupBy("doc_id")
        .agg(
            F.min("size").alias("size"),
            expr("max(size - private) AS shared"),
            F.min("private").alias("private"),
        )
    )


def _analyse_skewed_buckets(
    texts: DataFrame, probes: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the ``group`` and overlap bounds of each document that must be compared against a skewed bucket."""
    skewed_probes = probes.where(col("load") > settings.block_size)
    if skewed_probes.isEmpty():
        schema = (
            "doc_id bigint, size bigint, shared bigint, private bigint, group bigint"
        )
        return empty_frame(probes.sparkSession, schema)
    bounds = _compute_overlap_bounds(
        filter_by_keys(texts, skewed_probes.select("doc_id")), settings
    )
    return materialize_iteration(
        bounds.join(_group_by_anchors(texts, skewed_probes, settings), "doc_id", "left")
    )


def _link_groups(
    texts: DataFrame,
    probes: DataFrame,
    skew_info: DataFrame,
    settings: NearDedupSettings,
) -> DataFrame:
    """Compare pairs that share a bucket, unless ``skew_info`` shows they are connected or below the threshold."""

    def can_reach_threshold(other_size: Column) -> Column:
        upper_bound = col("shared") / (col("private") + greatest("shared", other_size))
        return (col("load") <= settings.block_size) | (
            upper_bound >= settings.threshold - 1e-9
        )

    # Split each primary bucket into sub-buckets ("quarter"): one per known group, plus one for ungrouped documents.
    probes = probes.join(broadcast_if_small(skew_info), "doc_id", "left").where(
        can_reach_threshold(lit(0))
    )
    probes = materialize_iteration(
        probes.withColumn("quarter", xxhash64("home", "group"))
    )
    n_blocks = ceil(F.sum("seats") / settings.block_size)
    sub_buckets = (
        probes.where("lives")
        .groupBy("home", "quarter", "group")
        .agg(n_blocks, F.min("size"))
    )
    sub_buckets = broadcast_if_small(
        sub_buckets.toDF("home", "host", "host_group", "n_blocks", "smallest_size")
    )

    needs_comparison = coalesce(
        col("group") != col("host_group"), lit(True)
    ) & can_reach_threshold(col("smallest_size"))
    is_build_row = col("lives") & (col("quarter") == col("host"))
    own_block = _hash_partition_id(col("n_blocks"), "block")
    # Within its primary bucket, a document probes only the blocks before its own, so each pair is compared once.
    n_probed = when(is_build_row, own_block).when(
        ~col("lives") | (col("host") < col("quarter")), col("n_blocks")
    )
    candidates = probes.join(sub_buckets, "home")
    build_side = candidates.where(is_build_row).withColumn(
        "block", xxhash64("host", own_block)
    )
    probe_side = candidates.where(needs_comparison & (n_probed > 0)).withColumn(
        "nth", explode(sequence(lit(0), n_probed - 1))
    )
    return _meet(
        texts,
        build_side,
        probe_side.withColumn("block", xxhash64("host", "nth")),
        settings,
    )


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length yields one shingle.
    A null or blank text has no shingles and matches nothing. The threshold is inclusive. Rows with the same id share
    their matches and their ``kept`` flag. Rows with a null id are dropped.
    """
    texts = select_texts(docs)
    schema = (
        "doc_id bigint, n_shingles bigint, set_digest binary, buckets array<bigint>"
    )
    sketches = materialize_iteration(
        map_text_chunks(texts, partial(_sketch_texts, settings), schema)
    )
    non_empty = sketches.where("n_shingles > 0")
    join_keys = ["doc_id", "set_digest"]
    distinct_sets = non_empty.groupBy("set_digest").agg(
        F.min("doc_id").alias("leader_id"), count("*").alias("n_rows")
    )
    representatives = distinct_sets.where("n_rows > 1")
    duplicates = non_empty.join(
        broadcast_if_small(representatives), "set_digest"
    ).where("doc_id != leader_id")
    duplicates = materialize_iteration(duplicates.select(*join_keys, "leader_id"))

    probes = _plan_bucket_probes(
        non_empty.join(broadcast_if_small(duplicates), join_keys, "left_anti")
    )
    candidate_texts = materialize_iteration(
        filter_by_keys(texts, probes.where("lives").select("doc_id")).distinct()
    )
    skew_info = _analyse_skewed_buckets(candidate_texts, probes, settings)
    edges = _link_groups(candidate_texts, probes, skew_info, settings)
    components = find_connected_components(
        edges.union(skew_info.select("doc_id", "group").dropna()).union(
            duplicates.drop("set_digest")
        )
    )
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        isnull("component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Deduplicate with :func:`find_near_duplicates`, keeping the smallest id per component and all input columns."""
    return exclude_documents(
        docs, find_near_duplicates(docs, settings).where(~col("kept"))
    )
