"""Detect benchmark contamination in documents using only built-in Spark functions.

1. Split each document into sliding windows, one per position, with the same word count as a benchmark item.
2. Compute a 64-bit SimHash of each window's words.
3. Split the fingerprint into blocks for multi-index hashing (Norouzi, Punjani and Fleet, 2012). If it is within the
   Hamming radius of an item's fingerprint, at least one block is within that radius divided by the number of blocks.
   The index holds all such block values for each item, so an equi-join finds every item within the radius.
4. Report a candidate as a leak if the window contains enough of the item's shingles by weight. Shingles common to many
   items, such as question template boilerplate, are down-weighted.

Windows are pruned before fingerprinting only if the total weight of their benchmark shingles is too low to pass step 4.
This adds no false negatives and reduces the cost for clean text to one hash and one lookup per word.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    log1p,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from themetide.llm.corpus import require, select_texts, exclude_documents
from themetide.sources.frames import broadcast_if_small, filter_by_keys
from themetide.sources.scratch import materialize_iteration

_SIMHASH_BITS = 64


@dataclass(frozen=True)
class LeakSettings:
    """Settings for leak detection.

    Benchmark tables with up to ``broadcast_rows`` rows (a few numbers each) are broadcast; larger ones are shuffled.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    radius: int = 17
    n_blocks: int = 6
    broadcast_rows: int = 2_000_000

    def __post_init__(self):
        require(
            self.shingle_words >= 1 and 0 < self.threshold <= 1,
            "Need shingle_words >= 1 and 0 < threshold <= 1.",
        )
        require(
            2 <= self.n_blocks <= _SIMHASH_BITS, "n_blocks must lie between 2 and 64."
        )
        require(
            0 <= self.block_radius <= 3,
            "The radius must be at least 0 and less than 4 bits per block.",
        )

    @property
    def block_radius(self) -> int:
        return self.radius // self.n_blocks

    def block_bits(self, block: int) -> range:
        return range(
            _SIMHASH_BITS * block // self.n_blocks,
            _SIMHASH_BITS * (block + 1) // self.n_blocks,
        )

    def block_flips(self, block: int) -> list[int]:
        """Return all XOR masks that flip up to ``block_radius`` bits of a block."""
        bits = [1 << position for position in range(len(self.block_bits(block)))]
        return [
            sum(subset)
            for n in range(self.block_radius + 1)
            for subset in itertools.combinations(bits, n)
        ]


def _words(text_col: str) -> Column:
    """Extract uppercased runs of letters and digits.

    Uppercasing folds more variants than lowercasing: for example, the German sharp s matches SS.
    """
    return regexp_extract_all(upper(text_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per shingle, with its start ``position`` and ``shingle`` hash."""
    last_start = size("words") - width
    exploded = df.withColumn(
        "position", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    return exploded.withColumn(
        "shingle", xxhash64(*(get("words", col("position") + n) for n in range(width)))
    )


def with_simhash(df: DataFrame) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bitwise majority vote over the hashes of ``words``."""

    def append_majority_bit(acc: Column, bit: Column) -> Column:
        votes = size(
            F.filter("word_hashes", lambda word_hash: getbit(word_hash, bit) == 1)
        )
        return shiftleft(acc, 1).bitwiseOR(
            (2 * votes > size("word_hashes")).cast("bigint")
        )

    fingerprint = aggregate(
        sequence(lit(_SIMHASH_BITS - 1), lit(0)),
        lit(0).cast("bigint"),
        append_majority_bit,
    )
    hashed = df.withColumn(
        "word_hashes", transform("words", lambda word: xxhash64(word))
    )
    # Explode a one-element array to stop the optimizer from recomputing the value in every later filter and join key.
    return hashed.withColumn("fingerprint", explode(array(fingerprint))).drop(
        "word_hashes"
    )


def _blocks(fingerprint: Column, settings: LeakSettings) -> list[Column]:
    spans = map(settings.block_bits, range(settings.n_blocks))
    return [
        shiftrightunsigned(fingerprint, span.start).bitwiseAND((1 << len(span)) - 1)
        for span in spans
    ]


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Join each window to every ``item`` of the same ``size`` whose ``fingerprint`` is within the Hamming radius.

    Each pair is returned once, with its Hamming ``distance``.
    """
    masks = array(
        *(
            lit(settings.block_flips(block)).cast("array<bigint>")
            for block in range(settings.n_blocks)
        )
    )
    index = (
        items.select("item", "size", col("fingerprint").alias("item_fingerprint"))
        .select(
            "*",
            posexplode(array(*_blocks(col("item_fingerprint"), settings))).alias(
                "block", "bits"
            ),
        )
        .withColumn("flip", explode(get(masks, "block")))
        .select(
            "item",
            "size",
            "item_fingerprint",
            "block",
            col("bits").bitwiseXOR(col("flip")).alias("bits"),
        )
    )
    index = broadcast_if_small(materialize_iteration(index), settings.broadcast_rows)
    probes = windows.select(
        "*",
        posexplode(array(*_blocks(col("fingerprint"), settings))).alias(
            "block", "bits"
        ),
    )

    diff_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    block_matches = [
        bit_count(bits) <= settings.block_radius
        for bits in _blocks(diff_bits, settings)
    ]
    # A pair appears once per matching block. Keeping only the first deduplicates without a shuffle.
    first_match = coalesce(
        *(when(is_match, block) for block, is_match in enumerate(block_matches))
    )
    return (
        probes.join(index, ["size", "block", "bits"])
        .where(
            (bit_count(diff_bits) <= settings.radius) & (col("block") == first_match)
        )
        .select(*windows.columns, "item", bit_count(diff_bits).alias("distance"))
    )


def _prepare_benchmark_items(benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    items = (
        benchmark.where(col("item_id").isNotNull())
        .select("item_id", _words("text").alias("words"))
        .distinct()
    )
    items = items.withColumns(
        {"item": xxhash64("item_id", "words"), "size": size("words")}
    )
    return materialize_iteration(
        with_simhash(items.where(col("size") >= settings.shingle_words))
    )


def _compute_shingle_weights(items: DataFrame, width: int) -> DataFrame:
    """Return each item's distinct shingles with their IDF weight, normalised per ``item``, as ``share``."""
    shingles = materialize_iteration(
        _with_shingles(items, width).select("item", "size", "shingle").distinct()
    )
    weights = shingles.groupBy("shingle").agg(
        log1p(items.count() / count("*")).alias("weight")
    )
    weighted = shingles.join(weights, "shingle")
    totals = weighted.groupBy("item").agg(F.sum("weight").alias("total"))
    normalised_weight = (col("weight") / col("total")).alias("share")
    return materialize_iteration(
        weighted.join(totals, "item").select(
            "item", "size", "shingle", normalised_weight
        )
    )


def _find_candidate_windows(
    texts: DataFrame, weights: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``size`` and ``words`` for windows that could reach the similarity threshold."""
    max_weights = materialize_iteration(
        weights.groupBy("shingle", "size").agg(F.max("share").alias("share"))
    )
    doc_words = texts.select("doc_id", _words("text").alias("words"))
    doc_shingles = _with_shingles(doc_words, settings.shingle_words).select(
        "doc_id", "position", "shingle", size("words").alias("n_words")
    )
    min_start = greatest(col("position") + settings.shingle_words - col("size"), lit(0))
    max_start = least("position", greatest(col("n_words") - col("size"), lit(0)))
    candidate_spans = materialize_iteration(
        doc_shingles.join(
            broadcast_if_small(max_weights, settings.broadcast_rows), "shingle"
        )
        .withColumn("start", explode(sequence(min_start, max_start)))
        .groupBy("doc_id", "start", "size")
        .agg(F.sum("share").alias("ceiling"))
        .where(col("ceiling") >= settings.threshold - 1e-6)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "size")).alias("places"))
    )
    candidate_docs = filter_by_keys(texts, candidate_spans.select("doc_id")).distinct()
    # This data is small but expensive to process, so set the partition count explicitly instead of by data size.
    candidate_docs = candidate_docs.repartition(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id"
    )
    return (
        candidate_docs.select("doc_id", _words("text").alias("words"))
        .join(candidate_spans, "doc_id")
        .select("doc_id", "words", inline("places"))
        .withColumn("words", F.slice("words", col("start") + 1, col("size")))
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Find the best-matching window for each document and each benchmark item (``item_id``, ``text``) it contains.

    Returns ``doc_id``, ``item_id``, ``similarity``, ``start`` and ``size`` (both in words), and the Hamming
    ``distance``. Ties go to the earliest window. Matching ignores case, punctuation and whitespace. A document shorter
    than an item is treated as a single window.

    Texts shorter than one shingle, including null and empty texts, carry too little evidence and never match. Rows that
    share an id are treated as one document or item, using all their texts. Rows with a null id are dropped.
    """
    items = _prepare_benchmark_items(benchmark, settings)
    weights = _compute_shingle_weights(items, settings.shingle_words)
    candidates = join_within_hamming_radius(
        with_simhash(_find_candidate_windows(select_texts(docs), weights, settings)),
        items,
        settings,
    )

    match_keys = ["doc_id", "item", "start", "size", "distance", "fingerprint"]
    verified = (
        _with_shingles(candidates, settings.shingle_words)
        .join(
            broadcast_if_small(weights.drop("size"), settings.broadcast_rows),
            ["item", "shingle"],
        )
        .select(*match_keys, "shingle", "share")
        .distinct()
        .groupBy(*match_keys)
        .agg(F.round(F.sum("share"), 9).alias("similarity"))
        .where(col("similarity") >= settings.threshold)
    )
    best_match = min_by(
        struct("similarity", "start", "size", "distance"),
        struct(-col("similarity"), *match_keys[2:]),
    )
    matches = verified.join(items.select("item", "item_id"), "item")
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def summarise_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` leaked and maximum ``similarity`` for each row with an id."""
    leak_stats = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    report = (
        select_texts(docs)
        .join(leak_stats, "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return report.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop documents flagged by :func:`find_leaks`, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, settings))
