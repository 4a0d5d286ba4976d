"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for scoring texts by perplexity.

Nothing is pruned or sampled. Words are counted and assigned ids, most frequent first, and the n-grams are then counted
from the highest order down, with one shuffle per order. Counts are pre-aggregated map-side, and an n-gram is sharded by
the hash of all its words, so no word or context is a hot key. The task that aggregates a shard writes it, and emits a
continuation count for each n-gram's suffix and follower counts for its context to the next lower order.

Scoring needs no shuffle: workers memory-map the shards and share them through the page cache.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from themetide.llm import parcels
from themetide.llm.arrays import (
    GOLDEN,
    RaggedArray,
    sizes_to_offsets,
    mix,
    opens_run,
    concat_ranges,
    sort_with_indices,
)
from themetide.llm.batches import (
    Columns,
    iter_chunks,
    map_batches,
    map_groups,
    map_text_chunks,
)
from themetide.llm.corpus import require, select_texts
from themetide.llm.hash_arrays import ShardedHashTable, assign_shards
from themetide.llm.words import hash_whitespace_tokens

# The hash of the end token, and the ids of the unknown token, the start token and the first vocabulary word.
_END_TOKEN_HASH = GOLDEN
_UNKNOWN, _START, _FIRST_WORD = 0, 1, 2

# An n-gram has a count. As a context it also has its followers' total count, and how many were seen 1, 2 and 3+ times.
_CONTEXT_FIELDS = 4

# Standard discounts, used when the corpus is too small or too atypical to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SLICE_BYTES = 1 << 17
_SHUFFLE_BLOCK_SCHEMA = "shard int, as_context boolean, n_rows bigint, parcel binary"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class NgramSettings:
    """N-gram model settings. ``piece_bytes`` is the amount of text per processing chunk and per shard.

    A chunk needs about 30 times its size in memory. Larger chunks mean fewer files and a smaller shuffle, but never
    change the model. ``unigram_smoothing`` is added to each count in the baseline score.
    """

    order: int = 3
    piece_bytes: int = 5 << 20
    unigram_smoothing: float = 0.1

    def __post_init__(self):
        require(
            self.order >= 1 and self.piece_bytes >= 1,
            "order and piece_bytes must be at least 1.",
        )
        require(self.unigram_smoothing > 0, "unigram_smoothing must be above 0.")


def _tokens(texts: pa.Array) -> RaggedArray:
    """Return each text's word hashes followed by the end token. Texts are hashed in slices that fit the CPU cache."""
    slices = [
        hash_whitespace_tokens(chunk["text"])
        for chunk in iter_chunks([pa.record_batch({"text": texts})], _SLICE_BYTES)
    ]
    tokens = np.concatenate(
        [np.insert(words.values, words.bounds[1:], _END_TOKEN_HASH) for words in slices]
    )
    return RaggedArray(
        tokens,
        sizes_to_offsets(np.concatenate([words.sizes() for words in slices]) + 1),
    )


def _pad_sequences(token_ids: RaggedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with ``order - 1`` start tokens. Return the concatenated sequence and the token positions."""
    starts = sizes_to_offsets(token_ids.sizes() + order - 1)
    sequence = np.full(starts[-1], _START, np.uint64)
    positions = concat_ranges(starts[:-1] + order - 1, token_ids.sizes())
    sequence[positions] = token_ids.values
    return sequence, positions


def _hash_ngrams(words: Iterable[np.ndarray]) -> np.ndarray:
    return reduce(lambda hashes, token_ids: mix(hashes + token_ids), words, GOLDEN)


def _sum_ngram_counts(
    rows: np.ndarray, n_words: int, is_run_start: np.ndarray
) -> np.ndarray:
    """Sum the counts over each run of equal n-grams, and return the words and counts in columnar form."""
    summed = np.ascontiguousarray(rows.compress(is_run_start, axis=0).T)
    duplicates = np.flatnonzero(~is_run_start)
    for column in range(n_words, len(summed)):
        np.add.at(
            summed[column],
            duplicates - np.arange(1, len(duplicates) + 1),
            rows[duplicates, column],
        )
    return summed


def _stack_columns(
    words: Sequence[np.ndarray], counts: Sequence[np.ndarray]
) -> np.ndarray:
    """Stack the columns in the narrowest dtype that also fits the summed counts, as moving rows dominates the cost."""
    max_value = max(
        *(int(column.max(initial=0)) for column in words),
        *(int(column.sum()) for column in counts)
    )
    return np.stack(
        [*words, *counts], axis=1, dtype=np.min_scalar_type(max_value), casting="unsafe"
    )


def _pack_shard_counts(
    words: Sequence[np.ndarray],
    n_shards: int,
    counts: Sequence[np.ndarray] = (),
    as_context: bool = False,
) -> Columns:
    """Sum ``counts`` by n-gram, defaulting to 1 per occurrence, and pack one shuffle block per shard."""
    hashes = _hash_ngrams(words)
    shard_bits = n_shards.bit_length()
    word_bits = max(int(words[0].max(initial=0)).bit_length(), 1)
    secondary_keys = words[0] << (64 - word_bits) | hashes >> (word_bits - 1) >> 1
    keys, order = sort_with_indices(
        assign_shards(hashes, n_shards) << (64 - shard_bits)
        | secondary_keys >> shard_bits
    )
    rows = _stack_columns(words, counts or [np.ones(len(hashes), np.uint8)]).take(
        order, axis=0
    )

    is_run_start = reduce(np.logical_or, map(opens_run, rows.T[: len(words)]))
    shards = keys[is_run_start] >> (64 - shard_bits)
    bounds = np.append(np.flatnonzero(opens_run(shards)), len(shards))
    return {
        "shard": shards[bounds[:-1]],
        "as_context": np.full(len(bounds) - 1, as_context),
        "n_rows": np.diff(bounds),
        "parcel": parcels.pack_blocks(
            _sum_ngram_counts(rows, len(words), is_run_start), bounds
        ),
    }


def _merge_shard_counts(
    blocks: pa.Table, n_words: int, as_context: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge a shard's blocks that match ``as_context`` into sorted distinct hashes, n-grams and summed counts."""
    blocks = blocks.filter(
        (blocks["as_context"].to_numpy() == as_context)
        & (blocks["n_rows"].to_numpy() > 0)
    )
    n_columns = n_words + (_CONTEXT_FIELDS if as_context else 1)
    rows = parcels.unpack_blocks(
        blocks["parcel"].to_pylist(), blocks["n_rows"].to_numpy(), n_columns
    )
    hashes, order = sort_with_indices(_hash_ngrams(rows.T[:n_words]))
    is_run_start = opens_run(hashes)
    summed = _sum_ngram_counts(rows.take(order, axis=0), n_words, is_run_start)
    return hashes[is_run_start], summed[:n_words], summed[n_words:]


def _emit_word_counts(n_shards: int, chunk: pa.RecordBatch) -> Columns:
    words, counts = np.unique(_tokens(chunk["text"]).values, return_counts=True)
    return _pack_shard_counts([words], n_shards, [counts])


def _write_vocabulary_shard(
    vocabulary: ShardedHashTable, shard: int, blocks: pa.Table
) -> list[Columns]:
    """Assign word ids by frequency rank per shard. This avoids a global sort and gives frequent words compact ids."""
    hashes, _, counts = _merge_shard_counts(blocks, 1)
    ranks = np.argsort(np.argsort(~counts[0], kind="stable")).astype(np.uint64)
    vocabulary.write_shard(
        shard,
        hashes,
        np.vstack([counts, _FIRST_WORD + shard + ranks * vocabulary.n_shards]),
    )
    return []


def _look_up_words(
    vocabulary: ShardedHashTable, texts: pa.Array
) -> tuple[RaggedArray, np.ndarray]:
    """Return the id and the training count of each token."""
    tokens = _tokens(texts)
    encoded = pa.array(tokens.values).dictionary_encode()
    counts, token_ids = vocabulary.look_up(
        _hash_ngrams(encoded.dictionary.to_numpy()[None])
    )
    indices = encoded.indices.to_numpy()
    return tokens.holding(token_ids.astype(np.uint64)[indices]), counts[indices]


def _emit_ngram_counts(
    vocabulary: ShardedHashTable, order: int, chunk: pa.RecordBatch
) -> Columns:
    sequence, positions = _pad_sequences(
        _look_up_words(vocabulary, chunk["text"])[0], order
    )
    return _pack_shard_counts(
        [sequence[positions - lag] for lag in reversed(range(order))],
        vocabulary.n_shards,
    )


def _write_ngram_shard(
    table: ShardedHashTable, n_words: int, shard: int, blocks: pa.Table
) -> Iterator[Columns]:
    hashes, ngrams, counts = _merge_shard_counts(blocks, n_words)
    if table.width == 1:
        table.write_shard(shard, hashes, counts)
    else:
        context_hashes, _, follower_counts = _merge_shard_counts(
            blocks, n_words, as_context=True
        )
        all_hashes = np.sort(np.concatenate([hashes, context_hashes]))
        all_hashes = all_hashes[opens_run(all_hashes)]
        fields = np.zeros((table.width, len(all_hashes)), np.uint64)
        fields[:1, np.searchsorted(all_hashes, hashes)] = counts
        fields[1:, np.searchsorted(all_hashes, context_hashes)] = follower_counts
        table.write_shard(shard, all_hashes, fields)
    if n_words > 1:
        (count,) = counts
        yield _pack_shard_counts(ngrams[1:], table.n_shards)
        yield _pack_shard_counts(
            ngrams[:-1],
            table.n_shards,
            [count, count == 1, count == 2, count >= 3],
            as_context=True,
        )


def _map_shards(
    blocks: DataFrame,
    n_shards: int,
    write_shard: Callable[[int, pa.Table], Iterable[Columns]],
) -> DataFrame:
    """Shuffle the blocks and call ``write_shard`` for every shard, including shards with no blocks."""
    empty_block = [col("id").cast("int"), lit(False), lit(0), lit(None)]
    return map_groups(
        blocks.union(blocks.sparkSession.range(n_shards).select(*empty_block)),
        "shard",
        write_shard,
        _SHUFFLE_BLOCK_SCHEMA,
    )


def _run_with_shuffle_cleanup(df: DataFrame) -> None:
    """Evaluate ``df`` for the files it writes. Shuffle cleanup is enabled, as the shuffle files exceed that output."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.count()
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@dataclass(frozen=True)
class _CountStats:
    """A table's total count and its counts of counts for 1, 2, 3, 4 and 5 or more."""

    total: int
    sizes: np.ndarray

    @property
    def n_distinct(self) -> int:
        return int(self.sizes.sum())

    def as_context(self) -> np.ndarray:
        return np.array(
            [[self.total], [self.sizes[0]], [self.sizes[1]], [self.sizes[2:].sum()]],
            dtype=float,
        )

    def discounts(self) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3 or more."""
        counts, sizes = np.arange(1, 4), self.sizes
        if sizes[:3].all():
            estimated = (
                counts
                - (counts + 1)
                * sizes[0]
                / (sizes[0] + 2 * sizes[1])
                * sizes[1:4]
                / sizes[:3]
            )
            if (estimated > 0).all():
                return np.array([0, *estimated])
        return np.array([0, *_FALLBACK_DISCOUNTS])


def _compute_count_stats(
    spark: SparkSession, tables: list[ShardedHashTable]
) -> list[_CountStats]:
    def read_shard_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for i, table in enumerate(tables):
                rows, sizes = table.row_frequencies(shard)
                counts = rows[0].astype(np.int64)
                classes = np.arange(1, 6)
                in_class = np.minimum(counts, 5) == classes[:, None]
                yield {
                    "nth": [i] * 5,
                    "class": classes,
                    "size": in_class @ sizes,
                    "total": in_class @ (counts * sizes),
                }

    shard_stats = map_batches(
        spark.range(tables[0].n_shards),
        read_shard_stats,
        "nth int, class bigint, size bigint, total bigint",
    )
    sums = np.array(
        sorted(shard_stats.groupBy("nth", "class").sum("size", "total").collect())
    ).reshape(len(tables), 5, 4)
    return [_CountStats(int(table[:, 3].sum()), table[:, 2]) for table in sums]


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: hash tables stored in the shared folder and their count statistics, lowest order first."""

    settings: NgramSettings
    vocabulary: ShardedHashTable
    words: _CountStats
    tables: list[ShardedHashTable]
    tallies: list[_CountStats]

    def _chances(self, token_ids: RaggedArray) -> np.ndarray:
        """Return each token's probability, interpolating each order's discounted counts with the next lower order."""
        sequence, positions = _pad_sequences(token_ids, self.settings.order)
        hashes = np.array([GOLDEN])
        probs = 1 / (self.words.n_distinct + 1)
        context = self.tallies[0].as_context()
        for table, stats in zip(self.tables, self.tallies):
            # The context of each n-gram is the (n-1)-gram that ends one position earlier.
            hashes = mix(np.roll(hashes, 1) + sequence)
            discounts = stats.discounts()
            total = np.roll(context[0], 1)
            backoff_mass = np.roll(discounts[1:] @ context[1:], 1)
            (counts,), context = np.split(table.look_up(hashes), [1])
            discounted = counts - discounts.take(counts.astype(np.int64), mode="clip")
            probs = np.where(
                total > 0,
                (discounted + backoff_mass * probs) / np.maximum(total, 1),
                probs,
            )
        return probs[positions]

    def _score_piece(self, chunk: pa.RecordBatch) -> Columns:
        token_ids, counts = _look_up_words(self.vocabulary, chunk["text"])
        smoothing = self.settings.unigram_smoothing
        unigram_probs = (counts + smoothing) / (
            self.words.total + smoothing * (self.words.n_distinct + 1)
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_tokens": token_ids.sizes(),
            "n_known": token_ids.holding(counts > 0).reduce(),
            "train_tokens": np.full(len(chunk), self.words.total),
            "base_score": token_ids.holding(np.log10(unigram_probs)).reduce(),
            "score": token_ids.holding(np.log10(self._chances(token_ids))).reduce(),
        }

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``, ``perplexity``.

        ``score`` is the log10 probability of each row's text, and ``base_score`` is the same under a smoothed unigram
        model. All out-of-vocabulary words map to one token. A null or empty text has only the end token. Duplicate rows
        get the same score, and rows with a null id are dropped.
        """
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
        scores = map_text_chunks(
            select_texts(docs), self._score_piece, schema, self.settings.piece_bytes
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )


def fit_ngram_model(
    docs: DataFrame, settings: NgramSettings = NgramSettings()
) -> NgramModel:
    """Fit a model by counting all n-grams in the documents.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased and an end token appended. Duplicate rows are counted
    each time, and rows with a null id are ignored. A model fitted on no documents has only the unknown token, and
    gives every text a probability of 1.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    order = settings.order
    (n_bytes,) = texts.agg(F.sum(octet_length("text") + 1)).first()
    n_shards = (n_bytes or 0) // settings.piece_bytes + 1

    vocabulary = ShardedHashTable.create(spark, n_shards, width=2, key_bits=64)
    blocks = map_text_chunks(
        texts,
        partial(_emit_word_counts, n_shards),
        _SHUFFLE_BLOCK_SCHEMA,
        settings.piece_bytes,
    )
    _run_with_shuffle_cleanup(
        _map_shards(blocks, n_shards, partial(_write_vocabulary_shard, vocabulary))
    )
    vocabulary.publish(spark)

    tables = [
        ShardedHashTable.create(spark, n_shards, 1 + _CONTEXT_FIELDS * (n < order))
        for n in range(1, order + 1)
    ]
    blocks = map_text_chunks(
        texts,
        partial(_emit_ngram_counts, vocabulary, order),
        _SHUFFLE_BLOCK_SCHEMA,
        settings.piece_bytes,
    )
    for n_words in range(order, 0, -1):
        blocks = _map_shards(
            blocks, n_shards, partial(_write_ngram_shard, tables[n_words - 1], n_words)
        )
    _run_with_shuffle_cleanup(blocks)
    for table in tables:
        table.publish(spark)

    word_stats, *ngram_stats = _compute_count_stats(spark, [vocabulary, *tables])
    return NgramModel(settings, vocabulary, word_stats, tables, ngram_stats)
