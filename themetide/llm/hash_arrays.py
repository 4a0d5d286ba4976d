"""A large read-only hash table from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

The table is sharded by hash. Each shard is an Arrow file in the shared folder, written by the task that aggregated it.
The leading bits of a hash index a directory of small buckets, so only the next bits are stored as the key. Few rows of
counts are distinct, so they are dictionary-encoded: each entry stores a row index.
"""

import posixpath
import uuid
from dataclasses import dataclass, field
from functools import reduce
from typing import Self
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from themetide.llm.arrays import RaggedArray, sizes_to_offsets, mix, opens_run
from themetide.sources.scratch import scratch_folder
from themetide.sources.versions import Folder

# A bucket holds 8 to 16 entries, so with 32-bit keys the false positive rate is below 1 in 250 million.
_RUN_BITS = 4

# The kernel limits a process to about 65,000 memory maps.
_MAX_MAPPED = 8192


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return ``hashes % n_shards``, computed with floor division, which is much faster in NumPy."""
    return hashes - hashes // n_shards * n_shards


def _group_by_shard(
    hashes: np.ndarray, n_shards: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct shard ids and, for each, the indices of its hashes in input order."""
    shards = assign_shards(hashes, n_shards).astype(np.min_scalar_type(n_shards))
    sizes = np.bincount(shards)
    return np.flatnonzero(sizes), RaggedArray(
        np.argsort(shards, kind="stable"), sizes_to_offsets(sizes[sizes > 0])
    )


def _split_hashes(
    hashes: np.ndarray, n_buckets: int, key_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    bucket_bits = n_buckets.bit_length() - 1
    keys = hashes << bucket_bits >> (64 - 8 * key_type.itemsize)
    return (hashes >> (64 - bucket_bits)).view(np.int64), keys.astype(key_type)


def _find_row_indices(shard: dict[str, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Return the row index of each hash, or 0 if missing, using a vectorised binary search within the buckets."""
    directory = shard["directory"]
    stored_keys = shard["keys"]
    if not len(stored_keys):
        return np.zeros(len(hashes), np.uint8)
    buckets, keys = _split_hashes(hashes, len(directory) - 1, stored_keys.dtype)
    position = directory[buckets].astype(np.int64)
    last = directory[buckets + 1].astype(np.int64) - 1
    non_empty = position <= last
    for bit in reversed(range(int((last - position).max()).bit_length())):
        probe = np.minimum(position + (1 << bit), last)
        position = np.where(stored_keys[probe] <= keys, probe, position)
    position = np.minimum(position, last)
    return shard["row_numbers"][position] * (
        non_empty & (stored_keys[position] == keys)
    )


@dataclass(frozen=True)
class ShardedHashTable:
    """A map from hashes to rows of ``width`` counts. Lookups are exact when ``key_bits`` is 64."""

    uri: str
    n_shards: int
    width: int
    key_bits: int
    _mapped: dict[int, dict[str, np.ndarray]] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def create(
        cls, spark: SparkSession, n_shards: int, width: int, key_bits: int = 32
    ) -> Self:
        """Create a table in a scratch folder. Every shard must be written, even if empty, before :meth:`publish`."""
        return cls(Folder(spark, scratch_folder(spark)).uri, n_shards, width, key_bits)

    @property
    def _is_mounted(self) -> bool:
        return urlparse(self.uri).scheme == "file"

    def publish(self, spark: SparkSession) -> None:
        """Distribute the shards to each executor, unless the folder is mounted and can be memory-mapped in place."""
        if not self._is_mounted:
            spark.sparkContext.addFile(self.uri, recursive=True)

    def write_shard(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write distinct ascending hashes, each with its column of ``counts``. Task retries are idempotent."""
        # Prepend zeros so that row 0 is the default for missing hashes.
        counts = np.hstack([np.zeros((self.width, 1), np.uint64), counts])
        digests = reduce(lambda digest, values: mix(digest) + values, counts)
        row_numbers = pa.array(digests).dictionary_encode().indices.to_numpy()
        first_indices = np.flatnonzero(opens_run(np.maximum.accumulate(row_numbers)))

        n_buckets = 1 << max(len(hashes).bit_length() - _RUN_BITS, 1)
        buckets, keys = _split_hashes(
            hashes, n_buckets, np.dtype(f"uint{self.key_bits}")
        )
        arrays = {
            "directory": sizes_to_offsets(
                np.bincount(buckets, minlength=n_buckets)
            ).astype(np.uint32),
            "keys": keys,
            "row_numbers": row_numbers[1:].astype(
                np.min_scalar_type(len(first_indices) - 1)
            ),
            "rows": counts[:, first_indices].T.ravel().astype(np.float64),
        }
        batch = pa.record_batch(
            {
                name: RaggedArray(values, [0, len(values)]).to_arrow()
                for name, values in arrays.items()
            }
        )
        fs, folder = FileSystem.from_uri(self.uri)
        fs.create_dir(folder)
        temp_path = f"{folder}/{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(temp_path, f"{folder}/{shard}.arrow")

    def _shard(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self._mapped:
            if len(self._mapped) >= _MAX_MAPPED:
                self._mapped.popitem()
            folder = unquote(urlparse(self.uri).path)
            folder = (
                folder
                if self._is_mounted
                else SparkFiles.get(posixpath.basename(folder))
            )
            with pa.memory_map(f"{folder}/{shard}.arrow") as source:
                batch = pa.ipc.open_file(source).get_batch(0)
            self._mapped[shard] = {
                name: batch[name].values.to_numpy() for name in batch.schema.names
            }
        return self._mapped[shard]

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts of the hashes as ``width`` columns, with zeros for missing hashes."""
        counts = np.empty((len(hashes), self.width))
        shards, indices = _group_by_shard(hashes, self.n_shards)
        for i, shard in enumerate(map(self._shard, shards)):
            counts[indices[i]] = (
                shard["rows"]
                .reshape(-1, self.width)
                .take(_find_row_indices(shard, hashes[indices[i]]), axis=0)
            )
        return counts.T

    def row_frequencies(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct rows of a shard in columnar form, and the number of hashes that map to each."""
        arrays = self._shard(shard)
        rows = arrays["rows"].reshape(-1, self.width)
        return rows.T, np.bincount(arrays["row_numbers"], minlength=len(rows))
