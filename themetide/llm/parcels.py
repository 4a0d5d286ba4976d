"""Pack tables of small integers into a few binary rows, to avoid shuffling one row per token.

Each block stores its values column by column as compressed varints. The first column is delta-encoded, so it should be
sorted in ascending order. An n-gram and its count then take about 4 bytes, compared with 40 for a Spark row.
"""

from itertools import pairwise

import numpy as np
import zstandard

from themetide.llm.arrays import RaggedArray, sizes_to_offsets


def _to_varints(values: np.ndarray, offsets: np.ndarray) -> RaggedArray:
    """Encode as LEB128 varints: 7 bits per byte, low bits first, with a continuation bit on all but the last byte."""
    max_bytes = max(-(-int(values.max()).bit_length() // 7), 1)
    encoded = np.empty((len(values), max_bytes), np.uint8)
    used = np.ones((len(values), max_bytes), bool)
    sizes = np.diff(offsets)
    for i in range(max_bytes - 1):
        used[:, i + 1] = has_more = values >= 0x80
        encoded[:, i] = values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        sizes = sizes + np.add.reduceat(has_more, offsets[:-1])
        values = values >> 7
    encoded[:, -1] = values
    return RaggedArray(
        np.compress(used.ravel(), encoded.ravel()), sizes_to_offsets(sizes)
    )


def _from_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.uint64)
    # Index -1 wraps around to the last byte, which is safe because that byte always terminates a varint.
    pending = np.flatnonzero(data[positions - 1] >= 0x80)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        remaining = np.flatnonzero(data[positions - 1] >= 0x80)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values


def pack_blocks(columns: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Pack unsigned ``columns`` into one compressed block per row range in ``offsets``. Ranges must be non-empty."""
    if len(offsets) == 1:
        return []
    deltas = np.diff(columns[0], prepend=np.uint64(0))
    deltas[offsets[:-1]] = columns[0, offsets[:-1]]
    encoded = [_to_varints(values, offsets) for values in (deltas, *columns[1:])]
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(b"".join([column[i] for column in encoded]))
        for i in range(len(offsets) - 1)
    ]


def unpack_blocks(
    blocks: list[bytes], n_rows: np.ndarray, n_columns: int
) -> np.ndarray:
    """Decode ``blocks`` and concatenate their rows. ``n_rows`` gives the row count of each block."""
    data = b"".join(map(zstandard.ZstdDecompressor().decompress, blocks))
    values = _from_varints(np.frombuffer(data, np.uint8))
    offsets = sizes_to_offsets(n_rows)
    rows = np.empty((offsets[-1], n_columns), np.uint64)
    for start, end in pairwise(offsets.tolist()):
        columns = values[start * n_columns : end * n_columns].reshape(n_columns, -1)
        columns[0].cumsum(out=columns[0])
        rows[start:end] = columns.T
    return rows
