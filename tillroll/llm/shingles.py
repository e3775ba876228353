"""Word n-gram sets as sorted 64-bit hashes, and bitmaps that give a lower bound on their symmetric difference."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.arrays import (
    HASH_BASE,
    unflatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix_hash64,
    split_words,
)

_BITS_PER_SHINGLE = 4


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct ``width``-word shingles per text and a flat array of hashes, sorted per text.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words, codes, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(padded_offsets[-1] + width - 1, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes[codes]

    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= HASH_BASE
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    hashes = mix_hash64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])

    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    row_ids = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    distinct, _ = find_runs(row_ids, hashes)
    return np.bincount(row_ids[distinct], minlength=len(texts)), hashes[distinct]


def parity_bitmaps(sizes: np.ndarray, hashes: np.ndarray) -> pa.Array:
    """Build a bitmap for each set by toggling one bit per shingle.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. This is the
    bitmap filter of Sandes, Teodoro and Melo (2020). Widths are powers of two so that bitmaps can be XOR-folded.
    """
    widths = 2 ** np.ceil(np.log2(np.maximum(sizes * _BITS_PER_SHINGLE, 256))).astype(
        np.int64
    )
    offsets = lengths_to_offsets(widths)
    flip_counts = np.zeros(offsets[-1], np.uint8)
    np.add.at(
        flip_counts,
        np.repeat(offsets[:-1], sizes)
        + (hashes.view(np.int64) & np.repeat(widths - 1, sizes)),
        1,
    )
    return unflatten_bytes(np.packbits(flip_counts & 1), offsets // 8)


def fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold the bitmaps to the width of the narrowest and return them as rows of 64-bit words."""
    num_words = min(map(len, bitmaps)) // 8
    chunks = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, num_words)
    return np.bitwise_xor.reduceat(
        chunks,
        lengths_to_offsets([len(bitmap) // (8 * num_words) for bitmap in bitmaps])[:-1],
    )
