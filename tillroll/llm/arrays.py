"""Helpers for the numpy and Arrow arrays that tasks work on."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd number near 2^64 divided by the golden ratio, the usual base of multiplicative hashes.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# The numbers from which one more byte is needed, at seven bits a byte.
_VARINT_THRESHOLDS = np.array([128**size for size in range(1, 10)], np.uint64)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits, one to one."""
    values = values.view(np.uint64)
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * HASH_BASE
    return values ^ (values >> np.uint64(29))


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Cut the order of 64-bit hashes into equal ranges, and give the range of each."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.int32
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches in which no column changes."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, which must not be null, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers between each two offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of the texts, every word as an index into those, and each text's offset among the words."""
    pieces = pc.ascii_split_whitespace(texts)
    coded = pieces.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    is_word = (pc.binary_length(coded.dictionary).to_numpy() > 0)[codes]
    return (
        coded.dictionary,
        codes[is_word],
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


class WordCache:
    """What a function gave for the words that a worker met first, up to ``limit`` bytes of them.

    Frequent words come early, so nothing needs to be evicted.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = 2**24
    ) -> None:
        self._compute, self._limit = compute, limit
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        """The function's values for distinct words."""
        words = words.cast(pa.string())
        found = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        new = words.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))
        values = pa.concat_arrays([self._values, self._compute(new)])
        if self._words.nbytes + new.nbytes <= self._limit:
            self._words, self._values = pa.concat_arrays([self._words, new]), values
        return values.take(places)


def _slice_bounds(texts: pa.Array, size: int) -> Iterable[tuple[int, int]]:
    starts, _ = find_runs(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // size
    )
    return pairwise([*starts, len(texts)])


def iter_text_slices(columns: Iterable[pa.Array], size: int) -> Iterator[pa.Array]:
    """Slices of about ``size`` bytes or of one longer text, which bounds a task's memory. Nulls become empty."""
    for column in columns:
        texts = column.fill_null("")
        yield from (texts[start:end] for start, end in _slice_bounds(texts, size))


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Like ``text_slices``, for rows with a ``text`` that is never null."""
    for batch in batches:
        yield from (
            batch[start:end] for start, end in _slice_bounds(batch["text"], size)
        )
    # Arrow holds on to freed memory, and the worker stays alive for later jobs.
    pa.default_memory_pool().release_unused()


def pack_by_bucket(
    buckets: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """One row per ``bucket`` with its values as arrays. As rows, small values cost several times more to shuffle."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, lengths = find_runs(buckets[order])
    packed = {
        name: to_list_array(values.take(order), lengths_to_offsets(lengths))
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[starts]], **packed})


def flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The numbers in some array columns, each column's end to end."""
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def delta_encode(numbers: pa.ListArray) -> pa.Array:
    """Each non-empty list of 64-bit numbers as bytes: its differences, as zigzag varints. Most take one byte."""
    values = numbers.values.to_numpy()
    offsets = numbers.offsets.to_numpy()
    steps = np.diff(values, prepend=0)
    steps[offsets[:-1]] = values[offsets[:-1]]
    rest = (steps << 1 ^ steps >> 63).view(np.uint64)
    starts = lengths_to_offsets(np.searchsorted(_VARINT_THRESHOLDS, rest, "right") + 1)
    data = np.empty(starts[-1], np.uint8)
    places = starts[:-1]
    while len(rest):
        goes_on = rest > 127
        data[places] = rest.astype(np.uint8) | goes_on.view(np.uint8) << 7
        rest = rest[goes_on] >> 7
        places = places[goes_on] + 1
    return unflatten_bytes(data, starts[offsets])


def delta_decode(coded: pa.Array) -> np.ndarray:
    """The numbers that ``delta_coded`` was given, end to end."""
    data, offsets = flatten_bytes(coded)
    ends = np.flatnonzero(data < 128)
    sizes = np.diff(ends, prepend=-1)
    zigzag = data[ends].astype(np.uint64)
    longer = np.flatnonzero(sizes > 1)
    for back in range(1, sizes.max(initial=0)):
        longer = longer[sizes[longer] > back]
        zigzag[longer] = zigzag[longer] << 7 | data[ends[longer] - back] & 127
    totals = lengths_to_offsets(
        (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    )
    firsts = np.searchsorted(ends, offsets)
    return totals[1:] - np.repeat(totals[firsts[:-1]], np.diff(firsts))
