"""Exact substring deduplication across documents, using suffix arrays.

A single suffix array of the corpus would not fit in memory, so suffixes are partitioned into buckets that colocate
equal strings. A *window* is a substring of the minimum match length, and its *anchor* (minimizer) is the smallest
hash of the shorter substrings inside it. Equal windows have equal anchors. Adjacent windows usually do too, so they
are shuffled together as one *fragment*.

1. Count anchors to find those shared by multiple documents. Only their fragments can contain a duplicate window.
2. Shuffle those fragments by anchor and build a suffix array per bucket, in which equal windows are adjacent and
   share a full-length prefix. Hashes are used only for partitioning; matches are determined by comparing bytes.
3. Shuffle the duplicate ranges by document and merge them into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.arrays import (
    hash_to_bucket,
    flatten_bytes,
    lengths_to_offsets,
    pack_by_bucket,
    concat_ranges,
    find_runs,
    mix_hash64,
    flatten_list_columns,
)
from tillroll.llm.census import (
    FingerprintCounter,
    FrequentFingerprints,
    FingerprintOccurrences,
    compute_num_buckets,
)
from tillroll.llm.corpus import KeyedCorpus
from tillroll.llm.steps import materialize
from tillroll.llm.suffix_array import suffix_array
from tillroll.runtime import ensure_min_partitions

_SLICE_BYTES = 2 * 2**20
# Hashing makes many passes over the data, so use blocks that fit in the CPU cache.
_BLOCK_BYTES = 2**15
_FRAGMENT_WINDOWS = 32
_BUCKET_FRAGMENTS = 50_000
_MAX_DOC_ID = 2**63 - 1

_RANGES_SCHEMA = "bucket int, key array<bigint>, start array<int>, size array<int>"
_KEPT_BYTES_SQL = """
    binary(array_join(zip_with(
        concat(array(0), spans.end), concat(spans.start, array(length(bytes))),
        (left, right) -> string(substring(bytes, left + 1, right - left))), ''))"""


def remove_repeated_substrings(
    documents: DataFrame, length: int = 50, hot_key_threshold: int = 10_000
) -> DataFrame:
    """Remove every substring of at least ``length`` bytes that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, without normalisation. The result has, for each input row, ``doc_id``,
    ``n_bytes``, the removed byte ``spans`` (``start``, exclusive ``end``), and the remaining bytes as ``kept``.
    ``kept`` is binary because a span may end inside a multi-byte character. Other input columns are ignored.

    Nothing is removed from null, empty or short texts. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Memory grows with the longest text, never with the number of duplicates: to avoid skew,
    windows whose anchor occurs at least ``hot_key_threshold`` times are partitioned individually.
    """
    if length < 16:
        raise ValueError("Repeated strings must be at least 16 bytes long.")

    def extract_anchors(texts: pa.Array) -> FingerprintOccurrences:
        runs = _anchored_runs(*flatten_bytes(texts), length)
        counts = np.bincount(runs.rows, minlength=len(texts))
        return FingerprintOccurrences(counts, runs.routes, concat_ranges(0, counts))

    corpus = KeyedCorpus(documents)
    counter = FingerprintCounter(
        ensure_min_partitions(corpus.texts), extract_anchors, hot_key_threshold
    )
    shared_anchors = counter.shared().select("bucket", "key", "note").groupBy("bucket")
    candidates = materialize(
        shared_anchors.applyInArrow(_group_by_document, "key bigint, marked array<int>")
    )

    num_buckets = compute_num_buckets(candidates, "size(marked)", _BUCKET_FRAGMENTS)
    fragments = _partition_fragments(
        corpus.texts.join(candidates.hint("merge"), "key"),
        counter.frequent,
        length,
        num_buckets,
    )
    ranges = fragments.groupBy("bucket").applyInArrow(
        lambda table: _find_duplicate_ranges(table, length, num_buckets), _RANGES_SCHEMA
    )
    spans = materialize(
        ranges.groupBy("bucket").applyInArrow(
            _merge_ranges, "key bigint, start array<int>, end array<int>"
        )
    )

    return (
        corpus.rows.join(spans.hint("merge"), "key", "left")
        .selectExpr(
            "doc_id",
            "binary(text) AS bytes",
            "coalesce(arrays_zip(start, end), array()) AS spans",
        )
        .selectExpr(
            "doc_id",
            "bigint(length(bytes)) AS n_bytes",
            "spans",
            f"{_KEPT_BYTES_SQL} AS kept",
        )
    )


class _WindowRuns(NamedTuple):
    """Runs of consecutive byte windows in a batch of rows. ``routes`` holds each run's partitioning hash."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    routes: np.ndarray

    def take(self, indexer: np.ndarray) -> _WindowRuns:
        return _WindowRuns(*(column[indexer] for column in self))

    def cut(self, max_windows: int) -> _WindowRuns:
        """Split the runs so that each has at most ``max_windows`` windows."""
        num_chunks = -(-self.windows // max_windows)
        runs = self.take(np.repeat(np.arange(len(num_chunks)), num_chunks))
        offsets = concat_ranges(0, num_chunks) * max_windows
        return runs._replace(
            starts=runs.starts + offsets,
            windows=np.minimum(runs.windows - offsets, max_windows),
        )

    def fragments(self, data: np.ndarray, length: int) -> pa.Array:
        sizes = self.windows + length - 1
        return arrays.unflatten_bytes(
            data[concat_ranges(self.starts, sizes)], lengths_to_offsets(sizes)
        )


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def _window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    words = _sliding_uint64(data) * arrays.HASH_BASE
    words ^= words >> np.uint64(29)
    covered_bytes = length // 16 * 8
    anchors = np.zeros(len(data) - covered_bytes + 1, np.uint64)
    for shift in range(0, covered_bytes, 8):
        anchors += words[shift : shift + len(anchors)]
        anchors *= arrays.HASH_BASE
    while covered_bytes < length:
        step = min(covered_bytes - length // 16 * 8 + 1, length - covered_bytes)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered_bytes = covered_bytes + step
    return anchors


def _anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> _WindowRuns:
    """Find maximal runs of windows with the same anchor. A text's runs are independent of adjacent texts."""
    boundaries = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for block_start in range(0, len(data) - length + 1, _BLOCK_BYTES):
        block_anchors = _window_anchors(
            data[block_start : block_start + _BLOCK_BYTES + length - 1], length
        )
        starts, _ = find_runs(block_anchors)
        boundaries.append(block_start + starts)
        anchors.append(block_anchors[starts])
    merged_starts, _ = find_runs(np.concatenate(anchors))
    boundaries = np.concatenate(boundaries)[merged_starts]
    anchors = np.concatenate(anchors)[merged_starts]

    row_starts = offsets[:-1]
    row_ends = offsets[1:] - length + 1
    first_runs = np.searchsorted(boundaries, row_starts, "right") - 1
    counts = np.where(
        row_starts < row_ends, np.searchsorted(boundaries, row_ends) - first_runs, 0
    )
    rows = np.repeat(np.arange(len(counts)), counts)
    run_indices = concat_ranges(first_runs, counts)
    starts = np.maximum(boundaries[run_indices], row_starts[rows])
    stops = np.minimum(
        np.append(boundaries, len(data))[run_indices + 1], row_ends[rows]
    )
    return _WindowRuns(rows, starts, stops - starts, mix_hash64(anchors[run_indices]))


def _window_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    words = _sliding_uint64(data)
    for shift in (*range(0, length - 8, 8), length - 8):
        hashes = mix_hash64(hashes + words[starts + shift])
    return hashes


def _group_by_document(table: pa.Table) -> pa.Table:
    keys, run_indices = flatten_list_columns(table, "key", "note")
    order = np.lexsort((run_indices, keys))
    starts, counts = find_runs(keys[order])
    return pa.table(
        {
            "key": keys[order[starts]],
            "marked": arrays.to_list_array(
                run_indices[order], lengths_to_offsets(counts)
            ),
        }
    )


def _min_id_per_fragment(
    fragments: pa.Array, ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct fragments, the minimum document id of each, and every input fragment's dictionary index."""
    encoded = fragments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_ids, codes, ids)
    return encoded.dictionary, min_ids, codes


def _partition_fragments(
    texts: DataFrame,
    frequent: Broadcast[FrequentFingerprints],
    length: int,
    num_buckets: int,
) -> DataFrame:
    """Extract the candidate fragments and assign them to buckets.

    A fragment that also occurs under a smaller id in the same slice is a known duplicate and is shuffled without its
    bytes. The rest overlap and total several times the text size, so they are concatenated and compressed per output row.
    """

    def partition_slice(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        (data, offsets), keys, ids = (
            flatten_bytes(batch["text"]),
            batch["key"].to_numpy(),
            batch["doc_id"].to_numpy(),
        )
        compressor = zstandard.ZstdCompressor(level=1)

        def is_known_duplicate(runs: _WindowRuns) -> np.ndarray:
            _, min_ids, codes = _min_id_per_fragment(
                runs.fragments(data, length), ids[runs.rows]
            )
            return min_ids[codes] < ids[runs.rows]

        def pack_runs(runs: _WindowRuns, known_duplicate: bool) -> pa.RecordBatch:
            payload_columns = (
                {} if known_duplicate else {"fragments": runs.fragments(data, length)}
            )
            packed = pack_by_bucket(
                hash_to_bucket(
                    mix_hash64(keys[runs.rows]) if known_duplicate else runs.routes,
                    num_buckets,
                ),
                key=keys[runs.rows],
                start=(runs.starts - offsets[runs.rows]).astype(np.int32),
                size=(runs.windows + length - 1).astype(np.int32),
                doc_id=ids[runs.rows],
                **payload_columns,
            )
            payloads = (
                [None] * len(packed)
                if known_duplicate
                else pc.binary_join(packed["fragments"], b"").to_pylist()
            )
            compressed = pa.array(
                [payload and compressor.compress(payload) for payload in payloads],
                pa.binary(),
            )
            return packed.drop_columns(list(payload_columns)).append_column(
                "fragments", compressed
            )

        runs = _anchored_runs(data, offsets, length)
        first_runs = np.searchsorted(runs.rows, np.arange(len(keys)))
        candidates = (
            np.repeat(first_runs, batch["marked"].value_lengths())
            + batch["marked"].flatten().to_numpy()
        )
        runs = runs.take(candidates).cut(_FRAGMENT_WINDOWS)
        for chunk_start in range(0, len(runs.rows), _BUCKET_FRAGMENTS):
            chunk = runs.take(slice(chunk_start, chunk_start + _BUCKET_FRAGMENTS))
            known_duplicate, is_hot_key = is_known_duplicate(chunk), np.zeros(
                len(chunk.rows), bool
            )
            is_hot_key[frequent.value.find(chunk.routes)[0]] = True
            yield pack_runs(chunk.take(known_duplicate), known_duplicate=True)
            yield pack_runs(
                chunk.take(~known_duplicate & ~is_hot_key), known_duplicate=False
            )

            hot_windows = chunk.take(~known_duplicate & is_hot_key).cut(1)
            for start in range(0, len(hot_windows.rows), _BUCKET_FRAGMENTS):
                chunk = hot_windows.take(slice(start, start + _BUCKET_FRAGMENTS))
                chunk, known_duplicate = chunk._replace(
                    routes=_window_hashes(data, chunk.starts, length)
                ), is_known_duplicate(chunk)
                yield pack_runs(chunk.take(known_duplicate), known_duplicate=True)
                yield pack_runs(chunk.take(~known_duplicate), known_duplicate=False)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_row_slices(batches, _SLICE_BYTES):
            yield from partition_slice(batch)

    texts_with_ids = texts.withColumn(
        "doc_id", F.coalesce("doc_id", F.lit(_MAX_DOC_ID))
    )
    return texts_with_ids.mapInArrow(
        partition_batches, f"{_RANGES_SCHEMA}, doc_id array<bigint>, fragments binary"
    )


def _min_id_per_window(
    data: np.ndarray, offsets: np.ndarray, fragment_min_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the minimum document id for each window across all fragments, indexed by the window's start offset."""
    sizes = np.diff(offsets)
    order, lcp = suffix_array(
        data, concat_ranges(offsets[:-1], sizes - length + 1), length
    )
    min_ids = np.repeat(fragment_min_ids, sizes)
    group_starts = np.flatnonzero(lcp < length)
    min_ids[order] = np.repeat(
        np.minimum.reduceat(min_ids[order], group_starts),
        np.diff(group_starts, append=len(order)),
    )
    return min_ids


def _find_duplicate_ranges(table: pa.Table, length: int, num_buckets: int) -> pa.Table:
    """Find the byte ranges in one bucket that also occur under a smaller id, and rebucket them by document key."""
    keys, starts, sizes, ids = flatten_list_columns(
        table, "key", "start", "size", "doc_id"
    )
    known_duplicate = np.repeat(
        table["fragments"].is_null().to_numpy(),
        pc.list_value_length(table["key"]).to_numpy(),
    )
    candidates = np.flatnonzero(~known_duplicate)
    payload = b"".join(
        map(
            zstandard.ZstdDecompressor().decompress,
            table["fragments"].drop_null().to_pylist(),
        )
    )
    fragments = arrays.unflatten_bytes(
        np.frombuffer(payload, np.uint8), lengths_to_offsets(sizes[candidates])
    )
    distinct_fragments, min_ids, codes = _min_id_per_fragment(
        fragments, ids[candidates]
    )
    data, offsets = flatten_bytes(distinct_fragments)

    num_windows = sizes[candidates] - length + 1
    fragment_idx = np.repeat(candidates, num_windows)
    shifts = concat_ranges(0, num_windows)
    is_duplicate = (
        _min_id_per_window(data, offsets, min_ids, length)[
            concat_ranges(offsets[codes], num_windows)
        ]
        < ids[fragment_idx]
    )
    fragment_idx = fragment_idx[is_duplicate]
    shifts = shifts[is_duplicate]
    run_starts, counts = find_runs(fragment_idx, shifts - np.arange(len(shifts)))

    keys = np.concatenate([keys[known_duplicate], keys[fragment_idx[run_starts]]])
    starts = np.concatenate(
        [starts[known_duplicate], starts[fragment_idx[run_starts]] + shifts[run_starts]]
    ).astype(np.int32)
    sizes = np.concatenate([sizes[known_duplicate], counts + length - 1]).astype(
        np.int32
    )
    return pa.table(
        pack_by_bucket(
            hash_to_bucket(mix_hash64(keys), num_buckets),
            key=keys,
            start=starts,
            size=sizes,
        )
    )


def _merge_ranges(table: pa.Table) -> pa.Table:
    """Merge adjacent or overlapping ranges within each document."""
    keys, starts, sizes = flatten_list_columns(table, "key", "start", "size")
    doc_keys, doc_indices = np.unique(keys, return_inverse=True)
    # Pack the document index into the high bits so all ranges sort together without merging across documents.
    lefts = doc_indices << 32 | starts
    lefts, rights = np.sort(lefts), np.sort(lefts + sizes)
    gaps = lefts[1:] > rights[:-1]
    lefts, rights = lefts[np.append(True, gaps)], rights[np.append(gaps, True)]
    offsets = lengths_to_offsets(np.bincount(lefts >> 32))
    start, end = (
        arrays.to_list_array(bounds.astype(np.int32), offsets)
        for bounds in (lefts, rights)
    )
    return pa.table({"key": doc_keys, "start": start, "end": end})
