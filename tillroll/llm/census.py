"""Detection of fingerprints that occur in more than one document.

Most of a corpus is unique, and this is a cheap prefilter to confirm it: only four bytes of each fingerprint are
shuffled, with a delta-encoded document key and no text. Hash collisions can cause false positives but never false
negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    hash_to_bucket,
    delta_encode,
    delta_decode,
    pack_by_bucket,
    iter_row_slices,
    find_runs,
    mix_hash64,
    flatten_list_columns,
)
from tillroll.llm.steps import broadcast_object, materialize

_SLICE_BYTES = 4 * 2**20
# Target number of occurrences a task holds in memory at once. The number of buckets grows with the corpus.
_BUCKET_OCCURRENCES = 500_000
# Maximum number of frequent fingerprints to broadcast. The rest go through the regular shuffle, with the same result.
_MAX_FREQUENT = 500_000
_SIEVE_SIZE = 2**22


class FingerprintOccurrences(NamedTuple):
    """The fingerprints of a batch of texts, concatenated in input order."""

    counts: np.ndarray
    fingerprints: np.ndarray
    notes: np.ndarray


class FrequentFingerprints:
    """Lookup table of hot fingerprints, keyed by their low 32 bits. Shuffling one to a single task would cause skew."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("short")
        self.shorts, self.counts, self.leaders = (
            table[name].to_numpy() for name in ("short", "count", "key")
        )
        self._sieve = np.zeros(_SIEVE_SIZE, bool)
        self._sieve[self.shorts & (_SIEVE_SIZE - 1)] = True

    def find(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the frequent values in ``fingerprints``, and their indices in this lookup table."""
        short_hashes = fingerprints.astype(np.int32)
        candidates = np.flatnonzero(self._sieve[short_hashes & (_SIEVE_SIZE - 1)])
        lookup_indices = np.minimum(
            np.searchsorted(self.shorts, short_hashes[candidates]), len(self.shorts) - 1
        )
        is_match = self.shorts[lookup_indices] == short_hashes[candidates]
        return candidates[is_match], lookup_indices[is_match]


class FingerprintCounter:
    """Counts the fingerprints returned by ``extract``. Each row of ``texts`` must have a unique ``key``.

    Attributes:
        sizes: each document's ``key`` and its fingerprint count as ``size``.
        frequent: a broadcast of the fingerprints seen approximately ``frequent_from`` times or more.
    """

    def __init__(
        self,
        texts: DataFrame,
        extract: Callable[[pa.Array], FingerprintOccurrences],
        frequent_from: int,
    ) -> None:
        def count_fingerprints(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_row_slices(batches, _SLICE_BYTES):
                occurrences = extract(batch["text"])
                keys = batch["key"].to_numpy()
                yield pa.record_batch(
                    {
                        "short": pa.nulls(len(keys), pa.int32()),
                        "key": keys,
                        "count": occurrences.counts,
                    }
                )
                yield _find_frequent_in_slice(
                    occurrences.fingerprints.astype(np.int32),
                    np.repeat(keys, occurrences.counts),
                )

        self._texts = texts.select("key", "text")
        self._extract = extract
        counts_df = materialize(
            self._texts.mapInArrow(
                count_fingerprints, "short int, key bigint, count bigint"
            )
        )
        self.sizes = counts_df.filter("short IS NULL").select(
            "key", F.col("count").alias("size")
        )
        most_frequent_df = (
            counts_df.filter("short IS NOT NULL")
            .groupBy("short")
            .agg(F.sum("count").alias("count"), F.min("key").alias("key"))
            .filter(F.col("count") >= frequent_from)
            .orderBy(F.desc("count"), "short")
            .limit(_MAX_FREQUENT)
        )
        self.frequent = broadcast_object(
            texts.sparkSession, FrequentFingerprints(most_frequent_df.toArrow())
        )

    @cached_property
    def _buckets(self) -> int:
        return compute_num_buckets(self.sizes, "size", _BUCKET_OCCURRENCES)

    def sizes_by_bucket(self) -> DataFrame:
        """Pack ``sizes`` into ``document`` and ``size`` arrays, using the same ``bucket`` assignment as ``shared``."""
        num_buckets = self._buckets

        def partition_sizes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch["key"].to_numpy()
                yield pack_by_bucket(
                    hash_to_bucket(mix_hash64(keys), num_buckets),
                    document=keys,
                    size=batch["size"],
                )

        return self.sizes.mapInArrow(
            partition_sizes, "bucket int, document array<bigint>, size array<bigint>"
        )

    def shared(self) -> DataFrame:
        """Return the occurrences of fingerprints found in multiple documents, bucketed by document key.

        The array columns hold the document's ``key``, the occurrence's ``note``, and two values that depend only on
        the fingerprint: its ``count``, and its ``leader``, the key of a representative document containing it.
        """
        extract = self._extract
        frequent = self.frequent
        num_buckets = self._buckets

        def partition_occurrences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_row_slices(batches, _SLICE_BYTES):
                occurrences = extract(batch["text"])
                keys = np.repeat(batch["key"].to_numpy(), occurrences.counts)
                short_hashes = occurrences.fingerprints.astype(np.int32)
                bucket_ids = hash_to_bucket(occurrences.fingerprints, num_buckets)
                hot_indices, _ = frequent.value.find(short_hashes)
                bucket_ids[hot_indices] = hash_to_bucket(
                    mix_hash64(keys[hot_indices]), num_buckets
                )
                packed = pack_by_bucket(
                    bucket_ids,
                    key=keys,
                    short=short_hashes,
                    note=occurrences.notes.astype(np.int32),
                )
                yield packed.set_column(1, "key", delta_encode(packed["key"]))

        def find_shared_in_bucket(table: pa.Table) -> pa.Table:
            keys, (short_hashes, notes) = delta_decode(
                table["key"].combine_chunks()
            ), flatten_list_columns(table, "short", "note")
            order = _packed_argsort(short_hashes)
            short_hashes = short_hashes[order]
            keys = keys[order]
            notes = notes[order]
            starts, lengths = find_runs(short_hashes)
            counts = lengths.copy()
            leaders = np.minimum.reduceat(keys, starts)
            is_shared = leaders != np.maximum.reduceat(keys, starts)
            hot_indices, lookup_indices = frequent.value.find(short_hashes[starts])
            is_shared[hot_indices] = True
            counts[hot_indices], leaders[hot_indices] = (
                frequent.value.counts[lookup_indices],
                frequent.value.leaders[lookup_indices],
            )
            shared_indices = np.flatnonzero(np.repeat(is_shared, lengths))
            run_indices = np.repeat(np.flatnonzero(is_shared), lengths[is_shared])
            # Sort by document to improve compression, since results for the same document are similar.
            document_order = np.argsort(keys[shared_indices])
            shared_indices = shared_indices[document_order]
            run_indices = run_indices[document_order]
            bucket_ids = hash_to_bucket(mix_hash64(keys[shared_indices]), num_buckets)
            return pa.table(
                pack_by_bucket(
                    bucket_ids,
                    key=keys[shared_indices],
                    note=notes[shared_indices],
                    count=counts[run_indices],
                    leader=leaders[run_indices],
                )
            )

        output_schema = "bucket int, key array<bigint>, note array<int>, count array<bigint>, leader array<bigint>"
        bucketed_df = self._texts.mapInArrow(
            partition_occurrences,
            "bucket int, key binary, short array<int>, note array<int>",
        )
        return bucketed_df.groupBy("bucket").applyInArrow(
            find_shared_in_bucket, output_schema
        )


def compute_num_buckets(table: DataFrame, amount: str, bucket_size: int) -> int:
    """Return the number of buckets needed for the sum of the SQL expression ``amount``, at least one per core."""
    (total,) = table.selectExpr(f"coalesce(sum({amount}), 0)").first()
    return max(
        math.ceil(total / bucket_size),
        table.sparkSession.sparkContext.defaultParallelism,
    )


def _packed_argsort(short_hashes: np.ndarray) -> np.ndarray:
    """Return sort indices several times faster than ``argsort`` by packing each value's index into the low bits."""
    return (
        np.sort(short_hashes.astype(np.int64) << 32 | np.arange(len(short_hashes)))
        & 0xFFFFFFFF
    )


def _find_frequent_in_slice(
    short_hashes: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    """Count only fingerprints seen at least three times in a slice, as globally frequent ones are in many slices."""
    order = _packed_argsort(short_hashes)
    starts, counts = find_runs(short_hashes[order])
    first_indices = order[starts[counts >= 3]]
    return pa.record_batch(
        {
            "short": short_hashes[first_indices],
            "key": keys[first_indices],
            "count": counts[counts >= 3],
        }
    )
