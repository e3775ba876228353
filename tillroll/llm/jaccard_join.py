"""Exact Jaccard similarity join on word n-grams using vertical partitioning (Rong et al., "Fast and Scalable
Distributed Set Similarity Joins for Big Data Analytics", 2017).

The n-grams are range-partitioned by 64-bit hash into *fragments*, which splits each document's set into *segments*.
The overlap of two documents is counted separately in each fragment, and the counts are summed per pair.

Candidate pairs come from prefix filtering on global n-gram counts: two similar sets must share one of the few rarest
n-grams of each. Every n-gram maps to a *block*, and a document is assigned to the blocks of its rarest n-grams, so
every matching pair shares a block. Most documents are in no block because their rarest n-grams are unique, and
boilerplate is never among the rarest unless a document contains little else.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    hash_to_bucket,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_row_slices,
    find_runs,
    flatten_list_columns,
)
from tillroll.llm.census import FingerprintCounter, FingerprintOccurrences
from tillroll.llm.corpus import KeyedCorpus
from tillroll.llm.shingles import fold_bitmaps, parity_bitmaps, shingle_sets
from tillroll.llm.steps import materialize_lookup, step_settings, materialize
from tillroll.operators.graph import connected_components
from tillroll.runtime import ensure_min_partitions

_SLICE_BYTES = 4 * 2**20


class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased. A text shorter than ``width`` words is a single shingle; a null or blank text has no
    shingles and no links. Duplicate rows count as one document, different texts with the same id remain separate, and
    null ids sort last. Only ``doc_id`` and ``text`` are read. Candidates are never capped: large blocks are processed
    in tiles of about ``tile_size`` documents per side. Memory usage grows with the longest text.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        fragments: int = 8,
        tile_size: int = 1024,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )
        self._threshold = ratio = Fraction(threshold).limit_denominator(10**6)
        self._tile_size = tile_size
        self._corpus = KeyedCorpus(documents)

        def extract_shingles(texts: pa.Array) -> FingerprintOccurrences:
            sizes, hashes = shingle_sets(texts, width)
            return FingerprintOccurrences(
                sizes, hashes, np.zeros(len(hashes), np.int32)
            )

        texts = ensure_min_partitions(self._corpus.texts.select("key", "text"))
        counter = FingerprintCounter(texts, extract_shingles, frequent_from=1_000)
        self._sizes = counter.sizes
        block_members = materialize(
            counter.shared()
            .drop("note")
            .unionByName(counter.sizes_by_bucket(), allowMissingColumns=True)
            .groupBy("bucket")
            .applyInArrow(
                lambda table: _assign_blocks(table, ratio),
                "block bigint, key bigint, size bigint, oddness double",
            )
        )
        self._sets = materialize(
            _partition_shingle_sets(
                texts.join(
                    materialize_lookup(block_members.select("key").distinct()), "key"
                ),
                width,
                fragments,
            )
        )

        canonical_keys = materialize_lookup(
            self._sets.groupBy("digest").agg(F.min("key").alias("original"))
        )
        self._copies = materialize(
            self._sets.select("key", "digest")
            .join(canonical_keys, "digest")
            .drop("digest")
        )
        self._members = materialize(
            block_members.join(
                self._copies.filter("key = original"), "key", "left_semi"
            )
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for each input row."""
        return (
            self._corpus.rows.join(self._sizes, "key")
            .join(self._heads, "key", "left")
            .selectExpr(
                "doc_id",
                "size AS n_shingles",
                "if(head IS NULL, doc_id, head.doc_id) AS component_id",
            )
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the input, keeping a single row with the smallest id from each connected component."""
        return self._corpus.without(self._heads.filter("key <> head.key").select("key"))

    def links(self) -> DataFrame:
        """Return every link between distinct sets as ``doc_id``, ``other_id`` (which sorts later) and ``similarity``.

        Documents with identical sets are linked only to one canonical document, which represents them in the join.
        Unlike ``components``, the output can be quadratic in the size of a near-duplicate cluster.
        """
        singletons = self._members.withColumn("component", F.col("key"))
        duplicate_links = self._copies.filter("key <> original").selectExpr(
            "key AS a", "original AS b", "1D AS similarity"
        )
        ids = self._corpus.rows.select("key", "doc_id").distinct()
        return (
            self._verified(materialize(self._open_pairs(singletons, likeliest=False)))
            .unionByName(duplicate_links)
            .join(ids.toDF("a", "id_a"), "a")
            .join(ids.toDF("b", "id_b"), "b")
            .selectExpr("array_sort(array(id_a, id_b)) AS ids", "similarity")
            .selectExpr("ids[0] AS doc_id", "ids[1] AS other_id", "similarity")
        )

    @cached_property
    def _heads(self) -> DataFrame:
        """Each linked document's ``key`` and its component's representative as ``head`` (``doc_id`` and ``key``).

        A near-duplicate cluster is connected through its hub in linear time. After that, only cross-component pairs
        need verification: first each document's most likely candidates, then all remaining ones.
        """
        components = _merge_components(self._copies, self._verified(self._hub_pairs()))
        for likeliest in (True, False):
            members = self._members.join(components, "key", "left")
            members = materialize(
                members.withColumn("component", F.coalesce("component", "key"))
            )
            pairs = materialize(self._open_pairs(members, likeliest))
            if not pairs.isEmpty():
                components = _merge_components(components, self._verified(pairs))
            if pairs.filter("has_more").isEmpty():
                break
        with_ids = components.join(self._corpus.rows, "key")
        representative = F.min(
            F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "key")
        ).alias("head")
        return components.join(
            materialize_lookup(with_ids.groupBy("component").agg(representative)),
            "component",
        ).select("key", "head")

    def _reaches(self, numerator: Column, denominator: Column) -> Column:
        return (
            numerator * self._threshold.denominator
            >= denominator * self._threshold.numerator
        )

    def _hub_pairs(self) -> DataFrame:
        """Pair each block member with the block's hub, the member with the lowest fraction of unshared shingles."""
        hubs = self._members.groupBy("block").agg(
            F.min(F.struct("oddness", "key", "size")).alias("hub"),
            F.count("*").alias("members"),
        )
        return (
            self._members.join(materialize_lookup(hubs.filter("members > 1")), "block")
            .filter("key <> hub.key")
            .filter(
                self._reaches(
                    F.least("size", "hub.size"), F.greatest("size", "hub.size")
                )
            )
            .selectExpr("key AS a", "hub.key AS b")
        )

    def _open_pairs(self, members: DataFrame, likeliest: bool) -> DataFrame:
        """Return the cross-component pairs within each block that pass the size and bitmap filters.

        Each pair has a document outside the block's largest component, so tiles only compare those against all members.
        """
        threshold = self._threshold
        tile_size = self._tile_size
        tile_grids = (
            members.groupBy("block", "component")
            .count()
            .groupBy("block")
            .agg(
                F.max(F.struct("count", "component")).alias("main"),
                F.sum("count").alias("members"),
            )
            .filter("members > main.count")
            .selectExpr(
                "block",
                "main.component AS main",
                f"ceil((members - main.count) / {tile_size}) AS bands",
                f"ceil(members / {tile_size}) AS columns",
            )
        )
        tiles_expr = """inline(concat(
            transform(sequence(0, bands - 1), band -> (band, pmod(xxhash64(key), columns) AS column, false AS asks)),
            if(component = main, array(), transform(
                sequence(0, columns - 1), column -> (pmod(xxhash64(key), bands) AS band, column, true AS asks)))
        )) AS (band, column, asks)"""
        return (
            members.join(materialize_lookup(tile_grids), "block")
            .join(self._sets.select("key", "bitmap"), "key")
            .selectExpr(
                "block",
                "key",
                "size",
                "component",
                "component = main AS in_main",
                "bitmap",
                tiles_expr,
            )
            .groupBy("block", "band", "column")
            .applyInArrow(
                lambda tile: _find_candidate_pairs(tile, threshold, likeliest),
                "a bigint, b bigint, has_more boolean",
            )
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and keep the pairs that meet the similarity threshold.

        Each side of the join shuffles only the sets it references. A hub is always on side ``b``, which is joined last
        so that adaptive query execution can detect the skew from the segments already joined on side ``a``.
        """
        referenced_keys = materialize_lookup(
            pairs.selectExpr("stack(2, 'a', a, 'b', b) AS (side, key)").distinct()
        )

        def get_segments(side: str) -> DataFrame:
            sets = self._sets.join(
                referenced_keys.filter(F.col("side") == side), "key", "left_semi"
            )
            exploded = sets.select("key", "size", F.posexplode("segments")).filter(
                "size(col) > 0"
            )
            return exploded.toDF(
                side, f"size_{side}", "fragment", f"segment_{side}"
            ).hint("merge")

        overlaps = (
            pairs.select("a", "b")
            .distinct()
            .join(get_segments("a"), "a")
            .join(get_segments("b"), ["b", "fragment"])
            .groupBy("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"))
            .agg(
                F.sum(F.size(F.array_intersect("segment_a", "segment_b"))).alias(
                    "overlap"
                )
            )
        )
        overlap = F.col("overlap")
        union = F.col("sizes") - F.col("overlap")
        return overlaps.filter(self._reaches(overlap, union)).select(
            "a", "b", (overlap / union).alias("similarity")
        )


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by ``links``."""
    edges = materialize(components.union(links.select("a", "b")))
    with step_settings(edges.sparkSession):
        return materialize(connected_components(edges).toDF("key", "component"))


def _assign_blocks(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Assign documents to blocks by prefix filtering, given their set sizes and all their shared n-grams.

    A match needs ``threshold * size`` common n-grams, so the rarest must start a suffix at least that long.
    """
    keys, counts, leaders, doc_keys, sizes = flatten_list_columns(
        table, "key", "count", "leader", "document", "size"
    )
    order = np.lexsort((leaders, counts, keys))
    starts, shared_counts = find_runs(keys[order])
    key_order = np.argsort(doc_keys)
    sizes = sizes[
        key_order[np.searchsorted(doc_keys, keys[order[starts]], sorter=key_order)]
    ]
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)
    doc_indices = np.repeat(np.arange(len(starts)), prefix_lengths)
    prefix_indices = order[concat_ranges(starts, prefix_lengths)]
    run_starts, _ = find_runs(doc_indices, leaders[prefix_indices])
    doc_indices, blocks = np.unique(
        [doc_indices[run_starts], leaders[prefix_indices[run_starts]]], axis=1
    )
    doc_stats = pa.table(
        {
            "key": keys[order[starts]],
            "size": sizes,
            "oddness": 1 - shared_counts / sizes,
        }
    )
    return doc_stats.take(doc_indices).add_column(0, "block", [blocks])


def _partition_shingle_sets(texts: DataFrame, width: int, fragments: int) -> DataFrame:
    """Split each shingle set into ``segments``, one per fragment, and add its ``size``, ``digest`` and ``bitmap``."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, _SLICE_BYTES):
            sizes, hashes = shingle_sets(batch["text"], width)
            segment_ids = np.repeat(
                np.arange(len(sizes)) * fragments, sizes
            ) + hash_to_bucket(hashes, fragments)
            segments = to_list_array(
                hashes.view(np.int64),
                lengths_to_offsets(
                    np.bincount(segment_ids, minlength=len(sizes) * fragments)
                ),
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": sizes,
                    "digest": list(
                        map(
                            xxhash.xxh3_128_digest,
                            np.split(hashes, lengths_to_offsets(sizes)[1:-1]),
                        )
                    ),
                    "bitmap": parity_bitmaps(sizes, hashes),
                    "segments": to_list_array(
                        segments, np.arange(len(sizes) + 1) * fragments
                    ),
                }
            )

    schema = "key bigint, size bigint, digest binary, bitmap binary, segments array<array<bigint>>"
    return texts.mapInArrow(build_segments, schema)


def _find_candidate_pairs(
    tile: pa.Table, threshold: Fraction, likeliest: bool
) -> pa.Table:
    """Find candidate pairs by comparing the bitmaps of a tile's probe rows (``asks``) with those of its members.

    With ``likeliest``, a probe emits only its nearest candidate and one from the first component. That component tends
    to be the same for all probes, which helps merge them. ``has_more`` flags probes with additional candidates.
    """
    keys, sizes, components, in_main, is_probe = (
        tile[name].to_numpy()
        for name in ("key", "size", "component", "in_main", "asks")
    )
    bitmaps, (numerator, denominator) = (
        tile["bitmap"].to_pylist(),
        threshold.as_integer_ratio(),
    )
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    selected_keys = [keys[:0]] * len(keys)
    has_more = np.zeros(len(keys), bool)
    for width in np.unique(widths[is_probe]):
        probes = np.flatnonzero(is_probe & (widths == width))
        in_size_range = (sizes * denominator >= sizes[probes].min() * numerator) & (
            sizes * numerator <= sizes[probes].max() * denominator
        )
        members = np.flatnonzero(~is_probe & in_size_range)
        members = members[np.lexsort((keys[members], components[members]))]
        bits = fold_bitmaps([bitmaps[row] for row in (*members, *probes)])
        for probe, probe_bits in zip(probes, bits[len(members) :]):
            is_eligible = (components[members] != components[probe]) & (
                in_main[members] | (keys[members] < keys[probe])
            )
            eligible = members[is_eligible]
            distances = np.bitwise_count(
                bits[: len(members)][is_eligible] ^ probe_bits
            ).sum(axis=1, dtype=np.int64)
            distances = np.maximum(distances, np.abs(sizes[eligible] - sizes[probe]))
            is_candidate = distances * (denominator + numerator) <= (
                sizes[eligible] + sizes[probe]
            ) * (denominator - numerator)
            candidates = keys[eligible[is_candidate]]
            has_more[probe] = likeliest and len(candidates) > 2
            selected_keys[probe] = (
                candidates[[0, distances[is_candidate].argmin()]]
                if has_more[probe]
                else candidates
            )
    counts = list(map(len, selected_keys))
    return pa.table(
        {
            "a": np.repeat(keys, counts),
            "b": np.concatenate(selected_keys),
            "has_more": np.repeat(has_more, counts),
        }
    )
