"""Count product co-occurrences by multiplying the sparse basket-by-product matrix with its transpose.

Products are hash-partitioned into stripes, and each tile covers one pair of stripes. Spark splits each basket into one
segment per stripe and routes each segment pair to its tile. A tile has all the data needed for exact counts, and emits
only the requested ones: each product's top partners, or the counts above a threshold.

The number of stripes is derived from the measured workload, so tile size stays constant as the data grows. Segments
shrink accordingly, down to one product each when there are many more stripes than products in a basket. A hot product
is spread over a row of tiles, and its many identical segment pairs are pre-aggregated before they reach them.

A tile can have far more distinct pairs than a Python worker should hold, and smaller tiles would multiply the rows that
Spark joins and aggregates. The aggregated segments of the low stripe are therefore hashed again, into bands of about
``_COUNTS_PER_STEP`` counts, which a tile's task processes sequentially. Each band is streamed into one running sum per
product pair, so memory use is independent of both the number of baskets and the number of pairs in the tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import prepend_hash_key
from tillroll.runtime import materialize

BASKET = ("store_id", "dt")
_COUNTS_PER_STEP = 1_000_000
_CHUNK_BYTES = 2 * 2**20
# Spark sends thousands of rows per Arrow batch, so each row of packed segments must stay small.
_IDS_PER_ROW = 32
_LOW_BITS = 2**32 - 1


class _EncodedIdLists(NamedTuple):
    """Flattened id lists, dictionary-encoded as 0-based indices into the sorted distinct ids."""

    ids: np.ndarray
    members: np.ndarray
    list_of: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, id_lists: pa.ChunkedArray, lengths: pa.Array | None = None
    ) -> _EncodedIdLists:
        """Encode each row as one list, or split the rows into shorter lists if ``lengths`` is given."""
        lists = id_lists.combine_chunks()
        sizes = (
            (lists.value_lengths() if lengths is None else lengths)
            .to_numpy()
            .astype(np.int64)
        )
        ids, members = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        return cls(
            ids,
            members,
            np.repeat(np.arange(len(sizes)), sizes),
            np.cumsum(sizes) - sizes,
            sizes,
        )


class _ExternalBasketBitmap:
    """One bitmap per product in a tile, recording its membership in baskets that are excluded from tiling."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("product_id")
        self.products = table["product_id"].to_numpy()
        baskets = _EncodedIdLists.of(table["baskets"])
        self._bits = np.zeros((len(baskets.ids) // 64 + 1, len(table)), np.uint64)
        bit_masks = np.uint64(1) << (baskets.members % 64).astype(np.uint64)
        np.bitwise_or.at(
            self._bits, (baskets.members // 64, baskets.list_of), bit_masks
        )

    def shared(self, products: np.ndarray, partners: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(products), np.int64)
        both_present = np.isin(products, self.products)
        both_present[both_present] = np.isin(partners[both_present], self.products)
        left, right = (
            np.searchsorted(self.products, side[both_present])
            for side in (products, partners)
        )
        counts[both_present] = sum(
            np.bitwise_count(word[left] & word[right]).astype(np.int64)
            for word in self._bits
        )
        return counts


class PairCounts(NamedTuple):
    """A chunk of a band's counts, sorted by product and partner. Tallies cover only baskets routed to the band."""

    product: np.ndarray
    partner: np.ndarray
    shared: np.ndarray
    product_tally: np.ndarray
    partner_tally: np.ndarray

    def take(self, indexer: np.ndarray) -> PairCounts:
        return PairCounts(*(column[indexer] for column in self))

    def mirrored(self) -> PairCounts:
        """Swap product and partner, and sort by the new product."""
        swapped = PairCounts(
            self.partner,
            self.product,
            self.shared,
            self.partner_tally,
            self.product_tally,
        )
        return swapped.take(np.argsort(self.partner, kind="stable"))


class PairQuery(NamedTuple):
    """Selection criteria for the pairs that each tile emits.

    Attributes:
        select: returns the indices or boolean mask of the pairs to keep.
        both_ways: whether to emit each pair in both directions, or once with the smaller product id first.
    """

    select: Callable[[PairCounts], np.ndarray]
    both_ways: bool

    @classmethod
    def best_partners(cls, k: int) -> PairQuery:
        def select(counts: PairCounts) -> np.ndarray:
            starts = _find_run_starts(counts.product)
            group_offsets = np.repeat(
                starts, np.diff(np.r_[starts, len(counts.product)])
            )
            order = np.argsort(
                group_offsets * (counts.shared.max(initial=0) + 1) - counts.shared,
                kind="stable",
            )
            return order[np.arange(len(order)) - group_offsets < k]

        return cls(select, both_ways=True)

    @classmethod
    def strong_pairs(
        cls, min_shared: int, inverse_min_jaccard: int | None
    ) -> PairQuery:
        def select(counts: PairCounts) -> np.ndarray:
            meets_min_shared = counts.shared >= min_shared
            if inverse_min_jaccard is None:
                return meets_min_shared
            return meets_min_shared & (
                counts.shared * inverse_min_jaccard
                >= counts.product_tally + counts.partner_tally - counts.shared
            )

        return cls(select, both_ways=False)


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rechunk record batches into tables of about ``_CHUNK_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = len(batch) * _CHUNK_BYTES // max(batch.nbytes, 1) + 1
        for start in range(0, len(batch), rows_per_slice):
            buffer.append(batch.slice(start, rows_per_slice))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= _CHUNK_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


class _Stripe:
    """The sorted product ``ids`` seen so far on one side of a band, with their basket counts in ``tallies``."""

    def __init__(self, id_type: np.dtype) -> None:
        self.ids = np.zeros(0, id_type)
        self.tallies = np.zeros(0)

    def add(
        self, segments: _EncodedIdLists, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge in ``segments`` and return the new indices of the existing ids and of the segments' members."""
        ids = np.union1d(self.ids, segments.ids)
        index_map = np.searchsorted(ids, self.ids)
        members = np.searchsorted(ids, segments.ids)[segments.members]
        basket_counts = np.bincount(members, weights[segments.list_of], len(ids))
        basket_counts[index_map] += self.tallies
        self.ids, self.tallies = ids, basket_counts
        return index_map, members


class _CountMatrix:
    """Sparse running counts for a band. A cell key packs the low-stripe index above the 32-bit high-stripe index."""

    def __init__(self, id_type: np.dtype, on_diagonal: bool) -> None:
        self.on_diagonal = on_diagonal
        self._low = _Stripe(id_type)
        self._high = _Stripe(id_type)
        self._cells = np.zeros(0, np.int64)
        self._shared = np.zeros(0, np.int64)

    def add(
        self, low: _EncodedIdLists, high: _EncodedIdLists, weights: np.ndarray
    ) -> None:
        """Accumulate the baskets' pair counts in bounded steps, even if all pairs belong to one product."""
        (row_map, rows), (column_map, columns) = self._low.add(
            low, weights
        ), self._high.add(high, weights)
        for cells, _ in self._parts():
            cells[:] = row_map[cells >> 32] << 32 | column_map[cells & _LOW_BITS]

        lengths = high.sizes[low.list_of]
        offsets = np.cumsum(lengths) - lengths
        for start, end in pairwise(
            [*_find_run_starts(offsets // _COUNTS_PER_STEP), len(rows)]
        ):
            baskets = low.list_of[start:end]
            repeats = lengths[start:end]
            partner_indices = np.repeat(
                high.starts[baskets] - offsets[start:end] + offsets[start], repeats
            )
            partner_indices += np.arange(len(partner_indices))
            self._sum(
                np.repeat(rows[start:end] << 32, repeats) | columns[partner_indices],
                np.repeat(weights[baskets], repeats),
            )

    def counts(
        self, external_baskets: _ExternalBasketBitmap | None
    ) -> Iterator[PairCounts]:
        for cells, shared in self._parts():
            rows, columns = cells >> 32, cells & _LOW_BITS
            product = self._low.ids[rows]
            partner = self._high.ids[columns]
            total = (
                shared + external_baskets.shared(product, partner)
                if external_baskets
                else shared
            )
            counts = PairCounts(
                product,
                partner,
                total,
                self._low.tallies[rows],
                self._high.tallies[columns],
            )
            yield counts.take(product != partner)

    def _parts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(self._cells), _COUNTS_PER_STEP):
            yield self._cells[start : start + _COUNTS_PER_STEP], self._shared[
                start : start + _COUNTS_PER_STEP
            ]

    def _sum(self, cells: np.ndarray, weights: np.ndarray) -> None:
        cells, inverse = np.unique(cells, return_inverse=True)
        sums = np.bincount(inverse, weights).astype(np.int64)
        positions = np.searchsorted(self._cells, cells)
        exists = positions < len(self._cells)
        exists[exists] = self._cells[positions[exists]] == cells[exists]
        self._shared[positions[exists]] += sums[exists]
        self._cells = np.insert(self._cells, positions[~exists], cells[~exists])
        self._shared = np.insert(self._shared, positions[~exists], sums[~exists])


def _split_into_bands(chunk: pa.Table, num_bands: int) -> pa.RecordBatch:
    """Split each low-stripe segment by band, and pack each band's segments contiguously, several per row.

    A basket is routed to a band at most once, so it is never double-counted.
    """
    low, high = (
        chunk[name].combine_chunks() for name in ("low_products", "high_products")
    )
    tiles, on_diagonal, weights = (
        chunk[name].to_numpy() for name in ("tile", "on_diagonal", "count")
    )
    products = low.flatten()
    row_indices = np.repeat(np.arange(len(low)), low.value_lengths())
    band_ids = tiles[row_indices].astype(np.int64) * num_bands + (
        hash_array(products.to_numpy()) % num_bands
    ).astype(np.int64)
    order = np.argsort(band_ids, kind="stable")

    starts = _find_run_starts((band_ids * len(low) + row_indices)[order])
    rows = row_indices[order[starts]]
    band_ids = band_ids[order[starts]]
    partners = high.take(rows)
    low_offsets = np.r_[starts, len(order)].astype(np.int32)
    high_offsets = partners.offsets.to_numpy()

    packed_starts = _find_run_starts(
        band_ids + (low_offsets + high_offsets)[:-1] // _IDS_PER_ROW
    )
    packed_offsets = np.r_[packed_starts, len(rows)]
    to_list_array = pa.ListArray.from_arrays
    return pa.record_batch(
        {
            "tile": tiles[rows[packed_starts]],
            "band": band_ids[packed_starts] % num_bands,
            "on_diagonal": on_diagonal[rows[packed_starts]],
            "low_products": to_list_array(
                low_offsets[packed_offsets], products.take(order)
            ),
            "low_sizes": to_list_array(packed_offsets, np.diff(low_offsets)),
            "high_products": to_list_array(
                high_offsets[packed_offsets], partners.values
            ),
            "high_sizes": to_list_array(packed_offsets, np.diff(high_offsets)),
            "weights": to_list_array(packed_offsets, weights[rows]),
        }
    )


def _count_band_pairs(
    batches: Iterable[pa.RecordBatch], query: PairQuery
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs ``query`` selects in one tile band. Rows with null ``weights`` list a product's external baskets."""
    matrix, external_tables = None, []
    for chunk in _iter_chunks(batches):
        if chunk["weights"].null_count:
            external_tables.append(
                chunk.select(["product_id", "baskets"]).filter(
                    chunk["weights"].is_null()
                )
            )
        segments = chunk.filter(chunk["weights"].is_valid())
        if len(segments):
            low_sizes, high_sizes, weights = (
                segments[name].combine_chunks().flatten()
                for name in ("low_sizes", "high_sizes", "weights")
            )
            low = _EncodedIdLists.of(segments["low_products"], low_sizes)
            high = _EncodedIdLists.of(segments["high_products"], high_sizes)
            matrix = matrix or _CountMatrix(
                low.ids.dtype, segments["on_diagonal"][0].as_py()
            )
            matrix.add(low, high, weights.to_numpy())
    if matrix is None:
        return

    for counts in matrix.counts(
        _ExternalBasketBitmap(pa.concat_tables(external_tables))
        if external_tables
        else None
    ):
        if matrix.on_diagonal:
            views = [
                (
                    counts
                    if query.both_ways
                    else counts.take(counts.product < counts.partner)
                )
            ]
        else:
            views = [counts, counts.mirrored()] if query.both_ways else [counts]
        for view in views:
            product, partner, shared, *_ = view.take(query.select(view))
            if not query.both_ways:
                product, partner = np.minimum(product, partner), np.maximum(
                    product, partner
                )
            yield pa.record_batch(
                {"product_id": product, "partner_id": partner, "shared_days": shared}
            )


class Tiles:
    """Baskets split for tiled pair counting, with one sorted product array (segment) per stripe.

    Attributes:
        count: the number of tiles.
    """

    def __init__(
        self, line_items: DataFrame, workload: float, counts_per_tile: int
    ) -> None:
        """``workload`` is the sum of squared basket sizes."""
        parallelism = line_items.sparkSession.sparkContext.defaultParallelism
        self._stripes = math.ceil(
            math.sqrt(max(workload / counts_per_tile, 2 * parallelism))
        )
        self.count = self._stripes * (self._stripes + 1) // 2
        self._bands = max(math.ceil(workload / self._stripes**2 / _COUNTS_PER_STEP), 1)
        self._id_type = line_items.schema["product_id"].dataType.simpleString()
        self._stripe = F.pmod(F.hash("product_id"), self._stripes).alias("stripe")
        self._pieces = materialize(
            line_items.groupBy(*prepend_hash_key(*BASKET), self._stripe)
            .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
            .select(*BASKET, "stripe", "products")
        )

    def routed(self) -> DataFrame:
        """Return each basket's segment pairs with their ``tile``. These rows are the tiles' entire input."""
        low, high = (
            self._pieces.toDF(*BASKET, side, f"{side}_products")
            for side in ("low", "high")
        )
        return (
            low.join(high.hint("merge"), list(BASKET))
            .where("low < high OR (low = high AND size(low_products) > 1)")
            .selectExpr(
                _tile_id_sql("low", "high"),
                "low = high AS on_diagonal",
                "low_products",
                "high_products",
            )
        )

    def answer(
        self, query: PairQuery, external_baskets: DataFrame | None = None
    ) -> DataFrame:
        """Return ``product_id``, ``partner_id`` and ``shared_days`` for the co-occurring pairs that ``query`` selects.

        ``external_baskets`` maps a ``product_id`` to the ids of its untiled ``baskets``, which are also counted.
        """

        def count_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _count_band_pairs(batches, query)

        rows = self._banded()
        if external_baskets is not None:
            rows = rows.unionByName(
                self._notes(external_baskets), allowMissingColumns=True
            )
        # External basket rows have no band. They are shuffled once per tile, then replicated to all of its bands.
        bands = F.expr(
            f"explode(if(band IS NULL, sequence(0L, {self._bands - 1}), array(band)))"
        )
        groups = (
            rows.repartitionById(self.count, "tile")
            .withColumn("band", bands)
            .groupBy("band", "tile")
        )
        schema = f"product_id {self._id_type}, partner_id {self._id_type}, shared_days bigint"
        return groups.applyInArrow(count_band, schema)

    def _banded(self) -> DataFrame:
        """Return the routed segment pairs by ``tile`` and ``band``, with duplicates aggregated into ``weights``."""
        num_bands, routed = self._bands, self.routed()

        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _split_into_bands(chunk, num_bands) for chunk in _iter_chunks(batches)
            )

        side_fields = (
            f"{side}_products array<{self._id_type}>, {side}_sizes array<int>"
            for side in ("low", "high")
        )
        schema = f"tile int, band bigint, on_diagonal boolean, {', '.join(side_fields)}, weights array<bigint>"
        return routed.groupBy(*routed.columns).count().mapInArrow(split_batches, schema)

    def _notes(self, external_baskets: DataFrame) -> DataFrame:
        """Replicate each product's external baskets to every tile of its stripe."""
        matched = external_baskets.join(
            self._pieces.selectExpr("explode(products) AS product_id").distinct(),
            "product_id",
        )
        replicated = matched.select(
            "*",
            self._stripe,
            F.expr(f"explode(sequence(0, {self._stripes - 1})) AS other"),
        )
        return replicated.selectExpr(
            _tile_id_sql("least(stripe, other)", "greatest(stripe, other)"),
            "product_id",
            "baskets",
        )


def _tile_id_sql(low: str, high: str) -> str:
    return f"int({high} * ({high} + 1) div 2 + {low}) AS tile"
