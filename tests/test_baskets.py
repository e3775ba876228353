"""Test market basket analyses against brute-force pair and itemset counts."""

from __future__ import annotations

import functools
import random
import tracemalloc
import uuid
from collections import Counter
from datetime import date
from itertools import combinations, permutations

import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from tests.support import assert_same_rows, make_df, make_sale, collect_sorted_rows
from tillroll.operators import baskets, graph, pair_tiles
from tillroll.operators.cooccurrence import Baskets
from tillroll.operators.ranking import top_k
from tillroll.runtime import MAX_BROADCAST_BYTES, session_settings


def random_baskets(seed):
    rng = random.Random(seed)
    small_baskets = [
        {0, *rng.choices(range(-5, 80), k=rng.randint(0, 5))} for _ in range(150)
    ]
    return [*small_baskets, set(range(20, 160)), set(range(100, 220)), {500}]


def baskets_to_sales_df(spark, transactions):
    rows = [
        make_sale("2024-04-04", product, store_id=store)
        for store, products in enumerate(transactions)
        for product in products
    ]
    ignored_rows = [
        make_sale("2024-04-04", 900, 0),
        make_sale("2024-04-04", None),
        make_sale("2024-04-04", 900, store_id=None),
        make_sale("?", 900),
    ]
    return make_df(spark, "sales_history", rows + rows[::7] + ignored_rows)


def count_co_occurrences(transactions):
    return Counter(
        pair for products in transactions for pair in permutations(products, 2)
    )


@pytest.mark.parametrize("counts_per_tile", [10**9, 15_000, 300, 10])
def test_tiled_top_partners_and_strong_pairs_match_brute_force(
    spark, monkeypatch, counts_per_tile
):
    monkeypatch.setattr(pair_tiles, "_COUNTS_PER_STEP", 50)
    transactions = random_baskets(1)
    rows = [
        (store, date(2024, 4, 4), product)
        for store, products in enumerate(transactions)
        for product in products
    ]
    tiled_baskets = Baskets(
        make_df(spark, "store_id int, dt date, product_id int", rows), counts_per_tile
    )

    pair_counts = count_co_occurrences(transactions)
    ranks = Counter()
    expected_partners = []
    for product, partner in sorted(
        pair_counts, key=lambda pair: (-pair_counts[pair], pair)
    ):
        ranks[product] += 1
        if ranks[product] <= 3:
            expected_partners.append(
                (product, partner, pair_counts[product, partner], ranks[product])
            )
    assert collect_sorted_rows(
        top_k(
            tiled_baskets.best_partner_candidates(3),
            ["product_id"],
            "shared_days",
            "partner_id",
            3,
        )
    ) == sorted(expected_partners)

    strong_pairs = [
        (*sorted(pair), count)
        for *pair, count in collect_sorted_rows(tiled_baskets.strong_pairs(2))
    ]
    assert_same_rows(
        strong_pairs,
        [
            (a, b, count)
            for (a, b), count in pair_counts.items()
            if a < b and count >= 2
        ],
    )


def test_tile_input_does_not_grow_with_oversized_basket(spark, monkeypatch):
    original_routed = pair_tiles.Tiles.routed
    routing_stats = []

    def record_routing_stats(tiles):
        row_count, id_count = (
            original_routed(tiles)
            .selectExpr("count(*)", "sum(size(low_products) + size(high_products))")
            .first()
        )
        routing_stats[-1].append((tiles.count, row_count, id_count))
        return original_routed(tiles)

    monkeypatch.setattr(pair_tiles.Tiles, "routed", record_routing_stats)
    baseline_df = spark.range(9000).selectExpr(
        "id % 300 AS store_id", "current_date() AS dt", "id % 1009 AS product_id"
    )
    for size in (0, 50_000, 100_000):
        routing_stats.append([])
        tiled_baskets = Baskets(
            baseline_df.union(
                spark.range(size).selectExpr("-1", "current_date()", "id")
            )
        )
        tiled_baskets.best_partner_candidates(10), tiled_baskets.strong_pairs(3)
    baseline_stats, oversized_stats, doubled_stats = routing_stats
    assert oversized_stats == doubled_stats
    assert [stats for stats in oversized_stats if stats[1] > 11**2] == baseline_stats


def test_ranks_partners_in_oversized_basket(spark):
    oversized_basket_df = spark.range(200_000).selectExpr(
        "'2024-04-04' AS dt",
        "0L AS store_id",
        "id AS product_id",
        "1.00 AS sale_amount",
    )
    sales_df = oversized_basket_df.union(
        oversized_basket_df.filter("product_id >= 199998").replace(0, 1, "store_id")
    )
    pairs_df = baskets.co_purchase_pairs(sales_df, k=2).filter(
        "product_id IN (0, 1, 5, 199999)"
    )
    assert collect_sorted_rows(
        pairs_df, "product_id", "rank", "partner_id", "shared_days"
    ) == [
        *[
            (0, 1, 1, 1),
            (0, 2, 2, 1),
            (1, 1, 0, 1),
            (1, 2, 2, 1),
            (5, 1, 0, 1),
            (5, 2, 1, 1),
        ],
        *[(199999, 1, 199998, 2), (199999, 2, 0, 1)],
    ]


def test_bundle_edges_require_minimum_count_and_jaccard_similarity(spark):
    at_threshold = [{1, 2}] * 3 + [{1}] * 6 + [{2}] * 6
    below_threshold = [{3, 4}] * 3 + [{3}] * 13
    chain = [{5, 6}] * 2 + [{product, product + 1} for product in (10, 11, 12)] * 3
    assert collect_sorted_rows(
        baskets.product_bundles(
            baskets_to_sales_df(spark, at_threshold + below_threshold + chain)
        )
    ) == [
        *[(1, 1, 2, 1), (2, 1, 2, 1)],
        *[(10, 10, 4, 1), (11, 10, 4, 2), (12, 10, 4, 2), (13, 10, 4, 1)],
    ]


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_connected_components_of_long_chains_stars_and_cycles(spark, broadcast_bytes):
    nodes = random.Random(3).sample(range(-50_000, 50_000), 20_200)
    chain = nodes[:20_000]
    star = nodes[20_000:20_190]
    cycle = nodes[20_190:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: broadcast_bytes}):
        assert collect_sorted_rows(
            graph.connected_components(make_df(spark, "a bigint, b bigint", edges))
        ) == sorted(expected)


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(2)
    transactions = [
        set(rng.choices(range(7, 19), k=rng.randint(1, 7))) for _ in range(194)
    ] + [set(range(8, 15))] * 6
    counts = Counter(
        itemset
        for products in transactions
        for size in range(2, 8)
        for itemset in combinations(sorted(products), size)
    )
    expected = [
        (",".join(map(str, itemset)), len(itemset), count, count / 200)
        for itemset, count in counts.items()
        if count >= 6
    ]
    assert max(row[1] for row in expected) == 7
    assert_same_rows(
        collect_sorted_rows(
            baskets.frequent_product_sets(
                baskets_to_sales_df(spark, transactions), min_support=0.03
            )
        ),
        expected,
    )


@pytest.fixture
def tile_memory(spark, monkeypatch, tmp_path):
    """Yield a callable that returns the peak temporary memory of any tile so far, in bytes.

    Step and batch sizes are reduced so that even small inputs take many steps.
    """
    original_apply = GroupedData.applyInArrow
    metrics_dir = str(tmp_path)

    def apply_with_tracing(grouped_data, count_fn, schema):
        @functools.wraps(count_fn)
        def count_with_tracing(tile):
            tracemalloc.start()
            pairs = (
                count_fn(tile)
                if isinstance(tile, pa.Table)
                else iter(list(count_fn(tile)))
            )
            retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            with open(f"{metrics_dir}/{uuid.uuid4().hex}", "w") as file:
                file.write(str(peak_bytes - retained_bytes))
            return pairs

        return original_apply(grouped_data, count_with_tracing, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_with_tracing)
    monkeypatch.setattr(pair_tiles, "_COUNTS_PER_STEP", 5_000)
    monkeypatch.setattr(pair_tiles, "_CHUNK_BYTES", 50_000, raising=False)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1_000}
    ):
        yield lambda: max(int(path.read_text()) for path in tmp_path.iterdir())


def make_large_basket_dataset(spark):
    """Build sales for 60,000 baskets, each with products -2 and -1 plus 12 pseudorandom draws from 400 others."""
    products_expr = "concat(array(-2L, -1L), transform(sequence(1, 12), draw -> pmod(xxhash64(id, draw), 400)))"
    return spark.range(60_000).selectExpr(
        "'2024-04-04' AS dt",
        "id AS store_id",
        f"explode({products_expr}) AS product_id",
        "1.00 AS sale_amount",
    )


def test_frequent_itemsets_use_bounded_memory_with_many_baskets(spark, tile_memory):
    itemsets_df = baskets.frequent_product_sets(make_large_basket_dataset(spark))
    assert collect_sorted_rows(itemsets_df.filter("support > 0.5")) == [
        ("-2,-1", 2, 60_000, 1)
    ]
    assert tile_memory() < 2 * 2**20


def test_tile_accumulates_pair_counts_across_batches(spark, monkeypatch):
    monkeypatch.setattr(pair_tiles, "_CHUNK_BYTES", 1)
    transactions = random_baskets(4)
    rows = [
        (store, date(2024, 4, 4), product)
        for store, products in enumerate(transactions)
        for product in products
    ]
    tiled_baskets = Baskets(
        make_df(spark, "store_id int, dt date, product_id bigint", rows), 15_000
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        strong_pairs = collect_sorted_rows(tiled_baskets.strong_pairs(2))
    assert_same_rows(
        strong_pairs,
        [
            (a, b, count)
            for (a, b), count in count_co_occurrences(transactions).items()
            if a < b and count >= 2
        ],
    )


def test_bundles_use_bounded_memory_with_many_baskets(spark, tile_memory):
    assert collect_sorted_rows(
        baskets.product_bundles(make_large_basket_dataset(spark))
    ) == [(-2, -2, 2, 1), (-1, -2, 2, 1)]
    assert tile_memory() < 2 * 2**20


def test_bundles_use_bounded_memory_with_many_pairs_per_tile(spark, tile_memory):
    # Almost all pairs are unique, and each tile has over 100,000 pairs regardless of the core count.
    products_expr = "concat(array(-2L, -1L), sequence(id * 300, id * 300 + 299))"
    sales_df = spark.range(4 * spark.sparkContext.defaultParallelism + 4).selectExpr(
        "'2024-04-04' AS dt",
        "id AS store_id",
        f"explode({products_expr}) AS product_id",
        "1.00 AS sale_amount",
    )
    assert collect_sorted_rows(baskets.product_bundles(sales_df)) == [
        (-2, -2, 2, 1),
        (-1, -2, 2, 1),
    ]
    assert tile_memory() < 2 * 2**20


def test_banded_counting_preserves_edges_at_threshold(spark, monkeypatch):
    monkeypatch.setattr(pair_tiles, "_COUNTS_PER_STEP", 1_000)
    left, right = set(range(40)), set(range(40, 80))
    transactions = [left | right] * 3 + [left] * 6 + [right] * 6 + [{0}]
    degrees = {0: 39} | dict.fromkeys(left - {0}, 79) | dict.fromkeys(right, 78)
    expected = [(product, 0, 80, degree) for product, degree in degrees.items()]
    assert_same_rows(
        collect_sorted_rows(
            baskets.product_bundles(baskets_to_sales_df(spark, transactions))
        ),
        expected,
    )


def test_splits_batch_of_large_rows_into_bounded_chunks():
    batch = pa.record_batch(
        {"products": [list(range(row, row + 1_000)) for row in range(2_000)]}
    )
    chunks = list(pair_tiles._iter_chunks([batch.slice(0, 0), batch]))
    assert pa.concat_tables(chunks) == pa.table(batch)
    assert max(chunk.nbytes for chunk in chunks) < 2 * pair_tiles._CHUNK_BYTES
