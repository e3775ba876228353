"""Approximate nearest neighbour search by Euclidean distance.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicate vectors don't cause skew.
Each shard is indexed with a random projection forest and processes the queries in blocks. Candidates from its leaves
are reranked by exact distance, and the top results from all shards are merged.

The number of leaves a query needs depends on the data, from a few for clustered vectors to many for uniform noise.
Each task therefore measures recall against brute force on a sample of its queries and tunes that number accordingly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import flatten_list_columns
from tillroll.llm.projection_forest import ProjectionForest
from tillroll.llm.steps import materialize_lookup

_TILE_KEY_COLUMNS = ("dimensions", "shard", "block")


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for approximate nearest neighbour search.

    Attributes:
        trees: the number of trees in each shard's forest.
        leaf_size: the maximum number of distinct vectors per leaf.
        recall: the target recall within each shard, measured on the ``probes`` queries.
        probes: the number of queries each task samples to measure recall.
        tile_values: the approximate number of scalar values per shard and per query block. Bounds task memory.
        seed: the random seed for building the trees.
    """

    trees: int = 16
    leaf_size: int = 64
    recall: float = 0.97
    probes: int = 32
    tile_values: int = 2**20
    seed: int = 0


class _Shard:
    """In-memory vectors sorted by id."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([("vec_id", "ascending"), ("content", "ascending")])
        self.ids = table["vec_id"].to_numpy()
        self.vectors = (
            flatten_list_columns(table, "embedding")[0]
            .astype(np.float64)
            .reshape(len(table), -1)
        )

    def nearest(
        self, rows: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the ``k`` nearest neighbours among ``rows``, excluding ``query_id``."""
        rows = rows[self.ids[rows] != query_id]
        differences = self.vectors[rows] - query
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        ids, starts = np.unique(self.ids[rows], return_index=True)
        distances = np.minimum.reduceat(distances, starts)
        candidates = (
            np.flatnonzero(distances <= np.partition(distances, k)[k])
            if len(ids) > k
            else np.arange(len(ids))
        )
        top_k = candidates[np.argsort(distances[candidates], kind="stable")[:k]]
        return ids[top_k], distances[top_k]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``distance``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and
    ties go to the smaller id. Rows are dropped if the id is null or the vector is null, empty, all zeros or contains a
    null or non-finite value. Only vectors of the same dimension are compared. Duplicate ids are counted once, using
    their minimum distance.
    """

    def build_index(shard: _Shard, block: _Shard) -> Callable[[np.ndarray], np.ndarray]:
        rng = np.random.default_rng(search.seed)
        forest = ProjectionForest(
            shard.vectors, search.trees, max(search.leaf_size, 2 * k + 2), rng
        )
        probes = [
            (block.ids[row], block.vectors[row])
            for row in rng.permutation(len(block.ids))[: search.probes]
        ]
        ground_truth = [
            shard.nearest(np.arange(len(shard.ids)), *probe, k)[0] for probe in probes
        ]

        def meets_recall_target(num_leaves: int) -> bool:
            candidate_ids = (
                shard.ids[forest.candidates(query, num_leaves)] for _, query in probes
            )
            return sum(
                np.isin(*pair).sum() for pair in zip(ground_truth, candidate_ids)
            ) >= search.recall * sum(map(len, ground_truth))

        num_leaves = 2 * search.trees
        while num_leaves < forest.leaf_count and not meets_recall_target(num_leaves):
            num_leaves += num_leaves // 2
        return lambda query: forest.candidates(query, num_leaves)

    return _search_tiles(vectors, queries, k, search.tile_values, build_index)


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 10
) -> float:
    """Return the recall@k of ``results`` against a brute-force search, or 1 if there are no true neighbours."""

    def build_brute_force_index(
        shard: _Shard, _: _Shard
    ) -> Callable[[np.ndarray], np.ndarray]:
        return lambda _: np.arange(len(shard.ids))

    ground_truth = _search_tiles(
        vectors, queries, k, SearchConfig.tile_values, build_brute_force_index
    )
    hits = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)")
        .filter("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))")
        .withColumns(
            {"dimensions": F.size("embedding"), "content": F.xxhash64("embedding")}
        )
    )


def _search_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tile_values: int,
    build_index: Callable[[_Shard, _Shard], Callable[[np.ndarray], np.ndarray]],
) -> DataFrame:
    """Search every shard with every query block. ``build_index`` returns a function from a query to rows to rerank."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.list_(pa.int64()),
            "distance": pa.list_(pa.float64()),
        }
    )

    def search_tile(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        if not len(vector_table) or not len(query_table):
            return schema.empty_table()
        shard = _Shard(vector_table)
        block = _Shard(query_table)
        get_candidates = build_index(shard, block)
        results = [
            shard.nearest(get_candidates(query), query_id, query, k)
            for query_id, query in zip(block.ids, block.vectors)
        ]
        return pa.table([block.ids, *map(list, zip(*results))], schema)

    def count_partitions(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("dimensions").agg(
            F.ceil(F.sum("dimensions") / tile_values).alias(output_col)
        )

    def group_by_tile(df: DataFrame, partition_col: str, replica_col: str) -> DataFrame:
        return (
            df.distinct()
            .join(grid, "dimensions")
            .withColumn(
                partition_col, F.pmod(F.xxhash64("vec_id"), F.col(f"{partition_col}s"))
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
            # Queries and vectors often come from the same table, so Spark needs new aliases to disambiguate them.
            .select(
                *(
                    F.col(name).alias(name)
                    for name in (*_TILE_KEY_COLUMNS, "vec_id", "content", "embedding")
                )
            )
            .groupBy(*_TILE_KEY_COLUMNS)
        )

    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    grid = materialize_lookup(
        count_partitions(vectors, "shards").join(
            count_partitions(queries, "blocks"), "dimensions"
        )
    )
    tiles = group_by_tile(vectors, "shard", "block").cogroup(
        group_by_tile(queries, "block", "shard")
    )
    return (
        tiles.applyInArrow(
            search_tile, "query_id bigint, vec_id array<bigint>, distance array<double>"
        )
        .select("query_id", F.inline(F.arrays_zip("vec_id", "distance")))
        .groupBy("query_id", "vec_id")
        .agg(F.min("distance").alias("distance"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("query_id").orderBy("distance", "vec_id")
            ),
        )
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "distance")
    )
