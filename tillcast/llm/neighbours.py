"""Approximate nearest neighbour search by inner product, using a sharded graph index.

Vectors are sorted by norm and partitioned into fixed-size shards. Norms within a shard are therefore similar, so a
graph built on normalized vectors also works for inner product search (Yan et al., 2018). Each block of queries searches
every shard, and the candidates are rescored in double precision and merged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    size,
    xxhash64,
)

from tillcast.llm.arrays import ranges
from tillcast.llm.pruned_graph import beam_search, build_graph, entry_points
from tillcast.operators.joins import join_lookup
from tillcast.operators.ordering import with_global_running_totals
from tillcast.operators.sizing import get_shuffle_partitions
from tillcast.sources.scratch import materialize

_SHARD_KEYS = ["dimensions", "shard"]
_NODES_SCHEMA = "dimensions int, shard long, node long, vector array<double>, vec_ids array<long>, edges array<int>"
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_QUERY_BATCH_SIZE = 256
# A shard's largest-norm vectors are top results for many queries, so every search also uses them as entry points.
_MAX_NORM_ENTRY_POINTS = 64

# Takes a shard's points, its graph and the queries, and returns candidate nodes for each query.
_SearchFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``(vec_id, vector, dimensions)`` in double precision, deduplicated to the greatest vector per id.

    Drops rows with a null id, or whose ``embedding`` is null, empty, all zeros or has a null or non-finite component.
    """
    return (
        embeddings.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter(
            "vec_id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
        )
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimensions", size("vector"))
    )


@dataclass(frozen=True)
class GraphIndex:
    """Graph index with one row per distinct vector per shard, holding its ids and edges. Can be stored as Parquet."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_rows: int = 8192,
        degree: int = 40,
        width: int = 64,
        alpha: float = 1.2,
    ) -> "GraphIndex":
        """Index ``(vec_id, embedding)`` rows that pass ``get_valid_vectors``, with at most ``shard_rows`` per shard."""
        if min(shard_rows, degree - 1, width, alpha) < 1:
            raise ValueError(
                "expected a degree of at least 2, and shard_rows, width and alpha of at least 1"
            )
        with_norms = get_valid_vectors(embeddings).withColumn(
            "norm", expr("aggregate(vector, 0d, (s, x) -> s + x * x)")
        )
        ranked = with_global_running_totals(
            with_norms,
            ["dimensions", "norm", xxhash64("vector"), "vec_id"],
            {"rank": lit(1)},
        )
        shard_size_sql = (
            f"ceil(rank_total / greatest(ceil(rank_total / {shard_rows}), 1))"
        )
        sharded = ranked.selectExpr(
            "vec_id",
            "vector",
            "dimensions",
            f"(rank - 1) DIV {shard_size_sql} AS shard",
        )

        def build_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            vectors, row_to_vector = np.unique(
                _to_matrix(shard["vector"]), axis=0, return_inverse=True
            )
            order = np.random.default_rng(0).permutation(len(vectors))
            vectors, row_to_node = (
                vectors[order],
                np.argsort(order)[row_to_vector.ravel()],
            )
            ids = shard["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
            return pa.table(
                {
                    **{
                        name: pa.repeat(value, len(vectors))
                        for name, value in zip(_SHARD_KEYS, key)
                    },
                    "node": np.arange(len(vectors)),
                    "vector": _to_list_array(vectors),
                    "vec_ids": pa.ListArray.from_arrays(
                        np.append(0, np.cumsum(np.bincount(row_to_node))), ids
                    ),
                    "edges": _to_list_array(
                        build_graph(_normalize_vectors(vectors), degree, width, alpha)
                    ),
                }
            )

        return cls(
            materialize(
                _repartition_and_group(sharded, _SHARD_KEYS).applyInArrow(
                    build_shard, _NODES_SCHEMA
                )
            )
        )

    def search(
        self, queries: DataFrame, k: int = 20, width: int = 128, block_rows: int = 8192
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query as ``(query_id, rank, vec_id, score)``.

        Queries are filtered by ``get_valid_vectors``. ``score`` is the exact inner product, and ties go to the smaller
        id. Each query is compared with vectors of the same dimensionality, excluding its own id. If there are fewer
        than ``k``, all are returned. A larger beam ``width`` improves recall but is slower.
        """
        width = max(width, k + 1)

        def search_graph(
            points: np.ndarray, graph: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            max_norm_nodes = np.argsort(-np.einsum("ij,ij->i", points, points))[
                :_MAX_NORM_ENTRY_POINTS
            ]
            return beam_search(
                points,
                graph,
                query_vectors,
                np.union1d(entry_points(len(points), width), max_norm_nodes),
                width,
            )

        return self._nearest(queries, k, block_rows, search_graph)

    def search_exhaustively(
        self, queries: DataFrame, k: int = 20, block_rows: int = 8192
    ) -> DataFrame:
        """Run an exact, brute-force version of ``search``. Provides the ground truth for ``recall``."""

        def select_all_nodes(
            points: np.ndarray, _: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            return np.broadcast_to(
                np.arange(len(points)), (len(query_vectors), len(points))
            )

        return self._nearest(queries, k, block_rows, select_all_nodes)

    def _nearest(
        self, queries: DataFrame, k: int, block_rows: int, search_fn: _SearchFn
    ) -> DataFrame:
        queries = materialize(get_valid_vectors(queries))
        n_blocks = max(1, math.ceil(queries.count() / block_rows))
        shards = self.nodes.groupBy("dimensions").agg(
            F.min("shard").alias("first"), F.max("shard").alias("last")
        )
        shard_queries = join_lookup(
            queries, materialize(shards), "dimensions", "inner", spread_by="vec_id"
        ).selectExpr(
            "dimensions",
            "explode(sequence(first, last)) AS shard",
            f"pmod(xxhash64(vec_id), {n_blocks}) AS block",
            "vec_id",
            "vector",
        )
        replicated_nodes = self.nodes.withColumn(
            "block", expr(f"explode(sequence(0L, {n_blocks - 1}L))")
        )
        keys = [*_SHARD_KEYS, "block"]
        candidates = (
            _repartition_and_group(replicated_nodes, keys)
            .cogroup(_repartition_and_group(shard_queries, keys))
            .applyInArrow(
                lambda shard, block: _search_shard(shard, block, k, search_fn),
                "query_id long, vec_id long, score double",
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    hit_rate = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _repartition_and_group(df: DataFrame, keys: list[str]) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, so that AQE does not coalesce these small, CPU-heavy groups."""
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, search_fn: _SearchFn
) -> pa.Table:
    """Return the top ``k`` matches in ``shard`` for each query in ``block``."""
    if not len(block):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("node")
    block = block.sort_by("vec_id")
    vectors = _to_matrix(shard["vector"])
    graph = _to_matrix(shard["edges"])
    id_lists = shard["vec_ids"].combine_chunks()
    points = (vectors / np.abs(vectors).max()).astype(np.float32)
    components = np.ascontiguousarray(vectors.T)
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    results = []
    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        batch = block.slice(start, _QUERY_BATCH_SIZE)
        queries = _to_matrix(batch["vector"])
        nodes = search_fn(points, graph, _normalize_vectors(queries))
        # Sum one component at a time so that identical vectors get identical scores, wherever they are stored.
        scores = sum(
            query_col[:, None] * vector_col[nodes]
            for query_col, vector_col in zip(queries.T, components)
        )
        # Keep k + 1 nodes, and k + 1 ids per node, so that k remain after excluding the query's own id.
        best = np.lexsort((ids[offsets[nodes]], -scores))[:, : k + 1]
        nodes, scores = (
            np.take_along_axis(nodes, best, 1).ravel(),
            np.take_along_axis(scores, best, 1).ravel(),
        )
        id_pos, node_pos = ranges(
            offsets[nodes], np.minimum(offsets[nodes + 1], offsets[nodes] + k + 1)
        )
        results.append(
            _select_top_k(
                batch["vec_id"].to_numpy()[node_pos // best.shape[1]],
                ids[id_pos],
                scores[node_pos],
                k,
            )
        )
    return pa.concat_tables(results)


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        [query_ids[order], vec_ids[order], scores[order]], schema=_RESULT_SCHEMA
    )
