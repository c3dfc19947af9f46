"""Approximate nearest neighbour search by Euclidean distance, using one pruned directed graph per shard.

Vectors are hash-partitioned by id, so shards stay balanced regardless of how the vectors cluster. Queries run against
every shard in blocks of bounded size, and only each query's top candidates from each shard are shuffled.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.llm.batches import (
    Columns,
    matrix_to_lists,
    lists_to_matrix,
    map_groups,
    to_list_array,
    lengths_to_offsets,
)
from eigentide.llm.proximity_graph import (
    NO_NODE,
    beam_search,
    build_graph,
    distances_to,
)
from eigentide.operators.joins import measure
from eigentide.sources.scratch import scratch_table

# Squaring larger components could overflow a double. All finite 32-bit floats are well below this limit.
MAX_COMPONENT_MAGNITUDE = 1e150

_NODES_SCHEMA = "shard int, width int, node int, vec_ids array<bigint>, vector array<double>, neighbours array<int>"


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index. ``nodes`` has one row per distinct vector per shard, with its ids and out-neighbours."""

    nodes: DataFrame
    n_shards: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam_width: int = 96,
        block_queries: int = 50_000,
    ) -> DataFrame:
        """Return the ``k`` approximate nearest neighbours of each (vec_id, embedding) query.

        The result has query_id, rank, vec_id and ``score`` (the distance). A query never matches its own id or
        vectors of another dimension. If there are fewer than ``k`` candidates, all are returned. Ties go to the
        smaller vec_id. Queries that would be invalid for indexing are skipped, and the rest are deduplicated by id
        and dimension.
        """
        valid_queries = measure(
            _filter_valid_vectors(queries)
            .groupBy("vec_id", "width")
            .agg(F.min("vector").alias("vector"))
        )
        n_blocks = max(1, ceil(valid_queries.n_rows / block_queries))
        replicated_queries_df = valid_queries.frame.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {n_blocks})) AS block",
            f"explode(sequence(0, {self.n_shards - 1})) AS shard",
        )
        replicated_nodes_df = self.nodes.selectExpr(
            "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
        )
        group_keys = ("shard", "width", "block")

        def search_shard(query_block: pa.Table, nodes: pa.Table) -> pa.Table:
            return _search_shard(query_block, nodes, k, max(beam_width, k + 1))

        cogrouped = replicated_queries_df.groupBy(*group_keys).cogroup(
            replicated_nodes_df.groupBy(*group_keys)
        )
        candidates_df = cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
        )
        return candidates_df.selectExpr("query_id", rank_expr, "vec_id", "score").where(
            F.col("rank") <= k
        )


def build_index(
    vectors: DataFrame,
    shard_rows: int = 10_000,
    degree: int = 32,
    beam_width: int = 48,
    alpha: float = 1.2,
) -> GraphIndex:
    """Index (vec_id, embedding) rows in shards of about ``shard_rows`` rows. Each task loads one shard at a time.

    Larger shards take longer to build but make searches cheaper. Rows with a null id are skipped, as are vectors that
    are null, empty or all zeros, or that contain a null, NaN or magnitude above ``MAX_COMPONENT_MAGNITUDE``. If an id
    has several vectors of the same dimension, the lexicographically smallest is indexed. Other columns are ignored,
    and empty input produces an index that returns no results.
    """
    n_shards = max(1, ceil(vectors.count() / shard_rows))
    sharded_df = _filter_valid_vectors(vectors).selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {n_shards})) AS shard"
    )
    partitioned_df = sharded_df.selectExpr(
        "*", "shiftleft(bigint(shard), 32) + width AS graph"
    ).repartitionById(n_shards, "shard")
    build_shard = partial(_build_shard, degree, beam_width, alpha)
    return GraphIndex(
        scratch_table(
            map_groups(
                partitioned_df,
                "graph",
                build_shard,
                _NODES_SCHEMA,
                ["vec_id", "vector"],
            )
        ),
        n_shards,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_valid_expr = f"forall(vector, x -> abs(x) <= {MAX_COMPONENT_MAGNITUDE}) AND exists(vector, x -> x != 0)"
    return typed_df.where(f"vec_id IS NOT NULL AND {is_valid_expr}").selectExpr(
        "*", "size(vector) AS width"
    )


def _build_shard(
    degree: int, beam_width: int, alpha: float, rows: pa.RecordBatch
) -> Columns:
    vec_ids, first_indices = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    points, point_indices = np.unique(
        lists_to_matrix(rows["vector"])[first_indices], axis=0, return_inverse=True
    )
    ids_by_point = to_list_array(
        vec_ids[np.argsort(point_indices, kind="stable")],
        lengths_to_offsets(np.bincount(point_indices)),
    )

    order = np.random.default_rng(0).permutation(len(points))
    nearest_to_centroid = np.linalg.norm(
        points[order] - points.mean(axis=0), axis=1
    ).argmin()
    order = np.roll(order, -nearest_to_centroid)
    return dict(
        shard=pa.repeat(rows["shard"][0], len(points)),
        width=pa.repeat(rows["width"][0], len(points)),
        node=np.arange(len(points)),
        vec_ids=ids_by_point.take(order),
        vector=matrix_to_lists(points[order]),
        neighbours=matrix_to_lists(
            build_graph(points[order], degree, beam_width, alpha)
        ),
    )


def _search_shard(
    query_block: pa.Table, nodes: pa.Table, k: int, beam_width: int
) -> pa.Table:
    if not len(query_block) or not len(nodes):
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    nodes = nodes.sort_by("node")
    points = lists_to_matrix(nodes["vector"])
    query_vectors = lists_to_matrix(query_block["vector"])
    beams = beam_search(
        points,
        lists_to_matrix(nodes["neighbours"]).astype(np.int64),
        query_vectors,
        beam_width,
    )

    # Keep k + 1 nodes and k + 1 ids per node, since one may be a self-match that is filtered out below.
    first_ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)
    distances = np.sqrt(distances_to(points, beams, query_vectors))
    top_indices = np.lexsort(
        (pc.list_element(first_ids, 0).to_numpy()[beams], distances)
    )[:, : k + 1]
    beams = np.take_along_axis(beams, top_indices, 1)
    distances = np.take_along_axis(distances, top_indices, 1)
    query_indices, beam_indices = np.nonzero(beams != NO_NODE)
    candidate_ids = first_ids.take(beams[query_indices, beam_indices])
    parent_indices = pc.list_parent_indices(candidate_ids).to_numpy()
    query_ids = query_block["vec_id"].to_numpy()[query_indices[parent_indices]]
    candidates = pa.table(
        {
            "query_id": query_ids,
            "vec_id": candidate_ids.flatten(),
            "score": distances[query_indices, beam_indices][parent_indices],
        }
    )
    return candidates.filter(pc.not_equal(candidates["query_id"], candidates["vec_id"]))
