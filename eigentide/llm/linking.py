"""Find connected components of a similarity graph within candidate groups, without materializing all pairs.

Members are compared in size-bounded blocks, and each block emits only edges that merge separate components. A group
too large for one block is first split into overlapping blocks, which connects large duplicate clusters at linear cost.
Members still outside the largest component (the core) are then compared with the whole group, block by block.

If many non-core members remain (``n_stray`` counts their blocks), two cheaper steps run first. Members proven to have
no match, such as pages that only share a template, are pruned. The rest are compared with the core only, which links
duplicates that match their original but not each other. None of these steps loses a connection.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import exprs
from eigentide.llm.batches import Columns, map_groups
from eigentide.operators.graphs import connected_components
from eigentide.operators.joins import Measured, attach, measure, union_by_name
from eigentide.sources.scratch import scratch_table

# Takes a member and its candidates, as row indices within a block, and returns which candidates are similar to it.
Similarity = Callable[[int, np.ndarray], np.ndarray]

# Matches groups with so many non-core blocks that comparing all pairs would cost more than extra passes.
_IS_FRAGMENTED = "n_stray > 8"


@dataclass(frozen=True)
class Linker:
    """Links similar nodes. ``fetch`` enriches rows that have a ``node`` with the columns ``similarity`` needs.

    ``capacity`` is the target total member weight per block. ``sift`` is an optional pruning step that receives all
    members of selected groups and may drop those it proves have no match.
    """

    fetch: Callable[[DataFrame], DataFrame]
    similarity: Callable[[pa.RecordBatch], Similarity]
    capacity: int
    sift: Callable[[DataFrame], DataFrame] | None = None

    def components(self, members: DataFrame, group_weights: DataFrame) -> DataFrame:
        """Return (node, root) for each of the ``members`` (group, node, weight) that matches another in its group.

        ``group_weights`` (group, load) holds estimated total weights and should cover at least the large groups. It
        only controls how the work is partitioned and does not affect the result.
        """
        oversized_groups = group_weights.where(f"load > {self.capacity}")
        oversized_groups = measure(
            oversized_groups.selectExpr(
                "group", f"ceil(2 * load / {self.capacity}) AS n_blocks"
            )
        )
        roots = connected_components(
            self._links(_build_overlapping_blocks(members, oversized_groups))
        )
        if not oversized_groups.n_rows:
            return roots

        labelled_df, disconnected_groups = self._divide(
            attach(members, oversized_groups.select("group"), ["group"], "left_semi"),
            roots,
        )
        if self.sift and disconnected_groups.figures["scatter"]:
            fragmented_groups = disconnected_groups.where(_IS_FRAGMENTED).select(
                "group"
            )
            fragmented_df, remaining_df = (
                attach(labelled_df, fragmented_groups, ["group"], how)
                for how in ("left_semi", "left_anti")
            )
            labelled_df, disconnected_groups = self._divide(
                union_by_name(self.sift(fragmented_df), remaining_df), roots
            )

        # Drop each core once compared with all non-core members. Repeat while each pass halves the non-core blocks.
        prev_block_count = inf
        while 0 < 2 * disconnected_groups.figures["scatter"] <= prev_block_count:
            prev_block_count, fragmented_groups = disconnected_groups.figures[
                "scatter"
            ], disconnected_groups.where(_IS_FRAGMENTED)
            roots = self._extended(
                roots,
                _build_block_pairs(labelled_df, fragmented_groups, among_strays=False),
            )
            with_cores_df = attach(
                labelled_df,
                fragmented_groups.select("group", "core"),
                ["group"],
                "left",
            )
            labelled_df, disconnected_groups = self._divide(
                with_cores_df.where("label IS DISTINCT FROM core"), roots
            )
        return (
            self._extended(roots, _build_block_pairs(labelled_df, disconnected_groups))
            if disconnected_groups.n_rows
            else roots
        )

    def _divide(
        self, members: DataFrame, roots: DataFrame
    ) -> tuple[DataFrame, Measured]:
        """Return the members with their component id as ``label``, and the groups with multiple components."""
        with_roots_df = members.join(roots, "node", "left")
        labelled_df = scratch_table(
            with_roots_df.selectExpr(
                "group", "node", "weight", "coalesce(root, node) AS label"
            )
        )
        block_count_expr = f"coalesce(sum(if({_IS_FRAGMENTED}, n_stray, 0)), 0)"
        return labelled_df, measure(
            _find_disconnected_groups(labelled_df, self.capacity),
            scatter=block_count_expr,
        )

    def _extended(self, roots: DataFrame, blocks: DataFrame) -> DataFrame:
        new_edges = measure(self._links(blocks), scratch_table)
        return (
            connected_components(roots.toDF("a", "b").union(new_edges.frame))
            if new_edges.n_rows
            else roots
        )

    def _links(self, blocks: DataFrame) -> DataFrame:
        find_edges = partial(_find_spanning_edges, self.similarity)
        return map_groups(
            self.fetch(blocks).repartition("block"),
            "block",
            find_edges,
            "a bigint, b bigint",
            ["in_core"],
        )


def _build_overlapping_blocks(
    members: DataFrame, oversized_groups: Measured
) -> DataFrame:
    """Use one block per small group and hash each member of a large group to two. Deduplicate identical blocks."""
    block_exprs = ", ".join(
        f"xxhash64(group, pmod(xxhash64(node, {salt}), n_blocks))" for salt in (1, 2)
    )
    with_counts_df = attach(
        members.select("group", "node"), oversized_groups, ["group"], "left"
    )
    assigned_df = with_counts_df.selectExpr(
        "node",
        f"explode(if(n_blocks IS NULL, array(group), array({block_exprs}))) AS block",
    )
    non_singleton_df = assigned_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY block) AS n_seated"
    ).where("n_seated > 1")
    blocks = (
        non_singleton_df.groupBy("block")
        .agg(F.expr("sort_array(collect_set(node)) AS nodes"))
        .select("nodes")
        .distinct()
    )
    exploded_df = blocks.selectExpr("xxhash64(nodes) AS block", "nodes").selectExpr(
        "block", "explode(nodes) AS node"
    )
    return exploded_df.selectExpr("*", "node AS label", "false AS in_core")


def _find_disconnected_groups(labelled_df: DataFrame, capacity: int) -> DataFrame:
    """Return multi-component groups, with the heaviest component as ``core`` and the core and non-core block counts."""
    component_weights = labelled_df.groupBy("group", "label").agg(
        F.expr("sum(weight) AS load")
    )
    group_stats = component_weights.groupBy("group").agg(
        *exprs(
            "max(struct(load, label)).label AS core",
            f"ceil(max(load) / {capacity}) AS n_core",
            f"ceil((sum(load) - max(load)) / {capacity}) AS n_stray",
        )
    )
    return group_stats.where("n_stray > 0")


def _build_block_pairs(
    labelled_df: DataFrame, disconnected_groups: Measured, among_strays: bool = True
) -> DataFrame:
    """Pair each non-core block with its group's core blocks and, if ``among_strays``, the other non-core blocks."""
    block_index_expr = "if(label = core, n_stray + pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_stray))"
    assigned_df = attach(labelled_df, disconnected_groups, ["group"]).selectExpr(
        "*", "label = core AS in_core", f"{block_index_expr} AS own"
    )
    start_expr = "0L" if among_strays else "if(in_core, 0L, n_stray)"
    paired_df = assigned_df.selectExpr(
        "*",
        f"explode(sequence({start_expr}, n_stray + if(in_core, 0, n_core) - 1)) AS other",
    )
    block_expr = "xxhash64(group, least(own, other), greatest(own, other)) AS block"
    return paired_df.where("own != other").selectExpr(
        block_expr, "node", "label", "in_core"
    )


def _find_spanning_edges(
    similarity: Callable[[pa.RecordBatch], Similarity], block: pa.RecordBatch
) -> Columns:
    """Return edges between labels that connect the block's similar members, skipping pairs already connected."""
    labels, component_ids = np.unique(block["label"].to_numpy(), return_inverse=True)
    is_similar = similarity(block)
    root_indices = np.arange(len(labels))
    for member in range(len(block) - 1):
        candidates = (
            member
            + 1
            + np.flatnonzero(component_ids[member + 1 :] != component_ids[member])
        )
        if not len(candidates):
            break
        matches = candidates[is_similar(member, candidates)]
        if len(matches):
            ids_to_merge = component_ids[np.append(matches, member)]
            id_mapping = np.arange(len(labels))
            id_mapping[ids_to_merge] = ids_to_merge.min()
            component_ids = id_mapping[component_ids]
            root_indices = id_mapping[root_indices]
    merged_indices = np.flatnonzero(labels[root_indices] != labels)
    return {"a": labels[merged_indices], "b": labels[root_indices[merged_indices]]}
