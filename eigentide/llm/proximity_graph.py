"""Vamana proximity graph (Subramanya et al., 2019) for a single shard, with searches vectorized across queries.

A graph is a matrix with one row of out-neighbours per point, padded with ``NO_NODE``. Distances are squared.
"""

import numpy as np

NO_NODE = -1

# Searches start from the first few points to avoid getting stuck in a tight cluster around a single entry point.
N_ENTRY_POINTS = 16

# A batch's vectors should fit in one core's cache. Searches also store a visited flag per query and point.
_BATCH_BYTES = 2 << 20
_MAX_VISITED_FLAGS = 32 << 20

# Sentinel for an empty beam slot: it sorts last and counts as expanded.
_EMPTY_SLOT = np.iinfo(np.int64).max


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build a graph by inserting distinct points in order, in batches no larger than the graph built so far.

    A greedy search finds candidate neighbours for each new point, and pruning keeps up to ``degree``. These get a
    reverse edge, and are themselves pruned whenever they exceed 1.5 times ``degree``, and again at the end. An extra
    edge from each point to the next guarantees that every point is reachable.
    """
    points, edge_capacity = _downcast_if_lossless(points), degree + degree // 2
    graph = np.full((len(points), edge_capacity), NO_NODE)

    def add_edges(nodes: np.ndarray, edges: np.ndarray, prune_threshold: int) -> None:
        edges = _compact_edges(np.hstack([graph[nodes], edges]))
        needs_pruning = (edges != NO_NODE).sum(axis=1) > prune_threshold
        edges[needs_pruning, :degree] = robust_prune(
            points, nodes[needs_pruning], edges[needs_pruning], degree, alpha
        )
        edges[needs_pruning, degree:] = NO_NODE
        graph[nodes] = edges[:, :edge_capacity]

    n_inserted, all_nodes = 1, np.arange(len(points))
    while n_inserted < len(points):
        new_nodes = all_nodes[
            n_inserted : n_inserted + min(n_inserted, len(points) // 16 + 1)
        ]
        add_edges(
            new_nodes,
            beam_search(points[:n_inserted], graph, points[new_nodes], beam_width),
            prune_threshold=0,
        )
        add_edges(
            *_incoming_edges(new_nodes, graph[new_nodes, :degree]),
            prune_threshold=edge_capacity
        )
        n_inserted += len(new_nodes)
    add_edges(all_nodes, graph[:, :0], prune_threshold=degree)
    neighbours = graph[:, :degree]
    next_nodes = np.roll(all_nodes, -1)[:, None]
    return np.hstack(
        [
            neighbours,
            np.where(
                (neighbours == next_nodes).any(axis=1, keepdims=True),
                NO_NODE,
                next_nodes,
            ),
        ]
    )


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` nearest points found per query, sorted by distance to about nine significant digits."""
    batch_size = max(
        1,
        min(
            _BATCH_BYTES // (graph.shape[1] * points[0].nbytes),
            _MAX_VISITED_FLAGS // len(points),
        ),
    )
    return np.vstack(
        [
            _search_batch(
                points, graph, queries[start : start + batch_size], beam_width
            )
            for start in range(0, len(queries), batch_size)
        ]
    )


def distances_to(
    points: np.ndarray, candidates: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the squared distances from each query to its row of ``candidates``, with infinity for ``NO_NODE``."""
    distances = np.empty(candidates.shape, points.dtype)
    batch_size = max(1, _BATCH_BYTES // (candidates.shape[1] * points[0].nbytes))
    for start in range(0, len(candidates), batch_size):
        distances[start : start + batch_size] = _squared_norms(
            _displacement_vectors(
                points,
                candidates[start : start + batch_size],
                queries[start : start + batch_size],
            )
        )
    return np.where(candidates == NO_NODE, np.inf, distances)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours in diverse directions from each node's candidates.

    Candidates are visited nearest first and skipped if a nearer, selected neighbour is closer to them than the node
    is. Remaining slots are filled under a relaxed rule that skips them only if the neighbour is ``alpha`` times closer.
    """
    candidates, n_candidates = _compact_edges(candidates), np.maximum(
        (candidates != NO_NODE).sum(axis=1), 1
    )
    max_candidates = n_candidates.max(initial=1)
    batch_size = max(
        1,
        _BATCH_BYTES
        // (max_candidates * max(max_candidates, points.shape[1]) * points.itemsize),
    )
    pruned = np.full((len(nodes), degree), NO_NODE)
    order = np.argsort(n_candidates, kind="stable")
    for start in range(0, len(nodes), batch_size):
        rows = order[start : start + batch_size]
        neighbours = _prune_batch(
            points,
            points[nodes[rows]],
            candidates[rows, : n_candidates[rows[-1]]],
            degree,
            alpha,
        )
        pruned[rows, : neighbours.shape[1]] = neighbours
    return pruned


def _downcast_if_lossless(points: np.ndarray) -> np.ndarray:
    """Cast the points to float32 if the cast is lossless and their distances fit in the float32 range."""
    magnitudes = np.abs(points).max(axis=1)
    if (
        1e-9 < magnitudes.min()
        and magnitudes.max() < 1e9
        and (points.astype(np.float32) == points).all()
    ):
        return points.astype(np.float32)
    return points


def _search_batch(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Expand the nearest unexpanded point in each beam until none remain.

    Each beam entry is packed into one integer so that a plain sort orders the beam. From the highest bit down, it
    holds the leading bits of the distance, the point index, and an expanded flag.
    """
    low_bits_mask = (2 << len(points).bit_length()) - 1
    # Each query has one flag for NO_NODE, followed by one per point.
    flags_per_query = 1 + len(points)
    unvisited = np.ones(len(queries) * flags_per_query, bool)
    unvisited[::flags_per_query] = False
    active, (beams, results) = np.arange(len(queries)), np.full(
        (2, len(queries), beam_width), _EMPTY_SLOT
    )
    candidates = np.tile(np.arange(min(N_ENTRY_POINTS, len(points))), (len(queries), 1))
    while len(active):
        flag_indices = candidates + (active[:, None] * flags_per_query + 1)
        new_indices = np.flatnonzero(unvisited.take(flag_indices))
        unvisited[flag_indices.take(new_indices)] = False
        nodes = candidates.take(new_indices)
        displacements = points.take(nodes, axis=0)
        displacements -= queries.take(
            active.take(new_indices // candidates.shape[1]), axis=0
        )
        new_entries = np.full(candidates.size, _EMPTY_SLOT)
        new_entries[new_indices] = (
            _squared_norms(displacements).astype(np.float64).view(np.int64)
            & ~low_bits_mask
            | nodes << 1
        )
        beams = np.sort(np.hstack([beams, new_entries.reshape(candidates.shape)]))[
            :, :beam_width
        ]

        nearest = np.arange(len(active)), (beams & 1).argmin(axis=1)
        expanded = beams[nearest]
        beams[nearest] = expanded | 1
        still_active = expanded & 1 == 0
        if not still_active.all():
            results[active] = beams
            active = active[still_active]
            beams = beams[still_active]
            expanded = expanded[still_active]
        candidates = graph.take((expanded & low_bits_mask) >> 1, axis=0)
    return np.where(results == _EMPTY_SLOT, NO_NODE, (results & low_bits_mask) >> 1)


def _prune_batch(
    points: np.ndarray,
    centres: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    candidates = np.take_along_axis(
        candidates,
        np.argsort(distances_to(points, candidates, centres), axis=1),
        axis=1,
    )
    # Centre on the node so that dot products stay accurate even in a tiny cluster far from the origin.
    displacements = _displacement_vectors(points, candidates, centres)
    distances = _squared_norms(displacements)
    # Distance from each candidate (last axis) to every other candidate, minus its distance to the node.
    distance_deltas = (-2 * displacements) @ displacements.transpose(0, 2, 1)
    distance_deltas += distances[:, :, None]

    # From here on, nodes are the last axis so that each iteration over the candidates accesses contiguous memory.
    is_selected = np.zeros(candidates.shape[::-1], bool)
    n_selected = np.zeros(len(candidates), int)
    for relaxation in (1.0, alpha**2):
        occludes = (
            (distance_deltas <= (1 / relaxation - 1) * distances[:, None, :])
            .transpose(1, 2, 0)
            .copy()
        )
        is_eligible = np.ascontiguousarray(candidates.T != NO_NODE) & ~is_selected
        for rank, selected_at_rank in enumerate(is_selected):
            newly_selected = is_eligible[rank] & (n_selected < degree)
            selected_at_rank |= newly_selected
            n_selected += newly_selected
            is_eligible[rank:] &= ~(occludes[rank, rank:] & selected_at_rank)
    return _compact_edges(np.where(is_selected.T, candidates, NO_NODE))[:, :degree]


def _displacement_vectors(
    points: np.ndarray, candidates: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    displacements = points.take(candidates, axis=0)
    displacements -= centres[:, None]
    return displacements


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.vecdot(vectors, vectors)


def _compact_edges(edges: np.ndarray) -> np.ndarray:
    """Move the ``NO_NODE`` entries to the end of each row."""
    return np.take_along_axis(
        edges, np.argsort(edges == NO_NODE, axis=1, kind="stable"), axis=1
    )


def _incoming_edges(
    sources: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct targets of ``edges`` and, for each, a row of the sources that rank it highest."""
    ranks, rows = np.nonzero(edges.T != NO_NODE)
    edge_targets = edges[rows, ranks]
    order = np.argsort(edge_targets, kind="stable")
    targets, group_starts, target_indices = np.unique(
        edge_targets[order], return_index=True, return_inverse=True
    )
    slots = np.arange(len(edge_targets)) - group_starts[target_indices]
    in_bounds = slots < edges.shape[1]
    incoming = np.full((len(targets), slots[in_bounds].max(initial=0) + 1), NO_NODE)
    incoming[target_indices[in_bounds], slots[in_bounds]] = sources[
        rows[order][in_bounds]
    ]
    return targets, incoming
