"""Pack documents into training sequences using best-fit decreasing, with a provable bound on the optimality gap.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are hashed into partitions of bounded
size, each packed independently. A lower bound from dual-feasible functions (Fekete and Schepers, 2001) identifies
partitions that are provably optimal; the rest are grouped and their pieces repacked together.
Token ids are stored once, and only lengths are shuffled during packing.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import exprs
from eigentide.llm.batches import (
    Columns,
    map_groups,
    map_slices,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
)
from eigentide.llm.tokenizing import load_tokenizer
from eigentide.operators.joins import Measured, measure
from eigentide.sources.scratch import scratch_table

_LAYOUT_SCHEMA = "piece_key bigint, length bigint, partition int, bin int, offset bigint, n_bins int, lower_bound int"
_IS_FIRST_IN_PARTITION = "bin = 0 AND offset = 0"
_HAS_OPTIMALITY_GAP = "n_bins > lower_bound"
_MAX_STEPS = 20


@dataclass(frozen=True)
class PackingResult:
    """The document ``pieces`` with their token ids, and the ``layout`` that maps each to a sequence and offset."""

    pieces: DataFrame
    layout: DataFrame

    def placed(self, *columns: Column | str) -> DataFrame:
        """Return each piece's doc_id, piece, start, length, requested ``columns``, sequence_id and offset.

        The columns are computed before the join, so selecting a digest of ``ids`` does not shuffle the token ids.
        """
        assignments = self.layout.selectExpr(
            "piece_key",
            "shiftleft(bigint(partition), 32) + bin AS sequence_id",
            "offset",
        )
        pieces = self.pieces.select(
            "piece_key", "doc_id", "piece", "start", "length", *columns
        )
        return pieces.join(assignments, "piece_key").drop("piece_key")

    def sequences(self) -> DataFrame:
        """Return each sequence's ``length``, token ``ids`` (little-endian 32-bit integers) and ``pieces``."""
        by_sequence = (
            self.placed("ids").repartition("sequence_id").groupBy("sequence_id")
        )
        return by_sequence.agg(
            *exprs(
                "sum(length) AS length",
                "listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids",
                "sort_array(collect_list(struct(offset, length, doc_id, piece))) AS pieces",
            )
        )

    def certificates(self) -> DataFrame:
        """Return each partition's ``n_sequences`` and a ``lower_bound`` on its optimal sequence count."""
        return self.layout.where(_IS_FIRST_IN_PARTITION).selectExpr(
            "partition", "n_bins AS n_sequences", "lower_bound"
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    partition_pieces: int = 1 << 16,
) -> PackingResult:
    """Tokenize each ``text``, append ``end_id``, and pack the result into sequences of at most ``capacity`` tokens.

    A null or empty text yields a single one-token piece. Every row is packed, even if its ``doc_id`` is null or
    duplicated; other columns are ignored. Empty input produces no sequences.
    """
    get_encoder, _ = load_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(rows: pa.RecordBatch) -> Columns:
        token_ids, offsets = get_encoder().encode(rows["text"], end_id)
        n_pieces = -(-np.diff(offsets) // capacity)
        row_indices = np.repeat(np.arange(len(rows)), n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        boundaries = np.append(
            offsets[row_indices] + piece_indices * capacity, len(token_ids)
        )
        doc_id = rows["doc_id"].take(row_indices)
        return dict(
            doc_id=doc_id,
            piece=piece_indices,
            start=piece_indices * capacity,
            length=np.diff(boundaries),
            ids=pack_binary(token_ids, boundaries),
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    pieces = map_slices(
        documents.select("doc_id", "text"), partial(map, tokenize_and_split), schema
    )
    stored_pieces = scratch_table(
        pieces.withColumn("piece_key", F.monotonically_increasing_id())
    )
    return PackingResult(
        stored_pieces, assign_bins(stored_pieces, capacity, partition_pieces)
    )


def assign_bins(
    pieces: DataFrame, capacity: int, partition_pieces: int, max_repack_rounds: int = 3
) -> DataFrame:
    """Assign each (piece_key, doc_id, piece, length) a ``partition``, a ``bin`` in it and an ``offset`` in that bin.

    Repacking stops when fewer than two partitions have an optimality gap, when a round saves no bins, or after
    ``max_repack_rounds``. Each round yields a complete layout, and ``n_bins - lower_bound`` is an upper bound on
    the bins a partition could still save.
    """
    n_partitions = max(1, ceil(pieces.count() / partition_pieces))
    partition_expr = f"int(pmod(xxhash64(coalesce(doc_id, piece_key), piece, length), {n_partitions})) AS partition"
    partitioned = pieces.selectExpr(
        "piece_key", "length", "doc_id", "piece", partition_expr
    ).repartitionById(n_partitions, "partition")
    pack = partial(_pack_partition, capacity)
    repack = partial(_repack_partitions, capacity)
    layout = _measure_layout(
        map_groups(
            partitioned,
            "partition",
            pack,
            _LAYOUT_SCHEMA,
            ["doc_id", "piece", "piece_key"],
        )
    )
    for round_index in range(max_repack_rounds):
        n_with_gap = layout.figures["n_open"]
        n_bins = layout.figures["n_bins"]
        if n_with_gap < 2:
            break
        group_key = F.expr(
            f"int(pmod(xxhash64(partition, {round_index}), {n_with_gap // 2}))"
        )
        regrouped = (
            layout.frame.where(_HAS_OPTIMALITY_GAP)
            .withColumn("meeting", group_key)
            .repartitionById(n_with_gap // 2, "meeting")
        )
        repacked = map_groups(
            regrouped, "meeting", repack, _LAYOUT_SCHEMA, ["partition", "bin", "offset"]
        )
        layout = _measure_layout(
            layout.frame.where(f"NOT ({_HAS_OPTIMALITY_GAP})").union(repacked)
        )
        if layout.figures["n_bins"] == n_bins:
            break
    return layout.frame


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first into the fullest bin that fits them."""
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    sorted_free_space = []
    bins_by_free_space = defaultdict(list)
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        index = bisect_left(sorted_free_space, length)
        if index == len(sorted_free_space):
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        else:
            free_space = sorted_free_space[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del sorted_free_space[index]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - length]:
            insort(sorted_free_space, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function maps sizes so that items that fit in one bin still do; the sum of the mapped sizes then
    gives a bound. The functions used here drop items below a threshold, count items that leave less free space than
    the threshold as a full bin, and either keep the other sizes or round them down to one of k steps.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    n_full = len(lengths) - lengths_to_offsets(counts)[capacity + 1 - thresholds]
    best_bound = 0
    for k in range(_MAX_STEPS + 1):
        steps, remainders = np.divmod(sizes * (k + 1), capacity)
        mapped_sizes = (
            np.where(remainders == 0, sizes * k, steps * capacity) if k else sizes
        )
        prefix_sums = lengths_to_offsets(counts * mapped_sizes)
        range_sums = prefix_sums[capacity + 1 - thresholds] - prefix_sums[thresholds]
        best_bound = max(
            best_bound, int((n_full - (-range_sums // mapped_sizes[capacity])).max())
        )
    return best_bound


def _measure_layout(layout: DataFrame) -> Measured:
    gap_count_expr = f"count_if({_IS_FIRST_IN_PARTITION} AND {_HAS_OPTIMALITY_GAP})"
    return measure(
        layout, scratch_table, n_open=gap_count_expr, n_bins="count_if(offset = 0)"
    )


def _pack_partition(capacity: int, rows: pa.RecordBatch) -> Columns:
    bins, offsets = best_fit_decreasing(rows["length"].to_numpy(), capacity)
    return _build_layout_with_bounds(
        capacity, rows, rows["partition"].to_numpy(), bins, offsets
    )


def _repack_partitions(capacity: int, rows: pa.RecordBatch) -> Columns:
    """Repack several partitions together and, if that saves a bin, redistribute the bins round-robin.

    Two strategies are tried: repacking only the pieces in partially filled bins, and repacking all pieces.
    """
    lengths, partitions, offsets = (
        rows[name].to_numpy() for name in ("length", "partition", "offset")
    )
    bins = np.cumsum(offsets == 0) - 1
    packings = []
    for repack_mask in (
        np.bincount(bins, lengths)[bins] < capacity,
        np.ones(len(rows), bool),
    ):
        new_bins, new_offsets = -1 - bins, offsets.copy()
        new_bins[repack_mask], new_offsets[repack_mask] = best_fit_decreasing(
            lengths[repack_mask], capacity
        )
        packings.append((np.unique(new_bins, return_inverse=True)[1], new_offsets))
    new_bins, new_offsets = min(packings, key=lambda packing: packing[0].max())
    if new_bins.max() >= bins.max():
        return dict(zip(rows.column_names, rows.columns))
    partition_ids = np.unique(partitions)
    return _build_layout_with_bounds(
        capacity,
        rows,
        partition_ids[new_bins % len(partition_ids)],
        new_bins // len(partition_ids),
        new_offsets,
    )


def _build_layout_with_bounds(
    capacity: int,
    rows: pa.RecordBatch,
    partitions: np.ndarray,
    bins: np.ndarray,
    offsets: np.ndarray,
) -> Columns:
    lengths = rows["length"].to_numpy()
    n_bins = np.empty_like(bins)
    bounds = np.empty_like(bins)
    for partition in np.unique(partitions):
        in_partition = partitions == partition
        n_bins[in_partition], bounds[in_partition] = bins[
            in_partition
        ].max() + 1, lower_bound(lengths[in_partition], capacity)
    layout_columns = dict(
        partition=partitions,
        bin=bins,
        offset=offsets,
        n_bins=n_bins,
        lower_bound=bounds,
    )
    return dict(piece_key=rows["piece_key"], length=lengths, **layout_columns)
