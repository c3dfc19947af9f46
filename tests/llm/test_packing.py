"""Test that packing preserves all tokens, respects sequence capacity and reports valid bounds and bin counts."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eigentide.llm.jobs import WORD_END_TOKENIZER
from eigentide.llm.packing import (
    best_fit_decreasing,
    assign_bins,
    lower_bound,
    pack_documents,
)
from eigentide.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    unpack_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

PACKING_INSTANCES = st.integers(1, 30).flatmap(
    lambda capacity: st.tuples(
        st.just(capacity), st.lists(st.integers(1, capacity), max_size=9)
    )
)


def compute_min_bins(lengths, capacity):
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:index], load + length, *loads[index + 1 :])))
            for loads in packings
            for index, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


def assert_contiguous_packing(placements, capacity):
    """Assert that (bin, offset, length) placements are contiguous and within capacity, and return the bin count."""
    bin_loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += length
    assert max(bin_loads.values(), default=0) <= capacity
    return len(bin_loads)


@settings(deadline=None, max_examples=300)
@given(PACKING_INSTANCES)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(instance):
    capacity = instance[0]
    lengths = np.array(instance[1], int)
    n_bins = assert_contiguous_packing(
        zip(*best_fit_decreasing(lengths, capacity), lengths), capacity
    )
    assert (
        lengths.sum() / capacity
        <= lower_bound(lengths, capacity)
        <= compute_min_bins(lengths, capacity)
        <= n_bins
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_bin_loads_match_reference_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 50), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(lengths), 50)[0], lengths)
    ) == sorted(loads)


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.repeat([70, 35], 10), 100) == 15


def test_exchanges_between_partitions_reduce_bin_count(spark):
    rng = random.Random(3)
    rows = [(key, key, 0, rng.randint(150, 700)) for key in range(3000)]
    pieces_df = spark.createDataFrame(
        rows, "piece_key bigint, doc_id bigint, piece int, length bigint"
    )
    bin_counts = []
    for max_exchanges in (0, 3):
        layout = collect_rows(assign_bins(pieces_df, 1000, 150, max_exchanges))
        assert sorted((row["piece_key"], row["length"]) for row in layout) == [
            (row[0], row[3]) for row in rows
        ]
        placements = [
            ((row["partition"], row["bin"]), row["offset"], row["length"])
            for row in layout
        ]
        bin_counts.append(assert_contiguous_packing(placements, 1000))
        certificates = {
            row["partition"]: (row["lower_bound"], row["n_bins"]) for row in layout
        }
        assert all(bound <= n_bins for bound, n_bins in certificates.values())
        assert sum(n_bins for _, n_bins in certificates.values()) == bin_counts[-1]
    assert bin_counts[1] < bin_counts[0]


def test_sequences_contain_every_piece_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, 3 * seed) for seed in range(40)),
        "the " * 63,
        "b",
        "b",
        "c",
    ]
    doc_ids = [*range(len(texts) - 3), -1, -1, None]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts, doc_ids), "piece", "length", "ids", "offset"
    )
    packing = pack_documents(
        documents_df,
        resolve_tokenizer_path(WORD_END_TOKENIZER),
        capacity=64,
        partition_pieces=400,
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_END_TOKENIZER))
    expected = []
    for doc_id, text in zip(doc_ids, texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    sequences = collect_rows(packing.sequences())
    actual = [
        (
            piece["doc_id"],
            piece["piece"],
            unpack_token_ids(sequence["ids"])[piece["offset"] :][: piece["length"]],
        )
        for sequence in sequences
        for piece in sequence["pieces"]
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    placements = collect_rows(packing.placed())
    assert all(row["start"] == 64 * row["piece"] for row in placements)
    assert assert_contiguous_packing(
        [(row["sequence_id"], row["offset"], row["length"]) for row in placements], 64
    ) == len(sequences)
    assert sum(
        row["n_sequences"] for row in collect_rows(packing.certificates())
    ) == len(sequences)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), resolve_tokenizer_path(WORD_END_TOKENIZER)
        )
        .sequences()
        .isEmpty()
    )
