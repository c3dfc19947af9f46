"""Test near-duplicate grouping against brute-force pairwise comparison. All texts are synthetic."""

import re
from itertools import combinations

import numpy as np
import pytest

from eigentide.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    find_hamming_components,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

SMALL_BLOCK_OPTIONS = dict(block_signatures=8, block_shingles=1500)


def find_connected_components(n_nodes, is_linked):
    roots = list(range(n_nodes))
    for i, j in combinations(range(n_nodes), 2):
        if roots[i] != roots[j] and is_linked(i, j):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots


def group_by_brute_force(texts, percent):
    word_lists = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in word_lists
    ]

    def is_linked(i, j):
        return shingles[i] and 100 * len(shingles[i] & shingles[j]) >= percent * len(
            shingles[i] | shingles[j]
        )

    return [
        dict(
            doc_id=doc_id,
            n_shingles=len(shingles[doc_id]),
            component_id=root,
            kept=root == doc_id,
        )
        for doc_id, root in enumerate(find_connected_components(len(texts), is_linked))
    ]


def build_mixed_corpus():
    dense_cluster = [
        replace_random_words(generate_text(1, 200), seed, seed % 6)
        for seed in range(60)
    ]
    edit_chain = [generate_text(2, 200)]
    for seed in range(15):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 2))
    numbers = list(map(str, range(104)))
    threshold_texts = [
        " ".join(numbers),
        " ".join(numbers[:89]),
        " ".join(numbers[16:]),
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 80)} {generate_text(seed, 12)}" for seed in range(100, 130)
    ]
    long_text = generate_text(4, 30_000)
    variants = ["One  TWO\nthree\tfour", "one two three", "É b c d e", "é b c d e"]
    variants += [long_text, replace_random_words(long_text, 0, 50)]
    return [
        *edit_chain[::2],
        *dense_cluster,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *threshold_texts,
        *shared_prefix_texts,
        *variants,
        *edit_chain[1::2],
    ]


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force(spark, percent):
    texts = build_mixed_corpus()
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts), "node", "signature", "kept"
    )
    actual = collect_rows(
        find_near_duplicate_groups(documents_df, MatchConfig(percent))
    )
    assert_same_rows(actual, group_by_brute_force(texts, percent), ["doc_id"])


def test_splitting_skewed_buckets_and_components_preserves_groups(spark, as_if_huge):
    texts = build_mixed_corpus()
    actual = collect_rows(
        find_near_duplicate_groups(
            create_documents_df(spark, texts), MatchConfig(85, **SMALL_BLOCK_OPTIONS)
        )
    )
    assert_same_rows(actual, group_by_brute_force(texts, 85), ["doc_id"])


@pytest.mark.parametrize(
    "matching", [MatchConfig(85), MatchConfig(90, n_hashes=64, bits=4, chunk_errors=2)]
)
def test_hamming_join_finds_pairs_with_worst_case_mismatch_distribution(
    spark, matching
):
    rng, rows = np.random.default_rng(0), []
    valid_mask = np.arange(8) < np.array([[len(chunk)] for chunk in matching.chunks])
    for pair in range(60):
        symbols = (
            rng.integers(0, 2**matching.bits, valid_mask.shape) * valid_mask
        ).astype(np.uint8)
        flip_order = np.argsort(
            np.argsort(rng.random(valid_mask.shape) + ~valid_mask, axis=1), axis=1
        ) + rng.random(valid_mask.shape)
        flip_mask = (
            flip_order < np.sort(flip_order, axis=None)[matching.radius + pair % 2]
        )
        for side, signature in enumerate((symbols, symbols ^ flip_mask)):
            rows.append((2 * pair + side, signature.view("<i8").ravel().tolist()))
    components_df = find_hamming_components(
        spark.createDataFrame(rows, "node bigint, signature array<bigint>"), matching
    )
    within_radius = [
        (2 * pair + side, 2 * pair) for pair in range(0, 60, 2) for side in (0, 1)
    ]
    assert (
        sorted((row["node"], row["root"]) for row in collect_rows(components_df))
        == within_radius
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, replace_random_words(text, 0, 1)),
        (3, text),
        (3, text),
        (7, other_text),
        (8, None),
        (9, ""),
        (None, text),
        (None, text),
    ]
    doc_ids, texts = zip(*rows)
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts, doc_ids), "row", "place", "count", "kept"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(
        ((row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df)), key=str
    ) == sorted(rows[2:], key=str)


@pytest.mark.parametrize("sources", [["crawl", "wiki"], ["wiki", "crawl"]])
def test_deduplication_is_independent_of_row_order(spark, sources):
    documents_df = create_documents_df(
        spark, [generate_text(1, 60)] * 2, [1, 1], source=sources
    ).selectExpr("*", "map(1, 2) AS extra")
    assert [
        row["source"] for row in collect_rows(drop_near_duplicates(documents_df))
    ] == ["wiki"]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "options", [dict(percent=0), dict(bits=9), dict(n_hashes=3), dict(shingle_words=0)]
)
def test_rejects_invalid_match_config(options):
    with pytest.raises(ValueError):
        MatchConfig(**options)
