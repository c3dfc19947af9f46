"""Test that every link is found in large, sparsely linked groups of similar items without an all-pairs comparison."""

import numpy as np

from eigentide.llm.linking import Linker
from eigentide.llm.near_duplicates import (
    MatchConfig,
    find_near_duplicate_groups,
    possible_partners,
)
from tests.llm.corpus import create_documents_df
from tests.support import collect_rows

TEMPLATE_SHINGLES = 200


def generate_pages(unique_word_counts):
    """Generate one page per count: a shared template followed by that many words unique to the page."""
    template = [f"shared{i}" for i in range(TEMPLATE_SHINGLES + 4)]
    return [
        " ".join(template + [f"own{page}x{i}" for i in range(n)])
        for page, n in enumerate(unique_word_counts)
    ]


def test_links_star_graph_at_linear_cost_and_preserves_other_edges(spark):
    def make_predicate(block):
        nodes = block["node"].to_numpy()

        def is_similar(index, candidates):
            low = np.minimum(nodes[index], nodes[candidates])
            high = np.maximum(nodes[index], nodes[candidates])
            return (
                ((low == 0) & (high < 1990))
                | ((low == 1989) & (high == 1990))
                | ((low == 1998) & (high == 1999))
            )

        return is_similar

    def fetch(blocks_df):
        fetched_counts.append(blocks_df.count())
        return blocks_df

    fetched_counts = []
    members_df = spark.range(2000, numPartitions=2).selectExpr(
        "7L AS group", "id AS node", "1L AS weight"
    )
    roots_df = Linker(fetch, make_predicate, 20).components(
        members_df, spark.sql("SELECT 7L AS group, 2000L AS load")
    )
    expected = {**dict.fromkeys(range(1991), 0), 1998: 1998, 1999: 1998}
    assert {row["node"]: row["root"] for row in collect_rows(roots_df)} == expected
    assert sum(fetched_counts) < 10 * 2000


def test_candidate_filter_keeps_pair_at_threshold_and_drops_pairs_below(spark):
    unique_word_counts = [20, 30, 31, 60]
    texts_df = create_documents_df(spark, generate_pages(unique_word_counts)).toDF(
        "node", "text"
    )
    rows = [
        (0, node, TEMPLATE_SHINGLES + n) for node, n in enumerate(unique_word_counts)
    ]
    members_df = spark.createDataFrame(
        rows, "group bigint, node bigint, weight bigint"
    ).coalesce(1)
    assert sorted(
        row["node"]
        for row in collect_rows(
            possible_partners(texts_df, MatchConfig(80), members_df)
        )
    ) == [0, 1]


def test_links_templated_pages_only_when_they_have_few_unique_words(spark):
    unique_word_counts = [20, *[30] * 5, *[31] * 90]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, generate_pages(unique_word_counts)),
        MatchConfig(80, block_shingles=1000),
    )
    actual = {row["doc_id"]: row["component_id"] for row in collect_rows(groups_df)}
    assert actual == {
        page: 0 if n <= 30 else page for page, n in enumerate(unique_word_counts)
    }
