"""Test k-nearest-neighbour voting against brute force and check its accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from eigentide.llm.jobs import QUALITY_LABELS, classify_quality
from eigentide.llm.quality_classifier import fit_quality_model, compute_latent_vectors
from eigentide.sources.store import Store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

# Synthetic texts; every other one is deliberately corrupted.
TEXTS = [
    (
        generate_text(seed, 80).upper().replace(" ", "!! ")
        if seed % 2
        else generate_text(seed, 80)
    )
    for seed in range(80)
]
LABELS = [(doc_id, 1 - doc_id % 2) for doc_id in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*TEXTS, *EDGE_CASE_TEXTS]), "label", "vector"
    )
    edge_case_labels = [(None, 1), (61, None), (10**9, 0), (0, 1), (80, 0)]
    return fit_quality_model(
        documents_df.union(documents_df),
        create_df(spark, QUALITY_LABELS, LABELS + edge_case_labels),
    )


def test_scores_match_weighted_nearest_neighbour_vote(spark, model):
    texts = [*TEXTS, *EDGE_CASE_TEXTS[4:], generate_text(99, 100_000)]
    rows = collect_rows(
        model.score(
            with_conflicting_columns(create_documents_df(spark, texts), "score"),
            n_neighbours=40,
            sharpness=2,
        )
    )
    for row, vector in zip(
        rows, compute_latent_vectors(pa.array(texts), model.projection), strict=True
    ):
        neighbours = sorted(zip(model.vectors @ vector, model.labels), reverse=True)[
            :40
        ]
        weights = [max(cosine, 0) ** 2 for cosine, _ in neighbours]
        if any(weights):
            assert row["score"] == pytest.approx(
                np.average([label for _, label in neighbours], weights=weights)
            )


def test_classifies_unlabelled_texts_and_scores_empty_texts_at_base_rate(spark, model):
    scores = [
        row["score"]
        for row in collect_rows(
            model.score(create_documents_df(spark, [*TEXTS[60:], None, "", " "]))
        )
    ]
    assert len(model.labels) == 61
    assert scores == pytest.approx([1, 0] * 10 + [31 / 63] * 3)


def test_vote_includes_all_tied_neighbours(spark):
    documents_df = create_documents_df(spark, [TEXTS[0]] * 4)
    tied_model = fit_quality_model(
        documents_df, create_df(spark, QUALITY_LABELS, [(0, 1), (1, 0), (2, 0), (3, 0)])
    )
    assert [
        row["score"]
        for row in collect_rows(tied_model.score(documents_df, n_neighbours=1))
    ] == pytest.approx([0.25] * 4)


def test_model_respects_max_examples_and_is_independent_of_partitioning(spark):
    documents_df = create_documents_df(spark, TEXTS)
    labels_df = create_df(spark, QUALITY_LABELS, LABELS)
    model_a, model_b = (
        fit_quality_model(documents_df.repartition(n), labels_df, max_examples=20)
        for n in (1, 3)
    )
    assert model_a.vectors.shape == (20, 64)
    assert np.array_equal(model_a.projection, model_b.projection) and np.array_equal(
        model_a.labels, model_b.labels
    )


def test_scores_default_to_half_without_training_examples(spark):
    empty_model = fit_quality_model(
        create_documents_df(spark, []), create_df(spark, QUALITY_LABELS, [])
    )
    assert [
        row["score"]
        for row in collect_rows(
            empty_model.score(create_documents_df(spark, ["Some text.", None]))
        )
    ] == [0.5, 0.5]
    assert empty_model.score(create_documents_df(spark, [])).isEmpty()


def test_predicts_held_out_labels_on_sample_data(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    rows = collect_rows(
        classify_quality(spark, data_dir).join(
            Store(spark, data_dir).read(QUALITY_LABELS), "doc_id"
        )
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in rows
                    if row["held_out"] and row["quality"] == label
                ]
            )
            > 0.9
        )
