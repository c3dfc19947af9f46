"""Test the word-to-n-gram backoff language identifier against a reference implementation and on held-out texts."""

from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest
import regex

from eigentide.llm.jobs import DOCUMENTS, identify_languages
from eigentide.llm.language_id import GRAM_LENGTHS, fit_language_model
from eigentide.sources.store import Store
from tests.llm.corpus import (
    ALPHABETS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

MIN_SHARE = 0.002
LANGUAGES = sorted(ALPHABETS)
TRAINING_EXAMPLES = [
    (generate_text(seed, 100, language), language)
    for language in LANGUAGES
    for seed in (0, 1, 2, 3, 4, 5, 5)
]


def extract_features(text):
    """Yield each word's features by level, in backoff order: the whole word, then its character n-grams."""
    for word in regex.findall(
        r"\p{L}[\p{L}\p{M}]*", (text or "").replace("İ", "i").lower()
    ):
        yield {
            0: [word],
            **{
                n: [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)]
                for n in GRAM_LENGTHS
            },
        }


def fit_reference_model():
    feature_counts = defaultdict(Counter)
    log_probs = defaultdict(lambda: np.full(len(LANGUAGES), log(MIN_SHARE / 10)))
    for text, language in TRAINING_EXAMPLES:
        for word in extract_features(text):
            for level, features in word.items():
                feature_counts[language, level].update(features)
    for (language, level), counts in feature_counts.items():
        for feature, count in counts.items():
            if count / counts.total() >= MIN_SHARE:
                log_probs[level, feature][LANGUAGES.index(language)] = log(
                    count / counts.total()
                )
    return dict(log_probs)


def predict_reference(log_probs, text):
    scores = []
    for word in extract_features(text):
        matches = (
            [log_probs[level, f] for f in features if (level, f) in log_probs]
            for level, features in word.items()
        )
        scores.append(
            np.mean(next(filter(None, matches), [np.zeros(len(LANGUAGES))]), axis=0)
        )
    if not scores:
        return "und", 0.0
    total = np.sum(scores, axis=0)
    return (
        LANGUAGES[total.argmax()],
        1 / np.exp((total - total.max()) / len(scores) ** 0.5).sum(),
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, langs = zip(
        *TRAINING_EXAMPLES,
        (None, "north"),
        ("unlabelled words", None),
        ("123", "digits"),
    )
    return fit_language_model(
        with_conflicting_columns(
            create_documents_df(spark, texts, lang=langs), "level", "uses"
        ),
        MIN_SHARE,
    )


def test_predictions_match_reference_implementation(spark, model):
    unseen = [
        generate_text(seed, n_words, language)
        for language in LANGUAGES
        for seed, n_words in ((7, 1), (8, 2), (9, 4000))
    ]
    texts = [*EDGE_CASE_TEXTS, *unseen, "\u0301", "kan-bim,ton/luz", "x"]
    log_probs = fit_reference_model()
    rows = collect_rows(
        model.identify(
            with_conflicting_columns(
                create_documents_df(spark, texts), "score", "lang_pred"
            )
        )
    )
    assert model.languages == tuple(LANGUAGES)
    for row, text in zip(rows, texts, strict=True):
        language, score = predict_reference(log_probs, text)
        assert (row["lang_pred"], row["score"]) == (
            language,
            pytest.approx(score, abs=1e-4),
        ), text


def test_filters_out_only_texts_with_unidentified_language(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [generate_text(20, 30, "south"), None, "1 2 3", "漢字"]
        ),
        "score",
    )
    assert collect_rows(model.keep_identified(docs_df)) == collect_rows(docs_df)[:1]


def test_untrained_model_predicts_undetermined_and_keeps_all_documents(spark):
    untrained = fit_language_model(create_documents_df(spark, [], lang=[]))
    docs_df = create_documents_df(spark, ["Some words."])
    assert [
        (row["lang_pred"], row["score"])
        for row in collect_rows(untrained.identify(docs_df))
    ] == [("und", 0)]
    assert untrained.keep_identified(docs_df).count() == 1
    assert untrained.identify(create_documents_df(spark, [])).isEmpty()


def test_fit_raises_when_model_exceeds_broadcast_limit(spark):
    with pytest.raises(ValueError, match="min_share"):
        fit_language_model(
            create_documents_df(spark, [generate_text(0, 100)], lang=["north"]),
            max_bytes=1000,
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions_df = identify_languages(spark, sample_dir).join(
        Store(spark, sample_dir).read(DOCUMENTS), "doc_id"
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == row["lang"]
                for row in collect_rows(predictions_df.where("held_out"))
            ]
        )
        > 0.95
    )
