"""Word-based language identification with character n-gram backoff, following HeLI (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is scored
by the mean log frequency of its known n-grams, using the largest n with a match. Words are lowercased runs of letters.
"""

import string
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigentide.llm.batches import (
    Columns,
    add_computed_columns,
    map_slices,
    broadcast_factory,
)
from eigentide.llm.words import Words, hash_words, split_words, window_hashes
from eigentide.operators.joins import attach, measure
from eigentide.sources.scratch import scratch_table

UNDETERMINED = "und"
GRAM_LENGTHS = (5, 4, 3, 2, 1)

# Feature level for whole words. N-grams use their length as the level.
_WORD_LEVEL = 0
_WORD_SEPARATOR_PATTERN = r"^\PL+|[^\pL\pM]\PL*"


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies in ``log_shares``: one row per hashed word or n-gram in ``features``, one column per language."""

    languages: tuple[str, ...]
    features: np.ndarray
    log_shares: np.ndarray

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of each ``text``, and a confidence ``score`` from 0 to 1.

        Ties go to the language that sorts first. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model has no languages. Rows are scored independently, regardless of length. Existing
        output columns are replaced and other columns pass through.
        """
        return add_computed_columns(
            documents,
            self._identifier(documents.sparkSession),
            "lang_pred string, score double",
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Return the rows whose score exceeds ``min_score``, unchanged. A model with no languages keeps all rows."""
        if not self.languages:
            return documents
        predict = self._identifier(documents.sparkSession)
        flag_col = f"passed_{uuid.uuid4().hex}"
        flagged_df = add_computed_columns(
            documents,
            lambda texts: {flag_col: predict(texts)["score"] > min_score},
            f"{flag_col} boolean",
        )
        return flagged_df.where(flag_col).drop(flag_col)

    def _identifier(self, spark: SparkSession) -> Callable[[pa.Array], Columns]:
        labels = np.array([*self.languages, UNDETERMINED], object)
        get_lookup_table = broadcast_factory(
            spark,
            lambda features, log_shares: (pd.Index(features), log_shares),
            self.features,
            self.log_shares,
        )

        def predict(texts: pa.Array) -> Columns:
            if len(labels) == 1:
                return {
                    "lang_pred": [UNDETERMINED] * len(texts),
                    "score": np.zeros(len(texts)),
                }
            total_scores, n_words = _score_texts(texts, *get_lookup_table())
            # Words are far from independent, so divide the scores by the square root of the word count.
            odds = np.exp(
                (total_scores - total_scores.max(axis=0))
                / np.sqrt(np.maximum(n_words, 1))
            )
            best_indices = np.where(n_words > 0, total_scores.argmax(axis=0), -1)
            return {
                "lang_pred": labels[best_indices],
                "score": (n_words > 0) / odds.sum(axis=0),
            }

        return predict


def fit_language_model(
    documents: DataFrame, min_share: float = 2e-6, max_bytes: int = 256 << 20
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of every ``text`` with a ``lang``. Rows are not deduplicated.

    For each language and level (words, or n-grams of one length), features with a relative frequency of at least
    ``min_share`` are kept: at most ``1 / min_share``, regardless of corpus size. Missing features default to
    ``min_share / 10``. Raises ValueError before collecting the model if it would exceed ``max_bytes``.
    """
    counts = scratch_table(
        _aggregate_feature_counts(documents.select("lang", "text").dropna())
    )
    totals = counts.groupBy("lang", "level").agg(F.sum("uses").alias("total"))
    totals = measure(totals, n_languages=f"count_if(level = {_WORD_LEVEL})")
    shares = attach(counts, totals, ["lang", "level"]).selectExpr(
        "lang", "feature", "uses / total AS share"
    )
    frequent_features = measure(shares.where(F.col("share") >= min_share))
    n_languages = totals.figures["n_languages"]
    if (
        frequent_features.n_bytes + 4 * frequent_features.n_rows * n_languages
        > max_bytes
    ):
        raise ValueError(
            f"a model of {n_languages} languages would exceed {max_bytes} bytes; raise min_share"
        )

    table = frequent_features.frame.toArrow()
    lang_indices, languages = pd.factorize(table["lang"].to_numpy(), sort=True)
    features, feature_indices = np.unique(
        table["feature"].to_numpy().view(np.uint64), return_inverse=True
    )
    log_shares = np.full(
        (len(features), len(languages)), np.log(min_share / 10), np.float32
    )
    log_shares[feature_indices, lang_indices] = np.log(table["share"].to_numpy())
    return LanguageModel(tuple(languages), features, log_shares)


def _extract_words(tokens: Words) -> Words:
    """Split the distinct whitespace-delimited tokens into words. ``owners`` maps each word to its source token."""
    lowercased = pc.utf8_lower(pc.ascii_trim(tokens.vocabulary, string.punctuation))
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    separated = pc.replace_substring_regex(
        lowercased.filter(has_non_alpha), _WORD_SEPARATOR_PATTERN, " "
    )
    return split_words(pc.replace_with_mask(lowercased, has_non_alpha, separated))


def _hash_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the words, or of the n-grams of the space-padded words, and each hash's source word index."""
    if level == _WORD_LEVEL:
        return hash_words(words), np.arange(len(words))
    padded = (
        f" {'  '.join(words.to_numpy(zero_copy_only=False))} " if len(words) else ""
    )
    hashes = window_hashes(
        np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64), level
    )
    word_indices = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2
    )
    within_word = np.flatnonzero(
        word_indices[: len(hashes)] == word_indices[level - 1 :]
    )
    return hashes[within_word], word_indices[within_word]


def _aggregate_feature_counts(labelled_df: DataFrame) -> DataFrame:
    """Return (lang, level, feature, uses). Aggregates words first so each is split into n-grams once per language."""
    total = F.sum("uses").alias("uses")
    word_counts = map_slices(
        labelled_df, _count_words, "lang string, word string, uses bigint"
    )
    vocabulary = (
        word_counts.groupBy("lang", "word")
        .agg(total)
        .sortWithinPartitions("lang", "word")
    )
    feature_counts = map_slices(
        vocabulary,
        _count_features,
        "lang string, level int, feature bigint, uses bigint",
        "word",
    )
    return feature_counts.groupBy("lang", "level", "feature").agg(total)


def _group_by_language(
    slices: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    return (
        (lang, batch.filter(pc.equal(batch["lang"], lang)))
        for batch in slices
        for lang in batch["lang"].unique()
    )


def _count_words(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for lang, batch in _group_by_language(slices):
        tokens = split_words(batch["text"])
        words = _extract_words(tokens)
        counts = np.bincount(words.ids, np.bincount(tokens.ids)[words.owners]).astype(
            np.int64
        )
        yield dict(
            lang=pa.repeat(lang, len(counts)), word=words.vocabulary, uses=counts
        )


def _count_features(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for lang, batch in _group_by_language(slices):
        for level in (_WORD_LEVEL, *GRAM_LENGTHS):
            hashes, word_indices = _hash_features(batch["word"], level)
            codes, unique_hashes = pd.factorize(hashes.view(np.int64))
            counts = np.bincount(codes, batch["uses"].to_numpy()[word_indices]).astype(
                np.int64
            )
            yield dict(
                lang=pa.repeat(lang, len(counts)),
                level=np.full(len(counts), level),
                feature=unique_hashes,
                uses=counts,
            )


def _score_words(
    words: pa.Array, features: pd.Index, log_shares: np.ndarray
) -> np.ndarray:
    """Return scores of shape (languages, words). A word with no known features scores 0 for every language."""
    scores = np.zeros((log_shares.shape[1], len(words)), np.float32)
    unscored = np.arange(len(words))
    for level in (_WORD_LEVEL, *GRAM_LENGTHS):
        hashes, word_indices = _hash_features(words.take(unscored), level)
        feature_indices = features.get_indexer(hashes)
        feature_indices, word_indices = (
            feature_indices[feature_indices >= 0],
            word_indices[feature_indices >= 0],
        )
        n_matches = np.bincount(word_indices, minlength=len(unscored))
        for lang_index, lang_scores in enumerate(scores):
            lang_scores[unscored] = np.bincount(
                word_indices, log_shares[feature_indices, lang_index], len(unscored)
            ) / np.maximum(n_matches, 1)
        unscored = unscored[n_matches == 0]
    return scores


def _score_texts(
    texts: pa.Array, features: pd.Index, log_shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed word scores, of shape (languages, texts), and the word count of each text."""
    tokens = split_words(texts)
    words = _extract_words(tokens)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        token_totals = np.bincount(
            words.owners, word_values[words.ids], len(tokens.vocabulary)
        )
        return np.bincount(tokens.owners, token_totals[tokens.ids], len(texts))

    total_scores = np.array(
        [
            sum_per_text(scores)
            for scores in _score_words(words.vocabulary, features, log_shares)
        ]
    )
    return total_scores, sum_per_text(np.ones(len(words.vocabulary)))
