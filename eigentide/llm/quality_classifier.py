"""Text quality scoring with a k-nearest-neighbours classifier in a latent semantic space.

Each text is represented by two kinds of hashed terms: words and word forms. A form encodes how a word begins and
ends, and whether it completes a bigram seen earlier in the text. Latent semantic analysis (Deerwester et al.,
1990) of the whole corpus reduces the terms to a few dimensions. The vectors of a bounded number of labelled texts
are broadcast, and every text is compared with all of them.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.linalg import TIE_TOLERANCE
from eigentide.functions.records import Record, fold_records
from eigentide.llm.batches import (
    Columns,
    add_computed_columns,
    matrix_to_lists,
    lists_to_matrix,
    map_slices,
    unpack_binary,
)
from eigentide.llm.words import Words, hash_words, mix64, split_words, window_codes

WORD_TERMS, FORM_TERMS = 768, 256
N_TERMS = WORD_TERMS + FORM_TERMS

# Term weights are quantized to integers up to this value so that their sums do not depend on partitioning.
_FULL_WEIGHT = 1000
_DOT_PRODUCTS_PER_BATCH = 1 << 20

# Byte classes: lowercase, uppercase, digit and non-ASCII. Every other byte has its own class.
_BYTE_CLASSES = np.minimum(np.arange(256), 128).astype(np.uint64)
for _members in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _BYTE_CLASSES[list(_members.encode())] = ord(_members[0])


@dataclass(frozen=True)
class QualityModel:
    """The ``projection`` from terms to latent dimensions, and the unit ``vectors`` and ``labels`` of the examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(
        self, documents: DataFrame, n_neighbours: int = 15, sharpness: float = 8
    ) -> DataFrame:
        """Add ``score``: the mean label of the examples nearest to ``text``, weighted by cosine ** ``sharpness``.

        Examples tied with the last neighbour are included. A text with no similar examples, such as a null or empty
        one, falls back to the smoothed mean of all labels (0.5 if there are no examples). Each row is scored
        independently, regardless of length. Other columns pass through, and an existing ``score`` is overwritten.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.projection, self.vectors, self.labels)
        )

        def score_batch(texts: pa.Array) -> Columns:
            projection, examples, labels = broadcast_model.value
            return {
                "score": _compute_knn_scores(
                    compute_latent_vectors(texts, projection),
                    examples,
                    labels,
                    n_neighbours,
                    sharpness,
                )
            }

        return add_computed_columns(documents, score_batch, "score double")


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    n_dimensions: int = 64,
    max_examples: int = 10_000,
) -> QualityModel:
    """Fit the latent space on every ``text``, and select training examples from ``labels`` (doc_id, quality 0 or 1).

    At most ``max_examples`` are collected and broadcast; larger sets are sampled by a hash of ``doc_id``. Labels
    with a null field or no matching document are ignored, and multiple labels for one document are averaged.
    """
    projection = _fit_latent_projection(documents, n_dimensions)
    mean_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    hash_ordered_labels = mean_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(F.xxhash64("doc_id"))
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(hash_ordered_labels.limit(max_examples)), "doc_id"
    )

    def embed(texts: pa.Array) -> Columns:
        return {"vector": matrix_to_lists(compute_latent_vectors(texts, projection))}

    embedded = add_computed_columns(labelled, embed, "vector array<double>")
    examples = (
        embedded.groupBy("doc_id", "label")
        .agg(F.max("vector").alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = np.asarray(pc.list_flatten(examples["vector"])).reshape(
        len(examples), projection.shape[1]
    )
    return QualityModel(projection, vectors, examples["label"].to_numpy())


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix weighted by the square root of relative frequency to dampen frequent terms."""
    words = split_words(texts)
    word_terms = (hash_words(pc.utf8_lower(words.vocabulary)) % WORD_TERMS).astype(
        np.int64
    )[words.ids]
    row_offsets = words.owners * N_TERMS
    n_cells = len(texts) * N_TERMS
    counts = np.bincount(row_offsets + word_terms, minlength=n_cells)
    counts += np.bincount(row_offsets + _extract_form_terms(words), minlength=n_cells)
    n_words = np.maximum(np.bincount(words.owners, minlength=len(texts)), 1)
    return np.rint(
        _FULL_WEIGHT * np.sqrt(counts.reshape(-1, N_TERMS) / n_words[:, None])
    )


def compute_latent_vectors(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Return one L2-normalized latent vector per text, or a zero vector for a text with no words."""
    vectors = compute_term_weights(texts) @ projection
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), TIE_TOLERANCE
    )


def _extract_form_terms(words: Words) -> np.ndarray:
    data, offsets = unpack_binary(words.vocabulary)
    word_shapes = (
        _BYTE_CLASSES[data[offsets[:-1]]] << 9
        | _BYTE_CLASSES[data[offsets[1:] - 1]] << 1
    )
    terms = WORD_TERMS + (
        mix64(word_shapes[:, None] | np.arange(2, dtype=np.uint64)) % FORM_TERMS
    ).astype(np.int64)
    # Codes are assigned in order of first appearance, so a bigram is new if and only if it raises the running maximum.
    starts, codes = window_codes(words, 2)
    is_repeated_bigram = np.zeros(len(words.ids), np.int8)
    is_repeated_bigram[starts + 1] = (
        np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    )
    return terms[words.ids, is_repeated_bigram]


def _fit_latent_projection(documents: DataFrame, n_dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors of the TF-IDF matrix in one pass, and return them scaled by IDF."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        gram_matrix = np.zeros((N_TERMS, N_TERMS), np.int64)
        doc_frequencies = np.zeros(N_TERMS, np.int64)
        n_texts = 0
        for batch in batches:
            weights = compute_term_weights(batch["text"])
            gram_matrix += (weights.T @ weights).astype(np.int64)
            doc_frequencies += np.count_nonzero(weights, axis=0)
            n_texts += len(batch)
        if n_texts:
            sums = np.column_stack(
                [np.tril(gram_matrix), doc_frequencies, np.full(N_TERMS, n_texts)]
            )
            yield {"term": np.arange(N_TERMS), "sums": matrix_to_lists(sums)}

    def merge_sums(left: Record, right: Record) -> Record:
        return Record(term=left.term, sums=left.sums + right.sums)

    schema = "term int, sums array<bigint>"
    partial_sums = map_slices(documents.select("text"), compute_partial_sums, schema)
    totals = (
        fold_records(partial_sums, ["term"], merge_sums, lambda total: total, schema)
        .toArrow()
        .sort_by("term")
    )
    sums = (
        lists_to_matrix(totals["sums"])
        if len(totals)
        else np.zeros((N_TERMS, N_TERMS + 2))
    )
    idf = 1 + np.log((1 + sums[:, -1]) / (1 + sums[:, -2]))
    eigenvalues, eigenvectors = np.linalg.eigh(
        sums[:, :N_TERMS] * np.outer(idf, idf), UPLO="L"
    )
    eigenvectors[:, eigenvalues <= TIE_TOLERANCE * eigenvalues[-1]] = 0
    return idf[:, None] * eigenvectors[:, ::-1][:, :n_dimensions]


def _compute_knn_scores(
    vectors: np.ndarray,
    examples: np.ndarray,
    labels: np.ndarray,
    k: int,
    sharpness: float,
) -> np.ndarray:
    scores = np.full(len(vectors), (labels.sum() + 1) / (len(labels) + 2))
    if not len(labels):
        return scores
    k = min(k, len(labels))
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(labels))
    for start in range(0, len(vectors), batch_size):
        similarities = vectors[start : start + batch_size] @ examples.T
        min_similarity = np.maximum(
            np.partition(similarities, -k, axis=1)[:, [-k]] - TIE_TOLERANCE,
            TIE_TOLERANCE,
        )
        text_indices, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= min_similarity), len(labels)
        )
        weights = similarities[text_indices, neighbour_indices] ** sharpness
        weight_sums = np.bincount(text_indices, weights, len(similarities))
        weighted_label_sums = np.bincount(
            text_indices, weights * labels[neighbour_indices], len(similarities)
        )
        np.divide(
            weighted_label_sums,
            weight_sums,
            out=scores[start : start + batch_size],
            where=weight_sums > 0,
        )
    return scores
