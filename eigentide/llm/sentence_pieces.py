"""SentencePiece encoding and decoding using suffix-array matching.

Each batch's uncached words are concatenated and indexed with a suffix array. Two binary searches per vocabulary
piece find the range of all its matches, each of which is an edge from one text position to a later one. The edges
are sorted by position and relaxed, vectorised across all words.

For a unigram model, every edge is allowed and the highest-scoring path is selected (Kudo, 2018). For a byte-pair
encoding (BPE) model, an edge may only follow a piece if the model's merges would keep the two separate. Exactly one
path satisfies this at every step, and it matches the result of applying the merges to the whole text.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from eigentide.llm.batches import (
    Columns,
    add_computed_columns,
    find_equal_runs,
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    broadcast_factory,
    concat_ranges,
    unpack_binary,
)
from eigentide.llm.tokenizing import (
    ID_TYPE,
    CachingEncoder,
    Encoded,
    crosses_word_boundary,
)

# SentencePiece's whitespace marker and the decoded text of its unknown piece.
SPACE_MARK = "\u2581"
UNKNOWN_TEXT = " \u2047 "

# Two bytes that never occur in UTF-8: a word separator and a sentinel that sorts after any text.
_BETWEEN_WORDS, _AFTER_ANY_TEXT = b"\xfe", b"\xff"
_INDEXED_AT_ONCE = 1 << 18


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    follow_merges: bool = True,
    verify: bool = False,
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column using a local SentencePiece model file with byte fallback.

    Enable ``follow_merges`` for a BPE model and disable it for a unigram model, where ties between paths go to the
    one with the longer last piece. Null text returns null and empty text returns no ids. Each row is encoded
    independently, regardless of length. Other columns are preserved, and an existing ``ids`` column is replaced.

    With ``verify``, each task also decodes its ids and adds ``round_trip``, which is true if the result equals the text.
    """
    get_model = _broadcast_model(documents.sparkSession, model_path, follow_merges)

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = get_model().encode(texts)
        id_lists = pc.if_else(
            texts.is_valid(), to_list_array(ids.view(np.int32), offsets), None
        )
        return {
            "ids": id_lists,
            "round_trip": verify
            and pc.equal(get_model().decode(id_lists), texts).fill_null(True),
        }

    return add_computed_columns(
        documents, encode_batch, "ids array<int>" + ", round_trip boolean" * verify
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column containing the original text as normalised by the model.

    SentencePiece cannot distinguish its whitespace marker from a space. A null list returns null, control pieces are
    dropped, null or unknown ids decode to ``UNKNOWN_TEXT``, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_model = _broadcast_model(
        encoded_df.sparkSession, model_path, follow_merges=False
    )
    return add_computed_columns(
        encoded_df,
        lambda ids: {"decoded": get_model().decode(ids)},
        "decoded string",
        "ids",
    )


def _broadcast_model(
    spark: SparkSession, model_path: str, follow_merges: bool
) -> Callable[[], "PieceModel"]:
    model_proto = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)
    if not processor.is_byte(processor.piece_to_id("<0x00>")):
        raise ValueError(f"{model_path} has no byte fallback")
    return broadcast_factory(spark, PieceModel, model_proto, follow_merges)


class PieceModel:
    """Per-worker encoder and decoder. The SentencePiece library is only used to load the model and normalise text."""

    def __init__(self, model_proto: bytes, follow_merges: bool):
        self._reader = processor = SentencePieceProcessor(model_proto=model_proto)
        self._follow_merges = follow_merges
        self._nothing = len(processor)
        self._prefix = (
            processor.normalize("a").replace(SPACE_MARK, " ").removesuffix("a")
        )
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        all_ids = list(range(len(processor)))
        is_control_or_unused = np.logical_or(
            processor.is_control(all_ids), processor.is_unused(all_ids)
        )
        self._pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
        ]
        self._scores = np.array(processor.get_score(all_ids))

        surfaces = np.array([piece.encode() for piece in self._pieces], object)
        surfaces[is_control_or_unused], surfaces[processor.unk_id()] = (
            b"",
            UNKNOWN_TEXT.encode(),
        )
        surfaces[self._byte_ids] = np.array(
            [bytes([byte]) for byte in range(256)], object
        )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._lengths = pc.binary_length(self._surfaces).to_numpy()

        normal_ids = np.flatnonzero(
            ~(
                is_control_or_unused
                | processor.is_byte(all_ids)
                | processor.is_unknown(all_ids)
            )
        )
        self._ordinary = normal_ids[np.argsort(surfaces[normal_ids])]
        self._after_last = np.array(
            [surface + _AFTER_ANY_TEXT for surface in surfaces[self._ordinary]]
        )
        self._first = surfaces[self._ordinary].astype(self._after_last.dtype)
        self._merge_scores = {
            self._pieces[piece_id]: self._scores[piece_id].item()
            for piece_id in normal_ids
        }
        self._may_follow = lru_cache(1 << 19)(self._stay_apart)
        self._encoder = CachingEncoder(
            self._encode_words,
            by_word=not crosses_word_boundary(list(self._merge_scores)),
        )

    def encode(self, texts: pa.Array) -> Encoded:
        raw_texts = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        normalised_texts = [
            self._reader.normalize(text).replace(SPACE_MARK.encode(), b" ")
            for text in raw_texts
        ]
        return self._encoder.encode(pa.array(normalised_texts, pa.large_binary()))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._nothing), ids, self._reader.unk_id())
        data, offsets = unpack_binary(self._surfaces.take(ids))
        raw_texts = pack_binary(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        texts = [
            text.decode(errors="replace").removeprefix(self._prefix)
            for text in raw_texts.to_pylist()
        ]
        return pa.array(texts, pa.large_string(), mask=np.asarray(id_lists.is_null()))

    def _encode_words(self, words: np.ndarray) -> Encoded:
        chunks = self._matched_parts(_BETWEEN_WORDS.join(words) + _BETWEEN_WORDS)
        ids = np.concatenate([self._segment(*chunk) for chunk in chunks])
        separator_indices = np.flatnonzero(ids == self._byte_ids[ord(_BETWEEN_WORDS)])
        return np.delete(ids, separator_indices), np.append(
            0, separator_indices - np.arange(len(separator_indices))
        )

    def _matched_parts(
        self, text: bytes
    ) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
        """Yield short chunks of text with their matches, to limit memory use even for scripts without spaces.

        Chunks end at positions that no piece spans, so paths are unaffected. A chunk grows only until it has one.
        """
        offset, chunk_size = 0, _INDEXED_AT_ONCE
        while offset < len(text):
            window = text[offset : offset + chunk_size + self._first.itemsize]
            starts, piece_ids = self._occurrences(window)
            split_at = np.flatnonzero(
                _find_boundaries(
                    starts, starts + self._lengths[piece_ids], len(window)
                )[: chunk_size + 1]
            )[-1]
            if split_at:
                yield window[:split_at], starts[starts < split_at], piece_ids[
                    starts < split_at
                ]
            offset = offset + split_at
            chunk_size = _INDEXED_AT_ONCE if split_at else 2 * chunk_size

    def _occurrences(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece id of every match. Suffixes are compared only up to the maximum piece length."""
        suffix_dtype = self._first.dtype
        suffixes = np.ndarray(
            len(text), suffix_dtype, text + bytes(suffix_dtype.itemsize), strides=1
        ).copy()
        suffix_array = np.argsort(suffixes, kind="stable")
        sorted_suffixes = suffixes[suffix_array]
        low = np.searchsorted(sorted_suffixes, self._first)
        high = np.searchsorted(sorted_suffixes, self._after_last)
        return suffix_array[concat_ranges(low, high - low)], np.repeat(
            self._ordinary, high - low
        )

    def _segment(
        self, text: bytes, starts: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        """Return the piece ids on the best (Viterbi) path through a text, using byte fallback for unmatched bytes."""
        ends = starts + self._lengths[piece_ids]

        # Every path visits the positions that no edge spans, so the segments between them can be processed together.
        positions = np.arange(len(text) + 1)
        is_boundary = _find_boundaries(starts, ends, len(text))
        depths = (positions - np.maximum.accumulate(positions * is_boundary))[starts]
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )

        best_scores = np.full(len(positions), -inf)
        last_piece_ids = np.append(
            self._nothing, self._byte_ids[np.frombuffer(text, np.uint8)]
        )
        for span in find_equal_runs(depths[depth_order]):
            edges = depth_order[span]
            start = starts[edges]
            end = ends[edges]
            piece_id = piece_ids[edges]
            score = (
                np.where(is_boundary[start], 0, best_scores[start])
                + self._scores[piece_id]
            )
            is_better = score > best_scores[end]
            if self._follow_merges:
                codes, pairs = pd.factorize(
                    np.where(is_boundary[start], self._nothing, last_piece_ids[start])
                    << 32
                    | piece_id
                )
                is_better &= np.fromiter(
                    map(self._may_follow, pairs.tolist()), bool, len(pairs)
                )[codes]
            best_scores[end[is_better]], last_piece_ids[end[is_better]] = (
                score[is_better],
                piece_id[is_better],
            )

        on_path = np.zeros(len(positions), bool)
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            on_path[cursors] = True
            cursors = cursors - self._lengths[last_piece_ids[cursors]]
            cursors = cursors[~is_boundary[cursors]]
        return last_piece_ids[on_path].astype(ID_TYPE)

    def _stay_apart(self, packed_pair: int) -> bool:
        """Return whether applying BPE merges, highest score first, to two pieces' characters yields the same pieces."""
        expected = [
            self._pieces[piece_id]
            for piece_id in divmod(packed_pair, 1 << 32)
            if piece_id != self._nothing
        ]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            scores = [
                self._merge_scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_index = scores.index(max(scores))
            if scores[best_index] == -inf:
                break
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return symbols == expected


def _find_boundaries(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions from 0 to ``length`` that are not strictly inside any edge."""
    opened = np.bincount(starts + 1, minlength=length + 1)
    closed = np.bincount(ends, minlength=length + 1)
    return np.cumsum(opened - closed) == 0
