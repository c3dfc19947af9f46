"""Split batches of text into dictionary-encoded words, so each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 finaliser (Steele, Lea and Flood, 2014).
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Words in their original order. ``ids`` index into ``vocabulary``, and ``owners`` index into the source texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    text_indices = pc.list_parent_indices(word_lists)
    is_non_empty = pc.not_equal(pc.binary_length(words), 0)
    encoded = words.filter(is_non_empty).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices.filter(is_non_empty).to_numpy(),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across processes."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each sliding window of ``window_size`` values."""
    n_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(n_windows, window_size, np.uint64) * _MIX_FIRST
    for offset in range(window_size):
        hashes ^= values[offset : offset + n_windows]
        hashes *= _MIX_SECOND
    return mix64(hashes)


def window_codes(words: Words, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word n-gram's start index and a code that uniquely identifies its (text index, n-gram) pair."""
    starts = np.flatnonzero(
        words.owners[: max(len(words.ids) - window_size + 1, 0)]
        == words.owners[window_size - 1 :]
    )
    codes = words.owners[starts]
    for offset in range(window_size):
        if codes.max(initial=0) >= 2**62 // (len(words.vocabulary) + 1):
            codes = pd.factorize(codes)[0]
        codes = codes * len(words.vocabulary) + words.ids[starts + offset]
    return starts, pd.factorize(codes)[0]
