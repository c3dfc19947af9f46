"""Tokenization with a per-worker cache, so each distinct word is encoded once instead of at every occurrence."""

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from eigentide.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    broadcast_factory,
    unpack_binary,
)
from eigentide.llm.words import hash_words, mix64

# Token ids are passed between operators as binary values with this dtype.
ID_TYPE = np.dtype("<u4")

# The concatenated token ids of several texts, and each text's offset into them.
Encoded = tuple[np.ndarray, np.ndarray]

# Split pattern for tokenizers with end-of-word markers. Like the byte-level one, it splits wherever ``find_word_starts`` does.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin, Greek and Cyrillic letters, which neither pattern splits. U+0130 is excluded: lowercasing adds a combining mark.
_LETTER_PATTERN = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u027f\u038e-\u03a1\u03a3-\u03ce\u0400-\u047f]"

_BLANKS, _STOPS = b" \n", b".,;:!?#*$%&"
_WORDS_PER_CALL = 256
_CACHE_SLOTS = 1 << 22
_PREFIX_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 offsets of spaces or newlines after a visible character, and of common punctuation after a letter.

    Only ASCII and two-byte letters from Latin to Cyrillic are considered, as some longer characters are whitespace.
    """
    class_table = np.zeros(256, np.uint8)
    class_table[list(_STOPS)], class_table[list(_BLANKS)] = 1, 2
    byte_classes = np.frombuffer(
        data.tobytes().translate(class_table.tobytes()), np.uint8
    )
    positions = np.flatnonzero(byte_classes[2:] != 0) + 2
    prev_byte = data[positions - 1]
    lead_byte = data[positions - 2]
    is_math_sign = (lead_byte == 0xC3) & ((prev_byte | 0x20) == 0xB7)
    is_two_byte_letter = (
        ((lead_byte >= 0xC3) & (lead_byte <= 0xC9) & ~is_math_sign)
        | (lead_byte == 0xD0)
        | (lead_byte == 0xD1)
    )
    is_letter = ((prev_byte | 0x20) >= ord("a")) & (
        (prev_byte | 0x20) <= ord("z")
    ) | is_two_byte_letter
    return positions[
        is_letter
        | ((byte_classes[positions] == 2) & (prev_byte > 0x20) & (prev_byte < 0x7F))
    ]


def crosses_word_boundary(tokens: Sequence[str]) -> bool:
    """Return whether ``find_word_starts`` would split any of these tokens."""
    text = b"".join(b"\xff\xff" + token.encode() for token in tokens)
    return len(find_word_starts(np.frombuffer(text, np.uint8))) > 0


class _BinaryBuffer:
    """An append-only list of binary values whose first entry is empty. Unlike an Arrow array, it grows in place."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + 8 * len(self)

    def extend(self, values: pa.Array) -> None:
        data, offsets = unpack_binary(values)
        self._offsets.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class CachingEncoder:
    """Splits texts into words, calls ``encode_words`` on cache misses, and concatenates the ids.

    Disable ``by_word`` for vocabularies whose tokens may span words; each text is then treated as one word.

    The cache stores words, their ids and a hash table of their indices. When it exceeds ``max_bytes``, words with no
    hits since the last eviction are dropped, and the remaining entries are capped at half of ``max_bytes``.
    """

    max_bytes = 48 << 20

    def __init__(self, encode_words: Callable[[np.ndarray], Encoded], by_word: bool):
        self._encode_words = encode_words
        self._by_word = by_word
        self._forget()

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Encoded:
        """Encode the texts, appending ``end_id`` to each if given. Null is treated as empty."""
        data, text_offsets = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[find_word_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = unpack_binary(
            self._look_up(pack_binary(data, boundaries)), ID_TYPE
        )
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self.max_bytes:
            self._make_room()
        indices = self._places.take(_compute_cache_slots(words))
        misses = np.flatnonzero(pc.not_equal(self._words.take(indices), words))
        indices[misses] = 0
        self._reused[indices] = True
        if len(misses):
            new_words = words.take(misses).dictionary_encode()
            indices[misses] = len(self._words) + new_words.indices.to_numpy()
            self._remember(
                new_words.dictionary,
                pack_binary(
                    *self._encode_words(
                        new_words.dictionary.to_numpy(zero_copy_only=False)
                    )
                ),
            )
        return self._ids.take(indices)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        self._places[_compute_cache_slots(words)] = len(self._words) + np.arange(
            len(words)
        )
        self._words.extend(words)
        self._ids.extend(ids)
        self._reused = np.append(self._reused, np.zeros(len(words), bool))

    def _make_room(self) -> None:
        reused_indices = np.flatnonzero(self._reused[1:]) + 1
        words = self._words.take(reused_indices)
        ids = self._ids.take(reused_indices)
        entry_sizes = (
            pc.add(pc.binary_length(words), pc.binary_length(ids)).to_numpy() + 16
        )
        n_retained = np.searchsorted(
            np.cumsum(entry_sizes), self.max_bytes // 2, "right"
        )
        self._forget()
        self._remember(words[:n_retained], ids[:n_retained])

    def _forget(self) -> None:
        """Clear the cache. Unused slots point to index 0, which holds the empty word."""
        self._places, self._reused = np.zeros(_CACHE_SLOTS, np.int32), np.zeros(1, bool)
        self._words, self._ids = _BinaryBuffer(), _BinaryBuffer()


def load_tokenizer(
    spark: SparkSession, path: str
) -> tuple[Callable[[], CachingEncoder], int]:
    """Broadcast a local ``tokenizers`` JSON file and return an encoder factory and the vocabulary size.

    The encoder's ids exactly match ``encode(text, add_special_tokens=False)``, with no truncation or padding.
    """
    definition = Path(path).read_text(encoding="utf-8")
    vocab_size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
    return broadcast_factory(spark, library_encoder, definition), vocab_size


def library_encoder(definition: str) -> CachingEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    by_word = _encodes_words_independently(json.loads(definition))
    space = _detect_space_prefix(tokenizer) if by_word else None
    if space is None:
        return CachingEncoder(partial(_encode_with_full_pipeline, tokenizer), by_word)
    return CachingEncoder(partial(_encode_with_fast_path, tokenizer, space), by_word)


def _compute_cache_slots(words: pa.Array) -> np.ndarray:
    """Return each word's cache slot. Words of up to 16 bytes are hashed as two integers to avoid Python objects."""
    data, offsets = unpack_binary(words)
    lengths = np.diff(offsets)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    hashes = mix64(uint64_view[offsets[:-1]] & _PREFIX_MASKS.take(lengths, mode="clip"))
    over_8_bytes = np.flatnonzero(lengths > 8)
    over_16_bytes = np.flatnonzero(lengths > 16)
    hashes[over_8_bytes] = mix64(
        hashes[over_8_bytes] ^ uint64_view[offsets[over_8_bytes + 1] - 8]
    )
    hashes[over_16_bytes] = hash_words(words.take(over_16_bytes))
    return hashes.view(np.int64) & (_CACHE_SLOTS - 1)


def _encode_with_fast_path(
    tokenizer: Tokenizer, space: str, words: np.ndarray
) -> Encoded:
    """Encode words, skipping pre-tokenization only for plain words (letters after an optional space or newline)."""
    texts = pa.array(words, pa.large_binary()).view(pa.large_string())
    is_plain = np.asarray(
        pc.match_substring_regex(texts, f"^[ \n]?{_LETTER_PATTERN}+$")
    )
    plain_encoded = _encode_plain_words(tokenizer, space, words[is_plain])
    other_encoded = _encode_with_full_pipeline(tokenizer, words[~is_plain])
    indices = (
        np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum()) - 1
    )
    return unpack_binary(
        pa.concat_arrays(
            [pack_binary(*plain_encoded), pack_binary(*other_encoded)]
        ).take(indices),
        ID_TYPE,
    )


def _encode_plain_words(tokenizer: Tokenizer, space: str, words: np.ndarray) -> Encoded:
    """Normalise plain words in batches and pass each directly to the tokenizer's model, which skips alignment tracking."""
    tokenize = tokenizer.model.tokenize
    newline_tokens = tokenize(_to_byte_level("\n")) if space else []
    ids, lengths = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        text = b",".join(batch).decode().replace("\n", "").replace(" ", space)
        encoded = list(
            map(tokenize, _to_byte_level(_normalise(tokenizer, text)).split(","))
        )
        for index in np.flatnonzero(batch.astype("S1") == b"\n"):
            encoded[index] = newline_tokens + encoded[index]
        ids += [token.id for tokens in encoded for token in tokens]
        lengths += map(len, encoded)
    return np.fromiter(ids, ID_TYPE, len(ids)), lengths_to_offsets(lengths)


def _encode_with_full_pipeline(tokenizer: Tokenizer, words: np.ndarray) -> Encoded:
    ids = [np.zeros(0, ID_TYPE)]
    lengths = [np.zeros(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = [
            word.decode(errors="replace")
            for word in words[start : start + _WORDS_PER_CALL]
        ]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, ID_TYPE))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))


def _normalise(tokenizer: Tokenizer, text: str) -> str:
    return (
        text
        if tokenizer.normalizer is None
        else tokenizer.normalizer.normalize_str(text)
    )


def _to_byte_level(text: str) -> str:
    """Convert text to the input format of byte-level models, with one character per byte."""
    return (
        _build_byte_to_char_table()
        .take(np.frombuffer(text.encode(), np.uint8))
        .tobytes()
        .decode("utf-16-le")
    )


@cache
def _build_byte_to_char_table() -> np.ndarray:
    """Map visible bytes to themselves and all other bytes, in order, to the rest of the byte-level alphabet."""
    alphabet = np.sort([ord(character) for character in ByteLevel.alphabet()])
    characters = np.arange(256, dtype="<u2")
    characters[~np.isin(characters, alphabet)] = alphabet[alphabet > 0xFF]
    return characters


def _detect_space_prefix(tokenizer: Tokenizer) -> str | None:
    """Detect how a tokenizer that encodes words independently handles the space before a plain word.

    Return a space if it keeps the space attached to the word and splits off a newline, or an empty string if it drops
    both. Return None if it does neither, or if an added token could match inside a plain word.
    """
    if any(
        re.fullmatch(f"[ \n]?{_LETTER_PATTERN}*", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    actual_parts = [
        part
        for word in ("été", " été", "\nété")
        for part, _ in pre_tokenize(_normalise(tokenizer, word))
    ]
    expected_by_prefix = {" ": ["été", " été", "\n", "été"], "": ["été"] * 3}
    return next(
        (
            space
            for space, parts in expected_by_prefix.items()
            if actual_parts == list(map(_to_byte_level, parts))
        ),
        None,
    )


def _encodes_words_independently(config: dict) -> bool:
    """Return whether this tokenizer config is known never to use context across ``find_word_starts`` boundaries."""

    def get_steps(stage: dict | None, sequence_key: str) -> list[dict]:
        return stage.get(sequence_key, [stage]) if stage else []

    splitter, *remaining_steps = get_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    uses_byte_level_pattern = splitter.get("type") == "ByteLevel" and splitter.get(
        "use_regex", True
    )
    uses_word_end_pattern = splitter.get("pattern") == {
        "Regex": _WORD_END_PATTERN
    } and splitter.get("invert")
    normalizers_are_local = all(
        step["type"] in ("NFC", "Lowercase")
        or (step.get("pattern"), step.get("content")) == ({"Regex": r"\s+"}, " ")
        for step in get_steps(config["normalizer"], "normalizers")
    )
    added_tokens = config["added_tokens"]
    return bool(
        (uses_byte_level_pattern or uses_word_end_pattern)
        and normalizers_are_local
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not splitter.get("add_prefix_space")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        and not crosses_word_boundary([token["content"] for token in added_tokens])
    )
