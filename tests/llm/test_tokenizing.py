"""Test that per-word encoding produces the same token ids as full-text tokenization."""

import json
from functools import cache
from itertools import permutations
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eigentide.llm import tokenizing
from eigentide.llm.batches import to_list_array
from eigentide.llm.jobs import BYTE_LEVEL_TOKENIZER, WORD_END_TOKENIZER
from eigentide.llm.tokenizing import (
    CachingEncoder,
    library_encoder,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = st.sampled_from(
    [*" \n\t.,'!#$%sStaé×÷1Я\u00a0\u0085\u2003\u0301<|", "  ", "'ll", "<|endoftext|>"]
)


@cache
def both_ways(name):
    return library_encoder(
        Path(resolve_tokenizer_path(name)).read_text()
    ), Tokenizer.from_file(resolve_tokenizer_path(name))


def assert_same_ids(encoder, tokenizer, texts):
    actual = to_list_array(
        *encoder.encode(pa.array(texts, pa.string()), end_id=0)
    ).to_pylist()
    assert actual == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, WORD_END_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=25).map("".join),
        max_size=5,
    )
)
@example(EDGE_CASE_TEXTS)
@example([generate_text(1, 5000)])
def test_ids_match_full_text_tokenization(name, texts):
    assert_same_ids(*both_ways(name), texts)


def test_cache_eviction_preserves_ids():
    encoder = library_encoder(
        Path(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)).read_text()
    )
    encoder.max_bytes = 1000
    for seed in range(4):
        assert_same_ids(
            encoder, both_ways(BYTE_LEVEL_TOKENIZER)[1], [generate_text(seed, 200)]
        )


@pytest.mark.parametrize("change", [{"use_regex": False}, {"add_prefix_space": True}])
def test_context_dependent_tokenizer_falls_back_to_full_text(change):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)).read_text()
    )
    tokenizer_config["pre_tokenizer"].update(change)
    assert_same_ids(
        library_encoder(json.dumps(tokenizer_config)),
        Tokenizer.from_str(json.dumps(tokenizer_config)),
        EDGE_CASE_TEXTS,
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, WORD_END_TOKENIZER])
def test_only_words_that_need_splitting_use_full_tokenizer_pipeline(name, monkeypatch):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer_spy = Mock(wraps=tokenizer, normalizer=tokenizer.normalizer)
    monkeypatch.setattr(tokenizing, "Tokenizer", Mock(from_str=lambda _: tokenizer_spy))
    encoder = library_encoder(Path(resolve_tokenizer_path(name)).read_text())
    assert_same_ids(
        encoder, tokenizer, ["Plain words aren't split\nÉté Привет 42nd time"]
    )
    assert [
        word for call in tokenizer_spy.encode.call_args_list for word in call.args[0]
    ] == [" aren't", " 42nd"]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, WORD_END_TOKENIZER])
def test_ids_match_for_one_and_two_byte_characters_at_any_word_position(name):
    assert_same_ids(
        *both_ways(name),
        [
            "{0}a a{0}b\n{0}{0}a {0}".format(chr(code_point))
            for code_point in range(0x800)
        ],
    )


@pytest.mark.parametrize("added", ["ell", " wor", " ", "\n"])
def test_added_token_is_matched_inside_word(added):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    tokenizer.add_special_tokens([added])
    assert_same_ids(
        library_encoder(tokenizer.to_str()), tokenizer, ["Hello world\nfarewell"]
    )


@pytest.mark.parametrize(
    "names", list(permutations([BYTE_LEVEL_TOKENIZER, WORD_END_TOKENIZER]))
)
def test_ids_match_with_swapped_normalizer(names):
    tokenizer, other_tokenizer = (
        Tokenizer.from_file(resolve_tokenizer_path(name)) for name in names
    )
    tokenizer.normalizer = other_tokenizer.normalizer
    assert_same_ids(
        library_encoder(tokenizer.to_str()),
        tokenizer,
        [*EDGE_CASE_TEXTS, "One line\nAnother line"],
    )


def test_cache_slot_collisions_preserve_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 4)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    encoder = library_encoder(tokenizer.to_str())
    for seed in range(3):
        assert_same_ids(
            encoder, tokenizer, [*EDGE_CASE_TEXTS, generate_text(seed, 200)]
        )


def test_only_long_words_are_hashed_individually(monkeypatch):
    hash_spy = Mock(wraps=tokenizing.hash_words)
    monkeypatch.setattr(tokenizing, "hash_words", hash_spy)
    assert_same_ids(
        *both_ways(BYTE_LEVEL_TOKENIZER), ["Short or middling or incomprehensibilities"]
    )
    assert {
        word.as_py() for call in hash_spy.call_args_list for word in call.args[0]
    } == {b" incomprehensibilities"}


def test_full_cache_keeps_recently_used_words_and_evicts_others():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return np.zeros(len(words), tokenizing.ID_TYPE), np.arange(len(words) + 1)

    encoder = CachingEncoder(encode_words, by_word=True)
    encoder.max_bytes = 1000
    for suffix in [*range(200), 0]:
        encoder.encode(pa.array([f"common rare{suffix}"]))
    assert (cache_misses.count(b"common"), cache_misses.count(b" rare0")) == (1, 2)
