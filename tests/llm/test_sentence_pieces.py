"""Test that suffix-array encoding matches the SentencePiece library's token ids and that decoding restores the text."""

import random
import tracemalloc
from functools import cache
from math import inf
from pathlib import Path

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from eigentide.llm import sentence_pieces
from eigentide.llm.batches import to_list_array
from eigentide.llm.jobs import SENTENCE_PIECE_MODEL
from eigentide.llm.sentence_pieces import (
    SPACE_MARK,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from eigentide.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

FRAGMENTS = st.sampled_from(
    [*f" \n.,-=aeinst{SPACE_MARK}é漢", "    ", "the", "ing", "tion", "=====", "http://"]
)


@cache
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCE_PIECE_MODEL)
    )


@cache
def own_model(follow_merges):
    return PieceModel(
        Path(resolve_tokenizer_path(SENTENCE_PIECE_MODEL)).read_bytes(), follow_merges
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
@example([text or "" for text in EDGE_CASE_TEXTS])
@example([Path(__file__).read_text()])
def test_encoding_matches_sentencepiece_and_round_trips(texts):
    id_lists = to_list_array(*own_model(True).encode(pa.array(texts))).cast(
        pa.list_(pa.int32())
    )
    assert id_lists.to_pylist() == library().encode(texts)
    assert own_model(True).decode(id_lists).to_pylist() == [
        text.replace(SPACE_MARK, " ") for text in texts
    ]


@settings(deadline=None, max_examples=50)
@given(st.text("aeinorst", min_size=1, max_size=20))
def test_encoding_without_merges_selects_highest_scoring_segmentation(word):
    text, best_scores = SPACE_MARK + word, [0.0]
    for end in range(1, len(text) + 1):
        piece_ids = [library().piece_to_id(text[start:end]) for start in range(end)]
        best_scores.append(
            max(
                prefix_score + library().get_score(piece_id) if piece_id else -inf
                for prefix_score, piece_id in zip(best_scores, piece_ids)
            )
        )
    ids = own_model(False).encode(pa.array([word]))[0].tolist()
    assert (library().decode(ids), sum(library().get_score(ids))) == (
        word,
        best_scores[-1],
    )


def test_indexing_in_small_chunks_preserves_ids(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_INDEXED_AT_ONCE", 50)
    unspaced_text = "".join(
        random.Random(0).choices(
            ["漢", "字", "\U0001f9ea", "the", "ing", "é", "==", "7"], k=1000
        )
    )
    texts = [unspaced_text, "b" * 700 + unspaced_text[:50]]
    assert to_list_array(
        *own_model(True).encode(pa.array(texts))
    ).to_pylist() == library().encode(texts)


def test_peak_memory_is_bounded_for_long_text_without_spaces():
    model = own_model(True)
    text = "".join(random.Random(1).choices("漢字のテキスト。", k=1_000_000))
    tracemalloc.start()
    ids, _ = model.encode(pa.array([text]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert library().decode(ids.tolist()) == text
    assert peak_bytes < 25 * len(text.encode())


def test_rows_round_trip_on_spark(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000), "twice", "twice"]
    model_path = resolve_tokenizer_path(SENTENCE_PIECE_MODEL)
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts)), "ids", "decoded"
    )
    rows = collect_rows(
        decode_pieces(encode_pieces(documents_df, model_path), model_path)
    )
    assert list(rows[0]) == ["doc_id", "text", "odd.name", "ids", "decoded"]
    assert [row["ids"] for row in rows] == [
        None if text is None else library().encode(text) for text in texts
    ]
    assert [row["decoded"] for row in rows] == texts
    assert decode_pieces(
        encode_pieces(create_documents_df(spark, []), model_path), model_path
    ).isEmpty()


def test_verify_flags_round_trip_failures(spark):
    documents_df = create_documents_df(
        spark, ["plain words", None, "", f"a{SPACE_MARK}b"]
    )
    verified_df = encode_pieces(
        documents_df, resolve_tokenizer_path(SENTENCE_PIECE_MODEL), verify=True
    )
    assert [row["round_trip"] for row in collect_rows(verified_df)] == [
        True,
        True,
        True,
        False,
    ]


def test_decode_handles_special_and_invalid_ids():
    word_ids = library().encode("word")
    lead_byte_id = library().piece_to_id("<0xC3>")
    id_lists = pa.array(
        [
            [1, *word_ids, 2],
            [*word_ids, None, -5, 10**6],
            [*word_ids, lead_byte_id],
            None,
        ],
        pa.list_(pa.int32()),
    )
    assert own_model(False).decode(id_lists).to_pylist() == [
        "word",
        "word" + " ⁇ " * 3,
        "word\ufffd",
        None,
    ]
