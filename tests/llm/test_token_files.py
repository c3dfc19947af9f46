"""Test that token files round-trip and conform to their binary format."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from eigentide.llm import token_files
from eigentide.llm.batches import lengths_to_offsets, unpack_binary
from eigentide.llm.jobs import BYTE_LEVEL_TOKENIZER
from eigentide.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)
from eigentide.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    unpack_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 30_000),
    *(generate_text(seed, 150) for seed in range(30)),
    "twice",
    "twice",
    "no id",
]
DOC_IDS = [
    *((index * 7919) % 101 - 50 for index in range(len(TEXTS) - 4)),
    2**62 + 1,
    500,
    500,
    None,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a corpus"
    documents_df = with_conflicting_columns(
        create_documents_df(spark, TEXTS, DOC_IDS), "ids", "range", "n_tokens"
    )
    write_token_files(
        documents_df,
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        str(path),
        file_tokens=20_000,
    )
    return path


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    sorted_documents = sorted(
        zip(DOC_IDS, TEXTS), key=lambda pair: (pair[0] is not None, pair[0])
    )
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in sorted_documents
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
        ),
        min_size=1,
    )
)
def test_value_encoding_round_trips(segments):
    values = np.array(sum(segments, []), "<u4")
    counts = np.array([len(segment) for segment in segments])
    control, data = encode_values(values, lengths_to_offsets(counts))
    assert (
        decode_values(
            unpack_binary(control)[0], unpack_binary(data)[0], counts
        ).tolist()
        == values.tolist()
    )


def test_encodes_lengths_in_control_byte_and_values_in_data_bytes():
    control, data = encode_values(
        np.array([1, 0x0302, 0x060504, 0x0A090807], "<u4"), np.array([0, 4])
    )
    assert (control[0].as_py(), data[0].as_py()) == (
        bytes([0b11_10_01_00]),
        bytes(range(1, 11)),
    )


def test_documents_round_trip_with_ids_and_start_offsets(spark, folder, expected):
    rows = sorted(
        collect_rows(read_token_files(spark, str(folder))), key=lambda row: row["start"]
    )
    assert [(row["doc_id"], unpack_token_ids(row["ids"])) for row in rows] == expected
    assert [row["start"] + row["n_tokens"] for row in rows] == list(
        accumulate(len(ids) for _, ids in expected)
    )


def test_file_names_sort_in_document_order(folder, expected):
    doc_ids = []
    for path in sorted(folder.glob("tokens-*.bin")):
        header = np.fromfile(path, token_files.FILE_HEADER, 1)[0]
        index = np.fromfile(
            path, token_files.INDEX_ENTRY, header["n_documents"], offset=header.nbytes
        )
        assert index["n_tokens"][:-1].sum() <= 20_000
        doc_ids += [
            int(entry["doc_id"]) if entry["has_id"] else None for entry in index
        ]
    assert doc_ids == [doc_id for doc_id, _ in expected]


def test_tokens_are_ranked_by_corpus_frequency(folder, expected):
    token_counts = Counter(token for _, ids in expected for token in ids)
    rank_to_id = np.fromfile(
        folder / "ranks.bin", "<u4", offset=token_files.RANKS_HEADER.itemsize
    ).tolist()
    assert rank_to_id == sorted(range(50_257), key=lambda token: -token_counts[token])


@pytest.mark.parametrize(
    "damage, error",
    [("missing", ValueError), ("cut", PythonException), ("unfinished", OSError)],
)
def test_read_fails_on_missing_or_truncated_files(
    spark, folder, tmp_path, damage, error
):
    for index, path in enumerate(sorted(folder.glob("*.bin"))):
        if (damage, index) not in (("unfinished", 0), ("missing", 1)):
            (tmp_path / path.name).write_bytes(
                path.read_bytes()[: -1 if (damage, index) == ("cut", 1) else None]
            )
    with pytest.raises(error):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, tmp_path):
    args = (
        create_documents_df(spark, []),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        str(tmp_path / "empty"),
    )
    write_token_files(*args)
    assert read_token_files(spark, args[-1]).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)
