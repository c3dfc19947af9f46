"""Read and write a corpus as binary files of frequency-ranked, variable-byte encoded token ids.

The most frequent id in the corpus is stored as 0, the next as 1, and so on, so most tokens take one byte. The
codec is Stream VByte (Lemire, Kurz and Rupp, 2018): each value takes one to four data bytes, and the lengths of four
values are stored separately in one control byte, which reduces decoding to table lookups.

Folder layout (all numbers are little-endian):

- ``tokens-<range>-<part>.bin``, with names that sort in document order: a ``FILE_HEADER``, one ``INDEX_ENTRY``
  per document, all control bytes, then all data bytes. Each document starts at a new control byte.
- ``ranks.bin``, written last as the commit marker: a ``RANKS_HEADER``, then the token id for each rank.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigentide.llm.batches import (
    Columns,
    add_computed_columns,
    find_equal_runs,
    map_slices,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from eigentide.llm.tokenizing import ID_TYPE, load_tokenizer
from eigentide.operators.joins import measure
from eigentide.sources import files
from eigentide.sources.scratch import scratch_table

MAGIC = b"EIGTOK01"
FILE_HEADER = np.dtype([("magic", "S8"), ("start", "<i8"), ("n_documents", "<i8")])
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("n_data_bytes", "<u4")]
)
RANKS_HEADER = np.dtype([("magic", "S8"), ("n_files", "<i8")])

# Maximum number of doc_id range partitions written in parallel. Each adds 16 bytes of broadcast data.
MAX_RANGES = 100_000

# Lookup tables keyed by control byte: the lengths and offsets of its four values, and which of their 16 bytes are stored.
_BYTE_LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3) + 1
_BYTE_OFFSETS = _BYTE_LENGTHS.cumsum(axis=1) - _BYTE_LENGTHS
_IS_STORED_BYTE = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)
_VALUE_MASKS = (256**_BYTE_LENGTHS - 1).astype(ID_TYPE)

_DECODE_BATCH_SIZE = 1 << 18
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int = 0,
    file_tokens: int = 1 << 24,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    Documents are never split, so a file holds at most ``file_tokens`` ids plus the remainder of its last document.
    Null text is treated as empty. Null doc_ids sort first, duplicate doc_ids are written once per row, and other
    columns are ignored. Empty input produces a folder with no token files. The folder must be on a file system that
    all executors can access and Arrow can write to. Task retries are idempotent: same bytes, same file names.
    """
    spark = documents.sparkSession
    get_encoder, vocab_size = load_tokenizer(spark, tokenizer_path)
    folder_uri = files.create_folder(spark, folder)
    id_dtype = np.min_scalar_type(max(vocab_size - 1, end_id))

    def tokenize(texts: pa.Array) -> Columns:
        ids, offsets = get_encoder().encode(texts, end_id)
        return {
            "ids": pack_binary(ids.astype(id_dtype), offsets),
            "n_tokens": np.diff(offsets),
        }

    tokens_df = add_computed_columns(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text"),
        tokenize,
        "ids binary, n_tokens bigint",
    )
    encoded = measure(
        tokens_df.drop("text"),
        partial(scratch_table, compression="zstd"),
        total="sum(n_tokens)",
    )
    rank_to_id = _rank_by_frequency(
        encoded.frame, id_dtype, max(vocab_size, end_id + 1)
    )
    n_ranges = max(
        ceil(1.2 * (encoded.figures["total"] or 0) / file_tokens),
        spark.sparkContext.defaultParallelism,
    )
    boundaries = _compute_range_boundaries(encoded.frame, min(n_ranges, MAX_RANGES))
    broadcast_lookups = spark.sparkContext.broadcast(
        (np.argsort(rank_to_id).astype(ID_TYPE), boundaries)
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        id_to_rank, range_boundaries = broadcast_lookups.value
        for batch in batches:
            ids, offsets = unpack_binary(batch["ids"], id_dtype)
            control, data = encode_values(id_to_rank[ids], offsets)
            range_indices = _get_range_indices(batch["doc_id"], range_boundaries)
            yield dict(
                range=range_indices,
                doc_id=batch["doc_id"],
                n_tokens=batch["n_tokens"],
                control=control,
                data=data,
            )

    schema = "range int, doc_id bigint, n_tokens bigint, control binary, data binary"
    sorted_df = (
        map_slices(encoded.frame, compress, schema, "ids")
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("doc_id", "n_tokens", "control", "data")
    )
    n_files = _write_ranges(
        sorted_df,
        _compute_range_offsets(encoded.frame, boundaries),
        folder_uri,
        file_tokens,
    )
    header = np.array((MAGIC, n_files), RANKS_HEADER)
    files.create_file_atomically(
        spark,
        f"{folder}/ranks.bin",
        header.tobytes() + rank_to_id.astype(ID_TYPE).tobytes(),
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. An incomplete folder or a corrupt file raises an error.
    """
    ranks_bytes = files.read_bytes(spark, f"{folder}/ranks.bin")
    n_files = _read_header(ranks_bytes, RANKS_HEADER)["n_files"]
    rank_to_id = np.frombuffer(ranks_bytes, ID_TYPE, offset=RANKS_HEADER.itemsize)
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "tokens-*.bin")
        .load(folder)
    )
    if len(files_df.inputFiles()) != n_files:
        raise ValueError(f"{folder} should hold {n_files} token files")

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for content in chain.from_iterable(batch["content"] for batch in batches):
            yield from _read_file(content.as_buffer(), rank_to_id)

    return map_slices(
        files_df.select("content"), decode_files, _DOCUMENTS_SCHEMA, "content"
    )


def encode_values(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each sequence of 32-bit values as control and data bytes, zero-padding it to a multiple of four values."""
    counts = np.diff(offsets)
    groups = np.insert(values, np.repeat(offsets[1:], -counts % 4), 0).reshape(-1, 4)
    codes = (groups > 0xFF).view(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = (
        groups.view(np.uint8)
        .ravel()
        .compress(_IS_STORED_BYTE.take(control, axis=0).ravel())
    )
    group_offsets = lengths_to_offsets((counts + 3) // 4)
    return pack_binary(control, group_offsets), pack_binary(
        data, lengths_to_offsets(_BYTE_LENGTHS.sum(axis=1)[control])[group_offsets]
    )


def decode_values(
    control: np.ndarray, data: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Decode concatenated Stream VByte sequences with lengths ``counts``, dropping the padding."""
    byte_offsets = lengths_to_offsets(_BYTE_LENGTHS.sum(axis=1)[control])[
        :-1, None
    ] + _BYTE_OFFSETS.take(control, axis=0)
    uint32_view = np.ndarray(
        len(data), ID_TYPE, np.append(data, np.zeros(3, np.uint8)), strides=1
    )
    values = uint32_view.take(byte_offsets) & _VALUE_MASKS.take(control, axis=0)
    padding = -counts % 4
    return np.delete(
        values, concat_ranges(np.cumsum(counts + padding) - padding, padding)
    )


def _rank_by_frequency(
    encoded_df: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Return all vocabulary ids sorted by descending frequency, breaking ties by ascending id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                unpack_binary(batch["ids"], id_dtype)[0], minlength=vocab_size
            )
        yield {"id": np.flatnonzero(counts), "amount": counts[counts > 0]}

    counts = _sum_by_id(
        map_slices(
            encoded_df.select("ids"), count_tokens, "id bigint, amount bigint", "ids"
        ),
        vocab_size,
    )
    return np.argsort(-counts, kind="stable")


def _compute_range_boundaries(encoded_df: DataFrame, n_ranges: int) -> np.ndarray:
    """Return inclusive doc_id upper bounds for ranges of similar size. Computed once, so task retries are consistent."""
    percentiles = np.arange(1, n_ranges + 1) / n_ranges
    quantiles = F.percentile_approx(
        "doc_id", F.lit(percentiles), max(10_000, 4 * n_ranges)
    )
    return np.unique(
        np.array(encoded_df.select(quantiles).first()[0] or [], np.int64)[:-1]
    )


def _get_range_indices(doc_ids: pa.Array, boundaries: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        boundaries, doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
    )


def _compute_range_offsets(encoded_df: DataFrame, boundaries: np.ndarray) -> np.ndarray:
    """Return the starting token offset of each range."""

    def assign_ranges(doc_ids: pa.Array) -> pa.Array:
        return pa.array(_get_range_indices(doc_ids, boundaries))

    sizes_df = encoded_df.select(
        F.arrow_udf(assign_ranges, "bigint")("doc_id").alias("id"),
        F.col("n_tokens").alias("amount"),
    )
    return lengths_to_offsets(_sum_by_id(sizes_df, len(boundaries) + 1))


def _sum_by_id(df: DataFrame, n_ids: int) -> np.ndarray:
    """Sum ``amount`` by ``id`` into a dense array of length ``n_ids``."""
    sums = df.groupBy("id").agg(F.sum("amount").alias("total")).toArrow()
    totals = np.zeros(n_ids, np.int64)
    totals[sums["id"].to_numpy()] = sums["total"].to_numpy()
    return totals


def _write_ranges(
    sorted_df: DataFrame, range_offsets: np.ndarray, folder_uri: str, file_tokens: int
) -> int:
    """Write each range partition, buffering one file at a time per task, and return the number of files."""

    def split_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, pa.RecordBatch]]:
        token_offset = 0
        for batch in batches:
            offsets = token_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
            for span in find_equal_runs(offsets[:-1] // file_tokens):
                yield offsets[span.start] // file_tokens, offsets[span.start], batch[
                    span
                ]
            token_offset = offsets[-1]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file_index, chunks in groupby(split_by_file(batches), itemgetter(0)):
            _, offsets, file_batches = zip(*chunks)
            range_index = file_batches[0]["range"][0].as_py()
            file_name = f"tokens-{range_index:06d}-{file_index:08d}.bin"
            _write_file(
                folder_uri,
                file_name,
                range_offsets[range_index] + offsets[0],
                pa.concat_batches(file_batches),
            )
            yield {"name": [file_name]}

    return map_slices(sorted_df, write_partition, "name string", "data").count()


def _write_file(
    folder_uri: str, file_name: str, start: int, batch: pa.RecordBatch
) -> None:
    index = np.empty(len(batch), INDEX_ENTRY)
    index["doc_id"], index["has_id"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_valid(),
    )
    index["n_tokens"], index["n_data_bytes"] = batch["n_tokens"], pc.binary_length(
        batch["data"]
    )
    header = np.array((MAGIC, start, len(batch)), FILE_HEADER)
    fs, path = FileSystem.from_uri(folder_uri.replace("s3a://", "s3://", 1))
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream:
        for section in (
            header.tobytes(),
            index.tobytes(),
            unpack_binary(batch["control"])[0],
            unpack_binary(batch["data"])[0],
        ):
            stream.write(section)
    fs.move(temp_path, f"{path}/{file_name}")


def _read_header(content: bytes | pa.Buffer, header_dtype: np.dtype) -> np.void:
    if len(content) < header_dtype.itemsize or bytes(content[: len(MAGIC)]) != MAGIC:
        raise ValueError("not a token file")
    return np.frombuffer(content, header_dtype, 1)[0]


def _read_file(content: pa.Buffer, rank_to_id: np.ndarray) -> Iterator[Columns]:
    header = _read_header(content, FILE_HEADER)
    index = np.frombuffer(
        content, INDEX_ENTRY, header["n_documents"], FILE_HEADER.itemsize
    )
    counts = index["n_tokens"].astype(np.int64)
    token_offsets = lengths_to_offsets(counts)
    control_offsets = (
        FILE_HEADER.itemsize + index.nbytes + lengths_to_offsets((counts + 3) // 4)
    )
    data_offsets = control_offsets[-1] + lengths_to_offsets(index["n_data_bytes"])
    if data_offsets[-1] != len(content):
        raise ValueError("a token file does not have the size that its index states")
    raw_bytes = np.frombuffer(content, np.uint8)
    for span in find_equal_runs(token_offsets[:-1] // _DECODE_BATCH_SIZE):
        control, data = (
            raw_bytes[byte_offsets[span.start] : byte_offsets[span.stop]]
            for byte_offsets in (control_offsets, data_offsets)
        )
        yield {
            "doc_id": pa.array(
                index["doc_id"][span].copy(), mask=~index["has_id"][span]
            ),
            "start": header["start"] + token_offsets[span],
            "n_tokens": counts[span],
            "ids": pack_binary(
                rank_to_id.take(decode_values(control, data, counts[span])),
                lengths_to_offsets(counts[span]),
            ),
        }
