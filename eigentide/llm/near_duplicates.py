"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

A signature stores a few bits (one symbol) per MinHash value (Li and König, 2010), so similar texts differ in few
symbols. Each signature is split into chunks. If two signatures differ in at most ``radius`` symbols, then by the
pigeonhole principle they differ in at most ``chunk_errors`` within some chunk (Norouzi, Punjani and Fleet, 2012).
Indexing each chunk under every mask of that many symbols therefore guarantees that such pairs share a bucket.

Signatures within the radius form candidate groups, whose matches are then verified on the full shingle sets.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, combinations, pairwise
from math import ceil, comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eigentide.functions.expressions import exprs
from eigentide.llm.batches import (
    Columns,
    add_computed_columns,
    matrix_to_lists,
    lists_to_matrix,
    to_list_array,
    lengths_to_offsets,
)
from eigentide.llm.linking import Linker, Similarity
from eigentide.llm.words import hash_words, mix64, split_words, window_hashes
from eigentide.operators.joins import attach, join_aggregates, measure
from eigentide.sources.scratch import scratch_table

_SYMBOLS_PER_WORD = 8
_HASH_BATCH_SIZE = 1024

# Sample one in this many signatures up front to detect skewed buckets that must be split.
_LOAD_SAMPLING = 32


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and index settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    A pair exactly at the threshold falls outside the Hamming radius with probability ``miss_chance``; more similar
    pairs are missed far less often. ``block_signatures`` and ``block_shingles`` limit how much a task compares at once.
    """

    percent: int = 80
    shingle_words: int = 5
    n_hashes: int = 160
    bits: int = 8
    chunk_errors: int = 1
    miss_chance: float = 1e-5
    block_signatures: int = 1024
    block_shingles: int = 1 << 18

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and 1 <= self.bits <= 8 and self.shingle_words > 0
        ):
            raise ValueError(
                "percent must be 1 to 100, bits 1 to 8, and shingle_words positive"
            )
        if min(map(len, self.chunks)) <= self.chunk_errors:
            raise ValueError(
                "the signature is too short for this similarity and this many errors per chunk"
            )

    @cached_property
    def radius(self) -> int:
        """The Hamming distance that a pair at the threshold exceeds with probability at most ``miss_chance``."""
        n = self.n_hashes
        p_mismatch = (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        cdf = accumulate(
            comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k) for k in range(n)
        )
        return sum(probability < 1 - self.miss_chance for probability in cdf)

    @cached_property
    def chunks(self) -> list[np.ndarray]:
        """Symbol indices per chunk, split so ``radius`` mismatches leave some chunk with at most ``chunk_errors``."""
        n_chunks = max(
            self.radius // (self.chunk_errors + 1) + 1,
            ceil(self.n_hashes / _SYMBOLS_PER_WORD),
        )
        return np.array_split(np.arange(self.n_hashes), n_chunks)


def find_near_duplicate_groups(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the smallest connected doc_id) and ``kept`` flag.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer words than a shingle has
    one shingle; a null or blank text has none and never matches. Long texts are not truncated. Rows are deduplicated
    by ``doc_id``, keeping the text that sorts last. Rows with a null id are dropped, and other columns are ignored.
    """
    return _assign_components(
        _deduplicate_by_id(documents.select("doc_id", "text")), matching
    )


def drop_near_duplicates(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one unchanged row per document kept by ``find_near_duplicate_groups``, plus all rows with a null id.

    Ties between rows with the same id and text are broken by keeping the row that sorts last when cast to a string.
    """
    unique_docs = _deduplicate_by_id(documents)
    duplicate_ids = (
        _assign_components(unique_docs, matching).where("NOT kept").select("doc_id")
    )
    return attach(
        _wrap_rows(unique_docs), duplicate_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def find_hamming_components(signatures: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return (node, root) for the exact connected components of signatures within Hamming distance ``radius``.

    Singletons are omitted. A ``signature`` has one 64-bit integer per chunk, with a symbol in each of its low bytes.
    """
    mask_structs = (
        f"named_struct('chunk', {chunk}, 'blank', {np.uint64(sum(0xFF << 8 * pos for pos in masked_positions)).view(np.int64)}L)"
        for chunk, symbols in enumerate(matching.chunks)
        for masked_positions in combinations(range(len(symbols)), matching.chunk_errors)
    )
    probes = f"inline(array({', '.join(mask_structs)}))"

    def assign_buckets(df: DataFrame) -> DataFrame:
        bucket_expr = "xxhash64(chunk, blank, signature[chunk] | blank) AS group"
        return df.selectExpr("node", "signature", probes).selectExpr(
            bucket_expr, "node", "1L AS weight"
        )

    sampling_factor = min(
        _LOAD_SAMPLING, ceil(matching.block_signatures / _LOAD_SAMPLING)
    )
    sample = assign_buckets(
        signatures.where(f"pmod(xxhash64(node, 0), {sampling_factor}) = 0")
    )
    estimated_loads = sample.groupBy("group").agg(
        F.expr(f"count(*) * {sampling_factor} AS load")
    )
    linker = Linker(
        lambda blocks: blocks.join(signatures.select("node", "signature"), "node"),
        partial(_make_hamming_matcher, matching.radius),
        matching.block_signatures,
    )
    return linker.components(assign_buckets(signatures), estimated_loads)


def possible_partners(
    texts: DataFrame, matching: MatchConfig, members: DataFrame
) -> DataFrame:
    """Filter out ``members`` (group, node, weight) with too many unshared shingles to reach the threshold.

    ``texts`` holds each node's text, and ``weight`` is its shingle count. A shingle unique to one member of a group
    is in every union with that member and in no intersection, which gives an upper bound on its Jaccard similarity.
    """

    def compute_shingle_column(text_batch: pa.Array) -> Columns:
        shingle_sets = compute_shingle_sets(text_batch, matching.shingle_words)
        return {
            "shingles": to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
            )
        }

    shingled = add_computed_columns(
        attach(texts, members.select("group", "node"), ["node"]),
        compute_shingle_column,
        "shingles array<bigint>",
    )
    by_shingle = shingled.selectExpr(
        "group", "node", "explode(shingles) AS shingle"
    ).groupBy("group", "shingle")
    unshared = by_shingle.agg(*exprs("min(node) AS node", "count(*) AS n_users")).where(
        "n_users = 1"
    )
    unshared_counts = unshared.groupBy("node").agg(F.expr("count(*) AS n_own"))
    with_counts = scratch_table(
        members.join(unshared_counts, "node", "left").fillna(0, "n_own")
    )
    with_group_min = attach(
        with_counts,
        with_counts.groupBy("group").agg(F.expr("min(n_own) AS least_own")),
        ["group"],
    )
    return with_group_min.where(
        f"100 * (weight - n_own) >= {matching.percent} * (weight + least_own)"
    ).select(members.columns)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(words.owners, minlength=len(texts))
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    padded_hashes = np.insert(
        hash_words(words.vocabulary)[words.ids],
        np.repeat(np.cumsum(n_words), padding),
        0,
    )
    shingle_hashes = window_hashes(padded_hashes, width)
    shingle_sets = []
    for start, end in pairwise(lengths_to_offsets(n_words + padding).tolist()):
        shingles = np.sort(shingle_hashes[start : max(start, end - width + 1)])
        shingle_sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return shingle_sets


def _assign_components(documents: DataFrame, matching: MatchConfig) -> DataFrame:
    texts = documents.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS node", "text"
    )
    schema = "n_shingles bigint, fingerprint binary, signature array<bigint>"
    signatures = scratch_table(
        add_computed_columns(
            texts, partial(_compute_signatures, matching), schema
        ).drop("text")
    )

    # Documents with identical shingle sets always match, so only the one with the smallest id enters the join.
    representatives = signatures.where("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles", "signature"
    )
    representatives = scratch_table(representatives.agg(F.min("node").alias("node")))
    candidate_groups = find_hamming_components(representatives, matching).join(
        representatives, "node"
    )
    members = scratch_table(
        candidate_groups.selectExpr("root AS group", "node", "n_shingles AS weight")
    )
    fetch_texts = partial(attach, texts, keys=["node"])
    prune_candidates = partial(possible_partners, texts, matching)
    linker = Linker(
        fetch_texts,
        partial(_make_jaccard_matcher, matching),
        matching.block_shingles,
        prune_candidates,
    )
    roots = linker.components(
        members, members.groupBy("group").agg(*exprs("sum(weight) AS load"))
    )

    fingerprint_roots = representatives.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS root"
    )
    return join_aggregates(
        signatures, fingerprint_roots, ["fingerprint"], "left"
    ).selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "coalesce(root, node) = node AS kept",
    )


def _wrap_rows(documents: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions with temporary columns."""
    return documents.select("doc_id", F.struct("*").alias("row"))


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, scanning that column first so that only texts with duplicate ids are shuffled."""
    duplicate_ids = measure(
        documents.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .drop("count")
    )
    if not duplicate_ids.n_rows:
        return documents
    unique_rows, duplicate_rows = (
        attach(_wrap_rows(documents), duplicate_ids, ["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(
            F.desc("row.text"), F.desc(F.expr("string(row)"))
        )
    )
    return unique_rows.union(
        duplicate_rows.withColumn("place", row_number).where("place = 1").drop("place")
    ).select("row.*")


def _compute_signatures(matching: MatchConfig, texts: pa.Array) -> Columns:
    shingle_sets = compute_shingle_sets(texts, matching.shingle_words)
    # Shingles are already hashed, so multiplying by an odd number is enough to get a new random permutation.
    multipliers = (
        mix64(np.arange(1, matching.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)[
            :, None
        ]
        | 1
    )
    minhashes = np.full(
        (len(shingle_sets), matching.n_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for text_minhashes, shingles in zip(minhashes, shingle_sets):
        for start in range(0, len(shingles), _HASH_BATCH_SIZE):
            permuted = multipliers * shingles[start : start + _HASH_BATCH_SIZE].astype(
                np.uint32
            )
            np.minimum(text_minhashes, permuted.min(axis=1), out=text_minhashes)
    symbols = mix64(minhashes.astype(np.uint64)) >> (64 - matching.bits)
    signatures = np.zeros(
        (len(shingle_sets), len(matching.chunks), _SYMBOLS_PER_WORD), np.uint8
    )
    for chunk, symbol_indices in enumerate(matching.chunks):
        signatures[:, chunk, : len(symbol_indices)] = symbols[:, symbol_indices]
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "signature": matrix_to_lists(signatures.view("<i8")[:, :, 0]),
    }


def _make_hamming_matcher(radius: int, block: pa.RecordBatch) -> Similarity:
    symbols = lists_to_matrix(block["signature"]).view(np.uint8)

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count(
                (symbols[candidates] != symbols[query]).view(np.uint64)
            ).sum(axis=1)
            <= radius
        )

    return is_similar


def _make_jaccard_matcher(matching: MatchConfig, block: pa.RecordBatch) -> Similarity:
    shingle_sets = compute_shingle_sets(block["text"], matching.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    codes, distinct_shingles = pd.factorize(np.concatenate(shingle_sets))
    encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])
    in_query = np.zeros(len(distinct_shingles), np.int32)

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        in_query[encoded_sets[query]] = 1
        hits = in_query[
            np.concatenate(
                [encoded_sets[candidate] for candidate in candidates.tolist()]
            )
        ]
        in_query[encoded_sets[query]] = 0
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= matching.percent * (
            sizes[query] + sizes[candidates] - intersection_sizes
        )

    return is_similar
