"""Predefined jobs that run on a directory containing the ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eigentide.llm import (
    language_id,
    packing,
    quality_classifier,
    sentence_pieces,
    sharding,
    token_files,
)
from eigentide.llm.near_duplicates import MatchConfig, find_near_duplicate_groups
from eigentide.llm.quality_rules import clean_lines
from eigentide.llm.tokenizing import resolve_tokenizer_path
from eigentide.llm.vector_search import build_index
from eigentide.sources.scratch import new_scratch_path
from eigentide.sources.store import Store
from eigentide.sources.tables import EMBEDDINGS, Table

DOCUMENTS = Table(
    "documents",
    dict(
        doc_id="bigint", text="string", lang="string", source="string", n_chars="bigint"
    ),
    ("doc_id",),
)
QUALITY_LABELS = Table("labels", dict(doc_id="bigint", quality="int"), ("doc_id",))

# Vocabulary files expected in ``tokenizer_dir``.
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_END_TOKENIZER = "word_bpe_49k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 80% of documents that are not ``held_out``.

    Returns one row per document, with lang_pred (``und`` for text without letters) and a score from 0 to 1.
    """
    documents = (
        Store(spark, data_dir).read(DOCUMENTS).withColumn("held_out", _in_fold(0, 5))
    )
    model = language_id.fit_language_model(documents.where("NOT held_out"))
    return model.identify(documents).select("doc_id", "held_out", "lang_pred", "score")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove menus, notices and badly punctuated lines from each document and flag whether enough text remains.

    Returns one row per document, with word and repetition counts, the kept flag and clean_text.
    """
    return clean_lines(
        Store(spark, data_dir).read(DOCUMENTS).select("doc_id", "text")
    ).drop("text")


def classify_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality by a vote of similar labelled documents, with 25% of the labels ``held_out``.

    Returns one row per document, with a score from 0 to 1; predicted is 1 if the score is at least the threshold.
    """
    store = Store(spark, data_dir)
    is_held_out = _in_fold(2, 4)
    documents = store.read(DOCUMENTS)
    model = quality_classifier.fit_quality_model(
        documents, store.read(QUALITY_LABELS).where(~is_held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Group documents that share most of their five-word shingles, directly or transitively.

    Returns one row per document, with n_shingles, component_id (its group's minimum id) and kept (true for that id).
    """
    return find_near_duplicate_groups(
        Store(spark, data_dir).read(DOCUMENTS), MatchConfig(percent)
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose vec_id is divisible by 100.

    Returns one row per query_id and rank, with the neighbour's vec_id and its Euclidean distance as score.
    """
    embeddings = Store(spark, data_dir).read(EMBEDDINGS)
    return build_index(embeddings).search(embeddings.where("vec_id % 100 = 0"))


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and verify them by decoding.

    Returns one row per document, with ids, n_pieces and round_trip (true if the ids decode to the original text).
    """
    model_path = resolve_tokenizer_path(SENTENCE_PIECE_MODEL, tokenizer_dir)
    encoded_df = sentence_pieces.encode_pieces(
        Store(spark, data_dir).read(DOCUMENTS), model_path, verify=True
    )
    return encoded_df.selectExpr(
        "doc_id", "ids", "array_size(ids) AS n_pieces", "round_trip"
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    tokens_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents to binary files, ordered by doc_id, and read them back.

    Returns one row per stored document, with start (its token offset), n_tokens and a checksum of its ids.
    """
    output_dir = tokens_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        Store(spark, data_dir).read(DOCUMENTS), tokenizer_path, output_dir
    )
    stored_df = token_files.read_token_files(spark, output_dir)
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def pack_corpus(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few 2048-token sequences as possible, splitting only documents over that length.

    Returns one row per document chunk, with its start, length, checksum, sequence_id and offset.
    """
    tokenizer_path = resolve_tokenizer_path(WORD_END_TOKENIZER, tokenizer_dir)
    packed = packing.pack_documents(
        Store(spark, data_dir).read(DOCUMENTS), tokenizer_path
    )
    return packed.placed(F.crc32("ids").alias("ids_crc32"))


def shard_corpus(
    spark: SparkSession,
    data_dir: str,
    shards_dir: str | None = None,
    n_shards: int = 32,
) -> DataFrame:
    """Write all documents to balanced shards and read them back. Adding shards reassigns few documents.

    Returns one row per stored document, with its lookup table slot, its shard and a checksum of its text.
    """
    shard_names = [f"shard-{index:05d}" for index in range(n_shards)]
    assigned_df = sharding.assign_shards(
        Store(spark, data_dir).read(DOCUMENTS), "doc_id", shard_names
    )
    stored_df = sharding.write_shards(
        assigned_df, shards_dir or new_scratch_path(spark, "shards")
    )
    return stored_df.selectExpr("doc_id", "slot", "shard", "crc32(text) AS text_crc32")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
