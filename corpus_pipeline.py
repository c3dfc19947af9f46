"""Build packed training sequences from raw documents: language filtering, cleaning, deduplication and packing.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the retained rows with the same schema as
``docs``. The first stage drops texts that are null, empty or contain no letters, and the third drops duplicate rows.
Empty input produces no sequences. See the operator docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigentide.llm.jobs import DOCUMENTS, WORD_END_TOKENIZER
from eigentide.llm.language_id import fit_language_model
from eigentide.llm.near_duplicates import drop_near_duplicates
from eigentide.llm.packing import pack_documents
from eigentide.llm.quality_rules import clean_and_filter_documents
from eigentide.llm.tokenizing import resolve_tokenizer_path
from eigentide.sources.scratch import scratch_table
from eigentide.sources.store import Store


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as a labelled corpus language, or all of them if there are no labels."""
    return fit_language_model(docs).keep_identified(docs)


def clean_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines, drop documents that fail the quality rules, and recompute ``n_chars``."""
    return clean_and_filter_documents(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token id checksum and position in a 2048-token sequence."""
    return pack_documents(docs, resolve_tokenizer_path(WORD_END_TOKENIZER)).placed(
        F.crc32("ids").alias("ids_crc32")
    )


STAGES = [
    ("language_id", filter_languages),
    ("quality_rules", clean_texts),
    ("near_duplicates", deduplicate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = Store(spark, sf_dir).read(DOCUMENTS)
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
