"""Test that each pipeline stage's output propagates to the next stage. All documents are synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from eigentide.llm.jobs import DOCUMENTS
from eigentide.sources.scratch import scratch_table
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows, write_table

CLEAN_TEXTS = {
    doc_id: generate_text(doc_id, 300, ("north", "south")[doc_id % 2])
    for doc_id in range(10)
}
TEXTS = {
    **CLEAN_TEXTS,
    10: generate_text(10, 5000),
    12: f"Home | News | Contact\n{generate_text(12, 300)}",
    20: None,
    22: "",
    24: "12345 " * 80,
    30: generate_text(30, 20),
    32: generate_text(32, 300).replace(" ", " | "),
    40: CLEAN_TEXTS[0],
    42: replace_random_words(CLEAN_TEXTS[2], 0, 3),
    44: f"{CLEAN_TEXTS[4]}\nAll rights reserved.",
}
ROWS = [
    (doc_id, text, ("north", "south")[doc_id % 2], None, text and len(text) or 0)
    for doc_id, text in TEXTS.items()
]


def test_each_stage_drops_only_expected_documents(spark):
    documents_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS, [*ROWS, ROWS[1]]).coalesce(2),
        "score",
        "kept",
        "node",
        "ids",
    )
    expected_dtypes = documents_df.dtypes
    remaining_ids = sorted([*TEXTS, 1])
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), rejected_ids in zip(
        filters, ([20, 22, 24], [30, 32], [1, 40, 42, 44]), strict=True
    ):
        documents_df = scratch_table(stage(spark, documents_df, ""))
        for doc_id in rejected_ids:
            remaining_ids.remove(doc_id)
        assert documents_df.dtypes == expected_dtypes
        assert (
            sorted(row["doc_id"] for row in collect_rows(documents_df)) == remaining_ids
        )

    actual = {
        row["doc_id"]: (row["text"], row["n_chars"])
        for row in collect_rows(documents_df)
    }
    assert actual == {
        doc_id: (text, len(text))
        for doc_id, text in {
            **CLEAN_TEXTS,
            10: TEXTS[10],
            12: generate_text(12, 300),
        }.items()
    }
    pieces = collect_rows(pack(spark, documents_df, ""))
    assert sorted(row["doc_id"] for row in pieces if row["piece"] == 0) == remaining_ids
    assert max(row["offset"] + row["length"] for row in pieces) == 2048


def test_filters_accept_non_nullable_and_non_orderable_columns(spark):
    constants = dict(
        text=CLEAN_TEXTS[0], lang="north", source="here", n_chars=len(CLEAN_TEXTS[0])
    )
    columns = (F.lit(value).alias(name) for name, value in constants.items())
    documents_df = spark.range(1, numPartitions=1).select(
        F.col("id").alias("doc_id"), *columns, F.expr("map(1, 2) AS kept")
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents_df, "").collect() == documents_df.collect()


def test_empty_table_returns_no_sequences(spark, tmp_path):
    write_table(tmp_path, DOCUMENTS, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
