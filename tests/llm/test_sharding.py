"""Test that the shard lookup table is balanced and stable, and that rows are written to their assigned shards."""

from collections import Counter

import pytest

from eigentide.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import configured, collect_rows

SHARDS = [f"{number:02d}" for number in range(20)]


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(SHARDS, 5003)
    assert set(Counter(lookup_table).values()) == {250, 251}
    assert lookup_table == build_lookup_table(SHARDS[::-1], 5003)


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    reassignments = [
        new
        for old, new in zip(
            build_lookup_table(SHARDS), build_lookup_table([*SHARDS, "new"])
        )
        if old != new
    ]
    assert reassignments.count("new") == 65_537 // 21
    assert len(reassignments) - reassignments.count("new") < 0.01 * 65_537


@pytest.mark.parametrize(
    "shards, n_slots",
    [([], 7), (["a", "a"], 7), ([""], 7), (SHARDS, 19), (SHARDS, 121)],
)
def test_rejects_invalid_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, n_slots)


def test_rows_are_written_to_assigned_shards(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000), "twice", "twice", "no id"]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts, [*range(len(texts) - 3), -1, -1, None]),
        "slot",
        "shard",
    )
    rows = collect_rows(
        write_shards(
            assign_shards(documents_df, "doc_id", SHARDS, 211), str(tmp_path / "shards")
        )
    )
    assert Counter(row["text"] for row in rows) == Counter(texts)
    assert all(
        row["shard"] == build_lookup_table(SHARDS, 211)[row["slot"]] for row in rows
    )
    assert len({row["shard"] for row in rows if row["doc_id"] == -1}) == 1
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={row['shard']}" for row in rows
    }


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "'hot' AS source", "sha2(string(id), 256) AS text"
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        written_df = write_shards(
            assign_shards(skewed_df, "source", SHARDS, 211), str(tmp_path / "shards")
        )
    assert written_df.count() == 40_000 and len(written_df.inputFiles()) >= 4


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_shards(
        assign_shards(create_documents_df(spark, []), "doc_id", SHARDS, 211),
        str(tmp_path / "none"),
    ).isEmpty()
