"""Tests for data skew handling and predicate pushdown."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from eigentide.operators.alignment import check_declared_alignment
from eigentide.operators.assembly import build_list_blocks
from eigentide.operators.graphs import connected_components
from eigentide.operators.joins import attach, salted_join, join_aggregates, measure
from eigentide.operators.ordering import add_row_number_by_time
from eigentide.operators.requests import (
    TABLE_CHECKS,
    look_up_alignment,
    look_up_arguments,
)
from eigentide.plans import analysis, preparation
from eigentide.settings import BROADCAST_BYTES
from eigentide.sources.tables import LISTS, POINTS
from tests.support import configured, executed_plans, create_df, collect_rows

# Lower the AQE thresholds so that a few thousand rows with the same key count as skew.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id % 1001) AS key", "id AS ts"
    )


def _get_max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def _get_query_plan(df, capsys):
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 20_000])
def test_attach_matches_plain_join(spark, skewed, how, limit):
    facts_df = skewed.union(spark.sql("SELECT NULL, -1"))
    lookup_df = spark.range(0, 1200).selectExpr("id div 2 AS key", "id AS label")
    with configured(spark, {BROADCAST_BYTES.key: limit}):
        actual_df = attach(facts_df, lookup_df, ["key"], how)
        expected_df = facts_df.join(lookup_df, "key", how)
    assert sorted(map(repr, collect_rows(actual_df))) == sorted(
        map(repr, collect_rows(expected_df))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    facts_df = skewed.union(spark.sql("SELECT NULL, -1"))
    lookup_df = spark.range(0, 1200).selectExpr("id div 2 AS key", "id AS label")
    actual_df = salted_join(facts_df, lookup_df, "key", "ts", how)
    expected_df = facts_df.join(lookup_df, "key", how)
    assert sorted(map(repr, collect_rows(actual_df))) == sorted(
        map(repr, collect_rows(expected_df))
    )


def test_hot_key_is_distributed_across_partitions(spark, as_if_huge, skewed):
    with configured(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    ):
        lookup_df = spark.range(1001).selectExpr("id AS key")
        assert _get_max_partition_fraction(skewed.join(lookup_df, "key")) > 0.5
        assert _get_max_partition_fraction(attach(skewed, lookup_df, ["key"])) < 0.2
        assert (
            _get_max_partition_fraction(salted_join(skewed, lookup_df, "key", "ts"))
            < 0.2
        )
        assert (
            _get_max_partition_fraction(
                add_row_number_by_time(
                    skewed.withColumn("ts", F.expr("ts * 100")), ["key"]
                )
            )
            < 0.2
        )


def test_high_fanout_key_is_distributed_across_partitions(spark, as_if_huge):
    facts_df = spark.range(20_000).selectExpr("id % 100 AS key", "id AS ts")
    lookup_df = spark.range(2100).selectExpr(
        "if(id < 100, id, 0) AS key", "id AS list_id"
    )
    with configured(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    ):
        assert _get_max_partition_fraction(attach(facts_df, lookup_df, ["key"])) < 0.2


def test_points_are_scanned_only_twice_with_split_lists_and_no_broadcast(
    spark, awkward_dir, as_if_huge
):
    with executed_plans(spark) as plans:
        analysis.denoise_series(spark, awkward_dir).write.format("noop").mode(
            "append"
        ).save()
    assert sum(plan.count("ts_points.parquet") for plan in plans) == 2


@pytest.mark.parametrize(
    "limit, shuffled_by",
    [(160_000, []), (80_000, ["ShuffledHash"]), (8_000, ["SortMerge"])],
)
def test_join_strategy_depends_on_broadcast_threshold(
    spark, skewed, capsys, limit, shuffled_by
):
    lookup = measure(
        spark.range(100).selectExpr(
            "id AS key", "array_repeat(array_repeat(1D, 10), 10) AS matrix"
        )
    )
    assert 100 * 800 < lookup.n_bytes < 100 * 1600
    with configured(spark, {BROADCAST_BYTES.key: limit}):
        plan = _get_query_plan(attach(skewed, lookup, ["key"]).drop("matrix"), capsys)
    assert [
        strategy for strategy in ("ShuffledHash", "SortMerge") if strategy in plan
    ] == shuffled_by


def test_join_aggregates_allows_aqe_skew_join(spark, as_if_huge, skewed, capsys):
    counts_df = skewed.groupBy("key").count()
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" not in _get_query_plan(skewed.join(counts_df, "key"), capsys)
        assert "skew=true" in _get_query_plan(
            join_aggregates(skewed, counts_df, ["key"]), capsys
        )


def test_validation_uses_skew_joins_for_hot_lists_table_names_and_series(
    spark, as_if_huge, skewed, capsys
):
    def get_skew_join_keys(df):
        df.collect()
        df.explain()
        return set(re.findall(r"Join\(skew=true\) \[(\w+)#", capsys.readouterr().out))

    requests = skewed.selectExpr(
        "ts AS request_id", "key AS list_id", "string(key) AS table_name"
    )
    lists = skewed.selectExpr(
        "ts AS list_id", "array(struct(string(key) AS tsuid)) AS entries"
    )
    tables = spark.range(1001).selectExpr("string(id) AS table_name")
    metadata = spark.range(1001).selectExpr(
        "string(id) AS tsuid", "'start_date' AS md_name", "'0' AS md_value"
    )
    with configured(
        spark,
        {
            **LOW_SKEW_THRESHOLD_CONF,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        },
    ):
        assert get_skew_join_keys(
            look_up_arguments(requests, lists, None, tables, TABLE_CHECKS)
        ) == {"list_id", "table_name"}
        assert get_skew_join_keys(check_declared_alignment(lists, metadata)) == {
            "tsuid"
        }
        assert get_skew_join_keys(look_up_alignment(requests, lists, metadata)) == {
            "list_id",
            "tsuid",
        }


def test_block_size_is_bounded_under_bursts_and_repeated_overwrites(spark, as_if_huge):
    burst_df = spark.range(30_000).selectExpr(
        "id AS write_id", "string(id % 3) AS tsuid", "id div 3 AS ts", "1D AS val"
    )
    overwrites_df = spark.range(30_000, 45_000).selectExpr("id", "'0'", "5L", "2D")
    lists_df = create_df(
        spark, LISTS, [(1, "hot", [{"tsuid": tsuid} for tsuid in "012"])]
    )
    sizes_df = build_list_blocks(
        burst_df.union(overwrites_df), lists_df
    ).split.selectExpr("3 * size(rows) AS n")
    max_size, total_size = sizes_df.selectExpr("max(n)", "sum(n)").first()
    assert max_size <= 400 and total_size == 30_000


def test_scans_prune_columns_and_push_down_metadata_filter(spark, sample_dir, capsys):
    plan = _get_query_plan(preparation.find_series_holes(spark, sample_dir), capsys)
    assert "EqualTo(md_name,qual_ref_period)" in plan
    assert "written_at" not in plan and "md_type" not in plan and "Python" not in plan


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [f"c{i:03d}" for i in np.random.default_rng(5).permutation(60)]
    edges = [
        *zip(chain, chain[1:]),
        *((f"s{leaf:03d}", "z") for leaf in range(300)),
        ("alone", "alone"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    expected = {
        node: "c000" if node in chain else "s000"
        for edge in edges[:-1]
        for node in edge
    }
    assert {row["node"]: row["root"] for row in collect_rows(components_df)} == expected
