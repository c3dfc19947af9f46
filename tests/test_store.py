"""Tests for store transactions and the store's contents after maintenance jobs."""

import json
import shutil
from collections import Counter
from types import SimpleNamespace

import pytest

from eigentide import Store
from eigentide.errors import ConcurrentWrite
from eigentide.sources.scratch import new_scratch_path
from eigentide.sources.tables import CATALOG, LABELS, METADATA, POINTS, STORED_TABLES
from tests.brute_force import load_tables
from tests.support import create_df, collect_rows, write_table


def _read_store_contents(store):
    return [
        Counter(map(repr, collect_rows(store.read(table))))
        for table in (POINTS, METADATA, CATALOG)
    ]


def _read_metadata(store):
    return {
        (row["tsuid"], row["md_name"]): row["md_value"]
        for row in collect_rows(store.read(METADATA))
    }


def test_transactions_are_atomic(spark, tmp_path):
    store = Store(spark, target=str(tmp_path))
    with pytest.raises(KeyError), store.transaction() as txn:
        txn.append(LABELS, create_df(spark, LABELS, [(1, 0, "train")]))
        assert (txn.read(LABELS).count(), store.read(LABELS).count()) == (1, 0)
        raise KeyError
    for list_id, worn in ((2, 0), (3, 0), (2, 1)):
        with store.transaction() as txn:
            txn.merge(LABELS, create_df(spark, LABELS, [(list_id, worn, "test")]))

    reopened = Store(
        spark, target=str(shutil.copytree(tmp_path, tmp_path.with_suffix(".copy")))
    )
    assert reopened.version == 3 and all(
        ".copy" in file for file in reopened.read(LABELS).inputFiles()
    )
    assert sorted(map(tuple, reopened.read(LABELS).collect())) == [
        (2, 1, "test"),
        (3, 0, "test"),
    ]


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, tmp_path):
    writer = Store(spark, target=str(tmp_path))
    stale_writer = Store(spark, target=str(tmp_path))
    with writer.transaction() as txn:
        txn.marks["writer"] = 1
    with pytest.raises(ConcurrentWrite), stale_writer.transaction() as txn:
        txn.marks["writer"] = 2
    stale_writer.refresh()
    assert stale_writer.marks == {"writer": 1}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    def mock_session(conf):
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: conf.get("spark.checkpoint.dir")
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert new_scratch_path(
        mock_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_session({}), "x")


def test_missing_source_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "absent"))


def test_repeated_appends_are_compacted(spark, tmp_path):
    store = Store(spark, target=str(tmp_path))
    for list_id in range(9):
        with store.transaction() as txn:
            txn.append(LABELS, create_df(spark, LABELS, [(list_id, 0, "train")]))
    assert len(store.folders(LABELS)) == 2
    assert sorted(row["list_id"] for row in collect_rows(store.read(LABELS))) == list(
        range(9)
    )
    assert store.at(3).read(LABELS).count() == 3
