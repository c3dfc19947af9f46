"""A set of Parquet tables with atomic multi-table commits.

A store treats ``<source>/<table>.parquet`` as read-only. Changes are written to new folders under
``<target>/<table>/``, and a numbered commit file then lists the folders that make up each changed table.
Files are never overwritten or deleted, and uncommitted output from an interrupted job is invisible to readers.
Appended folders are compacted in tiers, eight at a time, so a table's folder count is logarithmic in its appends.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from eigentide.errors import ConcurrentWrite
from eigentide.sources import files
from eigentide.sources.scratch import new_scratch_path
from eigentide.sources.tables import Table

# Placeholder for a table's source folder in a commit file's folder lists.
_SOURCE_MARKER = "<source>"

_FOLDERS_PER_MERGE = 8

# The Parquet v2 writer delta-encodes timestamps and write ids.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class Snapshot:
    """A view of the tables at one version. ``marks`` holds key-value metadata committed with that version."""

    def __init__(self, spark: SparkSession, source: str | None, target: str):
        self.spark = spark
        self.source = source
        self.target = target
        self.version = 0
        self.marks: dict[str, int | str] = {}
        self._folders: dict[str, list[str]] = {}

    def folders(self, table: Table) -> list[str]:
        """Return the table's Parquet folders, oldest first. Paths are relative so that a store can be moved."""
        if table.name in self._folders:
            return self._folders[table.name]
        return (
            [_SOURCE_MARKER]
            if self.source
            and files.exists(self.spark, self._path(table, _SOURCE_MARKER))
            else []
        )

    def paths(self, table: Table) -> list[str]:
        """Return the full paths of the table's folders. Target folders that no table references can be expired."""
        return [self._path(table, folder) for folder in self.folders(table)]

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. The result is empty if the table was never written."""
        return self.scan(table, self.folders(table))

    def read_changes(self, table: Table) -> DataFrame:
        """Read only the data written by transactions, excluding the source folder."""
        return self.scan(
            table,
            [folder for folder in self.folders(table) if folder != _SOURCE_MARKER],
        )

    def source_bytes(self, table: Table) -> int:
        """Return the size in bytes of the table's source folder, or 0 if the table does not reference it."""
        return (
            files.size(self.spark, self._path(table, _SOURCE_MARKER))
            if _SOURCE_MARKER in self.folders(table)
            else 0
        )

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given folders with the table's declared schema."""
        reader = self.spark.read.schema(table.schema)
        paths = [self._path(table, folder) for folder in folders]
        if paths and table.partitioned_by:
            return (
                reader.option("basePath", f"{self.target}/{table.name}")
                .parquet(*paths)
                .select(*table.columns)
            )
        if paths:
            return reader.parquet(*paths)
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in table.columns.items()
        )
        return self.spark.sql(f"SELECT {null_columns} WHERE false")

    def _path(self, table: Table, folder: str) -> str:
        return (
            f"{self.source}/{table.name}.parquet"
            if folder == _SOURCE_MARKER
            else f"{self.target}/{folder}"
        )


class Transaction(Snapshot):
    """The uncommitted next version of a store. Reads include the transaction's own writes."""

    def __init__(self, store: "Store"):
        super().__init__(store.spark, store.source, store.target)
        self.version = store.version + 1
        self.marks = dict(store.marks)
        self._folders = dict(store._folders)
        self._after_write = store.after_write

    def append(
        self,
        table: Table,
        df: DataFrame,
        tidy: Callable[[DataFrame], DataFrame] | None = None,
        extra: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Append rows to the table and return them as stored. ``tidy`` transforms the rows during compaction.

        ``extra`` declares additional columns, which are retained until their files are compacted or replaced.
        """
        appended_df = self._write(
            table, df, self.folders(table), f"{self._new_folder(table)}.0", extra
        )
        for level in count():
            older, latest = (
                self.folders(table)[:-_FOLDERS_PER_MERGE],
                self.folders(table)[-_FOLDERS_PER_MERGE:],
            )
            if (
                sum(folder.endswith(f".{level}") for folder in latest)
                < _FOLDERS_PER_MERGE
            ):
                return appended_df
            merged_df = self.scan(table, latest)
            self._write(
                table,
                tidy(merged_df) if tidy else merged_df,
                older,
                f"{self._new_folder(table)}.{level + 1}",
            )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows as stored."""
        return self._write(table, df, [], self._new_folder(table))

    def split(
        self,
        df: DataFrame,
        condition: str,
        matched_table: Table,
        unmatched_table: Table,
    ) -> None:
        """Replace two tables in one pass over ``df``: one with rows matching ``condition``, one with the rest."""
        folder = self._new_folder(matched_table)
        routed_df = df.selectExpr(
            "*",
            f"if({condition}, '{matched_table.name}', '{unmatched_table.name}') AS part",
        )
        columns = {**matched_table.columns, **unmatched_table.columns, "part": "string"}
        writer = _cast_to_schema(routed_df, columns).write.options(**PARQUET_OPTIONS)
        writer.partitionBy("part").parquet(self._path(matched_table, folder))
        for table in (matched_table, unmatched_table):
            partition = f"{folder}/part={table.name}"
            self._record(
                table,
                (
                    [partition]
                    if files.exists(self.spark, self._path(table, partition))
                    else []
                ),
            )

    def merge(self, table: Table, updates_df: DataFrame) -> DataFrame:
        """Upsert ``updates_df`` by key, rewriting the whole table, and return the updated table."""
        unchanged_df = self.read(table).join(updates_df, list(table.key), "left_anti")
        return self.replace(
            table, unchanged_df.unionByName(updates_df.select(*table.columns))
        )

    def concurrently(self, *write_fns: Callable[[], object]) -> list:
        """Run writes to different tables in parallel, so that small writes don't leave the cluster idle."""
        with ThreadPoolExecutor(len(write_fns)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_fn))
                for write_fn in write_fns
            ]
            return [future.result() for future in futures]

    def _new_folder(self, table: Table) -> str:
        # Partition discovery across multiple folders requires the folders themselves to use key=value names.
        return f"{table.name}/{'write=' if table.partitioned_by else ''}{self.version:08d}-{uuid.uuid4().hex}"

    def _write(
        self,
        table: Table,
        df: DataFrame,
        retained: Sequence[str],
        folder: str,
        extra: Mapping[str, str] | None = None,
    ) -> DataFrame:
        writer = _cast_to_schema(df, {**table.columns, **(extra or {})}).write.options(
            **PARQUET_OPTIONS
        )
        writer.parquet(
            self._path(table, folder), partitionBy=list(table.partitioned_by)
        )
        self._record(table, [*retained, folder])
        return self.scan(table, [folder])

    def _record(self, table: Table, folders: list[str]) -> None:
        self._folders[table.name] = folders
        if self._after_write:
            self._after_write(table)


def _cast_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"CAST({column} AS {dtype}) AS {column}" for column, dtype in columns.items())
    )


class Store(Snapshot):
    """The latest committed version of the tables in ``source``, with changes stored in ``target``.

    ``target`` defaults to a new folder in the shared scratch space. ``after_write`` is called
    with each table that a transaction has written, for example to report progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | None = None,
        target: str | None = None,
        after_write: Callable[[Table], None] | None = None,
    ):
        if source and not files.exists(spark, source):
            raise FileNotFoundError(source)
        super().__init__(spark, source, target or new_scratch_path(spark, "store"))
        self.after_write = after_write
        if target:
            self.refresh()

    def refresh(self) -> None:
        """Load the latest version, including commits made through other ``Store`` instances."""
        latest_version, step = self.version, 1
        while step:
            if files.exists(self.spark, self._commit_file(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version > self.version:
            vars(self).update(vars(self.at(latest_version)))

    def at(self, version: int) -> Snapshot:
        """Return a snapshot of the tables as of ``version`` (time travel)."""
        commit = json.loads(files.read_bytes(self.spark, self._commit_file(version)))
        snapshot = Snapshot(self.spark, self.source, self.target)
        snapshot.version, snapshot.marks, snapshot._folders = (
            version,
            commit["marks"],
            commit["tables"],
        )
        return snapshot

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit the block's writes as a new version, unless the block raises."""
        txn = Transaction(self)
        yield txn
        commit = json.dumps({"marks": txn.marks, "tables": txn._folders}, indent=1)
        if not files.create_file_atomically(
            self.spark, self._commit_file(txn.version), commit.encode()
        ):
            raise ConcurrentWrite(
                f"version {txn.version} of {self.target} exists already"
            )
        self.version, self.marks, self._folders = txn.version, txn.marks, txn._folders

    def _commit_file(self, version: int) -> str:
        return f"{self.target}/commits/{version:08d}.json"
